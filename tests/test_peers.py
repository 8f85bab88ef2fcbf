"""Nearest peers, compared with all pairs on made-up schools: clusters, equal values, outliers and tiny networks."""

from __future__ import annotations

import math
import random

from schoolrisk.operators.peers import nearest_peers
from tests.conftest import assert_same_rows


def test_nearest_peers_equal_all_pairs(spark):
    chance, schools = random.Random(5), []
    for i in range(700):
        network = chance.choice(["a"] * 8 + ["b"])
        ideb, level = (5.0, 50.0) if i % 5 == 0 else (chance.randint(0, 100) / 10, round(chance.gauss(50, 6), 2))
        schools.append((i, network, chance.random() < 0.4, ideb, level))
    schools += [(1000, "a", True, -40.0, 9000.0), (1001, "a", False, 300.0, -7.0), (1002, "a", True, 300.0, -7.0),
                (1003, "few", True, 1.0, 1.0), (1004, "few", False, 9.0, 99.0), (1005, "none", True, 1.0, 1.0)]
    expected = []
    for code, network, risk, ideb, level in schools:
        if risk:
            others = sorted((round(math.hypot((ideb - x) / 10, (level - y) / 50), 9), peer, x, y)
                            for peer, n, at_risk, x, y in schools if n == network and not at_risk)
            expected += [(code, network, at, peer, distance, ideb, level, x, y) for at, (distance, peer, x, y) in enumerate(others[:5], 1)]
    found = nearest_peers(spark.createDataFrame(schools, "id_escola bigint, rede string, at_risk boolean, ideb double, level double"))
    assert_same_rows(found.collect(), expected)

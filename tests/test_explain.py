"""Effects of model inputs, compared with replacing the inputs in every order."""

from __future__ import annotations

from itertools import permutations

import pytest

from schoolrisk.plans.explain import EFFECTS, INPUTS, explain_school_risk
from schoolrisk.plans.model import fit, score
from schoolrisk.plans.scoring import sample_scenario
from schoolrisk.schemas import PREPARED, PREPARED_COLUMNS


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 2])
def test_effects_equal_the_mean_over_all_orders(spark, hot_key_rows):
    """Made-up schools whose risk depends on index, level, state and network together."""
    rows = []
    for i in range(240):
        state, network = ("SP", "RJ", None, "AC")[i % 4], ("pública", "privada", None)[i % 3]
        row = {"id_escola": i, "ideb": i % 7 + 2.0, "sigla_uf": state, "rede": network, "nivel_socioeconomico": 40.0 + i % 11,
               "taxa_evasao_historica": float(i % 5)}
        row["alta_evasao"] = int((row["ideb"] < 5) != (state == "SP") or (i % 11 < 3 and network == "pública"))
        rows.append(tuple(row[c] for c in PREPARED_COLUMNS))
    prepared = spark.createDataFrame(rows, PREPARED)
    model = fit(prepared, maxIter=4)
    few = prepared.where("id_escola < 12")
    few = few.unionByName(few.where("id_escola < 2")).unionByName(few.where("id_escola < 2"))
    standard = sample_scenario(few).first().asDict()
    found = explain_school_risk(model, few, hot_key_rows=hot_key_rows).collect()
    assert len(found) == 16

    mixes = {}
    for r in found:
        for order in permutations(INPUTS):
            for n in range(len(INPUTS) + 1):
                mixes[tuple(r[c] if c in order[:n] else standard[c] for c in INPUTS)] = None
    schema = "ideb double, nivel_socioeconomico double, taxa_evasao_historica double, sigla_uf string, rede string"
    for r in score(model, spark.createDataFrame(list(mixes), schema)).collect():
        mixes[tuple(r[c] for c in INPUTS)] = r.probability
    for r in found:
        total = dict.fromkeys(INPUTS, 0.0)
        for order in permutations(INPUTS):
            chance = [mixes[tuple(r[c] if c in order[:n] else standard[c] for c in INPUTS)] for n in range(len(INPUTS) + 1)]
            for n, c in enumerate(order):
                total[c] += (chance[n + 1] - chance[n]) / 120
        for c, name in EFFECTS.items():
            assert r[name] == pytest.approx(total[c], abs=1e-12)
            assert r[c] != standard[c] or r[name] == 0
        assert sum(r[name] for name in EFFECTS.values()) == pytest.approx(r.probability - r.baseline, abs=1e-9)
    assert len({tuple(r)[1:] for r in found}) == 12
    assert any(abs(r.ideb_effect) > 0.01 for r in found)

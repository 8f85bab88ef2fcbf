"""Every job that has reference SQL, compared with DuckDB over the same files."""

from __future__ import annotations

import os

import duckdb
import pytest

from schoolrisk.plans import expected_sql, jobs
from tests.conftest import assert_same_rows, data_root

TABLES = ["ideb_escola", "inse_escola", "transicao_uf", "cenarios", "exportacao_linhas"]
NAMES = sorted(name[:-4].lower() for name in dir(expected_sql)
               if name.endswith("_SQL") and name.isupper() and not name.startswith("_"))


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, name):
    expected = _duck(folder).execute(getattr(expected_sql, name.upper() + "_SQL")).fetchall()
    actual = getattr(jobs, name)(spark, folder).collect()
    assert_same_rows(actual, expected, rel=1e-6)

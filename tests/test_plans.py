"""Physical plans: no per-row Python, pushed-down filters, broadcast lookups."""

from __future__ import annotations

import pytest

from schoolrisk.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["prepare_schools", "state_risk_ranking", "box_stats",
                                  "data_quality_report", "read_csv_exports", "score_schools",
                                  "latest_scenario_requests", "prepare_schools_by_year"])
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_preparation_scan_and_lookup(spark, sf0001):
    joined = jobs.join_regional_rate(spark, sf0001)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    text = joined._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(ano), EqualTo(ano,2021)]" in text


def test_header_join_without_broadcast_equals_broadcast(spark, sf0001):
    from schoolrisk.sources.csv_exports import classify_lines
    lines = spark.read.parquet(f"{sf0001}/exportacao_linhas.parquet")
    broadcast = classify_lines(lines).collect()
    shuffled = classify_lines(lines, max_broadcast_rows=0)
    assert sorted(map(tuple, shuffled.collect()), key=str) == sorted(map(tuple, broadcast), key=str)

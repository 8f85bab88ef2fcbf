"""The staged refresh resumes after a stop and never reads partial output."""

from __future__ import annotations

from schoolrisk.plans import jobs
from schoolrisk.plans.model import model_folder, trained_model, GBT_PARAMS
from schoolrisk.plans.preparation import prepared_entry
from schoolrisk.plans.store import new_run_path, read_marker


def test_refresh_resumes_after_a_stop(spark, sf0001):
    entry = prepared_entry(spark, sf0001)                      # stage 1 finished
    folder = model_folder(spark, entry["path"], GBT_PARAMS)
    if read_marker(spark, folder) is None:
        # a stopped training run: files in a run folder, but no commit marker
        stray = new_run_path(folder)
        spark.range(1).write.parquet(stray)
        assert read_marker(spark, folder) is None
    first = {r.check: (r.observed, r.passed) for r in jobs.refresh_risk_model(spark, sf0001).collect()}
    model_path = trained_model(spark, sf0001)[1]["model_path"]
    assert model_path != locals().get("stray")
    second = {r.check: (r.observed, r.passed) for r in jobs.refresh_risk_model(spark, sf0001).collect()}
    assert first == second and first["overall"][1]
    assert trained_model(spark, sf0001)[1]["model_path"] == model_path   # not retrained
    assert prepared_entry(spark, sf0001)["path"] == entry["path"]        # not rebuilt

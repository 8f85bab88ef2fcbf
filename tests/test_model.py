"""Model jobs: laws of the scores, persistence and the encoding layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from schoolrisk.operators.features import one_hot_encode
from schoolrisk.operators.scenarios import scenario_grid
from schoolrisk.plans import jobs
from schoolrisk.plans.model import fit, trained_model
from schoolrisk.plans.scoring import score_scenarios
from schoolrisk.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_training_quality_and_score_laws(spark, sf001):
    metrics = jobs.train_and_evaluate(spark, sf001).first()
    prepared = jobs.prepare_schools(spark, sf001)
    assert metrics.n_train + metrics.n_test == prepared.count()
    assert metrics.f1 >= 0.95
    scored = jobs.score_schools(spark, sf001)
    bad = scored.where((F.col("probability") < 0) | (F.col("probability") > 1)
                       | ((F.col("probability") > 0.5) != (F.col("prediction") == 1))).count()
    assert bad == 0
    report = {r.metric: r.value for r in jobs.model_performance_report(spark, sf001).collect()}
    assert report["accuracy"] >= 0.95
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == prepared.count()
    assert report["prob_min"] <= report["prob_median"] <= report["prob_max"]


def test_model_round_trip_scores_identically(spark, sf001):
    row = jobs.model_roundtrip(spark, sf001).first()
    assert row.n_diff == 0 and row.n_rows > 0


def test_state_reaches_the_model(spark, sf001):
    model, _, prepared = trained_model(spark, sf001)
    encoder = model.stages[0]
    two = spark.createDataFrame([(5.0, 50.0, 6.0, "SP", "pública"), (5.0, 50.0, 6.0, "RJ", "pública")],
                                "ideb double, nivel_socioeconomico double, taxa_evasao_historica double, "
                                "sigla_uf string, rede string")
    vectors = [r.features.toArray().tolist() for r in encoder.transform(two).collect()]
    assert vectors[0] != vectors[1]


def test_validation_checks_pass(spark, sf001):
    checks = {r.check: r.passed for r in jobs.validation_report(spark, sf001).collect()}
    assert checks["overall"] and len(checks) == 7
    assert {r.check for r in jobs.refresh_risk_model(spark, sf001).collect()} == set(checks)


def test_single_class_is_refused(spark):
    df = spark.createDataFrame([(i, 5.0, "SP", "pública", 50.0, 7.0, 0) for i in range(5)],
                               "id_escola long, ideb double, sigla_uf string, rede string, "
                               "nivel_socioeconomico double, taxa_evasao_historica double, alta_evasao int")
    with pytest.raises(ValueError):
        fit(df)


def test_scenario_scores(spark, sf001):
    scored = jobs.score_scenarios(spark, sf001)
    latest = jobs.latest_scenario_requests(spark, sf001)
    assert scored.count() == latest.count() == scored.select("cenario_id").distinct().count()
    assert scored.where(F.col("ideb").isNull() | F.isnan("ideb")).count() == 0
    smoke = jobs.dashboard_smoke_prediction(spark, sf001).first()
    assert (smoke.ideb, smoke.nivel_socioeconomico, smoke.sigla_uf) == (5.0, 50.0, "SP")
    assert (smoke.probability > 0.5) == (smoke.prediction == 1)


def test_weighted_report_equals_per_row_figures(spark, sf001):
    report = {r.metric: r.value for r in jobs.model_performance_report(spark, sf001).collect()}
    rows = jobs.score_schools(spark, sf001)
    per_row = rows.agg(F.median("probability").alias("median"), F.avg("probability").alias("mean"),
                       F.count_if(F.col("prediction") == F.col("alta_evasao")).alias("correct"),
                       F.count(F.lit(1)).alias("n")).first()
    assert report["prob_median"] == pytest.approx(per_row["median"], rel=1e-12)
    assert report["prob_mean"] == pytest.approx(per_row["mean"], rel=1e-9)
    assert report["accuracy"] == pytest.approx(per_row["correct"] / per_row["n"], rel=1e-12)


def test_encoded_rows_match_their_levels(spark, sf001):
    prepared = jobs.prepare_schools(spark, sf001)
    states = sorted({r[0] for r in prepared.select("sigla_uf").distinct().collect()} - {None})[1:]
    networks = sorted({r[0] for r in prepared.select("rede").distinct().collect()} - {None})[1:]
    expected = [(r.id_escola, r.alta_evasao, [r.ideb, r.nivel_socioeconomico, r.taxa_evasao_historica]
                 + [float(r.sigla_uf == s) for s in states] + [float(r.rede == n) for n in networks])
                for r in prepared.collect()]
    assert_same_rows(jobs.one_hot_encode(spark, sf001).collect(), expected)

    requests = {r.cenario_id: r for r in jobs.latest_scenario_requests(spark, sf001).collect()}
    aligned = jobs.align_features(spark, sf001).collect()
    assert len(aligned) == len(requests)
    for r in aligned:
        asked = requests[r.cenario_id]
        assert r.features[3:] == [float(asked.sigla_uf == s) for s in states] + [float(asked.rede == n) for n in networks]
        assert r.features[0] == (5.0 if asked.ideb is None or asked.ideb != asked.ideb else asked.ideb)


def test_fitted_trees_and_importance(spark, sf001):
    trees = jobs.gbt_train(spark, sf001).collect()
    assert [t.tree for t in trees] == list(range(100)) and all(t.depth <= 3 for t in trees)
    ranked = jobs.feature_importance(spark, sf001).collect()
    assert ranked[0].feature == "taxa_evasao_historica"  # the label is a threshold on it
    assert sum(r.importance for r in ranked) == pytest.approx(1.0)
    assert len(ranked) == len(jobs.one_hot_encode(spark, sf001).first().features)


def test_predictions_of_prepared_rows(spark, sf001):
    rows = jobs.prepare_schools(spark, sf001)
    classes, chances = jobs.predict_class(spark, sf001), jobs.predict_probability(spark, sf001)
    assert_same_rows(classes.drop("prediction").collect(), rows.collect())
    assert_same_rows(chances.drop("probability").collect(), rows.collect())
    inputs = ["ideb", "nivel_socioeconomico", "taxa_evasao_historica", "sigla_uf", "rede"]
    assert classes.select(*inputs, "prediction").distinct().count() == classes.select(*inputs).distinct().count()
    assert classes.where("prediction = alta_evasao").count() >= 0.95 * rows.count()
    assert chances.where("probability between 0 and 1").count() == rows.count()


def test_scored_grid(spark, sf001):
    grid = jobs.score_scenario_grid(spark, sf001)
    assert grid.count() == jobs.scenario_grid(spark, sf001).count()
    assert grid.where("(probability > 0.5) != (prediction = 1) or probability not between 0 and 1").count() == 0


def test_streamed_scores_equal_batch_scores(spark, sf001):
    assert_same_rows(jobs.stream_score_scenarios(spark, sf001).collect(), jobs.score_scenarios(spark, sf001).collect())


def test_more_levels_than_ten_thousand(spark):
    n = 10_050
    schools = spark.range(2 * n).select(
        F.col("id").alias("id_escola"), F.lit(5.0).alias("ideb"), F.format_string("m%05d", F.col("id") % n).alias("sigla_uf"),
        F.lit("pública").alias("rede"), F.lit(50.0).alias("nivel_socioeconomico"),
        (F.col("id") % 40).cast("double").alias("taxa_evasao_historica"), (F.col("id") % 40 > 20).cast("int").alias("alta_evasao"))
    encoded = one_hot_encode(schools).where("id_escola in (0, 7)").collect()
    assert {r.id_escola: [k for k, x in enumerate(r.features[3:], 1) if x] for r in encoded} == {0: [], 7: [7]}
    assert scenario_grid(schools).count() == 5_151 * n
    model = fit(schools.where("id_escola % 50 = 0"), levels_from=schools, maxIter=1, maxDepth=1)
    assert len(model.stages[0].levels()["sigla_uf"]) == n


def test_scoring_reads_no_notes(spark, sf001):
    model, _, prepared = trained_model(spark, sf001)
    scored = score_scenarios(model, read_table(spark, sf001, "cenarios"), prepared)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<cenario_id" in plan and "observacao" not in plan

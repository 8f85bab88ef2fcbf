"""Scoring and validation jobs built on the saved model.

Scoring is a narrow transformation (no shuffle): the saved pipeline encodes
each row with its stored levels and evaluates the trees on the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.functions.columns import with_risk_labels
from schoolrisk.operators.features import split_column
from schoolrisk.operators.scenarios import (DEFAULT_IDEB, DEFAULT_NSE, MODEL_COLUMNS, fill_request_defaults,
                                            latest_scenario_requests, mean_rate, scenario_grid)
from schoolrisk.plans.model import distinct_inputs, score
from schoolrisk.plans.store import new_run_path
from schoolrisk.schemas import FEATURES, LABEL, PREPARED_COLUMNS

SAMPLE_STATE = "SP"
SAMPLE_NETWORK = "pública"
HOLDOUT_ACCURACY_FLOOR = 0.9


def predict_class(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    return score(model, prepared).select(*PREPARED_COLUMNS, "prediction")


def predict_probability(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    return score(model, prepared).select(*PREPARED_COLUMNS, "probability")


def score_schools(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Class, probability, status, band and alert of every prepared row."""
    return (with_risk_labels(score(model, prepared))
            .select("id_escola", "sigla_uf", "rede", LABEL, "prediction", "probability",
                    "status", "band", "alert"))


def model_performance_report(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    """Accuracy, confusion counts and probability spread over every prepared row.

    Every distinct input is scored once and weighted by its row count; the
    median is the exact weighted median (``percentile`` with frequencies).
    """
    scored = score(model, distinct_inputs(prepared, LABEL))
    a, p, prob = F.col(LABEL), F.col("prediction"), F.col("probability")
    w = F.col("weight")
    n = F.sum(w)

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0.0))

    metrics = [("accuracy", F.try_divide(rows_where(a == p), n)),
               ("tn", rows_where((a == 0) & (p == 0))), ("fp", rows_where((a == 0) & (p == 1))),
               ("fn", rows_where((a == 1) & (p == 0))), ("tp", rows_where((a == 1) & (p == 1))),
               ("prob_min", F.min(prob)), ("prob_max", F.max(prob)),
               ("prob_mean", F.try_divide(F.sum(prob * w), n)),
               ("prob_median", F.percentile(prob, F.lit(0.5), w.cast("long")))]
    cells = [F.struct(F.lit(k).alias("metric"), v.cast("double").alias("value")) for k, v in metrics]
    return scored.agg(F.array(*cells).alias("m")).select(F.inline("m"))


def sample_scenario(prepared: DataFrame) -> DataFrame:
    """The dashboard's sample request: index 5.0, level 50.0, mean rate, SP, public."""
    return prepared.agg(F.avg("taxa_evasao_historica").alias("taxa_evasao_historica")).select(
        F.lit(DEFAULT_IDEB).alias("ideb"), F.lit(DEFAULT_NSE).alias("nivel_socioeconomico"),
        "taxa_evasao_historica", F.lit(SAMPLE_STATE).alias("sigla_uf"),
        F.lit(SAMPLE_NETWORK).alias("rede"))


def dashboard_smoke_prediction(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    return score(model, sample_scenario(prepared)).select(
        "ideb", "nivel_socioeconomico", "taxa_evasao_historica", "sigla_uf", "rede",
        "prediction", "probability")


def align_features(requests: DataFrame, levels: dict[str, list[str]],
                   default_rate: float | None) -> DataFrame:
    """Latest requests encoded with the training layout."""
    from schoolrisk.operators.features import feature_array
    filled = fill_request_defaults(requests, default_rate)
    return filled.select("cenario_id", feature_array(levels).alias("features"))


def score_scenarios(model: PipelineModel, cenarios: DataFrame, prepared: DataFrame) -> DataFrame:
    """Current version of every request, defaults filled, scored and labelled."""
    requests = fill_request_defaults(latest_scenario_requests(cenarios, MODEL_COLUMNS), mean_rate(prepared))
    return score_requests(model, requests)


def score_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score filled requests; shared by the batch and the streaming job."""
    scored = with_risk_labels(score(model, requests))
    return scored.select("cenario_id", "solicitado_em", "ideb", "nivel_socioeconomico",
                         "taxa_evasao_historica", "sigla_uf", "rede", "prediction",
                         "probability", "status", "band", "alert")


def score_scenario_grid(model: PipelineModel, prepared: DataFrame) -> DataFrame:
    grid = scenario_grid(prepared)
    return (with_risk_labels(score(model, grid))
            .select("ideb", "nivel_socioeconomico", "sigla_uf", "rede", "taxa_evasao_historica",
                    "prediction", "probability", "band", "alert"))


def model_roundtrip(spark: SparkSession, model: PipelineModel, prepared: DataFrame,
                    folder: str) -> DataFrame:
    """Save to a new location, load back, and count rows scored differently."""
    path = new_run_path(folder)
    model.write().save(path)
    loaded = PipelineModel.load(path)
    first = score(model, prepared).select(*PREPARED_COLUMNS, F.col("prediction").alias("p1"),
                                          F.col("probability").alias("q1"))
    both = score(loaded, first)
    differs = (F.col("p1") != F.col("prediction")) | (F.col("q1") != F.col("probability"))
    return both.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(differs).alias("n_diff"))


def validation_report(model: PipelineModel, prepared: DataFrame,
                      accuracy_floor: float = HOLDOUT_ACCURACY_FLOOR) -> DataFrame:
    """Data, model and sample-scoring checks with observed values and verdicts.

    All checks over the prepared rows come from one scoring pass over the
    distinct inputs (weighted by their row counts) and one aggregate; the
    sample-scoring check scores the dashboard's sample row in a separate
    one-row job.
    """
    scored = score(model, distinct_inputs(prepared.withColumn("split", split_column()),
                                          LABEL, "split"))
    test = F.col("split") == "test"
    prob, w = F.col("probability"), F.col("weight")
    feature_nulls = sum((F.col(c).isNull().cast("int") for c in FEATURES), F.lit(0))

    def rows_where(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0.0))

    row = scored.agg(
        F.coalesce(F.sum(w), F.lit(0.0)).alias("rows_exist"),
        F.coalesce(F.sum(feature_nulls * w), F.lit(0.0)).alias("features_complete"),
        F.count_distinct(LABEL).alias("both_classes"),
        F.try_divide(rows_where(test & (F.col(LABEL) == F.col("prediction"))),
                     rows_where(test)).alias("holdout_accuracy"),
        rows_where(prob.isNull() | (prob < 0) | (prob > 1)).alias("probabilities_in_range"),
    )
    sample_rows = dashboard_smoke_prediction(model, prepared).count()
    checks = row.withColumn("sample_scoring", F.lit(min(sample_rows, 1)))
    spec = [("rows_exist", F.col("rows_exist") > 0),
            ("features_complete", F.col("features_complete") == 0),
            ("both_classes", F.col("both_classes") == 2),
            ("holdout_accuracy", F.coalesce(F.col("holdout_accuracy") >= accuracy_floor, F.lit(False))),
            ("probabilities_in_range", F.col("probabilities_in_range") == 0),
            ("sample_scoring", F.col("sample_scoring") == 1)]
    cells = [F.struct(F.lit(name).alias("check"), F.col(name).cast("double").alias("observed"),
                      ok.alias("passed")) for name, ok in spec]
    failed = sum((F.when(ok, 0).otherwise(1) for _, ok in spec), F.lit(0))
    cells.append(F.struct(F.lit("overall").alias("check"), failed.cast("double").alias("observed"),
                          (failed == 0).alias("passed")))
    return checks.select(F.inline(F.array(*cells)))

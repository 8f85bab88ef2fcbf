"""Job catalogue: one function per published query, taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the raw exports (``<table>.parquet``).
Every job reads those exports (or the prepared table built from them), so
its work grows with the data.  Jobs that write output place it under the
session's workspace (see ``schoolrisk.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolrisk.operators import analytics, audits, drift, features, metrics, peers, profiling, registry, scenarios
from schoolrisk.operators import prepare as prep
from schoolrisk.plans import scoring
from schoolrisk.plans.model import trained_model
from schoolrisk.plans.preparation import by_year_entry, by_year_table, prepared_stats, prepared_table, stage
from schoolrisk.plans.publish import outputs_dir, publish_table
from schoolrisk.plans.store import point, publish
from schoolrisk.session import workspace
from schoolrisk.sources.tables import read_table, table_path


def _prepared(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepared_table(spark, base_dir)


# --- preparation steps ------------------------------------------------------

def quality_index_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.quality_index_year(read_table(spark, base_dir, "ideb_escola"))


def socioeconomic_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.socioeconomic_year(read_table(spark, base_dir, "inse_escola"))


def regional_rate_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.regional_rate_mean(read_table(spark, base_dir, "transicao_uf"))


def join_socioeconomic(spark: SparkSession, base_dir: str) -> DataFrame:
    ideb = read_table(spark, base_dir, "ideb_escola")
    return prep.join_socioeconomic(prep.quality_index_year(ideb),
                                   prep.socioeconomic_year(read_table(spark, base_dir, "inse_escola")),
                                   quality_rows_bound=ideb.count())


def join_regional_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.joined_schools(read_table(spark, base_dir, "ideb_escola"),
                               read_table(spark, base_dir, "inse_escola"),
                               read_table(spark, base_dir, "transicao_uf"))


def imputation_means(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.imputation_means_frame(join_regional_rate(spark, base_dir))


def adaptive_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = join_regional_rate(spark, base_dir)
    filled = prep.fill_missing(joined, prep.imputation_means(joined))
    return prep.threshold_effect(filled, prep.choose_threshold(filled))


def prepare_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    from schoolrisk.plans.publish import publish_prepared
    return publish_prepared(spark, base_dir)


def at_risk_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.at_risk_schools(_prepared(spark, base_dir))


# --- dashboard summaries ----------------------------------------------------

def overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.overview_kpis(_prepared(spark, base_dir))


def risk_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.risk_by_state(_prepared(spark, base_dir))


def risk_share_by_network(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.risk_share_by_network(_prepared(spark, base_dir))


def state_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.state_risk_summary(_prepared(spark, base_dir))


def state_risk_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.state_risk_ranking(_prepared(spark, base_dir))


def network_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.network_comparison(_prepared(spark, base_dir))


def state_network_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.state_network_risk(_prepared(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.correlation_matrix(_prepared(spark, base_dir))


def factor_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.factor_ranking(_prepared(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.box_stats(_prepared(spark, base_dir))


def box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.box_outliers(_prepared(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.distinct_values(_prepared(spark, base_dir))


# --- profiling ----------------------------------------------------------------

def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(_prepared(spark, base_dir))


def approx_describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(_prepared(spark, base_dir), approx=True)


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.class_balance(_prepared(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.label_distribution(_prepared(spark, base_dir))


def distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_count(_prepared(spark, base_dir))


def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["ideb_escola", "inse_escola", "transicao_uf", "cenarios"]
    return profiling.missing_report({n: read_table(spark, base_dir, n) for n in names})


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.table_profile(_prepared(spark, base_dir))


def preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.preview(_prepared(spark, base_dir))


def data_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.data_quality_report(_prepared(spark, base_dir))


# --- audits of the raw exports ---------------------------------------------------

_SCHOOL_TABLES = ["ideb_escola", "inse_escola", "transicao_uf"]


def duplicate_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    names = [*_SCHOOL_TABLES, "cenarios", "exportacao_linhas"]
    return audits.duplicate_row_report({n: read_table(spark, base_dir, n) for n in names})


def network_recoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.network_recoding({n: read_table(spark, base_dir, n) for n in _SCHOOL_TABLES})


def year_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.year_coverage({n: read_table(spark, base_dir, n) for n in _SCHOOL_TABLES})


def conflicting_socioeconomic_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.conflicting_socioeconomic_values(read_table(spark, base_dir, "inse_escola"))


def rate_release_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.rate_release_conflicts(read_table(spark, base_dir, "transicao_uf"))


def join_fanout_by_school(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.join_fanout_by_school(quality_index_year(spark, base_dir),
                                        socioeconomic_year(spark, base_dir))


def unmatched_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.unmatched_schools(quality_index_year(spark, base_dir),
                                    socioeconomic_year(spark, base_dir))


def unmatched_rate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.unmatched_rate_groups(join_socioeconomic(spark, base_dir),
                                        regional_rate_mean(spark, base_dir),
                                        rates_bound=read_table(spark, base_dir, "transicao_uf").count())


def quality_index_by_year_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.quality_index_by_year_state(read_table(spark, base_dir, "ideb_escola"))


def approx_quartiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.approx_quartiles_by_state(read_table(spark, base_dir, "ideb_escola"))


def approx_distinct_schools_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return audits.approx_distinct_schools_by_state(read_table(spark, base_dir, "ideb_escola"))


# --- features and the split ---------------------------------------------------------

def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.one_hot_encode(_prepared(spark, base_dir))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.train_test_split(_prepared(spark, base_dir))


def align_features(spark: SparkSession, base_dir: str) -> DataFrame:
    prepared = _prepared(spark, base_dir)
    requests = scenarios.latest_scenario_requests(read_table(spark, base_dir, "cenarios"), scenarios.MODEL_COLUMNS)
    return scoring.align_features(requests, features.learn_levels(prepared),
                                  scenarios.mean_rate(prepared))


# --- metrics on rule-based stand-in scores -----------------------------------------

def _stand_in(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.stand_in_scores(_prepared(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.confusion_matrix(_stand_in(spark, base_dir))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.binary_metrics(_stand_in(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.accuracy(_stand_in(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(_stand_in(spark, base_dir))


def probability_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.probability_summary(_stand_in(spark, base_dir))


def risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.risk_bands(_stand_in(spark, base_dir))


# --- what-if requests ------------------------------------------------------------

def latest_scenario_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenarios.latest_scenario_requests(read_table(spark, base_dir, "cenarios"))


def scenario_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return scenarios.scenario_grid(_prepared(spark, base_dir))


def request_scoring_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long requests wait for their score, per hour of arrival."""
    log = spark.read.parquet(table_path(base_dir, "pontuacoes"))
    return scenarios.scoring_latency(read_table(spark, base_dir, "cenarios"), log)


def unsupported_scenario_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests with states, networks or values that the simulator does not offer."""
    requests = scenarios.latest_scenario_requests(read_table(spark, base_dir, "cenarios"), scenarios.MODEL_COLUMNS)
    return scenarios.unsupported_requests(requests, _prepared(spark, base_dir))


# --- model jobs --------------------------------------------------------------------

def train_and_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (once per prepared table), save with levels, report hold-out scores."""
    _, meta, _ = trained_model(spark, base_dir)
    return spark.createDataFrame(
        [(meta["n_train"], meta["n_test"], meta["precision"], meta["recall"], meta["f1"])],
        "n_train bigint, n_test bigint, precision double, recall double, f1 double")


def gbt_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fitted ensemble: one row per tree with its weight, size and depth."""
    model, _, _ = trained_model(spark, base_dir)
    gbt = model.stages[-1]
    rows = [(i, float(w), t.numNodes, t.depth) for i, (t, w) in enumerate(zip(gbt.trees, gbt.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, num_nodes int, depth int")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which inputs drive the fitted trees: impurity importance per feature, ranked.

    The model-based counterpart of ``factor_ranking``; it covers the state and
    network indicators too.  The table has one row per feature of the layout.
    """
    model, _, _ = trained_model(spark, base_dir)
    names = features.feature_names(model.stages[0].levels())
    weights = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(names, weights), key=lambda nw: (-nw[1], nw[0]))
    rows = [(i + 1, name, float(w)) for i, (name, w) in enumerate(ranked)]
    return spark.createDataFrame(rows, "posicao int, feature string, importance double")


def predict_class(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return scoring.predict_class(model, prepared)


def predict_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return scoring.predict_probability(model, prepared)


def model_performance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return scoring.model_performance_report(model, prepared)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return scoring.model_roundtrip(spark, model, prepared, f"{workspace(spark)}/roundtrip")


def dashboard_smoke_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return scoring.dashboard_smoke_prediction(model, prepared)


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    report = scoring.validation_report(model, prepared).coalesce(1)
    return publish_table(spark, report, f"{outputs_dir(spark)}/validation_report")


def score_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return publish_table(spark, scoring.score_schools(model, prepared),
                         f"{outputs_dir(spark)}/scored_schools")


def score_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    scored = scoring.score_scenarios(model, read_table(spark, base_dir, "cenarios"), prepared)
    return publish_table(spark, scored, f"{outputs_dir(spark)}/scored_requests")


def score_scenario_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    model, _, prepared = trained_model(spark, base_dir)
    return scoring.score_scenario_grid(model, prepared)


def explain_school_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each model input raises or lowers every school's predicted risk."""
    from schoolrisk.plans.explain import explain_school_risk as run
    model, _, prepared = trained_model(spark, base_dir)
    return run(model, prepared, left_rows_bound=prepared.count())


def refresh_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    from schoolrisk.plans.refresh import refresh_risk_model as run
    return run(spark, base_dir)


def prepare_schools_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill every quality year; publishes new versions of the rebuilt years only."""
    marker = by_year_entry(spark, base_dir)
    point(spark, f"{outputs_dir(spark)}/prepared_by_year",
          {str(y): f"{marker['path']}/ano={y}" for y in marker["meta"]["years"]})
    return by_year_table(spark, base_dir)


# --- CSV exports and hand-off ---------------------------------------------------------

def read_csv_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse export lines; parsed rows go to a table per file kind, rejects to quarantine."""
    from schoolrisk.plans.exports import ingest_exports
    return ingest_exports(spark, read_table(spark, base_dir, "exportacao_linhas"),
                          f"{outputs_dir(spark)}/exports")


def export_prepared_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the prepared table as a headed CSV folder and read it back."""
    from schoolrisk.sources.csv_io import read_prepared_csv, write_prepared_csv
    prepared = _prepared(spark, base_dir)
    run = publish(spark, f"{outputs_dir(spark)}/prepared_csv",
                  lambda path: write_prepared_csv(prepared, path))
    return read_prepared_csv(spark, run)


# --- streams --------------------------------------------------------------------------

def stream_ingest_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest export lines as a file stream; resumes from its checkpoint."""
    from schoolrisk.streaming.ingest import stream_ingest_exports as run
    return run(spark, table_path(base_dir, "exportacao_linhas"))


def stream_scenario_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly request volume as a stream, late versions counted apart."""
    from schoolrisk.streaming.scenarios import stream_scenario_volume as run
    return run(spark, table_path(base_dir, "cenarios"))


def stream_score_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score requests as they arrive with the model fixed at start; upsert by id."""
    from schoolrisk.streaming.scenarios import stream_score_scenarios as run
    model, meta, prepared = trained_model(spark, base_dir)
    return run(spark, table_path(base_dir, "cenarios"), model, scenarios.mean_rate(prepared),
               model_path=meta["model_path"])


def _by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return by_year_table(spark, base_dir)


def state_year_risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year and state, share of rows at risk: the risk map over time."""
    return analytics.state_year_risk_trend(_by_year(spark, base_dir))


def school_risk_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per school, in how many backfilled years it was present and at risk."""
    return analytics.school_risk_history(_by_year(spark, base_dir))


def preparation_record(spark: SparkSession, base_dir: str) -> dict:
    """Threshold, median flag and fill means recorded with the prepared table."""
    return prepared_stats(spark, base_dir)


def school_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreed state, municipality and network of every school code, from all editions."""
    return registry.school_registry(read_table(spark, base_dir, "ideb_escola"), read_table(spark, base_dir, "inse_escola"))


def peer_schools(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most similar schools that are not at risk, for every school at risk."""
    schools = peers.measured_schools(_prepared(spark, base_dir), quality_index_year(spark, base_dir), socioeconomic_year(spark, base_dir))
    return peers.nearest_peers(stage(schools, f"{workspace(spark)}/staging/schools"))


def input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each year's model inputs from those of the year the model learned from."""
    return drift.input_drift(_by_year(spark, base_dir), prep.QUALITY_YEAR)


# --- refreshing and testing -----------------------------------------------------------

def publish_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace all tables of the dashboard's analysis pages at once."""
    from schoolrisk.plans.dashboard import publish_dashboard as run
    return run(spark, base_dir)


def apply_export_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge received export files into the stored tables and prepare the schools again."""
    from schoolrisk.plans.releases import apply_export_release as run
    return run(spark, base_dir)


def review_export_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the received export files would change, key by key, before they are applied."""
    from schoolrisk.plans.release_review import review_export_release as run
    return run(spark, base_dir)


def backtest_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on past years, test on the newest, against a lookup by state and network."""
    from schoolrisk.plans.backtest import backtest_risk_model as run
    return run(spark, base_dir)


def forecast_school_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which schools will be at high dropout risk in the next edition."""
    from schoolrisk.plans.forecast import forecast_school_risk as run
    return run(spark, base_dir)

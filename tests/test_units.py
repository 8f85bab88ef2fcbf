"""Edge cases of the operators on small tables built in each test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from schoolrisk.functions.columns import normalize_network, pearson, round_half_even
from schoolrisk.operators import analytics, features, metrics, profiling, scenarios
from schoolrisk.operators import prepare as prep
from schoolrisk.operators.joins import null_safe_left_join
from schoolrisk.plans.store import commit, new_run_path, read_marker


def test_normalize_network(spark):
    df = spark.createDataFrame([("Estadual",), ("PRIVADA",), ("publica",), ("Total",), (None,),
                                (" municipal",)], "rede string")
    got = [r[0] for r in df.select(normalize_network("rede")).collect()]
    assert got == ["pública", "privada", "publica", "total", None, " municipal"]


@pytest.mark.parametrize("hot_key_rows", [1_000_000, 1])
def test_null_safe_left_join_fans_out(spark, hot_key_rows):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "id long, tag string")
    right = spark.createDataFrame([(1, 10.0), (1, 10.0), (None, 30.0)], "id long, v double")
    out = null_safe_left_join(left, right, "id", ["v"], hot_key_rows=hot_key_rows,
                              rows_per_bucket=1).collect()
    assert len(out) == 6
    assert sorted((r.tag, r.v) for r in out if r.v is None) == [("c", None)]
    assert sum(1 for r in out if r.tag == "d" and r.v == 30.0) == 1


def _schools(spark, rates, partitions=1):
    rows = [(i, 5.0, "SP", "pública", 50.0, r) for i, r in enumerate(rates)]
    df = spark.createDataFrame(rows, "id_escola long, ideb double, sigla_uf string, rede string, "
                                     "nivel_socioeconomico double, taxa_evasao_historica double")
    return df.repartition(partitions)


def _label(spark, rates, partitions=1):
    joined = _schools(spark, rates, partitions)
    filled = prep.fill_missing(joined, prep.imputation_means(joined))
    chosen = prep.choose_threshold(filled)
    labels = prep.label_rows(filled, chosen.threshold).orderBy("id_escola")
    return chosen, [r.alta_evasao for r in labels.collect()]


def test_mean_imputation_fills_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "ideb double").select(
        F.lit(1).cast("long").alias("id_escola"), "ideb", F.lit("SP").alias("sigla_uf"),
        F.lit("x").alias("rede"), F.lit(1.0).alias("nivel_socioeconomico"),
        F.lit(1.0).alias("taxa_evasao_historica"))
    filled = prep.fill_missing(df, prep.imputation_means(df))
    assert sorted(r.ideb for r in filled.collect()) == [1.0, 2.0, 3.0]


def test_all_null_rates_keep_threshold_twenty(spark):
    chosen, labels = _label(spark, [None, None])
    assert chosen.threshold == 20.0 and not chosen.used_median and chosen.max_rate is None
    assert labels == [0, 0]


@pytest.mark.parametrize("partitions", [1, 3, 4])
def test_threshold_stable_under_partitioning(spark, partitions):
    chosen, labels = _label(spark, [0.1, None, None, 0.7], partitions)
    assert labels == [0, 0, 0, 1]
    assert chosen.used_median


def test_fixed_threshold_when_a_rate_exceeds_it(spark):
    chosen, labels = _label(spark, [5.0, 20.0, 25.0])
    assert chosen.threshold == 20.0 and labels == [0, 0, 1]


def test_median_threshold_is_interpolated(spark):
    chosen, labels = _label(spark, [2.0, 4.0, 6.0, 20.0])
    assert chosen.threshold == 5.0 and labels == [0, 0, 1, 1]


def test_constant_rates_label_nothing(spark):
    _, labels = _label(spark, [7.0, 7.0, 7.0])
    assert labels == [0, 0, 0]


def test_exact_quartiles(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "ideb double")
    row = profiling.describe_numeric(df, ["ideb"]).first()
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and math.isclose(row.std, 1.2909944487358056)


def test_box_stats_hazen_quartiles_and_whiskers(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 100]
    df = spark.createDataFrame([(float(v), 0, i) for i, v in enumerate(values)],
                               "ideb double, alta_evasao int, id_escola long")
    row = analytics.box_stats(df, ["ideb"]).first()
    assert (row.q1, row.median, row.q3, row.whisker_lo, row.whisker_hi) == (2.5, 4.5, 6.5, 1.0, 7.0)
    out = analytics.box_outliers(df, ["ideb"]).collect()
    assert [r.value for r in out] == [100.0]
    small = spark.createDataFrame([(float(v), 1, v) for v in (1, 2, 3, 4)],
                                  "ideb double, alta_evasao int, id_escola long")
    r = analytics.box_stats(small, ["ideb"]).first()
    assert (r.q1, r.median, r.q3) == (1.5, 2.5, 3.5)


def test_round_half_even_on_binary_doubles(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (0.575,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 1.01, 0.55, 0.57]


def test_constant_feature_has_null_correlation_and_ranks_last(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0, 1), (2.0, 5.0, 1.0, 0), (3.0, 5.0, 0.5, 1)],
                               "ideb double, nivel_socioeconomico double, "
                               "taxa_evasao_historica double, alta_evasao int")
    assert df.select(pearson("ideb", "nivel_socioeconomico")).first()[0] is None
    ranking = analytics.factor_ranking(df).orderBy("posicao").collect()
    assert ranking[-1].factor == "nivel_socioeconomico" and ranking[-1].abs_r is None


def test_indicator_levels_drop_first_and_ignore_unseen(spark):
    train = spark.createDataFrame([("AC", "x"), ("RJ", "x"), ("SP", "x")], "sigla_uf string, rede string")
    levels = features.learn_levels(train)
    assert features.feature_names(levels, numeric=[]) == ["sigla_uf_RJ", "sigla_uf_SP"]
    new = spark.createDataFrame([("SP",), ("AC",), ("XX",), (None,)], "sigla_uf string") \
               .withColumn("rede", F.lit("x"))
    got = [r[0] for r in new.select(features.feature_array(levels, numeric=[])).collect()]
    assert got == [[0.0, 1.0], [0.0, 0.0], [0.0, 0.0], [0.0, 0.0]]


def test_split_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("id_escola"))
    df = df.unionByName(spark.createDataFrame([(None,)], "id_escola long"))
    one = {(r.id_escola, r.split) for r in features.train_test_split(df.coalesce(1)).collect()}
    four = {(r.id_escola, r.split) for r in features.train_test_split(df.repartition(4)).collect()}
    assert one == four and len(one) == 5001
    test_share = sum(1 for _, s in one if s == "test") / len(one)
    assert abs(test_share - 0.3) < 0.03


def test_risk_bands_and_alert(spark):
    df = spark.createDataFrame([(1, p, 0) for p in (0.49, 0.5, 0.8, 0.9)],
                               "id_escola long, probability double, prediction int")
    rows = metrics.risk_bands(df).collect()
    assert [r.band for r in rows] == ["low", "medium", "high", "high"]
    assert [r.alert for r in rows] == [False, False, False, True]


def test_binary_metrics_example(spark):
    df = spark.createDataFrame(list(zip([1, 1, 1, 0, 0], [1, 0, 0, 1, 0])),
                               "alta_evasao int, prediction int")
    m = metrics.binary_metrics(df).first()
    assert (m.precision, round(m.recall, 12), round(m.f1, 12)) == (0.5, round(1 / 3, 12), 0.4)
    assert metrics.accuracy(df).first().accuracy == 0.4
    report = {r.name: r for r in metrics.classification_report(df).collect()}
    assert report["1"].support == 3 and report["0"].support == 2
    assert report["accuracy"].precision is None and report["accuracy"].f1 == 0.4


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, 0), (1, 0)], "alta_evasao int, prediction int")
    cells = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 1, (0, 1): 0, (1, 0): 1, (1, 1): 0}
    m = metrics.binary_metrics(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_latest_request_version(spark):
    from datetime import datetime
    # made-up request log for the test: two copies, one revision, one empty request
    rows = [(1, datetime(2026, 3, 2, 8), datetime(2026, 3, 2, 8), "a", "SP", "pública", 4.0),
            (1, datetime(2026, 3, 2, 8), datetime(2026, 3, 2, 8), "a", "SP", "pública", 4.0),
            (1, datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 12), "a", "SP", "pública", 6.0),
            (2, datetime(2026, 3, 2, 9), datetime(2026, 3, 2, 9), "b", None, None, None)]
    df = spark.createDataFrame(rows, "cenario_id long, solicitado_em timestamp, recebido_em timestamp, "
                                     "analista string, sigla_uf string, rede string, ideb double") \
              .withColumn("nivel_socioeconomico", F.lit(None).cast("double")) \
              .withColumn("taxa_evasao_historica", F.lit(None).cast("double")) \
              .withColumn("observacao", F.lit(None).cast("string"))
    latest = {r.cenario_id: r for r in scenarios.latest_scenario_requests(df).collect()}
    assert latest[1].ideb == 6.0 and latest[1].n_versions == 2 and latest[1].n_rows == 3
    filled = scenarios.fill_request_defaults(scenarios.latest_scenario_requests(df), 6.5)
    r2 = [r for r in filled.collect() if r.cenario_id == 2][0]
    assert (r2.ideb, r2.nivel_socioeconomico, r2.taxa_evasao_historica) == (5.0, 50.0, 6.5)


def test_commit_marker_round_trip(spark, tmp_path):
    folder = str(tmp_path / "stage")
    assert read_marker(spark, folder) is None
    run = new_run_path(folder)
    first = commit(spark, folder, run, {"threshold": 20.0})
    assert first["path"] == run and first["meta"]["threshold"] == 20.0
    second = commit(spark, folder, new_run_path(folder), {})
    assert second["path"] == run


def test_broadcast_bound_helpers(spark):
    from schoolrisk.operators.joins import broadcast_if_small, hot_keys
    df = spark.range(10)
    hinted = broadcast_if_small(df, max_rows=5, upper_bound=3)   # bound given: no counting
    assert "broadcast" in hinted._jdf.queryExecution().logical().toString().lower()
    plain = broadcast_if_small(df, max_rows=5)                   # 10 rows > 5: left as is
    assert "broadcast" not in plain._jdf.queryExecution().logical().toString().lower()
    assert hot_keys(df, "id", min_rows=1, source_rows=0) == []   # footer bound below threshold


def test_command_line_lists_jobs(capsys):
    from schoolrisk.__main__ import job_names, main
    assert "state_risk_ranking" in job_names() and "preparation_record" not in job_names()
    assert main(["--list"]) == 0
    assert "prepare_schools" in capsys.readouterr().out.split()


def test_backfill_year_without_rates_keeps_rows_with_label_zero(spark):
    from schoolrisk.schemas import IDEB_ESCOLA, INSE_ESCOLA, TRANSICAO_UF
    # made-up exports for the test: two quality years, rates only for 2019
    def row(schema, **values):
        return tuple(values.get(f.name) for f in schema.fields)
    ideb = spark.createDataFrame(
        [row(IDEB_ESCOLA, ano=y, sigla_uf="SP", id_escola=i, rede="estadual", ensino="medio",
             anos_escolares="todos (1-4)", ideb=5.0) for y in (2019, 2021) for i in (1, 2, 3)],
        IDEB_ESCOLA)
    inse = spark.createDataFrame([row(INSE_ESCOLA, ano=2015, id_escola=1, valor_inse=50.0,
                                      id_municipio=1, tipo_localizacao="Urbana")], INSE_ESCOLA)
    trans = spark.createDataFrame(
        [row(TRANSICAO_UF, ano=2019, sigla_uf="SP", localizacao="total", rede="estadual",
             taxa_evasao_em=v) for v in (4.0, 8.0)]
        + [row(TRANSICAO_UF, ano=2021, sigla_uf="SP", localizacao="total", rede="estadual")],
        TRANSICAO_UF)
    out = prep.prepare_schools_by_year(ideb, inse, trans, years=(2019, 2021)).collect()
    by_year = {}
    for r in out:
        by_year.setdefault(r.ano, []).append(r)
    assert len(by_year[2019]) == 3 and len(by_year[2021]) == 3
    assert all(r.alta_evasao == 0 and r.taxa_evasao_historica is None for r in by_year[2021])
    assert all(r.taxa_evasao_historica == 6.0 for r in by_year[2019])
    assert all(r.nivel_socioeconomico == 50.0 for r in out)


def test_unmatched_rate_group_reasons(spark):
    from schoolrisk.operators import audits
    # made-up joined rows and rate groups for the test
    joined = spark.createDataFrame(
        [(1, "SP", "pública"), (2, "SP", "privada"), (3, None, "pública"), (4, "AP", "pública"),
         (5, "RR", "pública"), (6, "RR", "pública")],
        "id_escola long, sigla_uf string, rede string")
    rates = spark.createDataFrame([("SP", "pública", 5.0), ("SP", "privada", 2.0), ("RR", "pública", None)],
                                  "sigla_uf string, rede string, taxa_evasao_historica double")
    got = {(r.sigla_uf, r.rede): (r.n_rows, r.reason)
           for r in audits.unmatched_rate_groups(joined, rates).collect()}
    assert got == {(None, "pública"): (1, "null_key"), ("AP", "pública"): (1, "no_group"),
                   ("RR", "pública"): (2, "no_value")}

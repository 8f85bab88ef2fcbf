"""Sketch-based reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from schoolrisk.functions.columns import nan_to_null
from schoolrisk.plans import jobs
from schoolrisk.sources.tables import read_table


def test_approx_quartiles_within_rank_error(spark, sf001):
    values = (read_table(spark, sf001, "ideb_escola")
              .select("sigla_uf", nan_to_null("ideb").alias("v"))
              .where(F.col("sigla_uf").isNotNull() & F.col("v").isNotNull()))
    groups = {}
    for r in values.collect():
        groups.setdefault(r.sigla_uf, []).append(r.v)
    for row in jobs.approx_quartiles_by_state(spark, sf001).collect():
        xs = sorted(groups[row.sigla_uf])
        n = len(xs)
        assert row.n == n and row.q1 <= row.median <= row.q3
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)


def test_approx_distinct_schools_within_five_percent(spark, sf001):
    exact = {r.sigla_uf: r.n for r in read_table(spark, sf001, "ideb_escola")
             .where(F.col("sigla_uf").isNotNull()).groupBy("sigla_uf")
             .agg(F.count_distinct("id_escola").alias("n")).collect()}
    for row in jobs.approx_distinct_schools_by_state(spark, sf001).collect():
        truth = exact[row.sigla_uf]
        if truth < 100:
            assert row.approx_schools == truth
        else:
            assert abs(row.approx_schools - truth) <= 0.05 * truth


def test_split_share_of_codes(spark, sf001):
    split = jobs.train_test_split(spark, sf001)
    per_code = split.groupBy("id_escola").agg(F.countDistinct("split").alias("sets"),
                                               F.first("split").alias("split"))
    assert per_code.where(F.col("sets") != 1).count() == 0
    n = per_code.count()
    assert n >= 1000
    assert abs(per_code.where(F.col("split") == "test").count() / n - 0.3) <= 0.03


def test_approx_describe_within_rank_error(spark, sf001):
    exact = {r.column_name: r for r in jobs.describe_numeric(spark, sf001).collect()}
    prepared = jobs.prepare_schools(spark, sf001)
    for row in jobs.approx_describe_numeric(spark, sf001).collect():
        e = exact[row.column_name]
        assert (row["count"], row.min, row.max) == (e["count"], e.min, e.max)
        assert abs(row.mean - e.mean) <= 1e-9 * max(1.0, abs(e.mean))
        xs = sorted(r[0] for r in prepared.select(row.column_name).collect() if r[0] is not None)
        n = len(xs)
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert ranks and any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks)

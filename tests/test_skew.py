"""The hot placeholder school code: salted and unsalted preparation agree."""

from __future__ import annotations

from schoolrisk.operators import prepare as prep
from schoolrisk.operators.joins import hot_keys
from schoolrisk.sources.tables import read_table
from tests.conftest import assert_same_rows


def test_salted_preparation_equals_plain(spark, sf0001):
    ideb = read_table(spark, sf0001, "ideb_escola")
    inse = read_table(spark, sf0001, "inse_escola")
    trans = read_table(spark, sf0001, "transicao_uf")
    quality = prep.quality_index_year(ideb)
    # with a low threshold the placeholder code (and the null code) count as hot
    heavy = hot_keys(quality, "id_escola", min_rows=20)
    assert len(heavy) >= 1 and all(n >= 20 for _, n in heavy)
    plain = prep.joined_schools(ideb, inse, trans)
    salted = prep.joined_schools(ideb, inse, trans, hot_key_rows=20)
    assert_same_rows(salted.collect(), plain.collect())
    assert "__salt" not in salted.columns


def test_bucket_count_follows_key_size(spark, sf0001):
    from schoolrisk.operators.joins import null_safe_left_join, salt_buckets
    assert salt_buckets(10) == 8 and salt_buckets(10 ** 9) == 500 and salt_buckets(10 ** 13) == 5_000_000
    quality = prep.quality_index_year(read_table(spark, sf0001, "ideb_escola"))
    socio = prep.socioeconomic_year(read_table(spark, sf0001, "inse_escola"))
    plain = null_safe_left_join(quality, socio, "id_escola", ["nivel_socioeconomico"])
    many = null_safe_left_join(quality, socio, "id_escola", ["nivel_socioeconomico"],
                               hot_key_rows=5, rows_per_bucket=2)
    assert_same_rows(many.collect(), plain.collect())


def test_fanout_law(spark, sf0001):
    from pyspark.sql import functions as F

    from schoolrisk.plans import jobs
    total = jobs.join_fanout_by_school(spark, sf0001).agg(F.sum("joined_rows")).first()[0]
    assert total == jobs.join_socioeconomic(spark, sf0001).count()

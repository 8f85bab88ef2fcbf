"""Agreed school descriptions, drift of model inputs, and the review of a release, on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from schoolrisk.operators.drift import input_drift
from schoolrisk.operators.registry import school_registry
from schoolrisk.plans import jobs, releases
from schoolrisk.plans.release_review import compare_by_key
from schoolrisk.schemas import RAW_TABLES
from schoolrisk.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows

DESCRIBED = "id_escola bigint, ano int, sigla_uf string, id_municipio bigint, rede string"
INPUTS = "ano int, ideb double, nivel_socioeconomico double, taxa_evasao_historica double, sigla_uf string, rede string"


def test_most_frequent_description_wins_then_the_latest_then_the_smallest(spark):
    quality = [(1, 2019, " sp ", 10, "Estadual"), (1, 2021, "SP", 11, "pública "), (1, 2021, "RJ", 11, None),
               (2, 2019, "AC", 7, "privada"), (2, 2021, "AM", 3, ""), (3, 2021, "PA", 5, "b"), (3, 2021, "PA", 4, "a"),
               (None, 2021, "SP", 1, "privada")]
    socioeconomic = [(4, 2015, None, None, " ")]
    found = school_registry(spark.createDataFrame(quality, DESCRIBED), spark.createDataFrame(socioeconomic, DESCRIBED))
    assert_same_rows(found.collect(), [
        (1, "SP", 11, "pública", 3, 2019, 2021, 2, 2, 1, 1), (2, "AM", 3, "privada", 2, 2019, 2021, 2, 2, 1, 2),
        (3, "PA", 4, "a", 2, 2021, 2021, 1, 2, 2, 1), (4, None, None, None, 1, 2015, 2015, 0, 0, 0, 0)])
    empty = spark.createDataFrame([], DESCRIBED)
    assert school_registry(empty, empty).isEmpty()


def test_drift_runs_from_equal_to_nothing_in_common(spark):
    rows = [(2021, float(i), 50.0, None, "SP", None) for i in (1, 2, 3, 4)]
    rows += [(2019, float(i), 60.0, 1.0, "SP", None) for i in (3, 4, 5, 6)] + [(2017, None, 50.0000001, 1.0, "RJ", "privada")]
    found = {(r.ano, r.input_name): (r.n_rows, r.distance) for r in input_drift(spark.createDataFrame(rows, INPUTS), 2021).collect()}
    assert found == {(2019, "ideb"): (4, 0.5), (2019, "nivel_socioeconomico"): (4, 1.0), (2019, "taxa_evasao_historica"): (4, None),
                     (2019, "sigla_uf"): (4, 0.0), (2019, "rede"): (4, 0.0), (2017, "ideb"): (1, None),
                     (2017, "nivel_socioeconomico"): (1, 0.0), (2017, "taxa_evasao_historica"): (1, None),
                     (2017, "sigla_uf"): (1, 1.0), (2017, "rede"): (1, 1.0)}
    only_old = {r.distance for r in input_drift(spark.createDataFrame(rows, INPUTS).where("ano <> 2021"), 2021).collect()}
    assert only_old == {None}


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_keys_are_new_same_or_changed(spark, broadcast):
    columns = "id_escola bigint, ano int, valor_inse double"
    stored = spark.createDataFrame([(1, 2015, 5.0), (1, 2015, 7.0), (2, 2015, float("nan")), (3, 2015, 1.0), (3, 2015, 1.0), (9, 2015, 1.0)], columns)
    release = spark.createDataFrame([(1, 2015, 7.0), (1, 2015, 5.0), (2, 2015, None), (3, 2015, 1.0), (4, 2015, 2.0), (None, 2015, 2.0)], columns)
    assert_same_rows(compare_by_key(stored, release, "inse", broadcast).drop("tipo", "ensino", "anos_escolares").collect(), [
        (1, 2015, "same", 2, 2, 6.0, 6.0), (2, 2015, "same", 1, 1, None, None), (3, 2015, "changed", 2, 1, 1.0, 1.0), (4, 2015, "new", 0, 1, None, 2.0)])


def test_a_release_that_was_applied_changes_nothing_more(spark, sf0001):
    stored = {name: table_path(sf0001, name) for name in ("ideb_escola", "inse_escola", "transicao_uf")}
    after = releases.apply_release(spark, table_path(sf0001, "exportacao_linhas"), stored)
    rows = jobs.read_csv_exports(spark, sf0001)
    for kind, (table, _) in releases.UPDATES.items():
        updated = spark.read.schema(RAW_TABLES[table]).parquet(after[table])
        review = compare_by_key(updated, rows.where(F.col("tipo") == kind), kind)
        assert {r.status for r in review.select("status").distinct().collect()} == {"same"}
        assert compare_by_key(read_table(spark, sf0001, table), rows.where("tipo = 'none'"), kind).isEmpty()

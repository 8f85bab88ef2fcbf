"""Jobs whose memory and time must follow the size of their inputs: what they group by, join and read."""

from __future__ import annotations

from pyspark.sql import functions as F

from schoolrisk.operators.audits import duplicate_rows
from schoolrisk.plans.model import distinct_inputs, fit, rounded_levels, score
from schoolrisk.plans.release_review import compare_by_key
from schoolrisk.schemas import LABEL, RAW_TABLES
from schoolrisk.sources.csv_tables import read_csv_table


def test_repeated_rows_are_counted_without_moving_their_texts(spark, capsys):
    nan = float("nan")
    rows = [(None, 1, "a", nan), (None, 1, "a", nan), (1, None, "a", nan), (1, None, "a", None), (1, None, "", 0.0), (1, None, "", -0.0), (1, None, None, 0.0)]
    counted = duplicate_rows(spark.createDataFrame(rows, "x int, y int, note string, v double"), "t")
    assert [tuple(r) for r in counted.collect()] == [("t", 7, 5, 2)]
    counted.explain()
    assert "hashpartitioning(x" not in capsys.readouterr().out


def test_stored_rows_of_other_keys_are_left_out_before_counting(spark, capsys):
    stored = spark.createDataFrame([(1, 2015, 50.0), (1, 2015, 50.0), (2, 2015, 40.0)], "id_escola bigint, ano int, valor_inse double")
    compared = compare_by_key(stored, stored.where("id_escola = 1"), "inse", max_broadcast_rows=0)
    assert [(r.id_escola, r.status, r.stored_rows) for r in compared.collect()] == [(1, "same", 2)]
    compared.explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "Broadcast" not in plan


def test_csv_files_are_scanned_once_for_their_rows(spark, tmp_path, capsys):
    (tmp_path / "t.csv").write_text('ano,extra,rede\r\n2015.0,1,"a, ""b"""\r\n2013,2,NA\r\n')
    table = read_csv_table(spark, str(tmp_path / "t.csv"), "inse_escola")
    assert table.schema.names == RAW_TABLES["inse_escola"].names
    assert sorted((r.ano, r.rede) for r in table.select("ano", "rede").collect()) == [(2013, None), (2015, 'a, "b"')]
    table.explain()
    assert capsys.readouterr().out.count("FileScan text") == 1


def large_table(spark):
    """One row for each of 20,000 levels; those above 60 are at risk."""
    level = 20 + F.col("id") * 70 / 20_000
    return spark.range(20_000).select(F.lit(5.0).alias("ideb"), level.alias("nivel_socioeconomico"), F.lit(7.0).alias("taxa_evasao_historica"),
                                      F.lit("SP").alias("sigla_uf"), F.lit("privada").alias("rede"), (level > 60).cast("int").alias(LABEL))


def test_a_large_training_table_folds_into_a_bounded_number_of_inputs(spark):
    table = large_table(spark)
    folded = distinct_inputs(rounded_levels(table, steps=100), LABEL)
    assert folded.count() <= 102 and folded.agg(F.sum("weight")).first()[0] == 20_000
    scored = score(fit(table, exact_rows=0, maxIter=3), table)
    assert scored.where(F.col("prediction") != F.col(LABEL)).count() <= 20_000 / 128

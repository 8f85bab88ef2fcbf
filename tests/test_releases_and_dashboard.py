"""Releases applied to stored tables, the dashboard's joint refresh, CSV downloads and the backtest."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import functions as F

from schoolrisk.operators import analytics
from schoolrisk.plans import backtest, dashboard, jobs, releases
from schoolrisk.plans.imports import prepare_schools_from_csv
from schoolrisk.plans.preparation import prepared_table
from schoolrisk.plans.publish import publish_prepared
from schoolrisk.plans.store import publish
from schoolrisk.schemas import RAW_TABLES
from schoolrisk.sources.csv_tables import read_csv_table
from schoolrisk.sources.tables import read_table, table_path
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_release_rows_replace_stored_rows_of_their_key(spark, broadcast):
    stored = spark.createDataFrame([(1, 2021, "old"), (1, 2021, "old"), (1, 2019, "keep"), (None, 2021, "keep"), (2, 2021, "keep")],
                                   "id bigint, ano int, v string")
    release = spark.createDataFrame([("x", 1, 2021), ("y", 1, 2021), ("n", 9, 2021), (None, 2, 2007)], "v string, id bigint, ano int")
    after = releases.replace_by_key(stored, release, ["id", "ano"], max_broadcast_rows=broadcast)
    expected = [(1, 2021, "x"), (1, 2021, "y"), (1, 2019, "keep"), (None, 2021, "keep"), (2, 2021, "keep"), (9, 2021, "n"), (2, 2007, None)]
    assert_same_rows(after.collect(), expected)
    assert_same_rows(releases.replace_by_key(after, release, ["id", "ano"], max_broadcast_rows=broadcast).collect(), expected)


def test_many_released_keys_are_not_broadcast(spark, capsys):
    stored = spark.createDataFrame([(1, 2021), (2, 2021)], "id bigint, ano int")
    releases.without_keys(stored, stored.where("id = 1"), ["id", "ano"], max_broadcast_rows=0).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_a_release_applied_twice_equals_once_and_resumes(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(releases, "workspace", lambda _: str(tmp_path))  # no earlier run has committed this release here
    stored = {name: table_path(sf0001, name) for name in ("ideb_escola", "inse_escola", "transicao_uf")}
    lines = table_path(sf0001, "exportacao_linhas")
    commit = releases.commit

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(releases, "commit", stop)  # both tables are written, but not committed
    with pytest.raises(KeyboardInterrupt):
        releases.apply_release(spark, lines, stored)
    monkeypatch.setattr(releases, "commit", commit)
    once = releases.apply_release(spark, lines, stored)
    assert once == releases.apply_release(spark, lines, stored)
    twice = releases.apply_release(spark, lines, once)
    for table, _ in releases.UPDATES.values():
        new, again = spark.read.parquet(once[table]), spark.read.parquet(twice[table])
        assert new.exceptAll(again).isEmpty() and again.exceptAll(new).isEmpty()
    rows = jobs.read_csv_exports(spark, sf0001)
    keys = releases.UPDATES["ideb"][1]
    released = {tuple(r[k] for k in keys) for r in rows.where("tipo = 'ideb'").collect()}
    before = [tuple(r[k] for k in keys) for r in read_table(spark, sf0001, "ideb_escola").collect()]
    full = rows.where("tipo = 'ideb'").where(releases.full_key(keys)).count()
    assert spark.read.parquet(once["ideb_escola"]).count() == full + sum(k not in released or None in k for k in before)
    assert_same_rows(jobs.apply_export_release(spark, sf0001).collect(), publish_prepared(spark, twice).collect())


def test_an_empty_release_changes_nothing(spark, sf0001, tmp_path):
    lines = str(tmp_path / "lines.parquet")
    spark.createDataFrame([], RAW_TABLES["exportacao_linhas"]).write.parquet(lines)
    stored = {name: table_path(sf0001, name) for name in ("ideb_escola", "inse_escola", "transicao_uf")}
    assert_same_rows(publish_prepared(spark, releases.apply_release(spark, lines, stored)).collect(), prepared_table(spark, sf0001).collect())


def test_dashboard_is_replaced_as_a_whole(spark, sf0001, tmp_path, monkeypatch):
    target = str(tmp_path / "dashboard")
    cells = {tuple(r)[:3]: r.value for r in dashboard.publish_dashboard(spark, sf0001, target).collect()}
    prepared = prepared_table(spark, sf0001)
    kpis = analytics.overview_kpis(prepared).first()
    assert cells["overview_kpis", "all", "total_rows"] == kpis.total_rows and cells["overview_kpis", "all", "mean_rate"] == pytest.approx(kpis.mean_rate)
    for r in analytics.box_stats(prepared).collect():
        assert cells["box_stats", f"{r.variable}={r.alta_evasao}", "q3"] == pytest.approx(r.q3)
    for r in analytics.factor_ranking(prepared).collect():
        assert cells["factor_ranking", r.factor, "posicao"] == r.posicao
    sizes = {name: compute(prepared).count() * (len(compute(prepared).columns) - len(keys)) for name, (compute, keys) in dashboard.TABLES.items()}
    assert len(cells) == sum(sizes.values())

    def stop(_):
        raise KeyboardInterrupt

    monkeypatch.setattr(analytics, "box_outliers", stop)  # the run stops after seven of eight tables
    with pytest.raises(KeyboardInterrupt):
        publish(spark, target, lambda run: dashboard.write_tables(prepared.where("alta_evasao = 1"), run))
    assert {tuple(r)[:3]: r.value for r in dashboard.published_cells(spark, target).collect()} == cells


def test_csv_records_may_span_lines_and_blocks(spark, tmp_path):
    """Three files with their own order of columns and line ends, read in blocks of 200 bytes."""
    chance, expected = random.Random(1), []
    texts = ["a", 'b "q"', "c\nd", 'e\r\nf,"\n\n"g', " s ", "é", "\n", '"', "x" * 300, "NaN", ""]
    for number, end in enumerate(["\n", "\r\n", "\n"]):
        columns = ["rede", "ano", "extra", "valor_inse"]
        chance.shuffle(columns)
        with open(tmp_path / f"{number}.csv", "w", newline="", encoding="utf-8-sig" if number else "utf-8") as file:
            out = csv.writer(file, lineterminator=end)
            out.writerow(columns)
            for i in range(150):
                row = {"rede": chance.choice(texts), "ano": "2015.0", "extra": chance.choice(["", '\n"']), "valor_inse": i / 4}
                out.writerow([row[c] for c in columns])
                expected.append((None if row["rede"] in ("NaN", "") else row["rede"], 2015, i / 4))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert_same_rows(read_csv_table(spark, str(tmp_path), "inse_escola").select("rede", "ano", "valor_inse").collect(), expected)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


@pytest.mark.parametrize("line", ["1,2,3", '1,"open', "x,2"])
def test_malformed_csv_records_stop_the_job(spark, tmp_path, line):
    (tmp_path / "t.csv").write_text(f"ano,valor_inse\n2015,1\n{line}\n", encoding="utf-8")
    with pytest.raises(Exception, match="malformed record|CAST_INVALID_INPUT"):
        read_csv_table(spark, str(tmp_path / "t.csv"), "inse_escola").collect()


def test_schools_from_csv_with_line_breaks(spark, sf0001, tmp_path):
    tables = {name: read_table(spark, sf0001, name) for name in ("ideb_escola", "inse_escola", "transicao_uf")}
    tables["ideb_escola"] = tables["ideb_escola"].withColumn("rede", F.when(F.col("id_escola") % 3 == 0, F.lit('a\n"b",\n')).otherwise(F.col("rede")))
    files = {name: str(tmp_path / "csv" / name) for name in tables}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / "base" / f"{name}.parquet"))
        table.select(*reversed(table.columns)).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(files[name])
    assert_same_rows(prepare_schools_from_csv(spark, files).collect(), prepared_table(spark, str(tmp_path / "base")).collect())


def test_backtest_counts_and_ignores_test_rows_in_training(spark):
    """Made-up schools: in SP public ones were at risk in every earlier year, elsewhere none."""
    rows = [(year, i, float(i % 10), uf, net, 50.0 + i % 7, 9.0 if (uf, net) == ("SP", "pública") else 2.0, int((uf, net) == ("SP", "pública")))
            for year in (2017, 2019) for i in range(60) for uf in ("SP", "RJ", None) for net in ("pública", "privada")]
    rows += [(2007, 1, 5.0, "AC", "pública", 50.0, None, 0)]
    test = [(2021, 1, 5.0, "SP", "pública", 50.0, 9.0, 1), (2021, 1, 5.0, "SP", "pública", 50.0, 9.0, 1), (2021, 2, 5.0, "SP", "privada", 50.0, 2.0, 1),
            (2021, 3, 5.0, None, "privada", 50.0, 2.0, 0), (2021, 4, 5.0, "AC", "pública", 50.0, 2.0, 0)]
    schema = ("ano int, id_escola bigint, ideb double, sigla_uf string, rede string, nivel_socioeconomico double, "
              "taxa_evasao_historica double, alta_evasao int")
    found = backtest.backtest(spark.createDataFrame(rows + test, schema), maxIter=3)
    assert_same_rows(found.collect(), [("SP", 3, 3, 2, 2, 2, 2, 1.0, 2 / 3), (None, 1, 0, 0, 0, 1, 1, 0.0, 0.0), ("AC", 1, 0, 0, 0, 1, 0, 0.0, 0.0)])
    train = backtest.training_rows(spark.createDataFrame(rows + test, schema), 2021)
    assert {r["ano"] for r in train.select("ano").distinct().collect()} == {2017, 2019}
    with pytest.raises(ValueError, match="both label classes"):
        backtest.backtest(spark.createDataFrame([r for r in rows if r[-1] == 0] + test, schema))

"""Late requests, odd CSV lines, line breaks in text, spread of hot keys and request reports."""

import datetime as dt

from pyspark.sql import functions as F

from schoolrisk.operators.analytics import correlation_matrix
from schoolrisk.operators.scenarios import scoring_latency, unsupported_requests
from schoolrisk.schemas import CENARIOS, PREPARED
from schoolrisk.sources.csv_exports import classify_lines
from schoolrisk.sources.csv_io import read_prepared_csv, write_prepared_csv
from schoolrisk.streaming.scenarios import stream_scenario_volume


def request(number, day):
    at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    return (number, at, at, "a", "SP", "pública", 5.0, 50.0, 3.0, None)


def test_requests_of_past_days_are_counted(spark, tmp_path):
    source = str(tmp_path / "requests")
    spark.createDataFrame([request(1, 10)], CENARIOS).write.parquet(source)
    first = stream_scenario_volume(spark, source, root=str(tmp_path / "state"))
    assert first.count() == 1
    spark.createDataFrame([request(2, 5)], CENARIOS).write.mode("append").parquet(source)
    both = stream_scenario_volume(spark, source, root=str(tmp_path / "state"))
    assert sum(r["requests"] for r in both.collect()) == 2


def test_odd_export_lines(spark):
    # made-up export lines: a very long quoted field, a year beyond its type, quotes inside a plain field
    lines = [("ideb_x.csv", 1, "ano,no_entidade"), ("ideb_x.csv", 2, '2021,"' + "a," * 50_000 + '"'),
             ("ideb_x.csv", 3, "99999999999,x"), ("ideb_x.csv", 4, '2021,Escola "A" centro'), ("ideb_x.csv", 5, '2021,"open')]
    found = {r["linha"]: r for r in classify_lines(spark.createDataFrame(lines, "arquivo string, linha bigint, texto string")).collect()}
    assert found[2]["reason"] is None and len(found[2]["no_entidade"]) == 100_000
    assert found[3]["reason"] == "bad_number:ano"
    assert found[4]["reason"] is None and found[4]["no_entidade"] == 'Escola "A" centro'
    assert found[5]["reason"] == "unbalanced_quotes"


def test_line_breaks_survive_the_csv_hand_off(spark, tmp_path):
    values = {"string": "first\nsecond, \"third\"", "double": 1.5, "bigint": 7, "int": 1}
    row = tuple(values[f.dataType.simpleString()] for f in PREPARED.fields)
    table = spark.createDataFrame([row], PREPARED)
    write_prepared_csv(table, str(tmp_path / "out"))
    assert [tuple(r) for r in read_prepared_csv(spark, str(tmp_path / "out")).collect()] == [row]


def test_correlation_is_symmetric(spark):
    table = spark.range(1000).select((F.rand(3) * 7).alias("a"), (F.rand(4) / 3).alias("b"), F.rand(5).alias("c"))
    r = {(x["col_a"], x["col_b"]): x["r"] for x in correlation_matrix(table, ["a", "b", "c"]).collect()}
    assert all(r[a, b] == r[b, a] for a, b in r)


def test_scoring_latency(spark):
    at = dt.datetime(2026, 3, 2, 10, 30)
    requests = spark.createDataFrame([(1, at, at), (1, at, at), (2, at, at), (3, at, at)], "cenario_id bigint, solicitado_em timestamp, recebido_em timestamp")
    later = [at + dt.timedelta(seconds=s) for s in (10, 20, 90)]
    log = spark.createDataFrame([(1, at, later[0]), (1, at, later[2]), (2, at, later[1]), (3, at, None), (9, at, at)],
                                "cenario_id bigint, solicitado_em timestamp, pontuado_em timestamp")
    row, = scoring_latency(requests, log).collect()
    assert tuple(row)[1:] == (3, 1, 15.0, 15.0, 19.5, 20.0)


def test_unsupported_requests(spark):
    latest = spark.createDataFrame([(1, "SP", "pública", 5.0, 50.0), (2, " SP", None, float("nan"), None), (3, None, "x", 11.0, 29.0)],
                                   "cenario_id bigint, sigla_uf string, rede string, ideb double, nivel_socioeconomico double")
    prepared = spark.createDataFrame([("SP", "pública"), (None, None)], "sigla_uf string, rede string")
    found = {r["cenario_id"]: tuple(r)[3:] for r in unsupported_requests(latest, prepared).collect()}
    assert found == {2: (None, None, True, False, False, False), 3: (11.0, 29.0, False, True, True, True)}

"""Streams read files of any date and rewrite only what a batch touches."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from schoolrisk.plans.model import trained_model
from schoolrisk.schemas import CENARIOS
from schoolrisk.streaming.ingest import stream_ingest_exports
from schoolrisk.streaming.keyed import buckets_at, last_batch, read_keyed, upsert
from schoolrisk.streaming.scenarios import stream_scenario_volume, stream_score_scenarios

DAY = datetime(2026, 3, 2, 8)


def arrive(df, inbox, name, days_old=0):
    """Put ``df`` into the folder as one file that carries an old date."""
    df.coalesce(1).write.parquet(f"{inbox}-{name}")
    part = next(f for f in os.listdir(f"{inbox}-{name}") if f.endswith(".parquet"))
    os.makedirs(inbox, exist_ok=True)
    os.rename(f"{inbox}-{name}/{part}", f"{inbox}/{name}.parquet")
    date = time.time() - days_old * 86_400
    os.utime(f"{inbox}/{name}.parquet", (date, date))


def requests(spark, rows):
    """Made-up what-if requests: (id, hours after the first one)."""
    versions = [(i, DAY + timedelta(hours=h), DAY + timedelta(hours=h), "a", "SP", "privada", 5.0, 50.0, 6.0 + h / 100, "x") for i, h in rows]
    return spark.createDataFrame(versions, CENARIOS)


def test_scenario_volume_reads_files_with_old_dates(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "out")
    arrive(requests(spark, [(1, 0), (2, 1)]), inbox, "a")
    assert stream_scenario_volume(spark, inbox, root).count() == 2
    before = buckets_at(spark, f"{root}/versions", last_batch(spark, f"{root}/versions"))
    arrive(requests(spark, [(1, 0), (3, 48)]), inbox, "b", days_old=10)
    found = {(r.window_start - DAY) // timedelta(hours=1): (r.requests, r.distinct_ids, r.late) for r in stream_scenario_volume(spark, inbox, root).collect()}
    assert found == {0: (1, 1, 0), 1: (1, 1, 0), 48: (1, 1, 0)}
    arrive(requests(spark, [(4, 48)]), inbox, "c", days_old=400)
    stream_scenario_volume(spark, inbox, root)
    after = buckets_at(spark, f"{root}/versions", last_batch(spark, f"{root}/versions"))
    assert len(after) == 2 and len(set(after.values()) & set(before.values())) == 0  # the second batch held a copy of day one
    assert len({path.split("/batch_id=")[1].split("/")[0] for path in after.values()}) == 2  # the third wrote day three alone


def test_scores_are_updated_in_touched_buckets_only(spark, sf0001, tmp_path):
    model, _, _ = trained_model(spark, sf0001)
    inbox, root = str(tmp_path / "in"), str(tmp_path / "out")

    def run():
        found = stream_score_scenarios(spark, inbox, model, 6.0, root, bucket_ids=10)
        return {r["cenario_id"]: round((r["solicitado_em"] - DAY) / timedelta(hours=1)) for r in found.collect()}

    arrive(requests(spark, [(1, 5), (11, 0), (12, 0)]), inbox, "a")
    assert run() == {1: 5, 11: 0, 12: 0}
    arrive(requests(spark, [(1, 4), (1, 5), (2, 7)]), inbox, "b", days_old=10)  # an older version and a copy change nothing
    assert run() == {1: 5, 2: 7, 11: 0, 12: 0} == run()
    places = buckets_at(spark, f"{root}/results", last_batch(spark, f"{root}/results"))
    assert "batch_id=0/" in places["1"] and "batch_id=1/" in places["0"]


def test_ingestion_reads_files_with_old_dates(spark, tmp_path):
    inbox, root = str(tmp_path / "in"), str(tmp_path / "out")
    schema = "arquivo string, linha bigint, texto string"
    arrive(spark.createDataFrame([("ideb_a.csv", 2, "1,2021"), ("ideb_b.csv", 1, "ano,id_escola")], schema), inbox, "a")
    assert stream_ingest_exports(spark, inbox, root).count() == 0
    arrive(spark.createDataFrame([("ideb_a.csv", 1, "id_escola,ano"), ("ideb_b.csv", 2, "2019,7")], schema), inbox, "b", days_old=10)
    found = {(r.arquivo, r.id_escola, r.ano) for r in stream_ingest_exports(spark, inbox, root).collect()}
    assert found == {("ideb_a.csv", 1, 2021), ("ideb_b.csv", 7, 2019)}


def test_replayed_and_interrupted_batches(spark, tmp_path):
    folder = str(tmp_path / "table")
    rows = spark.range(30).withColumn("n", F.lit(1))
    def most(df):
        return df.groupBy("id").agg(F.max("n").alias("n"))
    upsert(rows, folder, 0, F.floor(F.col("id") / 10), most)
    upsert(rows.withColumn("n", F.lit(9)), folder, 0, F.floor(F.col("id") / 10), most)  # a replay finds its commit
    assert {r["n"] for r in read_keyed(spark, folder, rows.schema).collect()} == {1}
    upsert(rows.where("id < 0"), folder, 1, F.floor(F.col("id") / 10), most)
    assert read_keyed(spark, folder, rows.schema).count() == 30
    with pytest.raises(RuntimeError):
        upsert(rows, folder, 5, F.floor(F.col("id") / 10), most)

"""Streams reach the batch result, also when stopped and restarted mid-way."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from schoolrisk.plans import jobs
from schoolrisk.streaming.common import stream_folder
from schoolrisk.streaming.ingest import stream_ingest_exports
from schoolrisk.streaming.scenarios import stream_scenario_volume
from tests.conftest import assert_same_rows


def _arrive(src: str, dest: str, names: list[str]) -> None:
    os.makedirs(dest, exist_ok=True)
    for name in names:
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(src, name, f), os.path.join(dest, f"{name}-{f}"))


def test_ingest_restart_with_late_headers(spark, sf0001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf0001, "exportacao_linhas.parquet"))
    staged = str(tmp_path / "staged")
    # split the real lines into arrival chunks; headers come last
    chunk = F.when(F.col("linha") == 1, 3).otherwise(F.pmod("linha", 3))
    for c in range(4):
        lines.where(chunk == c).coalesce(1).write.parquet(f"{staged}/c{c}")
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "ingest")
    _arrive(staged, inbox, ["c0", "c1"])
    assert stream_ingest_exports(spark, inbox, root, max_files_per_trigger=1).count() == 0
    _arrive(staged, inbox, ["c2", "c3"])
    streamed = stream_ingest_exports(spark, inbox, root, max_files_per_trigger=1)
    assert_same_rows(streamed.collect(), jobs.read_csv_exports(spark, sf0001).collect())
    again = stream_ingest_exports(spark, inbox, root, max_files_per_trigger=1)
    assert again.count() == streamed.count()


def test_scenario_volume_counts_versions_once(spark, tmp_path):
    from datetime import datetime
    # made-up request log: a copy, a revision and a late arrival
    rows = [(1, datetime(2026, 3, 2, 8, 10), datetime(2026, 3, 2, 8, 11)),
            (1, datetime(2026, 3, 2, 8, 10), datetime(2026, 3, 2, 8, 11)),
            (1, datetime(2026, 3, 2, 8, 40), datetime(2026, 3, 2, 8, 41)),
            (2, datetime(2026, 3, 2, 8, 20), datetime(2026, 3, 2, 11, 0)),
            (3, datetime(2026, 3, 2, 9, 5), datetime(2026, 3, 2, 9, 6))]
    df = spark.createDataFrame(rows, "cenario_id long, solicitado_em timestamp, recebido_em timestamp")
    for c in ["analista", "sigla_uf", "rede", "observacao"]:
        df = df.withColumn(c, F.lit("x"))
    for c in ["ideb", "nivel_socioeconomico", "taxa_evasao_historica"]:
        df = df.withColumn(c, F.lit(1.0))
    src = str(tmp_path / "requests")
    df.coalesce(1).write.parquet(src)
    out = {r.window_start.hour: (r.requests, r.distinct_ids, r.late)
           for r in stream_scenario_volume(spark, src, str(tmp_path / "volume")).collect()}
    assert out == {8: (2, 1, 1), 9: (1, 1, 0)}


def test_rewritten_file_and_new_model_start_afresh(spark, tmp_path):
    source = tmp_path / "requests.parquet"
    source.write_bytes(b"one")
    first = stream_folder(spark, "job", str(source), "model 1")
    assert first == stream_folder(spark, "job", str(source), "model 1") != stream_folder(spark, "job", str(source), "model 2")
    source.write_bytes(b"another")
    assert first != stream_folder(spark, "job", str(source), "model 1")

"""Continuous ingestion of CSV export lines.

Lines arrive as files of (arquivo, linha, texto) rows; a file's lines may be
spread over several micro-batches and its header (line 1) may arrive after
some of its data lines.  Each batch:

1. adds the headers it brought to the table of known headers, which is kept in
   buckets of files, so that only those buckets are written and read;
2. takes its own lines plus the lines still waiting from the previous batch
   (``pending/batch_id=N-1``), and splits them into lines whose file header
   is now known and lines that must keep waiting (``pending/batch_id=N``);
3. parses the ready lines exactly like the batch parser and writes parsed
   rows (``rows/batch_id=N``) and rejected lines (``quarantine/batch_id=N``).

Every output of a batch is written once and committed (see
``streaming.common``), so a replayed batch (same id, same input from the
checkpoint's offset log) never adds a second copy: after any stop and
restart the union of ``rows`` holds each line once.  Waiting lines are carried
forward as a snapshot from batch to batch, so a batch never reads the whole
history of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolrisk.operators.joins import broadcast_if_small
from schoolrisk.schemas import EXPORTACAO_LINHAS
from schoolrisk.sources.csv_exports import OUTPUT_COLUMNS, classify_lines
from schoolrisk.streaming.common import (file_stream, read_batch, read_batches, run_available,
                                         stream_folder, write_batch)
from schoolrisk.streaming.keyed import buckets_at, read_buckets, upsert

#: Headers are kept in so many buckets of files.
HEADER_BUCKETS = 256

_ROWS_SCHEMA = T.StructType([
    T.StructField("arquivo", T.StringType()), T.StructField("linha", T.LongType()),
    T.StructField("tipo", T.StringType()), T.StructField("ano", T.IntegerType()),
    T.StructField("sigla_uf", T.StringType()), T.StructField("id_municipio", T.LongType()),
    T.StructField("id_escola", T.LongType()), T.StructField("rede", T.StringType()),
    T.StructField("ensino", T.StringType()), T.StructField("anos_escolares", T.StringType()),
    T.StructField("ideb", T.DoubleType()), T.StructField("projecao", T.DoubleType()),
    T.StructField("tipo_localizacao", T.StringType()), T.StructField("valor_inse", T.DoubleType()),
    T.StructField("no_entidade", T.StringType()),
])
_QUARANTINE_SCHEMA = T.StructType([
    T.StructField("arquivo", T.StringType()), T.StructField("linha", T.LongType()),
    T.StructField("reason", T.StringType()),
])


class ExportIngest:
    """The per-batch step of the ingestion stream, bound to its folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        lines = batch.select("arquivo", "linha", "texto").dropDuplicates(["arquivo", "linha"])
        bucket = F.pmod(F.xxhash64("arquivo"), F.lit(HEADER_BUCKETS))
        headers = f"{self.root}/headers"
        upsert(lines.where(F.col("linha") == 1), headers, batch_id, bucket, lambda rows: rows.dropDuplicates(["arquivo", "linha"]))
        # the previous batch's snapshot holds every line still waiting for its header
        waiting = read_batch(spark, f"{self.root}/pending", EXPORTACAO_LINHAS, batch_id - 1)
        candidates = lines.where(F.col("linha") != 1).unionByName(waiting)
        kept = buckets_at(spark, headers, batch_id)
        needed = [r[0] for r in candidates.select(bucket.cast("string")).distinct().collect()]
        known = read_buckets(spark, EXPORTACAO_LINHAS, [kept[b] for b in needed if b in kept])
        files = broadcast_if_small(known.select("arquivo").distinct().withColumn("known", F.lit(True)))
        candidates = candidates.join(files, "arquivo", "left")
        ready = candidates.where(F.col("known")).drop("known")
        write_batch(candidates.where(F.col("known").isNull()).drop("known"),
                    f"{self.root}/pending", batch_id)
        classified = classify_lines(ready.unionByName(known)).cache()
        write_batch(classified.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS),
                    f"{self.root}/rows", batch_id)
        write_batch(classified.where(F.col("reason").isNotNull()).select("arquivo", "linha", "reason"),
                    f"{self.root}/quarantine", batch_id)
        classified.unpersist()


def stream_ingest_exports(spark: SparkSession, source: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the ingestion over ``source`` and return all parsed rows."""
    root = root or stream_folder(spark, "ingest_exports", source)
    lines = file_stream(spark, source, EXPORTACAO_LINHAS, max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(ExportIngest(spark, root)), f"{root}/checkpoint")
    return parsed_so_far(spark, root)


def parsed_so_far(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/rows", _ROWS_SCHEMA)


def quarantined_so_far(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/quarantine", _QUARANTINE_SCHEMA)

"""Batch ingestion of raw CSV export lines.

One pass classifies every line; the result is written once, as a new
version of the target, partitioned by outcome and file kind, so parsed rows
land in a table per kind (``status=parsed/tipo=ideb`` ...) and rejected lines
in ``status=quarantined`` with their file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.plans.store import publish, published
from schoolrisk.sources.csv_exports import OUTPUT_COLUMNS, classify_lines


def ingest_exports(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Classify, publish as a new version of ``target`` and return the parsed rows."""
    classified = classify_lines(lines, lines_bound=lines.count()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("parsed")).otherwise(F.lit("quarantined")))
    run = publish(spark, target, lambda path: classified.write.partitionBy("status", "tipo").parquet(path))
    written = spark.read.schema(classified.schema).parquet(run)
    return written.where(F.col("status") == "parsed").select(*OUTPUT_COLUMNS)


def quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected lines of the newest version written by ``ingest_exports``."""
    written = spark.read.parquet(published(spark, target)[""])
    return written.where(F.col("status") == "quarantined").select("arquivo", "linha", "reason")

"""Typed readers for the raw exports.

Each export is read as Parquet with its declared schema, so columns bind by
name and Spark prunes unread columns and pushes year filters into the scan.
NaN is left as stored here; the operators turn it into null where a job needs
that (some audits must tell NaN and null apart).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.schemas import RAW_TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of one export under a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema (columns bound by name)."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_raw(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """All raw exports of a data folder, keyed by table name."""
    return {name: read_table(spark, base_dir, name) for name in RAW_TABLES}


def input_fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """A short digest of the files behind ``paths`` plus any parameters.

    File names, sizes and modification times are listed and summarised on
    the executors in one job (one row comes back; file contents are not
    read), so a changed input yields a new digest and a job keyed by it is
    redone, while an unchanged input is reused.
    """
    stats = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
        .select("path", "modificationTime", "length")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum("length").alias("bytes"),
             F.max("modificationTime").cast("string").alias("latest"),
             F.sum(F.xxhash64("path", "modificationTime", "length")
                   .cast("decimal(38,0)")).cast("string").alias("digest"))
        .first()
    )
    parts = [repr(extra), *sorted(paths),
             f"{stats['n']}|{stats['bytes']}|{stats['latest']}|{stats['digest']}"]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]

"""Preparation job: read the exports, build the labelled table, write it.

``prepared_table`` is what every downstream job reads.  It is keyed by a
digest of the three input exports and the preparation parameters; the first
call builds and writes it, later calls (in this or another process) read the
written copy.  Changed inputs give a new digest, so a stale table is never
reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schoolrisk.operators.joins import HOT_KEY_ROWS
from schoolrisk.operators.prepare import (BACKFILL_YEARS, FIXED_THRESHOLD, QUALITY_YEAR, RATE_YEAR,
                                          SOCIOECONOMIC_YEAR, Prepared, prepare_schools,
                                          prepare_schools_by_year)
from schoolrisk.plans.store import commit, new_run_path, read_marker
from schoolrisk.schemas import PREPARED, PREPARED_COLUMNS, RAW_TABLES
from schoolrisk.session import workspace
from schoolrisk.sources.tables import input_fingerprint, read_table, table_path

SOURCES = ("ideb_escola", "inse_escola", "transicao_uf")
# Part of every cache key: bump when the preparation's output would change.
LAYOUT_VERSION = 2


def export_paths(source: str | dict[str, str]) -> dict[str, str]:
    """Path of each export: ``source`` is a data folder or names the paths itself."""
    return {name: table_path(source, name) if isinstance(source, str) else source[name] for name in SOURCES}


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``folder`` and read it back.

    This cuts the lineage like a checkpoint, and because the copy is
    columnar, later passes that need only a few columns read only those.
    """
    path = new_run_path(folder)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_prepared(spark: SparkSession, source: str | dict[str, str], *, quality_year: int = QUALITY_YEAR,
                   socio_year: int = SOCIOECONOMIC_YEAR, rate_year: int = RATE_YEAR,
                   fixed_threshold: float = FIXED_THRESHOLD,
                   hot_key_rows: int = HOT_KEY_ROWS) -> Prepared:
    """Prepare from the exports of ``source``; the joined rows are staged
    as Parquet so the fill-mean pass (three columns), the threshold pass (one
    column) and the final write reuse them without repeating the joins."""
    staging = f"{workspace(spark)}/staging/joined"
    exports = [spark.read.schema(RAW_TABLES[name]).parquet(path) for name, path in export_paths(source).items()]
    return prepare_schools(
        *exports,
        quality_year=quality_year, socio_year=socio_year, rate_year=rate_year,
        fixed_threshold=fixed_threshold, hot_key_rows=hot_key_rows,
        materialize=lambda df: stage(df, staging))


def prepared_entry(spark: SparkSession, source: str | dict[str, str], **params) -> dict:
    """Build (once) and return the committed prepared table's marker."""
    digest = input_fingerprint(spark, list(export_paths(source).values()),
                               sorted(params.items()), LAYOUT_VERSION)
    folder = f"{workspace(spark)}/prepared/{digest}"
    marker = read_marker(spark, folder)
    if marker is None:
        prepared = build_prepared(spark, source, **params)
        run = new_run_path(folder)
        prepared.table.write.parquet(run)
        marker = commit(spark, folder, run, prepared.stats())
    return marker


def prepared_table(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """The labelled school table for the exports under ``base_dir``."""
    marker = prepared_entry(spark, base_dir, **params)
    return spark.read.schema(PREPARED).parquet(marker["path"])


def prepared_stats(spark: SparkSession, base_dir: str, **params) -> dict:
    """Threshold, median flag and fill values recorded with the table."""
    return prepared_entry(spark, base_dir, **params)["meta"]


def by_year_entry(spark: SparkSession, base_dir: str,
                  years: tuple[int, ...] = BACKFILL_YEARS) -> dict:
    """Build (once) and return the committed per-year table's marker.

    The table is partitioned by ``ano``; the marker records the years it
    holds (those of ``years`` with at least one quality row).
    """
    digest = input_fingerprint(spark, [table_path(base_dir, t) for t in SOURCES],
                               "by_year", tuple(years), LAYOUT_VERSION)
    folder = f"{workspace(spark)}/prepared_by_year/{digest}"
    marker = read_marker(spark, folder)
    if marker is None:
        staging = f"{workspace(spark)}/staging/joined_by_year"
        ideb = read_table(spark, base_dir, "ideb_escola")
        table = prepare_schools_by_year(ideb, read_table(spark, base_dir, "inse_escola"),
                                        read_table(spark, base_dir, "transicao_uf"), years=years,
                                        materialize=lambda df: stage(df, staging))
        present = sorted(r[0] for r in ideb.where(F.col("ano").isin(*years))
                         .select("ano").distinct().collect())
        run = new_run_path(folder)
        table.write.partitionBy("ano").parquet(run)
        marker = commit(spark, folder, run, {"years": present})
    return marker


def by_year_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled table of every backfilled year, with ``ano`` first."""
    marker = by_year_entry(spark, base_dir)
    years = marker["meta"]["years"]
    if not years:
        return spark.createDataFrame([], T.StructType([T.StructField("ano", T.IntegerType()),
                                                       *PREPARED.fields]))
    paths = [f"{marker['path']}/ano={y}" for y in years]
    return (spark.read.option("basePath", marker["path"]).parquet(*paths)
                 .select(F.col("ano").cast("int").alias("ano"), *PREPARED_COLUMNS))

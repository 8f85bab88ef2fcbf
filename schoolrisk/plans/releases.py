"""Apply a release of export files to the stored quality-index and socioeconomic tables.

A release replaces by key: all stored rows whose key occurs in the release give
way to all release rows with that key, repeats and conflicts included. Both new
tables are written before one marker, named after a digest of release and stored
tables, commits them. A run that was stopped starts again where no marker is
found, and applying a release to its own result changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolrisk.operators.joins import BROADCAST_MAX_ROWS
from schoolrisk.plans.exports import ingest_exports
from schoolrisk.plans.publish import outputs_dir, publish_prepared
from schoolrisk.plans.store import commit, new_run_path, point, read_marker
from schoolrisk.schemas import RAW_TABLES
from schoolrisk.session import workspace
from schoolrisk.sources.tables import input_fingerprint, table_path

#: Kind of release rows -> the table they update and its key.
UPDATES = {"ideb": ("ideb_escola", ["id_escola", "ano", "ensino", "anos_escolares"]),
           "inse": ("inse_escola", ["id_escola", "ano"])}


def without_keys(stored: DataFrame, released: DataFrame, keys: list[str],
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``stored`` whose key is not in ``released``; a key with a null never is.

    Keys too many to broadcast are merged by shuffle. The hint keeps Spark from
    broadcasting them on a low estimate of their size; a key with very many
    stored rows is split by adaptive execution.
    """
    if released.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return stored.join(F.broadcast(released), keys, "left_anti").select(stored.columns)
    return stored.join(released.hint("merge"), keys, "left_anti").select(stored.columns)


def replace_by_key(stored: DataFrame, release: DataFrame, keys: list[str], **options) -> DataFrame:
    """``stored`` after ``release``; columns that the release lacks are null in its rows."""
    rows = release.select(*[(F.col(f.name) if f.name in release.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                            for f in stored.schema])
    return without_keys(stored, rows.select(keys).distinct(), keys, **options).unionByName(rows)


def full_key(keys: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def apply_release(spark: SparkSession, lines_path: str, stored: dict[str, str]) -> dict[str, str]:
    """Paths of the tables in ``stored`` (name -> path) after the release whose lines lie at ``lines_path``."""
    digest = input_fingerprint(spark, [lines_path, *(stored[table] for table, _ in UPDATES.values())], "release", 1)
    folder = f"{workspace(spark)}/releases/{digest}"
    marker = read_marker(spark, folder)
    if marker is None:
        lines = spark.read.schema(RAW_TABLES["exportacao_linhas"]).parquet(lines_path)
        release = ingest_exports(spark, lines, f"{outputs_dir(spark)}/exports")
        run = new_run_path(folder)
        for kind, (table, keys) in UPDATES.items():
            rows = release.where(F.col("tipo") == kind)
            before = spark.read.schema(RAW_TABLES[table]).parquet(stored[table])
            replace_by_key(before, rows.where(full_key(keys)), keys).write.parquet(f"{run}/{table}")
            rows.where(~full_key(keys)).write.parquet(f"{run}/set_aside/{kind}")
        marker = commit(spark, folder, run)
    return {**stored, **{table: f"{marker['path']}/{table}" for table, _ in UPDATES.values()}}


def apply_export_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Update the stored tables from the received export lines and rebuild the labelled schools."""
    stored = {name: table_path(base_dir, name) for name in ("ideb_escola", "inse_escola", "transicao_uf")}
    updated = apply_release(spark, table_path(base_dir, "exportacao_linhas"), stored)
    point(spark, f"{outputs_dir(spark)}/stored_tables", updated)
    return publish_prepared(spark, updated)

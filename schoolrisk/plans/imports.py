"""The labelled school table straight from the original CSV downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolrisk.plans.publish import publish_prepared
from schoolrisk.plans.store import commit, new_run_path, read_marker
from schoolrisk.session import workspace
from schoolrisk.sources.csv_tables import import_csv_tables
from schoolrisk.sources.tables import input_fingerprint


def prepare_schools_from_csv(spark: SparkSession, files: dict[str, str]) -> DataFrame:
    """Convert the CSV files (table name -> file or folder) once, then prepare and publish the schools.

    The converted tables are kept under a digest of the files, so unchanged
    files are not read again and a stopped conversion starts afresh.
    """
    folder = f"{workspace(spark)}/imported/{input_fingerprint(spark, list(files.values()))}"
    marker = read_marker(spark, folder)
    if marker is None:
        run = new_run_path(folder)
        import_csv_tables(spark, files, run)
        marker = commit(spark, folder, run)
    return publish_prepared(spark, marker["path"])

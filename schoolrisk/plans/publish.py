"""Published outputs of the preparation job.

The prepared table is the hand-off to every later stage.  Publishing makes
the newest version of ``<workspace>/outputs/prepared_schools`` (readers
follow the newest pointers, see ``plans.store``) the committed table and a
record of the scalars that produced it: the threshold, whether the median
was used, and the three fill means.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from schoolrisk.plans.preparation import prepared_entry
from schoolrisk.plans.store import new_run_path, point, publish
from schoolrisk.schemas import PREPARED
from schoolrisk.session import workspace


def outputs_dir(spark: SparkSession) -> str:
    return f"{workspace(spark)}/outputs"


def publish_table(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Publish ``df`` as the new version of ``target`` and return the written rows."""
    run = publish(spark, target, lambda path: df.write.parquet(path))
    return spark.read.schema(df.schema).parquet(run)


def publish_prepared(spark: SparkSession, source: str | dict[str, str], target: str | None = None) -> DataFrame:
    """Publish the prepared table and its record as the newest version; return the rows.

    The table itself is the committed copy written by the preparation (it is
    not copied again): the ``table`` part points at it and the ``record``
    part holds the threshold, the median flag and the fill means.
    """
    target = target or f"{outputs_dir(spark)}/prepared_schools"
    marker = prepared_entry(spark, source)
    record = spark.createDataFrame([(json.dumps(marker["meta"], default=str),)], "value string")
    run = new_run_path(target)
    record.coalesce(1).write.text(f"{run}/record")
    point(spark, target, {"table": marker["path"], "record": f"{run}/record"})
    return spark.read.schema(PREPARED).parquet(marker["path"])

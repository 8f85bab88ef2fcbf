"""Resumable end-to-end refresh: prepare, train, validate.

Each stage writes to a folder named after a digest of its inputs and
publishes its output with a commit marker (see ``plans.store``).  A rerun
skips every stage whose marker exists and redoes the first one without it,
so a refresh stopped at any point finishes with the same prepared table and
checks as an uninterrupted run; partial output of a stopped stage is never
read.  Changed exports give a new prepared digest, hence a new model and a
new report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from schoolrisk.plans.model import trained_model
from schoolrisk.plans.scoring import validation_report
from schoolrisk.plans.store import commit, new_run_path, read_marker
from schoolrisk.session import workspace

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])


def refresh_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run (or resume) the three stages and return the validation rows."""
    model, meta, prepared = trained_model(spark, base_dir)        # stages 1 and 2
    digest = hashlib.sha256(meta["model_path"].encode()).hexdigest()[:16]
    folder = f"{workspace(spark)}/validation/{digest}"
    marker = read_marker(spark, folder)
    if marker is None:                                              # stage 3
        run = new_run_path(folder)
        validation_report(model, prepared).coalesce(1).write.parquet(run)
        marker = commit(spark, folder, run)
    return spark.read.schema(REPORT_SCHEMA).parquet(marker["path"])

"""Session and workspace helpers.

Every job that writes intermediate or final output places it under a
workspace folder.  On a cluster that folder must be shared storage, so it is
taken from the session's ``spark.checkpoint.dir`` setting (the folder the
cluster already names for lineage cuts).  ``spark.schoolrisk.workspace`` may
point elsewhere.  Only a local-mode session without either setting gets a
fresh temporary folder, because there the local disk *is* the shared storage.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.schoolrisk.workspace"


def build_session(master: str = "local[*]", app_name: str = "schoolrisk",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution stays on so Spark can coalesce small shuffle
    partitions and split skewed join partitions at run time; the session
    time zone is UTC because request timestamps are UTC instants.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and written intermediate tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    folder = tempfile.mkdtemp(prefix="schoolrisk-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace(spark: SparkSession) -> str:
    """Root folder for the outputs the jobs write."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/schoolrisk"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return its folder."""
    folder = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder

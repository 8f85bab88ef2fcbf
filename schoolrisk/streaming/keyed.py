"""Result tables that a stream updates bucket by bucket.

A table is divided into buckets by its key. A batch reads the buckets that its
rows fall into, merges the rows and writes those buckets anew; all others stay as they
are, so the cost of a batch follows its own size and not the age of the
stream. The commit marker of each batch lists where every bucket lies, so a
reader sees the table as of one batch, and a batch that is replayed after a
stop finds its marker and changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schoolrisk.plans.store import commit, new_run_path, read_marker

BUCKET = "_bucket"


def _marker(folder: str, batch_id: int) -> str:
    return f"{folder}/_batches/{batch_id}"


def buckets_at(spark: SparkSession, folder: str, batch_id: int) -> dict[str, str]:
    """Folder of every bucket after a batch; none before the first."""
    if batch_id < 0:
        return {}
    marker = read_marker(spark, _marker(folder, batch_id))
    if marker is None:
        raise RuntimeError(f"no committed output for batch {batch_id} in {folder}")
    return marker["meta"]["buckets"]


def last_batch(spark: SparkSession, folder: str) -> int:
    """Number of the last committed batch, -1 if there is none. Only file names are read, and one row returns."""
    try:
        markers = spark.read.format("binaryFile").load(f"{folder}/_batches/*/_committed/*.json").select("path")
    except AnalysisException:
        return -1
    number = F.regexp_extract("path", r"/_batches/(\d+)/_committed/[^/]*$", 1).cast("int")
    found = markers.agg(F.max(number)).first()[0]
    return -1 if found is None else found


def read_buckets(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_keyed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table as of the last committed batch."""
    return read_buckets(spark, schema, list(buckets_at(spark, folder, last_batch(spark, folder)).values()))


def upsert(rows: DataFrame, folder: str, batch_id: int, bucket: Column,
           merge: Callable[[DataFrame], DataFrame] | None = None) -> dict[str, str]:
    """Merge ``rows`` into the buckets they fall into; returns the folders of those buckets.

    ``merge`` reduces old and new rows together to the rows that stay, columns
    unchanged. Without it the new rows replace all rows of their buckets.
    """
    spark = rows.sparkSession
    done = read_marker(spark, _marker(folder, batch_id))
    if done is None:
        before = buckets_at(spark, folder, batch_id - 1)
        name = F.coalesce(bucket.cast("string"), F.lit("none"))
        touched = [r[0] for r in rows.select(name).distinct().collect()]
        if merge:
            rows = merge(read_buckets(spark, rows.schema, [before[b] for b in touched if b in before]).unionByName(rows))
        run = new_run_path(f"{folder}/batch_id={batch_id}")
        if touched:
            rows.withColumn(BUCKET, name).write.partitionBy(BUCKET).parquet(run)
        written = {b: f"{run}/{BUCKET}={b}" for b in touched}
        done = commit(spark, _marker(folder, batch_id), run, {"buckets": {**before, **written}, "touched": touched})
    return {b: done["meta"]["buckets"][b] for b in done["meta"]["touched"]}

"""Helpers shared by the text operators: table access, batch mapping, scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from schoolrisk.session import ensure_checkpoint_dir
from schoolrisk.sources.tables import table_path

PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])
#: Rows handled at a time inside a Python task, to bound its memory.
SLICE_ROWS = 256
#: Rows sent to a Python task at a time; Spark's own default would be tens of megabytes of text or more.
BATCH_ROWS = 1024
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One text table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read
    the files, not the work that produced them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers on the driver's machine find this package; a cluster gets it with ``--py-files``."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: StructType | str) -> DataFrame:
    """Apply ``function`` to small Arrow slices of every partition.

    A session that does not say how many rows an Arrow batch may have gets ``BATCH_ROWS``.
    """
    if df.sparkSession.conf.get(BATCH_ROWS_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_ROWS_CONF, BATCH_ROWS)
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                out = function(batch.slice(start, SLICE_ROWS))
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)


#: A key is hot with more partners than this, or than one in ``HOT_KEYS`` of all rows, whichever is more.
SLICE_PARTNERS, HOT_KEYS = 2_000, 100_000


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], partners: str, by: str, n_rows: int) -> DataFrame:
    """``rows`` joined to ``table``, which has each key once, with no task for a whole hot key.

    ``partners`` is the column of ``table`` that tells how many of the
    ``n_rows`` rows have the key. Rows of hot keys are dealt over slices by a
    hash of ``by``, and the table's row is copied to each slice. There are at
    most ``HOT_KEYS`` hot keys, so their list is broadcast at any size.
    """
    size = max(SLICE_PARTNERS, n_rows // HOT_KEYS)
    slices = F.ceil(F.col(partners) / size)
    hot = table.where(F.col(partners) > size).select(*keys, slices.alias("_slices"))
    dealt = (rows.join(F.broadcast(hot), keys, "left")
             .withColumn("_slice", F.pmod(F.xxhash64(by), F.coalesce("_slices", F.lit(1)))).drop("_slices"))
    copies = table.withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)))
    return dealt.join(copies, [*keys, "_slice"]).drop("_slice")


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: crc32 of the key as text, modulo ``folds``."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def bounded_sample(df: DataFrame, limit: int, by: str, key: str = "doc_id") -> DataFrame:
    """About ``limit`` rows for each value of ``by``, chosen by a hash of ``key``.

    Used only to fit models. Groups below the limit are kept whole; the
    choice does not depend on how the rows are partitioned.
    """
    rates = [(F.col(by).eqNullSafe(F.lit(r[by])), min(1.0, limit / r["count"]))
             for r in df.groupBy(by).count().collect()]
    position = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for matches, rate in rates:
        keep = keep | (matches & (position < F.lit(rate)))
    return df.where(keep)

"""Shared pieces of the streaming jobs.

Every job reads a folder of Parquet files as a file stream and handles each
micro-batch in ``foreachBatch``.  A batch writes each output once, to a
fresh folder under ``batch_id=N``, and then commits it with a write-once
marker.  When Spark replays a batch after a failure (same id, same input,
from the offset log in the checkpoint), outputs already committed are
skipped and missing ones are written: the sinks are idempotent and the
results exactly-once.  Readers follow the markers only, so an attempt that
stopped before its commit is never read.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from schoolrisk.plans.store import MARKER_SCHEMA, commit, new_run_path, read_marker
from schoolrisk.session import workspace
from schoolrisk.sources.tables import input_fingerprint

# Part of every stream's folder name: bump when a job's state layout changes,
# so a restart never resumes from state written in an older layout.
STATE_VERSION = 7


def stream_folder(spark: SparkSession, job: str, source: str, *extra: str) -> str:
    """Checkpoint and output root of one job over one source.

    ``extra`` names what else the results depend on, such as the model.  A
    file stream reads a file name once, so a table stored as one file that is
    rewritten in place is a new source: its size and time are part of the key.
    """
    key = [job, source, str(STATE_VERSION), *extra]
    if _is_single_file(spark, source):
        key.append(input_fingerprint(spark, [source]))
    digest = hashlib.sha256("|".join(key).encode()).hexdigest()[:12]
    return f"{workspace(spark)}/streams/{job}/{digest}"


def _is_single_file(spark: SparkSession, source: str) -> bool:
    """Whether ``source`` is a file rather than a folder of files."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source).select("path").limit(1).collect()
    return bool(found) and found[0]["path"].rstrip("/").endswith(source.rstrip("/").split("://")[-1])


def _stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """(folder, file-name filter) to stream ``source`` from.

    A file stream watches a folder.  A table stored as a folder of part
    files is watched as is; a table stored as a single file is watched
    through its parent folder, filtered to that file's name.
    """
    path = source.rstrip("/")
    if _is_single_file(spark, source):
        parent, name = path.rsplit("/", 1)
        return parent, name
    return path, None


def file_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of ``source``, each once, whatever their dates.

    Copies often keep the date of the original, so a file may be much older than
    files that were read before it; by default Spark would skip it.
    """
    folder, name = _stream_location(spark, source)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _marker_folder(folder: str, batch_id: int) -> str:
    return f"{folder}/_batches/{batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows once: a replayed batch finds its commit and skips.

    The rows go to a fresh run folder under ``batch_id=N``; a write-once
    marker then names it.  Outputs are deterministic in the batch's input
    and the earlier batches' state, so skipping a committed replay loses
    nothing, and nothing is ever deleted.
    """
    spark = df.sparkSession
    marker = _marker_folder(folder, batch_id)
    if read_marker(spark, marker) is not None:
        return
    run = new_run_path(f"{folder}/batch_id={batch_id}")
    df.write.parquet(run)
    commit(spark, marker, run, {"batch_id": batch_id})


def read_batch(spark: SparkSession, folder: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows one batch wrote to ``folder``; none before the first batch.

    Batch ids are consecutive and every batch commits its output (possibly
    with zero rows), so a missing commit for an earlier batch means lost
    state, and that is an error rather than an empty result.
    """
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    marker = read_marker(spark, _marker_folder(folder, batch_id))
    if marker is None:
        raise RuntimeError(f"no committed output for batch {batch_id} in {folder}")
    return spark.read.schema(schema).parquet(marker["path"])


def read_batches(spark: SparkSession, folder: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """Committed batch outputs of ``folder``: all of them, or only ids below ``before``."""
    try:
        markers = spark.read.schema(MARKER_SCHEMA).json(f"{folder}/_batches/*/_committed").collect()
    except AnalysisException:
        return spark.createDataFrame([], schema)
    chosen: dict[int, str] = {}
    for m in sorted((m for m in markers if m["path"]), key=lambda m: m["path"]):
        batch_id = json.loads(m["meta"])["batch_id"]
        if (before is None or batch_id < before) and batch_id not in chosen:
            chosen[batch_id] = m["path"]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*chosen.values())


def run_available(query_builder, checkpoint: str):
    """Process everything available now, then stop (restarts resume from ``checkpoint``)."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query

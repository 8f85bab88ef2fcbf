"""Commit markers for written intermediate outputs.

A stage writes its data to a fresh ``run-<uuid>`` folder and only then writes
a small ``_committed`` marker naming that folder.  Readers trust nothing but
the marker, so output left behind by a stopped run is never read as
complete, and a rerun after a stop simply writes a new run folder.  Markers
are written only when absent: when two runs race, the first marker wins and
both read the same data.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("meta", T.StringType()),
])


def new_run_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def read_marker(spark: SparkSession, folder: str) -> dict | None:
    """The committed run of ``folder`` (its path and metadata), or None."""
    try:
        rows = spark.read.schema(MARKER_SCHEMA).json(f"{folder.rstrip('/')}/_committed").collect()
    except AnalysisException:
        return None
    rows = sorted((r for r in rows if r["path"]), key=lambda r: r["path"])
    if not rows:
        return None
    return {"path": rows[0]["path"], "meta": json.loads(rows[0]["meta"] or "{}")}


def commit(spark: SparkSession, folder: str, path: str, meta: dict | None = None) -> dict:
    """Publish ``path`` as the committed run of ``folder`` unless one exists.

    The marker is written only if absent; when another run committed first,
    its marker is returned instead, so every reader agrees on one run.
    """
    payload = json.dumps(meta or {}, default=str)
    marker = spark.createDataFrame([(path, payload)], MARKER_SCHEMA)
    target = f"{folder.rstrip('/')}/_committed"
    try:
        marker.coalesce(1).write.mode("errorifexists").json(target)
    except AnalysisException:
        existing = read_marker(spark, folder)
        if existing is not None:
            return existing
        # a marker folder without a marker row: left by a run stopped while
        # committing; add ours (readers pick the smallest path if two land)
        marker.coalesce(1).write.mode("append").json(target)
        return read_marker(spark, folder)
    return {"path": path, "meta": json.loads(payload)}


# --- published outputs ------------------------------------------------------
#
# A published output is replaced without deleting anything: each publish
# writes a fresh run folder and appends a pointer row (path, part, sequence)
# to ``<target>/_current``; readers follow the newest pointer of each part.
# Earlier runs stay on storage until an operator's retention removes them.

_POINTER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("seq", T.LongType()),
])


def publish(spark: SparkSession, target: str, write, parts: dict[str, str] | None = None) -> str:
    """Write a new version of ``target`` with ``write(run_path)``, then point to it.

    ``parts`` maps part names (for example years) to sub-folders of the run
    when only those parts are replaced; other parts keep their pointers.
    """
    run = new_run_path(target)
    write(run)
    point(spark, target, {"": run} if parts is None
          else {name: f"{run}/{sub}" for name, sub in parts.items()})
    return run


def point(spark: SparkSession, target: str, paths: dict[str, str]) -> None:
    """Make ``paths`` (part name -> already written folder) the newest versions."""
    seq = time.time_ns()
    rows = [(path, name, seq) for name, path in paths.items()]
    spark.createDataFrame(rows, _POINTER_SCHEMA).coalesce(1).write.mode("append") \
         .json(f"{target.rstrip('/')}/_current")


def published(spark: SparkSession, target: str) -> dict[str, str]:
    """Newest path per part of ``target`` (part "" for whole-table outputs)."""
    try:
        rows = spark.read.schema(_POINTER_SCHEMA).json(f"{target.rstrip('/')}/_current").collect()
    except AnalysisException:
        return {}
    latest: dict[str, str] = {}
    for r in sorted((r for r in rows if r["path"]), key=lambda r: (r["seq"], r["path"])):
        latest[r["part"]] = r["path"]
    return latest

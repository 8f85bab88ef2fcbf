"""Exact duplicates found through an extendible-hash index kept in shared files.

Texts are equal when they agree byte for byte after every run of ASCII white
space has become one space. Each distinct text has one index entry under its
64-bit hash. The index is divided by the leading bits of the hash: a directory
of ``2**depth`` pointers doubles until no bucket is overfull, and pointers
whose buckets would stay small share one.

A text whose hash occurs once has no copy; its entry is made from the hash alone.
Only texts with a hash that occurs again are sent and compared byte for byte.
The task that owns their bucket chains different texts with the same hash.
Documents find their entry by hash and SHA-256.

Equal texts within one task are combined before they are sent, and documents
that look up one entry are spread over tasks, so a text that fills a third of
the table overloads none. The directory is broadcast only if it is small.

Null texts count as empty texts. Rows with the same doc_id and text are one
document and stay or go together; a row without a doc_id is a copy of any row
that has one and the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.llm.common import spread_join, stored
from schoolrisk.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small

#: Most hashes of one bucket; its owner task compares their texts.
BUCKET_ENTRIES = 10_000
FIRST_DEPTH = 4


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def pointer(key: Column, depth: int) -> Column:
    """The leading ``depth`` bits of a hash."""
    return F.shiftrightunsigned(key, 64 - depth)


def keyed(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, its normalised text and the hash of that."""
    return docs.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", F.xxhash64("text"))


def directory(keys: DataFrame, capacity: int = BUCKET_ENTRIES) -> tuple[int, DataFrame]:
    """Depth of the directory, and the bucket of each pointer in use, for distinct hashes (column key).

    A bucket is the shortest prefix whose hashes fit, written as its bits
    with a leading 1.
    """
    depth = FIRST_DEPTH
    while True:
        counts = keys.groupBy(pointer(F.col("key"), depth).alias("pointer")).agg(F.count(F.lit(1)).alias("n"))
        largest = counts.agg(F.max("n")).first()[0] or 0
        if depth >= 48 or largest <= capacity:
            break
        depth = min(48, depth + max(1, (largest // capacity).bit_length() - 1))
    counts = stored(counts, "directory")
    prefixes = counts.select("pointer", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("length"))
    prefixes = prefixes.select("pointer", "n", "length", F.expr(f"shiftright(pointer + {1 << depth}L, {depth} - length)").alias("bucket"))
    fitting = prefixes.groupBy("bucket", "length").agg(F.sum("n").alias("n")).where((F.col("n") <= capacity) | (F.col("length") == depth)).select("bucket")
    return depth, stored(prefixes.join(fitting, "bucket").groupBy("pointer").agg(F.min("bucket").alias("bucket")), "directory")


def located(rows: DataFrame, depth: int, buckets: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``rows``, which have different hashes, with the bucket of each."""
    return (rows.withColumn("pointer", pointer(F.col("key"), depth))
            .join(broadcast_if_small(buckets, max_broadcast_rows), "pointer").drop("pointer"))


def build_index(docs: DataFrame, capacity: int = BUCKET_ENTRIES, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, DataFrame]:
    """Index files with one row for each distinct text, and the documents with the hashes by which they look it up.

    Columns of the index: bucket, key, chain (place among texts with the same
    hash), text_sha256, keep_id (smallest doc_id), group_size.
    """
    texts = keyed(docs)
    hashed = stored(texts.select("doc_id", "key", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")), "text-hashes")
    keys = stored(hashed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("doc_id").alias("keep_id"),
                                            F.min("text_sha256").alias("text_sha256")), "index-keys")
    depth, buckets = directory(keys, capacity)
    placed = located(keys, depth, buckets, max_broadcast_rows)
    single = placed.where("rows = 1").select("bucket", "key", F.lit(1).alias("chain"), "text_sha256", "keep_id", F.col("rows").alias("group_size"))
    again = stored(placed.where("rows > 1").select("bucket", "key", "rows"), "repeated-keys")
    if again.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        repeated = texts.join(F.broadcast(again), "key")
    else:
        repeated = spread_join(texts, again, ["key"], "rows", "doc_id", hashed.count())
    chain = Window.partitionBy("bucket", "key").orderBy("text_sha256")
    compared = (repeated.groupBy("bucket", "key", "text").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                .withColumn("text_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")
                .repartition("bucket").withColumn("chain", F.row_number().over(chain)).select(single.columns))
    return stored(single.union(compared), "text-index"), hashed


def find_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256."""
    index, hashed = build_index(docs, capacity, max_broadcast_rows)
    return (spread_join(hashed, index, ["key", "text_sha256"], "group_size", "doc_id", hashed.count())
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The documents without later copies of a text, all columns kept; rows without a doc_id stay."""
    index, hashed = build_index(docs, capacity)
    found = spread_join(hashed, index.where("group_size > 1"), ["key", "text_sha256"], "group_size", "doc_id", hashed.count())
    dropped = found.where("doc_id <> keep_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

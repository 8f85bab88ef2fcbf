"""Similarity join of documents on word shingles, and the groups it forms.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 0.75. The join is exact:

1. Equal sets are one group from the start.
2. Linked sets must share one of the first shingles of each in any common
   order, so each set is posted under about a quarter of its shingles. Known
   frequent shingles come last in the order, which keeps shared passages from
   bringing unrelated documents together. Sets posted under one shingle form a
   cell; cells with the same members are looked at once.
3. Each set is compared with one other of its cells. That already joins most
   near copies, however many there are, without forming all pairs.
4. Cells that still hold different groups are divided into tiles of similar
   size, and a large tile into blocks, whose pairs are dealt to tasks. Sets of
   different groups meet there if their bitmaps allow it: a bitmap holds the
   parity of the shingles hashed to each bit, so the number of different bits
   bounds the overlap from above.
5. Every pair that remains is decided by intersecting the sorted shingles.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text of one to four words is a single shingle. Null texts and texts
without words have no shingles and are linked with nothing. Rows with the same
doc_id are one document: they share a group and stay or go together. A row
without a doc_id can only be an exact copy of others.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from schoolrisk.llm.common import HOT_KEYS, SLICE_PARTNERS, map_batches, spread_join, stored

WIDTH = 5
BITMAP_WORDS = 16
WIDE_BITS = 4096
#: One document in so many tells which shingles are frequent; so many of these must share one; and so many
#: of the most frequent are remembered. This affects only how fast the join is, never its result.
SAMPLE_EVERY, FREQUENT, MOST_FREQUENT = 10, 4, 2_000_000
#: Up to so many ids are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Tiles with more sets are divided into blocks of about this many.
BLOCK_SETS = 1_000

RANDOM = np.random.default_rng(2024)
BYTE_VALUES = RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b" \t\n\v\f\r")] = True
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit polynomial hash of each word, all words at once by running sums."""
    data = np.frombuffer(text.lower(), np.uint8)
    edges = np.diff(np.concatenate([[True], IS_SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a UTF-8 text."""
    words = word_hashes(text) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    windows = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        windows = windows * np.uint64(BASE) + words[k:k + len(windows)]
    windows = np.sort(mixed(windows))
    return windows[np.append(True, windows[1:] != windows[:-1])]


def bitmap(found: np.ndarray) -> list[int]:
    """Parity of the number of shingles that fall on each bit."""
    bits = np.bincount((found % np.uint64(64 * BITMAP_WORDS)).astype(np.int64), minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def describe(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, a 128-bit signature of the set, and its bitmap."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in _texts(batch):
            found = shingles(text)
            data = found.tobytes()
            rows.append((len(found), xxh3_64_intdigest(data, 1) - (1 << 63), xxh3_64_intdigest(data, 2) - (1 << 63), bitmap(found)))
        n, a, b, bits = zip(*rows)
        return pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(n, pa.int64()), "signature": pa.array(a, pa.int64()),
                                "signature2": pa.array(b, pa.int64()), "bits": pa.array(bits, pa.list_(pa.int64()))})

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id bigint, n_shingles bigint, signature bigint, signature2 bigint, bits array<bigint>")


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, DataFrame]:
    """Sorted shingles that many documents share, judged by a fixed share of all documents.

    Also the most frequent ones with the ``slices`` over which their sets are to be dealt.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shingles(t) for t in _texts(batch)]
        return pa.record_batch({"shingle": pa.array(np.concatenate(found).view(np.int64), pa.int64())})

    sample = docs.select("doc_id", "text").where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_EVERY)) == 0)
    counts = (map_batches(sample, run, "shingle bigint").groupBy("shingle").count().where(F.col("count") >= FREQUENT)
              .orderBy(F.desc("count"), "shingle").limit(MOST_FREQUENT))
    found = counts.toPandas()
    hot = found[:HOT_KEYS].assign(slices=found["count"] * SAMPLE_EVERY // SLICE_PARTNERS + 1)
    hot = docs.sparkSession.createDataFrame(hot[hot["slices"] > 1][["shingle", "slices"]], "shingle bigint, slices bigint")
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64)), hot


def postings(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Each set under its first shingles: columns shingle, doc_id. Copies within a task are posted once."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def first(found: np.ndarray) -> np.ndarray:
        length = len(found) - (3 * len(found) + 3) // 4 + 1
        common = shared.value
        if len(common):
            late = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
            return np.concatenate([found[~late], found[late]])[:length]
        return found[:length]

    def run(batch: pa.RecordBatch, seen: set[int]) -> pa.RecordBatch | None:
        ids, rows = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), _texts(batch)):
            found = shingles(text)
            if len(found) and (key := hash(found.tobytes())) not in seen:
                seen.add(key)
                rows.append(first(found))
                ids.append(np.full(len(rows[-1]), doc_id))
        return rows and pa.record_batch({"shingle": pa.array(np.concatenate(rows).view(np.int64)), "doc_id": pa.array(np.concatenate(ids))}) or None

    def task(batches):
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                if (out := run(batch.slice(start, 256), seen)) is not None:
                    yield out

    return docs.select("doc_id", "text").mapInArrow(task, "shingle bigint, doc_id bigint")


def cells(posted: DataFrame, hot: DataFrame) -> DataFrame:
    """Distinct groups of sets that share a posted shingle: columns cell, cell2, doc_id.

    A cell is named by what its members' ids amount to. For shingles in
    ``hot`` that is found slice by slice and then put together.
    """
    same = Window.partitionBy("shingle", "slice")
    dealt = posted.join(F.broadcast(hot), "shingle", "left").withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices"))
    found = stored(dealt.repartition("shingle", "slice")
                   .withColumn("members", F.count(F.lit(1)).over(same))
                   .withColumn("cell", F.bit_xor(F.xxhash64("doc_id")).over(same))
                   .withColumn("cell2", F.bit_xor(F.xxhash64("doc_id", F.lit(1))).over(same))
                   .where("members > 1 or slice is not null").drop("slices"), "shared-shingles")
    parts = found.where("slice is not null")
    whole = (parts.drop("doc_id").distinct().groupBy("shingle")
             .agg(F.sum("members").alias("members"), F.bit_xor("cell").alias("cell"), F.bit_xor("cell2").alias("cell2")).where("members > 1"))
    sliced = parts.select("shingle", "doc_id").join(F.broadcast(whole), "shingle")  # no more rows than ``hot``
    columns = ["cell", "cell2", "doc_id"]
    return found.where("slice is null").select(columns).union(sliced.select(columns)).distinct()


def sketch(found: np.ndarray) -> bytes:
    """Size of a set and its wide bitmap."""
    bits = np.bincount((found >> np.uint64(20)).astype(np.int64) % WIDE_BITS, minlength=WIDE_BITS) & 1
    return len(found).to_bytes(8, "little") + np.packbits(bits.astype(np.uint8)).tobytes()


def may_link(x: bytes, y: bytes) -> bool:
    """Whether two sketches leave room for the overlap that a link needs."""
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    return 7 * int(np.bitwise_count(x[1:] ^ y[1:]).sum()) <= int(x[0]) + int(y[0])


def linked(x: bytes, y: bytes) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least 0.75."""
    both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]))
    return 7 * int((both[1:] == both[:-1]).sum()) >= 3 * len(both)


def decided(docs: DataFrame, pairs: DataFrame, encode: Callable[[np.ndarray], bytes], test: Callable[[bytes, bytes], bool]) -> DataFrame:
    """The pairs (columns a, b) that pass ``test`` on what ``encode`` makes of their shingles."""
    pairs = stored(pairs, "candidate-pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"], "code": pa.array([encode(shingles(t)) for t in _texts(batch)], pa.binary())})

    def decide(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = [test(x, y) for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
        return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    codes = stored(map_batches(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), run, "doc_id bigint, code binary"), "shingle-codes")
    both = (pairs.join(codes.select(F.col("doc_id").alias("a"), F.col("code").alias("x")), "a")
            .join(codes.select(F.col("doc_id").alias("b"), F.col("code").alias("y")), "b"))
    return map_batches(both.select("a", "b", "x", "y"), decide, "a bigint, b bigint")


def verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough: wide bitmaps first, then the sets themselves."""
    return decided(docs, decided(docs, pairs, sketch, may_link), np.ndarray.tobytes, linked)


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: columns id, component, without ids that reach none smaller.

    Every id joins its smallest neighbour, chains are shortened by doubling,
    and the links between what remains are taken up again until there is none.
    """
    links = stored(links.where("a <> b"), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).where("component < id"), "parents")
        while True:
            up = parents.select(F.col("id").alias("component"), F.col("component").alias("next"))
            jumped = stored(parents.join(up, "component", "left").select("id", F.coalesce("next", "component").alias("component"),
                                                                         F.col("next").isNotNull().alias("moved")), "parents")
            parents = jumped.select("id", "component")
            if jumped.where("moved").isEmpty():
                break
        labels = parents if labels is None else stored(relabelled(labels, parents, "component").union(parents), "labels")
        links = stored(relabelled(relabelled(links, parents, "a"), parents, "b").where("a <> b").distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def relabelled(rows: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """``rows`` with the ids in ``column`` replaced by their components."""
    found = labels.select(F.col("id").alias(column), F.col("component").alias("_component"))
    return (rows.join(found, column, "left")
            .select(*[F.coalesce("_component", column).alias(c) if c == column else F.col(c) for c in rows.columns]))


def similar_bits(x: Column, y: Column) -> Column:
    """Whether the bitmaps leave room for the overlap that a link needs."""
    different = reduce(lambda a, b: a + b, [F.bit_count(x["bits"][i].bitwiseXOR(y["bits"][i])) for i in range(BITMAP_WORDS)])
    return 7 * different <= x["n_shingles"] + y["n_shingles"]


def remaining_pairs(members: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs of sets that share a cell but no group yet, as far as size and bitmap allow."""
    grouped = relabelled(members.withColumn("group", F.col("doc_id")), labels, "group")
    mixed = (grouped.groupBy("cell", "cell2").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("members"))
             .where("low < high").select("cell", "cell2", "members"))
    rows = stored(spread_join(grouped, mixed, ["cell", "cell2"], "members", "doc_id", members.count()).drop("members").join(sets, "doc_id")
                  .withColumn("band", F.floor(F.log("n_shingles") / math.log(4 / 3) + 1e-9)), "tiles")
    tile, row = ["cell", "cell2", "band"], F.struct("doc_id", "group", "n_shingles", "bits")
    left = rows.select(*tile, row.alias("x"))
    right = rows.select("cell", "cell2", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), row.alias("y"))
    # Block i of one side meets block j of the other in the task of (i, j). Few tiles can be this large, so their list is small.
    size = max(BLOCK_SETS, rows.count() // HOT_KEYS)
    large = stored(right.groupBy(tile).count().where(F.col("count") > size)
                   .select(*tile, F.ceil(F.col("count") / size).cast("int").alias("blocks")), "large-tiles")

    def dealt(side: DataFrame, own: str, other: str, name: str) -> DataFrame:
        blocks = F.coalesce("blocks", F.lit(1))
        return (side.join(F.broadcast(large), tile, "left").withColumn(own, F.pmod(F.xxhash64(f"{name}.doc_id"), blocks).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), blocks - 1))).drop("blocks"))

    left, right = dealt(left, "i", "j", "x"), dealt(right, "j", "i", "y")
    x, y = F.col("x"), F.col("y")
    smaller = F.struct(y["n_shingles"], y["doc_id"]) < F.struct(x["n_shingles"], x["doc_id"])
    same = reduce(lambda a, b: a & b, [left[c] == right[c] for c in [*tile, "i", "j"]])
    return (left.join(right, same & smaller & (x["group"] != y["group"]) & (4 * y["n_shingles"] >= 3 * x["n_shingles"]) & similar_bits(x, y))
            .select(F.least(x["doc_id"], y["doc_id"]).alias("a"), F.greatest(x["doc_id"], y["doc_id"]).alias("b")).distinct())


def find_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    described = stored(describe(docs), "shingle-signatures")
    filled = described.where("n_shingles > 0")
    signature = ["signature", "signature2"]
    same = stored(filled.groupBy(signature).agg(F.min("doc_id").alias("set_id"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    sets = filled.select("doc_id", "n_shingles", "bits")
    rows = filled.select("doc_id", "n_shingles", *signature)
    n_rows = rows.count()
    owner = stored(spread_join(rows, same, signature, "copies", "doc_id", n_rows).select("doc_id", "set_id"), "set-owners")

    frequent, hot = frequent_shingles(docs)
    posted = cells(postings(docs.where("doc_id is not null"), frequent), hot)
    members = stored(posted.join(owner, "doc_id").select("cell", "cell2", F.col("set_id").alias("doc_id")).distinct(), "cells")
    centres = members.groupBy("cell", "cell2").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("members"))
    stars = spread_join(members, centres, ["cell", "cell2"], "members", "doc_id", members.count()).where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    row = F.struct("n_shingles", "bits")
    stars = (stars.join(sets.select(F.col("doc_id").alias("a"), row.alias("x")), "a")
             .join(sets.select(F.col("doc_id").alias("b"), row.alias("y")), "b").where(similar_bits(F.col("x"), F.col("y"))))
    first = stars.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    links = stored(verified(docs, first), "first-links")
    labels = components(links)
    more = stored(verified(docs, remaining_pairs(members, sets, labels)), "more-links")
    labels = components(links.union(more))
    named = relabelled(same.where("set_id is not null").withColumnRenamed("set_id", "component_id"), labels, "component_id")
    named = stored(named.union(same.where("set_id is null")), "named-sets")
    found = spread_join(rows, named, signature, "copies", "doc_id", n_rows).select("doc_id", "n_shingles", "component_id")
    return found.union(described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents with one of each group, that with the smallest doc_id; all columns and rows without a doc_id kept."""
    dropped = find_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)

"""Draw documents whose word statistics resemble a target collection.

Features are runs of up to ``longest`` consecutive words, hashed to buckets. A
bucket's gain is a thousand times the log ratio of its smoothed frequency in
the target to that in the corpus; a document's weight is the sum over its
features. Adding Gumbel noise that depends only on the seed and the doc_id, and
taking the highest scores, draws without replacement by these weights.

Words never cross a newline, so the features of a corpus are counted by lines:
different lines are collected first, the features of each are counted once and
multiplied by how often the line occurs, and the few runs of words that span
lines are added on their own.

Words are runs of digits, letters (A-Z in lower case) and characters outside
ASCII. Null texts have none. Repeated rows are counted and drawn one by one. A
missing doc_id counts as an empty one for the noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolrisk.llm.common import map_batches, ship_package, stored

IS_WORD = [48 <= b <= 57 or 97 <= b <= 122 or b > 127 for b in range(256)]
TO_SPACES = bytes(b if word else 32 for b, word in enumerate(IS_WORD))


def words(line: bytes) -> list[bytes]:
    return line.lower().translate(TO_SPACES).split()


def runs(found: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` consecutive words."""
    return found + [b" ".join(found[i:i + n]) for n in range(2, longest + 1) for i in range(len(found) - n + 1)]


def spanning_runs(lines: list[list[bytes]], longest: int) -> list[bytes]:
    """The runs of words that begin in one line and end in a later one."""
    every = [w for line in lines for w in line]
    out, previous, border = [], 0, 0
    for line in lines:
        if line and border:  # the runs over this border that begin after the one before it
            out += [b" ".join(every[i:i + n]) for n in range(2, longest + 1)
                    for i in range(max(previous, border - n + 1), min(border, len(every) - n + 1))]
            previous = border
        border += len(line)
    return out


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Features in each bucket over all texts: columns bucket, n."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets)
        for batch in batches:
            for part in (batch.slice(at, 4096) for at in range(0, batch.num_rows, 4096)):
                found = [runs(words(line), longest) for line in part["line"].cast(pa.binary()).to_pylist()]
                counts += totals(found, part["occurrences"].to_numpy())
        yield filled(counts)

    def spanning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets)
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                found = spanning_runs([words(line) for line in text.as_py().split(b"\n")], longest)
                counts += totals([found], np.ones(1))
        yield filled(counts)

    def totals(found: list[list[bytes]], times: np.ndarray) -> np.ndarray:
        hashes = np.fromiter((crc32(f) for features in found for f in features), np.int64) % buckets
        return np.bincount(hashes, np.repeat(times, [len(f) for f in found]), buckets)

    def filled(counts: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(counts)
        return pa.record_batch({"bucket": pa.array(used, pa.int64()), "n": pa.array(counts[used].astype(np.int64))})

    ship_package(texts.sparkSession)
    texts = texts.where("text is not null").select("text")
    lines = texts.select(F.explode(F.split("text", "\n", -1)).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = lines.mapInArrow(total, "bucket bigint, n bigint")
    if longest > 1:
        counts = counts.union(texts.mapInArrow(spanning, "bucket bigint, n bigint"))
    return counts.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(corpus: DataFrame, target: DataFrame, longest: int, buckets: int) -> list[int]:
    """Gain of every bucket."""
    counts = (feature_counts(corpus, longest, buckets).withColumnRenamed("n", "s")
              .join(feature_counts(target, longest, buckets).withColumnRenamed("n", "t"), "bucket", "full")).toPandas()
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[counts["bucket"]], t[counts["bucket"]] = counts["s"].fillna(0), counts["t"].fillna(0)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(int).tolist()


def weigh(docs: DataFrame, gain: list[int], longest: int) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight. Lines that return in a batch are weighed once."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        gain, known, out = shared.value, {}, []

        def weight(features: list[bytes]) -> int:
            return sum([gain[crc32(f) % len(gain)] for f in features])

        for text in batch["text"].cast(pa.binary()).to_pylist():
            lines = (text or b"").split(b"\n")
            for line in lines:
                if line not in known:
                    found = words(line)
                    features = runs(found, longest)
                    known[line] = len(found), len(features), weight(features)
            sums = [sum(column) for column in zip(*[known[line] for line in lines])]
            if longest > 1:
                features = spanning_runs([words(line) for line in lines], longest)
                sums = [sums[0], sums[1] + len(features), sums[2] + weight(features)]
            out.append(sums)
        columns = [pa.array(column, pa.int64()) for column in zip(*out)]
        return pa.record_batch([batch["doc_id"], *columns], ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` from 1 by falling score, then doc_id, without bringing them together in one task."""
    order = [F.desc("score"), F.asc("doc_id")]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))  # one row for each task of the sort
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("part", part).join(F.broadcast(before), "part")
            .select(*rows.columns, (F.col("before") + within + 1).alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Per document: doc_id, n_features, weight, score and rank, which is null unless the document is drawn.

    Of the documents with at least ``min_words`` words, ``percent`` percent are drawn.
    """
    weighed = weigh(docs, gains(docs, target, longest, buckets), longest)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return (ranked(scored.where(enough)).withColumn("rank", rank)
            .unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint")))
            .select("doc_id", "n_features", "weight", "score", "rank"))

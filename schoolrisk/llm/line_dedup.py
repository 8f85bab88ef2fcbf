"""Lines that several documents of a host share, kept in one document only.

Texts are cut at newlines. A line's key is the line without ASCII white space
at both ends and with A-Z in lower case, under a 128-bit hash together with its
host. For each key the different documents that hold it are counted; a key of
at least ``min_length`` code points in at least ``min_documents`` documents
stays in the document with the largest doc_id alone. What is left of a text is
put together again by position.

Only hashes and positions are shuffled for the counts. A line that very many
documents hold is spread over tasks.

Null and empty texts have one empty line. Rows with the same doc_id are one
document. Rows without a doc_id are not counted and keep their lines. A null
host is a host of its own.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolrisk.llm.common import spread_join, stored

WHITE = " \t\n\x0b\x0c\r"


def line_keys(docs: DataFrame, host: str | None, min_length: int) -> DataFrame:
    """Every long enough line: doc_id, hash of its text, position and 128-bit key."""
    lines = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), "\n", -1)
    scope = [F.col(host).cast("string")] if host else []
    return (docs.where("doc_id is not null and text is not null")
            .select("doc_id", F.xxhash64("text").alias("version"), *[c.alias("host") for c in scope],
                    F.posexplode(lines).alias("position", "line"))
            .withColumn("line", F.btrim("line", F.lit(WHITE))).where(F.length("line") >= min_length)
            .select("doc_id", "version", "position", F.xxhash64(*["host"][:len(scope)], "line").alias("key"),
                    F.xxhash64(F.lit(1), *["host"][:len(scope)], "line").alias("key2")))


def repeated(keys: DataFrame, min_documents: int) -> DataFrame:
    """Keys that at least ``min_documents`` documents hold: their number of lines and the largest doc_id."""
    return (keys.groupBy("key", "key2").agg(F.count_distinct("doc_id").alias("documents"), F.count(F.lit(1)).alias("lines"), F.max("doc_id").alias("keeper"))
            .where(F.col("documents") >= min_documents).drop("documents"))


def dropped_lines(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """Positions of the lines that go, per document."""
    found = spread_join(keys, shared, ["key", "key2"], "lines", "doc_id", keys.count())
    return found.where("doc_id < keeper").groupBy("doc_id", "version").agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, host: str | None = None, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, the ``text`` that is left, n_lines before dropping, and n_dropped.

    ``host`` names the column within whose values lines are counted; without
    it all documents belong together.
    """
    keys = stored(line_keys(docs, host, min_length), "line-keys")
    dropped = dropped_lines(keys, stored(repeated(keys, min_documents), "repeated-lines"))
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(left, lambda at: F.col("lines")[at]), "\n"))
    return (lines.join(dropped, ["doc_id", "version"], "left")
            .select("doc_id", text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))

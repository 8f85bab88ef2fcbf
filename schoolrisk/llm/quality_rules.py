"""Quality rules: measures of each text, and lines that too many documents of a host share.

A line is normalised (lower case, digits as 0, white space as one space) and
hashed. Its count is the number of different texts of the host that hold it,
so exact copies of one text, which deduplication handles, count once. Lines
above the limit are boilerplate: their words do not count, and a document of which too little
is left then is rejected, as is one that fails the measures.

Words are runs of characters other than ASCII white space. Null texts have no
words and fail. A null host is a host of its own. Repeated rows get equal results;
rows without a doc_id are judged by their measures alone.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from schoolrisk.llm.common import map_batches, stored

#: A host's line in more texts than this is boilerplate.
MAX_TEXTS = 50
#: A document must keep at least this share of its words.
MIN_LEFT = 0.5
MIN_WORDS = 50
DIGITS_AND_SPACE = re.compile(rb"[0-9]+|[\x20\x09-\x0D]+")
SYMBOLS = re.compile(r"[#*$%&|<>]")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 2_000_000:  # keep the numbers of triples within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(triples, kind="stable")
    same = np.diff(triples[order]) == 0
    twice = np.zeros(len(triples), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(triples)] |= twice
    return int(covered.sum())


def line_key(line: bytes) -> int:
    """Signed 64-bit hash of a normalised line."""
    plain = DIGITS_AND_SPACE.sub(lambda m: b"0" if m[0][0] > 32 else b" ", line.strip()).decode().lower()
    return xxh3_64_intdigest(plain) - (1 << 63)


def measure(text: str | None) -> dict:
    """Counts of one text, and the hash and number of words of each of its different lines."""
    if not text:
        return {"n_words": 0, "word_chars": 0, "n_symbols": 0, "n_dup_lines": 0, "n_repeat_words": 0, "text_key": 0, "lines": []}
    data = text.encode()
    words = data.split()
    seen: set[bytes] = set()
    lines: dict[int, int] = {}
    repeats = 0
    for line in data.split(b"\n"):
        if n := len(line.split()):
            repeats += line in seen
            seen.add(line)
            key = line_key(line)
            lines[key] = lines.get(key, 0) + n
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, " \t\n\v\f\r")),
            "n_symbols": len(SYMBOLS.findall(text)), "n_dup_lines": repeats, "n_repeat_words": repeated_words(words),
            "text_key": xxh3_64_intdigest(data) - (1 << 63),
            "lines": [{"key": k, "words": n} for k, n in lines.items()]}


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure_documents(docs: DataFrame, host: str) -> DataFrame:
    """:func:`measure` for every document, with its host."""
    schema = pa.schema([(c, pa.int64()) for c in [*COUNTS, "text_key"]]
                       + [("lines", pa.list_(pa.struct([("key", pa.int64()), ("words", pa.int64())])))])

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.RecordBatch.from_pylist([measure(t) for t in batch["text"].to_pylist()], schema)
        return pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *found.columns], ["doc_id", "host", *found.schema.names])

    return map_batches(docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col(host).cast("string")), F.lit("")).alias("host"), "text"), run,
                       "doc_id bigint, host string, " + ", ".join(f"{c} bigint" for c in [*COUNTS, "text_key"])
                       + ", lines array<struct<key:bigint,words:bigint>>")


def judge(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS, min_left: float = MIN_LEFT) -> DataFrame:
    """Per document the counts, ``base_failed``, ``removed_words`` (in boilerplate lines) and ``kept``."""
    measured = stored(measure_documents(docs, host), "line-measures")
    lines = measured.select("doc_id", "host", "text_key", F.explode("lines").alias("line")).select("doc_id", "host", "text_key", "line.*")
    common = (lines.select("host", "key", "text_key").distinct().groupBy("host", "key").count()
              .where(F.col("count") > max_texts).select("host", "key"))
    removed = (lines.join(common, ["host", "key"]).distinct()
               .groupBy("doc_id", "host", "text_key").agg(F.sum("words").alias("removed_words")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words") >= min_left * F.col("n_words")
    return (measured.drop("lines").join(removed, ["doc_id", "host", "text_key"], "left").fillna(0, ["removed_words"])
            .select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & left).alias("kept"), "removed_words"))

"""Language identification by words first, character n-grams second.

Training counts words and character n-grams per language. A text is scored
word by word: a known word adds its log probability in each language; an
unknown word backs off to its character n-grams of length 5, and every stretch
that has no known n-gram of that length to shorter ones, down to single
characters. The best total wins; the score is its posterior probability with
equal priors, softened by the number of words.

Texts that are null or have no letter are ``und`` with score 0. Ties go to the
language that sorts first. Words are runs of letters in lower case. A model
trained without any labelled text finds every text ``und``. Repeated rows get
equal results.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolrisk.llm.common import bounded_sample, map_batches

UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
NGRAM = 5
#: Words whose scores a worker remembers before it starts afresh.
CACHE_WORDS = 500_000
#: Evidence of one word counts for so much of its log probability ratio.
SHARPNESS = 0.3


@dataclass
class LanguageModel:
    """Log probabilities per language; ``words`` and ``grams`` map to rows of their matrices."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray


def train(labelled: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Fit on at most about ``per_language`` documents of each language (columns doc_id, text, lang).

    That bounds the model, which keeps every n-gram of these documents and every word found twice.
    """
    sample = bounded_sample(labelled.where("text is not null and lang is not null"), per_language, "lang")
    words = (sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))).alias("item"))
             .groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n")))
    padded = F.concat(F.lit("^"), "item", F.lit("$"))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(NGRAM)), lambda k: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - k + 1, F.lit(1))), lambda i: F.substring(padded, i, k))))
    grams = (words.select("lang", F.explode(grams).alias("item"), "n").groupBy("lang", "item").agg(F.sum("n").alias("n")))

    word_rows, gram_rows = words.where("n > 1").collect(), grams.collect()
    languages = sorted({r["lang"] for r in gram_rows})
    return LanguageModel(languages, *_table(word_rows, languages, lambda item: 0), *_table(gram_rows, languages, len))


def _table(rows: list, languages: list[str], group) -> tuple[dict[str, int], np.ndarray]:
    """Smoothed log probability of each item among those of its group, by language."""
    column = {lang: i for i, lang in enumerate(languages)}
    index: dict[str, int] = {}
    for r in rows:
        index.setdefault(r["item"], len(index))
    counts = np.zeros((len(index), len(languages)))
    for r in rows:
        counts[index[r["item"]], column[r["lang"]]] = r["n"]
    groups: dict[int, list[int]] = defaultdict(list)
    for item, i in index.items():
        groups[group(item)].append(i)
    for members in groups.values():
        part = counts[members] + 0.5
        counts[members] = np.log(part / part.sum(axis=0))
    return index, counts


class Scorer(dict):
    """Maps a word to its row in ``rows``; unseen words are scored on first use."""

    def __init__(self, model: LanguageModel):
        super().__init__(model.words)
        self.model = model
        self.rows = np.zeros((len(model.words) + CACHE_WORDS, len(model.languages)), np.float32)
        self.rows[:len(model.words)] = model.word_scores - model.word_scores.max(axis=1, keepdims=True, initial=-np.inf)

    def __missing__(self, word: str) -> int:
        row, padded, at, found = len(self), f"^{word}$", 0, []
        while at < len(padded):
            for size in range(NGRAM, 0, -1):
                if (gram := self.model.grams.get(padded[at:at + size])) is not None:
                    found.append(gram)
                    break
            at += max(1, size - 1)
        if found:
            total = self.model.gram_scores[found].mean(axis=0)
            self.rows[row] = total - total.max()
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = LETTERS.findall(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for word in words for c in word):  # signs such as ½ pass for letters
            return UNDETERMINED, 0.0
        if len(self) + len(words) > len(self.rows):
            self.clear()
            self.update(self.model.words)
            if len(self) + len(words) > len(self.rows):  # one text with more words than the cache
                self.rows = np.concatenate([self.rows, np.zeros((len(words), self.rows.shape[1]), np.float32)])
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.rows[rows].sum(axis=0, dtype=np.float64) * SHARPNESS
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


@lru_cache(maxsize=1)
def _scorer(model: Broadcast) -> Scorer:
    return Scorer(model.value)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document; only ``text`` is used."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scorer = _scorer(shared)
        found = [scorer.predict(text) for text in batch["text"].to_pylist()]
        return pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array([f[0] for f in found], pa.string()),
                                "score": pa.array([f[1] for f in found], pa.float64())})

    return map_batches(docs.select("doc_id", "text"), score, "doc_id bigint, lang_pred string, score double")

"""Quality scores learned from trusted positives and unlabelled text.

Good documents are easy to vouch for; bad ones come in endless kinds. The
classifier therefore sees trusted positives and a sample of unlabelled text,
and minimises the non-negative unbiased risk

    prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

where ``prior`` is the estimated share of good documents. Labels of bad
documents serve only that estimate.

A document is described by how often each kind of character follows each
other kind, by how often words repeat, and by its length. Null and empty texts
are described by zeros and get a score like any other.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from schoolrisk.llm.common import bounded_sample, map_batches

#: Characters of each kind; letters beyond ASCII count as lower case, others as the last kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:",
         "!?", "#*$%&", "|<>{}[]\\/=_~^", "'\"()-"]


def _kinds() -> np.ndarray:
    table = np.full(256, len(KINDS), np.int64)
    for kind, characters in enumerate(KINDS):
        table[list(characters.encode())] = kind
    table[128:] = 0
    return table


KIND, N = _kinds(), len(KINDS) + 1
N_FEATURES = N * N + 4


def describe(text: bytes | None) -> np.ndarray:
    """Features of one UTF-8 text."""
    out = np.zeros(N_FEATURES)
    if not text:
        return out
    kinds = KIND[np.frombuffer(text, np.uint8)]
    out[:N * N] = np.log1p(200 * np.bincount(kinds[:-1] * N + kinds[1:], minlength=N * N) / len(text))
    if words := text.split():
        same, distinct = sum(map(eq, words, words[1:])), len(set(words))
        out[N * N:] = (np.log1p(50 * same / len(words)), np.log(len(words) / distinct),
                       np.log1p(len(words)), len(text) / len(words) > 20)
    return out


@dataclass
class Classifier:
    """A logistic model on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = np.clip((features - self.mean) / self.scale, -6, 6) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600) -> Classifier:
    """Minimise the non-negative risk by Adam over the whole sample."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.05
    p, u = (np.clip((x - mean) / scale, -6, 6) for x in (positive, unlabelled))
    theta, m, v = np.zeros(p.shape[1] + 1), 0.0, 0.0
    theta[-1] = np.log(prior / (1 - prior))

    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -50, 50)))

    for t in range(1, rounds + 1):
        zp, zu = p @ theta[:-1] + theta[-1], u @ theta[:-1] + theta[-1]
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        dp, du = -prior * sigmoid(-zp) / len(p), np.zeros(len(u))
        if negative >= 0:
            dp, du = dp - prior * sigmoid(zp) / len(p), sigmoid(zu) / len(u)
        else:  # the estimate of the negative risk has been overfitted: undo
            dp, du = prior * sigmoid(zp) / len(p), -sigmoid(zu) / len(u)
        gradient = np.append(dp @ p + du @ u + 2e-4 * theta[:-1], dp.sum() + du.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        theta -= 0.03 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return Classifier(mean, scale, theta[:-1], float(theta[-1]), prior)


def _features(docs: DataFrame) -> np.ndarray:
    """Features of a bounded sample of documents, computed by Spark and gathered for fitting."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [describe(t).tolist() for t in batch["text"].cast(pa.binary()).to_pylist()]
        return pa.record_batch({"doc_id": batch["doc_id"], "features": pa.array(rows, pa.list_(pa.float64()))})

    found = map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, features array<double>").toPandas()
    return np.array(found.sort_values("doc_id")["features"].tolist()).reshape(-1, N_FEATURES)


def train(labelled: DataFrame, unlabelled: DataFrame, most: int = 8000) -> Classifier:
    """Fit on about ``most`` trusted positives and ``most`` unlabelled documents.

    ``labelled`` has doc_id, text and quality (0 or 1), ``unlabelled`` doc_id
    and text. The prior is the share of good documents among all labelled ones.
    Without positives, or without anything else, every score is the prior.
    """
    counts = {r["quality"]: r["count"] for r in labelled.where("quality is not null").groupBy("quality").count().collect()}
    total = sum(counts.values())
    prior = float(np.clip(counts.get(1, 0) / total if total else 0.5, 0.01, 0.99))
    positive = _features(bounded_sample(labelled.where("quality = 1"), most, "quality"))
    other = _features(bounded_sample(unlabelled.selectExpr("doc_id", "text", "1 as one"), most, "one"))
    if not len(positive) or not len(other):
        return Classifier(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(np.log(prior / (1 - prior))), prior)
    return fit(positive, other, prior)


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` of every document; only ``text`` is used."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([describe(t) for t in batch["text"].cast(pa.binary()).to_pylist()])
        return pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(model.score(rows), pa.float64())})

    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, score double")


def keep(docs: DataFrame, model: Classifier, least: float) -> DataFrame:
    """The documents that score at least ``least``, with all their columns, judged where they lie."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([describe(t) for t in batch["text"].cast(pa.binary()).to_pylist()])
        return batch.filter(pa.array(model.score(rows) >= least))

    return map_batches(docs, run, docs.schema)

"""Toxic spans by a linear-chain conditional random field over words.

Training needs labelled tokens. They come from labelled documents: in a toxic
document, a word counts as toxic if it, or one of its beginnings, is found
almost only in toxic documents. The field has one weight for each word,
beginning and ending seen in training, and weights for staying in or leaving
a toxic span.

Every word gets its marginal probability by forward and backward messages.
A message between two states is one number, its log odds, and passing it on is
a contraction, so all messages of a batch are found together by repeating the
update until none changes. Words above one half form the reported spans (code
points, end exclusive). A document's score is a logistic function of its
highest marginal, their sum, and their sum for its length.

All weights follow the gradient of the likelihood of the labelled tokens.

Null, empty and wordless texts have score 0 and no spans. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from schoolrisk.llm.common import bounded_sample, map_batches

WORD = re.compile(r"\w+")
PREFIXES = range(3, 10)
CACHE_WORDS = 500_000
TOLERANCE = 1e-4


@dataclass
class Field:
    """Log odds of ``toxic`` by feature, at a start, and after each state (clean, toxic)."""

    weights: dict[str, float]
    bias: float
    start: float
    transitions: np.ndarray  # [from, to], as log potentials
    document: np.ndarray  # weights of the summaries of a document


def features(word: str) -> list[str]:
    """The word itself, its beginnings and its ending."""
    return ["=" + word, "$" + word[-3:], *("^" + word[:k] for k in PREFIXES if k <= len(word))]


def find_words(text: str | None) -> list[str]:
    """The words of a text in lower case. Only then is each lowered, so that places in the text stay right."""
    return [w.lower() for w in WORD.findall(text)] if text else []


def messages(emissions: np.ndarray, starts: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of ``toxic`` that reach each word from before and from after it, for the documents that begin at ``starts``."""
    step = np.exp(field.transitions)
    first = np.zeros(len(emissions), bool)
    first[starts] = True
    last = np.roll(first, -1)

    def settle(own: np.ndarray, edge: np.ndarray, outside: float, shift: int, m: np.ndarray) -> np.ndarray:
        """Log odds arriving at each word from one side."""
        incoming = np.where(edge, outside, 0.0)
        for _ in range(10_000):
            odds = np.exp(np.clip(np.roll(own + incoming, shift), -60, 60))
            update = np.where(edge, outside, np.log((m[0, 1] + odds * m[1, 1]) / (m[0, 0] + odds * m[1, 0])))
            change = np.abs(update - incoming).max(initial=0)
            incoming = update
            if change < TOLERANCE:
                break
        return incoming

    forward = settle(emissions, first, field.start, 1, step)
    return forward, settle(emissions, last, 0.0, -1, step.T)


def marginals(emissions: np.ndarray, starts: np.ndarray, field: Field) -> np.ndarray:
    """Probability of ``toxic`` for each word."""
    forward, backward = messages(emissions, starts, field)
    return 1 / (1 + np.exp(-np.clip(emissions + forward + backward, -60, 60)))


def gradient(truth: np.ndarray, emissions: np.ndarray, starts: np.ndarray, field: Field) -> tuple[np.ndarray, np.ndarray, float, np.ndarray]:
    """Gradient of the log likelihood of the labels by emissions, transitions and start, and the marginals.

    A transition's expected number is the sum of the joint probabilities of
    neighbours: what reaches the left one from before, the potential between them, and what
    reaches the right one from after.
    """
    forward, backward = messages(emissions, starts, field)
    found = 1 / (1 + np.exp(-np.clip(emissions + forward + backward, -60, 60)))
    inside = np.ones(len(truth), bool)
    inside[starts] = False
    right = np.flatnonzero(inside)
    left = right - 1
    before, after = np.clip((emissions + forward)[left], -60, 60), np.clip((emissions + backward)[right], -60, 60)
    joint = np.exp(np.array([[field.transitions[s, t] + s * before + t * after for t in (0, 1)] for s in (0, 1)]))
    expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2)
    toxic = truth > 0.5
    observed = np.array([[np.sum((toxic[left] == s) & (toxic[right] == t)) for t in (0, 1)] for s in (0, 1)])
    return truth - found, observed - expected, float((truth - found)[starts].sum()), found


def summaries(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What each document's marginals amount to: a constant, the highest, their sum, and their sum for its length."""
    total, length = np.add.reduceat(found, starts), np.diff(np.append(starts, len(found)))
    return np.stack([np.ones(len(starts)), np.maximum.reduceat(found, starts), np.log1p(total),
                     np.log1p(200 * total / length)], axis=1)


def fit_documents(x: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression of the document label on the summaries, by Newton steps."""
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * weights)
    return weights


def distinct(words: list[list[str]]) -> list[int]:
    """Positions of documents that repeat no earlier one: near copies share the least hash of their word triples."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, document in enumerate(words):
        triples = [crc32(" ".join(t).encode()) for t in zip(document, document[1:], document[2:])]
        keys = {(salt, min((t * salt) % 4294967291 for t in triples)) for salt in (1, 40503, 69069, 1664525)} if triples else set()
        if document and not keys & seen:
            kept.append(i)
        seen |= keys
    return kept


def label_tokens(words: list[list[str]], toxic: np.ndarray) -> list[np.ndarray]:
    """Toxic words of toxic documents, found by features that clean documents lack.

    A feature tells when its documents are toxic far more often than chance
    would have it, given how many features are tried.
    """
    seen = {True: Counter(), False: Counter()}
    for document, label in zip(words, toxic):
        seen[bool(label)].update({f for w in set(document) for f in features(w) if f[0] != "$"})
    share = toxic.mean()
    needed = np.log(len(seen[True]) + 1) + 5

    def tells(f: str, n: int) -> bool:
        clean = seen[False][f]
        odds = n / (n + clean)
        balanced = n / share / (n / share + clean / (1 - share))
        gain = n * np.log(odds / share) + (clean * np.log((1 - odds) / (1 - share)) if clean else 0)
        return balanced > 0.9 and gain > needed

    telling = {f for f, n in seen[True].items() if tells(f, n)}
    return [np.array([label and any(f in telling for f in features(w)) for w in document], bool)
            for document, label in zip(words, toxic)]


def train(labelled: DataFrame, per_class: int = 1500, rounds: int = 40) -> Field:
    """Fit on about ``per_class`` documents of each label (columns doc_id, text, toxic)."""
    rows = (bounded_sample(labelled.where("text is not null and toxic is not null"), per_class, "toxic")
            .select("doc_id", "text", "toxic").toPandas().sort_values("doc_id"))
    words = [find_words(t) for t in rows["text"]]
    filled = distinct(words)
    words, toxic = [words[i] for i in filled], rows["toxic"].to_numpy(int)[filled] == 1
    if not words or toxic.all() or not toxic.any():
        return Field({}, 20.0 if len(toxic) and toxic.all() else -20.0, 0.0, np.zeros((2, 2)),
                     np.array([-5.0, 10.0, 0.0, 0.0]))
    truth = np.concatenate(label_tokens(words, toxic)).astype(float)
    starts = np.cumsum([0, *map(len, words[:-1])])
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for d in words for w in d))}
    tokens = np.fromiter((vocabulary[w] for d in words for w in d), np.int64, len(truth))
    names: dict[str, int] = {}
    pairs = np.array([(i, names.setdefault(f, len(names))) for w, i in vocabulary.items() for f in features(w)])
    of_word, of_feature = pairs.T
    frequency = np.bincount(of_feature, np.bincount(tokens)[of_word], len(names))

    weights, bias = np.zeros(len(names)), -4.0
    field = Field({}, bias, -1.0, np.array([[0.5, -0.5], [-0.5, 0.5]]), np.zeros(4))
    moves, move_memory = np.zeros(5), np.zeros(5)  # four transitions and the start
    memory = np.zeros(len(names))
    for _ in range(rounds):
        emissions = np.bincount(of_word, weights[of_feature], len(vocabulary))[tokens] + bias
        errors, by_transition, by_start, found = gradient(truth, emissions, starts, field)
        error = np.bincount(tokens, errors, len(vocabulary))
        slope = np.bincount(of_feature, error[of_word], len(names)) / np.sqrt(frequency) - 0.02 * weights
        memory += slope ** 2
        weights += 0.5 * slope / np.sqrt(memory + 1e-3)
        bias += 0.2 * errors.mean() / max(truth.mean(), 1e-6)
        moves[:] = [*by_transition.ravel(), by_start]
        move_memory += moves ** 2
        moves *= 0.1 / np.sqrt(move_memory + 1e-3)
        field.transitions += moves[:4].reshape(2, 2)
        field.start += moves[4]
    keep = np.abs(weights) > 0.01
    return Field({f: float(weights[i]) for f, i in names.items() if keep[i]}, float(bias), field.start, field.transitions,
                 fit_documents(summaries(found, starts), toxic))


class Emissions(dict):
    """Log odds of each word; unseen words are scored by their features on first use."""

    def __init__(self, field: Field):
        super().__init__()
        self.field = field

    def __missing__(self, word: str) -> float:
        get = self.field.weights.get
        value = self[word] = self.field.bias + sum([get(f, 0.0) for f in features(word)])
        return value


@lru_cache(maxsize=1)
def _emissions(field: Broadcast) -> Emissions:
    return Emissions(field.value)


def tag(texts: list[str | None], emissions: Emissions) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text."""
    words = [find_words(t) for t in texts]
    lengths = np.array([len(w) for w in words])
    scores, spans = np.zeros(len(texts)), [[] for _ in texts]
    filled = np.flatnonzero(lengths)
    if len(filled):
        starts = np.cumsum(lengths[filled]) - lengths[filled]
        own = np.fromiter((emissions[w] for d in words for w in d), np.float64, lengths.sum())
        found = marginals(own, starts, emissions.field)
        scores[filled] = 1 / (1 + np.exp(-np.clip(summaries(found, starts) @ emissions.field.document, -30, 30)))
        spotted = np.maximum.reduceat(found, starts) > 0.5
        for i, start in zip(filled[spotted], starts[spotted]):
            for match, p in zip(WORD.finditer(texts[i]), found[start:start + lengths[i]]):
                if p > 0.5:
                    spans[i].append({"start": match.start(), "end": match.end(), "score": float(p)})
    if len(emissions) > CACHE_WORDS:
        emissions.clear()
    return scores.tolist(), spans


def score(docs: DataFrame, field: Field) -> DataFrame:
    """``doc_id``, ``score`` and ``spans`` of every document; only ``text`` is used."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores, spans = tag(batch["text"].to_pylist(), _emissions(shared))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()),
                                "spans": pa.array(spans, pa.list_(span))})

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id bigint, score double, spans array<struct<start:int,end:int,score:double>>")

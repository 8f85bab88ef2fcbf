"""The text queries over whole tables against plain Python versions, digests and held-out flags included."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from schoolrisk.llm import queries

SPACE = r"[\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def found(rows):
    return {r["doc_id"]: tuple(r)[1:] for r in rows.collect()}


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def test_languages(spark, sf001, texts):
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = found(queries.document_languages(spark, sf001))
    assert {i: r[0] for i, r in rows.items()} == {i: crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert all((r[1] == "und") == (not any(c.isalpha() for c in texts[i])) and 0 <= r[2] <= 1 for i, r in rows.items())
    assert np.mean([r[1] == known[i] for i, r in rows.items() if r[0] and known[i] and r[1] != "und"]) > 0.98


@pytest.mark.parametrize(("query", "label", "limit", "least"), [("document_toxicity", "toxic", 0.5, 0.9), ("document_quality", "quality", 0.3, 0.95)])
def test_scores(spark, sf001, texts, query, label, limit, least):
    rows = found(getattr(queries, query)(spark, sf001).select("doc_id", "held_out", "score", "predicted"))
    assert {i: r[0] for i, r in rows.items()} == {i: crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all(0 <= score <= 1 and predicted == int(score >= limit) for _, score, predicted in rows.values())
    truth = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect() if r[label] is not None}
    assert np.mean([rows[i][2] == y for i, y in truth.items() if i in rows and rows[i][0]]) >= least


def test_copies(spark, sf001, texts):
    groups = defaultdict(list)
    for i in sorted(texts):
        groups[re.sub(SPACE, " ", texts[i])].append(i)
    assert found(queries.document_copies(spark, sf001)) == {i: (ids[0], len(ids), i == ids[0], sha(t)) for t, ids in groups.items() for i in ids}


def test_rules(spark, sf001, texts):
    for r in queries.document_rules(spark, sf001).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeats = {k for j in range(len(words) - 2) if triples[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeats))
        failed = len(words) < 50 or 100 * len(repeats) > 50 * len(words)
        assert tuple(r)[1:7] == (*counts, failed) and not (failed and r["kept"])


def plain_personal_data(text):
    """The four basic kinds, leftmost and without overlap; failing matches are dropped."""
    def luhn(digits):
        return sum(sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15)}
    return [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if test(m[0])] for kind, (pattern, test) in kinds.items()]


def test_personal_data(spark, sf001, texts):
    for r in queries.document_personal_data(spark, sf001).collect():
        spans = plain_personal_data(texts[r["doc_id"]])
        assert tuple(r)[1:6] == (*map(len, spans), sha(",".join(s for kind in spans for s in kind)))
        assert set(s for kind in spans for s in kind) <= set(r["spans"].split(","))


def test_tokens(spark, sf001, texts):
    library = Tokenizer.from_str(queries.tokenizer_definition())
    library.no_truncation()
    library.no_padding()
    rows = found(queries.document_tokens(spark, sf001))
    for i in sorted(texts)[:300]:
        ids = library.encode(texts[i], add_special_tokens=False).ids
        assert rows[i] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False)))
    assert len(rows) == len(texts)


def test_near_duplicates(spark, sf001, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {hash(tuple(words[k:k + 5])) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i in texts:
        for s in sets[i]:
            holders[s].append(i)
    for a, b in {(a, b) for ids in holders.values() for a in ids for b in ids if a < b}:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root(a) != root(b):
            parent[max(root(a), root(b))] = min(root(a), root(b))
    assert found(queries.near_duplicates(spark, sf001)) == {i: (len(sets[i]), root(i)) for i in texts}


def test_pages_and_mixture(spark, sf001, texts):
    pages = queries.page_texts(spark, sf001).collect()
    assert len(pages) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert all(r["n_chars"] == len(r["text"]) and not re.search(r"^\s|\s$|[^\S\n]{2}|<(p|div|script)\b", r["text"]) for r in pages)
    mixture = queries.training_mixture(spark, sf001).collect()
    used = sum(len(texts[r["doc_id"]].split()) * r["copies"] for r in mixture)
    assert 0 < used <= sum(map(len, texts.values())) / 6 * 0.8 and len({r["doc_id"] for r in mixture}) == len(mixture)

"""Repeated lines, resampling and conversation tries against plain Python versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from schoolrisk.llm import common, line_dedup, prefix_trie, radix_tree, resampling

LONG = "a line that is long enough to count"


@pytest.fixture(scope="module")
def lined(spark):
    """Shared, own, short and odd lines; repeated rows; null ids, texts and hosts; columns named like those that operators add."""
    chance = random.Random(7)
    pool = [f"{LONG} {i}" for i in range(12)] + ["short", "", "  ", "É" * 25, "\t" + LONG.upper() + " 3 \r"]
    rows = [(i, "\n".join(chance.choices(pool, k=chance.randint(0, 9))), chance.choice(["a", "b", "", None])) for i in range(60)]
    rows += [(60, None, "a"), (61, "", "a"), (62, "\n\n", "b"), (None, LONG + " 1", "a"), (None, None, None), rows[5], rows[5],
             (63, "\n".join([LONG + " 2"] * 30_000), "a"), (64, "w " * 100_000, "b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(5)
    return rows, table.select("*", *[F.lit("x").alias(c) for c in ("key", "line", "lines", "host", "version", "dropped", "slice", "n_dropped", "rank")])


@pytest.mark.parametrize("host", [None, "source"])
@pytest.mark.parametrize("hot", [2_000, 2])
def test_repeated_lines(lined, host, hot, monkeypatch):
    monkeypatch.setattr(common, "SLICE_PARTNERS", hot)  # the second deals every shared line over several tasks
    monkeypatch.setattr(common, "HOT_KEYS", 10**9)
    rows, table = lined
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line, source):
        return line.strip(line_dedup.WHITE).translate(lower), source if host else ""

    held = defaultdict(set)
    for i, text, source in rows:
        for line in (text or "").split("\n") if i is not None else []:
            if len(key(line, source)[0]) >= 20:
                held[key(line, source)].add(i)
    expected = Counter()
    for i, text, source in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(held[key(x, source)]) < 3 or max(held[key(x, source)]) == i]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter(map(tuple, line_dedup.drop_repeated_lines(table, host).collect())) == expected
    assert sum(n for *_, n in expected) > 20


def test_repeated_lines_of_an_empty_table(lined):
    assert line_dedup.drop_repeated_lines(lined[1].limit(0)).count() == 0


def brute_features(text, longest):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return [b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_resampling(spark, lined, longest):
    chance = random.Random(8)
    words = ["Tree", "house", "RIVER", "été", "42", "x-y", "\n", "\n", "\n\n", "a"]
    rows = [(i, " ".join(chance.choices(words, k=chance.randint(0, 60)))) for i in range(200)] + [(200, None), (201, ""), (202, "tree " * 50_000)]
    target = [(i, "tree house river\nété a") for i in range(5)] + [(9, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("rank", F.lit("x")).repartition(4)
    corpus = Counter(crc32(f) % 97 for _, t in rows for f in brute_features(t, longest))
    wanted = Counter(crc32(f) % 97 for _, t in target for f in brute_features(t, longest))
    scored = []
    for i, text in rows:
        features = brute_features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 97) / ((corpus[b] + 1) * (wanted.total() + 97))))
                     for b in (crc32(f) % 97 for f in features))
        h = int(hashlib.sha256(f"5:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in scored if len(brute_features(rows[r[0]][1], 1)) >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: n for n, r in enumerate(enough[:len(enough) * 30 // 100], 1)}
    found = resampling.resample(docs, spark.createDataFrame(target, "item_id bigint, text string"), 30, longest, 97, seed=5)
    assert {tuple(r) for r in found.collect()} == {(*r, rank.get(r[0])) for r in scored}
    assert resampling.resample(docs.limit(0), docs.limit(0)).count() == 0


def test_repeated_rows_are_drawn_one_by_one(lined):
    rows, table = lined
    found = resampling.resample(table, table.limit(0), percent=100, min_words=0).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    assert sorted(r["rank"] for r in found) == list(range(1, len(rows) + 1))


def test_radix_tree_holds_every_key_in_order():
    chance = random.Random(9)
    keys = {bytes(chance.choices(range(n), k=chance.randint(0, 5))) for n in (2, 20, 60, 256) for _ in range(2000)}
    root = radix_tree.Node()
    for key in chance.sample(sorted(keys), len(keys)):
        radix_tree.insert(root, key, key)

    def walk(node, key):
        key += node.path
        assert node.value in (None, key)
        assert node.value is not None or len(list(node)) > 1 or node is root  # single paths are compressed
        return [key] * (node.value is not None) + [k for child in node for k in walk(child, key)]

    assert walk(root, b"") == sorted(keys)


def brute_trie(conversations):
    nodes = defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[turns[:depth]].append(i)
    children = Counter(p[:-1] for p in nodes if p)
    leaves, saved = Counter(), Counter()
    for path, members in nodes.items():
        again = (len(members) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += children[path] == 0
            saved[path[:depth]] += again
    ends = {p: ",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(p)) for p, m in nodes.items()}
    return {(min(m), len(p), min(nodes[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
            for p, m in nodes.items()}


@pytest.mark.parametrize("task_turns", [20, 100_000])
def test_prefix_trie(spark, task_turns):
    """Many ranges and one; beginnings of other conversations, copies over several ranges of ids, one very long conversation."""
    chance = random.Random(10)
    says = [("user", "hello there"), ("assistant", "hello there"), ("", ""), ("user", "a b\tc"), ("us", "er")]
    conversations = {i * 700: tuple(chance.choices(says, k=chance.randint(1, 6))) for i in range(150)}
    conversations |= {200_000 + i * 3000: (says[0], says[1]) for i in range(40)} | {-5: (says[0],) * 100}
    rows = [(i, None if n == 0 else n, role or None, text or None) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "of nobody")], "conv_id bigint, turn bigint, role string, text string").repartition(3)
    table = table.select("*", *[F.lit("x").alias(c) for c in ("turns", "id", "name", "key", "part", "depth")])
    sequences = prefix_trie.turn_sequences(table)
    silent = spark.createDataFrame([(7, []), (8, [])], sequences.schema)
    found = [tuple(r) for r in prefix_trie.prefix_trie(sequences.union(silent), task_turns).collect()]
    expected = brute_trie(conversations | {7: (), 8: ()})
    assert set(found) == expected and len(found) == len(expected)


def test_very_long_conversations(spark):
    table = spark.range(20_000).selectExpr("id % 2 as conv_id", "id as turn", "'u' as role", "if(id < 19998, 'same', 'end') as text")
    found = prefix_trie.prefix_trie(prefix_trie.turn_sequences(table))
    assert {tuple(r) for r in found.groupBy("n_convs", "n_children").agg(F.count("*"), F.max("saved_tokens")).collect()} == {(2, 1, 10_000, 10_000), (2, 0, 1, 1)}


def test_repeated_turns_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, "u", "x")] * 2 + [(2, 0, "u", "x")], "conv_id bigint, turn bigint, role string, text string")
    found = {tuple(r)[:7] for r in prefix_trie.prefix_trie(prefix_trie.turn_sequences(table)).collect()}
    assert found == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)}
    assert prefix_trie.prefix_trie(prefix_trie.turn_sequences(table.limit(0))).count() == 0

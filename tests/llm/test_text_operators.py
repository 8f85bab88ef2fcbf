"""Each text operator against a brute-force version, an exact round trip or held-out cases, odd rows included.

All texts, addresses and numbers here are made up for the tests.
"""

import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from schoolrisk.llm import (bpe, exact_dedup, language, mixing, near_dedup, page_text, personal_data,
                            quality_classifier, quality_rules, toxicity)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket int"
WORDS = {"en": "the house of wind and rain stood over there", "de": "das haus im wind und regen stand dort drüben",
         "fr": "la maison du vent et de la pluie était là"}


def sentence(chance, lang, n=40):
    return " ".join(chance.choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary, copied, nearly copied, empty, null and very long texts; null keys; a column whose name operators use."""
    chance = random.Random(1)
    texts = [sentence(chance, lang) for lang in WORDS for _ in range(15)]
    long = " ".join(f"w{i}" for i in range(30_000))
    texts += [texts[0], texts[0].replace(" ", " \n"), texts[1] + " more", None, "", " \t", "one two", "one  two", "x" * 20_000, long, long + " end", "1234 !?"]
    rows = [(i, t, None if i % 7 == 0 else list(WORDS)[i // 15 % 3], None if i % 5 == 0 else "s", len(t or ""), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows(docs):
    return {r["doc_id"]: r for r in docs.collect()}


def test_language(docs, rows):
    model = language.train(docs.where("doc_id < 45"))
    found = {r["doc_id"]: r for r in language.predict(docs, model).collect()}
    assert len(found) == len(rows)
    assert all(found[i]["lang_pred"] == list(WORDS)[i // 15] for i in range(45))
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i, r in rows.items() if not re.search(r"[^\W\d_]", r["text"] or ""))
    assert language.predict(docs.limit(0), model).count() == 0


def test_language_of_a_long_word_depends_on_all_of_it():
    scores = np.log([[0.9, 0.1], [0.1, 0.9]])
    scorer = language.Scorer(language.LanguageModel(["de", "en"], {}, np.zeros((0, 2)), {"a": 0, "b": 1}, scores))
    assert scorer.predict("a" * 150 + "b" * 2000)[0] == "en"
    assert scorer.predict("a" * 2000 + "b" * 150)[0] == "de"


def test_quality_rules(docs, rows):
    found = {r["doc_id"]: r for r in quality_rules.judge(docs, max_texts=1).collect()}
    assert len(found) == len(rows)
    for i, r in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {k for j in range(len(words) - 2) if triples[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(covered))
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_boilerplate_rejects_depleted_documents(spark):
    banner = " ".join(f"b{i}" for i in range(60))
    own = [" ".join(f"d{n}x{i}" for i in range(70)) for n in range(4)]
    table = spark.createDataFrame([(n, banner + "\n" + (own[n] if n else "tiny"), "h") for n in range(4)], "doc_id bigint, text string, source string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.judge(table, max_texts=3).collect()} == {0: False, 1: True, 2: True, 3: True}
    assert all(r["kept"] for r in quality_rules.judge(table, max_texts=4).collect())


def test_toxicity(spark):
    chance = random.Random(2)
    data = []
    for i in range(300):
        words = ["".join(chance.choices("abcdefgh", k=6)) for _ in range(40)]
        if i % 3 == 0:
            words[chance.randrange(40)] = "zzfoul" + chance.choice("abc")
        data.append((i, " ".join(words), int(i % 3 == 0)))
    table = spark.createDataFrame(data + [(900, None, None), (901, "", None), (902, "...", None)], "doc_id bigint, text string, toxic int")
    found = {r["doc_id"]: r for r in toxicity.score(table, toxicity.train(table.where("doc_id < 200"))).collect()}
    held_out = data[200:]
    assert sum((found[i]["score"] >= 0.5) == bool(y) for i, _, y in held_out) >= 98
    for i, text, y in held_out:
        if y and found[i]["spans"]:
            assert any(text[s["start"]:s["end"]].startswith("zzfoul") for s in found[i]["spans"])
    assert all(found[i]["score"] == 0 for i in (900, 901, 902))
    assert toxicity.score(table, toxicity.train(table.limit(0))).count() == 303


def test_messages_match_enumeration():
    field = toxicity.Field({}, 0, -0.7, np.array([[0.4, -0.6], [-0.2, 0.9]]), np.zeros(4))
    own = np.array([0.3, -1.2, 2.0, -0.5, 0.8])
    total, mass = np.zeros(5), 0.0
    for states in np.ndindex(*[2] * 5):
        starts = {0, 3}
        energy = sum(own[k] * s for k, s in enumerate(states)) + sum(field.start * states[k] for k in starts)
        energy += sum(field.transitions[states[k - 1], states[k]] for k in range(5) if k not in starts)
        mass += np.exp(energy)
        total += np.exp(energy) * np.array(states)
    assert np.allclose(toxicity.marginals(own, np.array([0, 3]), field), total / mass, atol=1e-3)


def test_exact_copies(docs, rows):
    groups = {}
    for i in sorted(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", rows[i]["text"] or ""), []).append(i)
    for capacity, broadcast in ((200_000, 100_000), (2, 100_000), (2, 0)):  # a small capacity makes the directory double
        found = {r["doc_id"]: r for r in exact_dedup.find_copies(docs, capacity, broadcast).collect()}
        assert len(found) == len(rows)
        for ids in groups.values():
            assert all((found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (ids[0], len(ids), i == ids[0]) for i in ids)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {ids[0] for ids in groups.values()}
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_exact_copies_are_told_apart_in_their_bucket(docs, monkeypatch):
    expected = {tuple(r) for r in exact_dedup.find_copies(docs).collect()}
    monkeypatch.setattr(exact_dedup, "keyed", lambda table: table.select(
        "doc_id", exact_dedup.normalised(F.col("text")).alias("text")).withColumn("key", F.length("text").cast("long") % 3 * (1 << 61)))
    entries = exact_dedup.build_index(docs, capacity=1)[0].collect()
    assert len({r["bucket"] for r in entries}) > 1
    assert max(r["chain"] for r in entries) > 1
    assert {tuple(r) for r in exact_dedup.find_copies(docs, capacity=1).collect()} == expected


def test_quality_classifier(spark):
    chance = random.Random(3)
    good = [(i, sentence(chance, "en") + ".", 1) for i in range(300)]
    bad = [(i, "*** ".join(sentence(chance, "en").upper().split()), 0) for i in range(300, 400)]
    table = spark.createDataFrame([*good, *bad, (900, None, None), (901, "", None)], "doc_id bigint, text string, quality int")
    model = quality_classifier.train(table.where("doc_id % 4 > 0"), table)
    found = {r["doc_id"]: r["score"] for r in quality_classifier.score(table, model).collect()}
    assert all((found[i] >= 0.3) == bool(y) for i, _, y in good + bad if i % 4 == 0) and 0 <= found[900] <= 1
    assert quality_classifier.keep(table, model, 0.3).columns == table.columns
    assert quality_classifier.train(table.limit(0), table.limit(0)).prior == 0.5


def test_page_text():
    model = page_text.train(page_text.sample_pages())
    fresh = page_text.sample_pages(100, seed=77)
    assert sum(model.extract(html) == text for html, text in fresh) >= 90
    assert model.extract(None) == model.extract("") == model.extract("<script>x</script>") == ""
    assert model.extract("<body><nav>menu</nav><article><h1>T &amp; t</h1><p>a\n <b>b<br>c<p>d</article>") == "T & t\na b c\nd"
    assert model.extract("<div>" * 5000 + "x") in ("", "x")


def test_mixing_follows_weights_and_passes_shortages_to_siblings(spark):
    text = " ".join(["w"] * 10)
    data = [(i, text, "a" if i < 3000 else "b", "big" if i < 2900 or i >= 3500 else "small") for i in range(4000)] + [(9000, None, None, None)]
    table = spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string")
    chosen = mixing.mix(table, ["lang", "source"], {("a",): 3.0, (None,): 0.0}, 16_000, max_epochs=1)
    tokens = Counter()
    for r in chosen.where("text is not null").collect():
        tokens[r["lang"], r["source"]] += 10 * r["copies"]
    assert tokens["a", "small"] == 1000 and abs(tokens["a", "big"] - 11_000) <= 10  # "small" ran short
    assert abs(tokens["b", "small"] - 2000) <= 10 and abs(tokens["b", "big"] - 2000) <= 10
    again = mixing.mix(table.repartition(5), ["lang", "source"], {("a",): 3.0, (None,): 0.0}, 16_000, max_epochs=1)
    assert {r["doc_id"] for r in again.collect()} == {r["doc_id"] for r in chosen.collect()}
    assert mixing.mix(table.limit(0), ["lang", "source"], {}, 100).count() == 0


def test_personal_data(spark):
    texts = ["é a.b@c.de_x@y.org", "at 10.0.0.1 and 300.1.1.1", "card 4539 1488 0343 6467 or 4539148803436468", "call +49 (30) 1234567.",
             "IBAN GB82 WEST 1234 5698 7654 32", None, "", "9" * 60_000, "a" * 60_000 + "@", "1.2.3.4.5.6.7.8"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], (texts[r["doc_id"]] or "")[s["start"]:s["end"]]) for k in personal_data.KINDS for s in r[k.name]]
             for r in personal_data.find_personal_data(table).collect()}
    assert found == {0: [("email", "a.b@c.de"), ("email", "_x@y.org")], 1: [("ip", "10.0.0.1")], 2: [("card", "4539 1488 0343 6467")],
                     3: [("phone", "+49 (30) 1234567")], 4: [("iban", "GB82 WEST 1234 5698 7654 32")], 5: [], 6: [], 7: [], 8: [],
                     9: [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]}


def test_near_duplicates(docs, rows):
    sets = {}
    for i, r in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.find_groups(docs).collect()}
    assert found == {i: (len(sets[i]), label[i]) for i in sets}
    assert near_dedup.drop_near_copies(docs).columns == docs.columns
    assert near_dedup.find_groups(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    found = {r["id"]: r["component"] for r in near_dedup.components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {101: 100}


def test_bpe_equals_the_library(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    for r in bpe.encode_documents(docs, definition, long_piece=64).collect():
        ids = library.encode(rows[r["doc_id"]]["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("letters", ["é", "aàâeéèêëiîïoôuùûüÿcç", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "的一是不了人我在有他这中大来上国", "abcéüжя中文"])
def test_bpe_of_long_runs_of_letters_equals_the_library(letters):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_str(definition)
    text = "".join(random.Random(4).choices(letters, k=5000))
    ids = library.encode(text, add_special_tokens=False).ids
    for long_piece in (64, bpe.LONG_PIECE):
        (found, decoded), = bpe.BpeEncoder(definition, long_piece)([text.encode()])
        assert np.frombuffer(found, "<u4").tolist() == ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_bpe_of_long_runs_with_unknown_letters():
    model = {"type": "BPE", "vocab": {"a": 0, "b": 1, "ab": 2}, "merges": [["a", "b"]]}
    definition = json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "WhitespaceSplit"}, "model": model})
    text = "".join(random.Random(5).choices("abé", k=2000))
    (found, _), = bpe.BpeEncoder(definition, 64)([text.encode()])
    assert np.frombuffer(found, "<u4").tolist() == Tokenizer.from_str(definition).encode(text).ids


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, null ids and extra columns named like those that operators add."""
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, text + " end"), (None, text), (None, None), (3, None), (4, "a b"), (4, "a b"), (5, "fine words " * 40)]
    extra = ["key", "score", "bucket", "copies", "count", "group_size", "keep_id", "chain", "domain", "component_id", "_leaf", "_epochs", "_cut",
             "id", "a", "b", "ids", "host", "lines", "row", "tokens", "kept", "spans", "n_shingles", "decoded", "lang_pred"]
    table = spark.createDataFrame([(i, t, None, "s", None) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return table.select("*", *[F.lit("kept").alias(c) for c in extra])


def test_odd_rows_and_columns(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    labelled = odd.selectExpr("doc_id", "text", "doc_id % 2 as quality", "doc_id % 2 as toxic")
    per_row = {
        "language": language.predict(odd, language.train(odd)), "rules": quality_rules.judge(odd, max_texts=1),
        "toxicity": toxicity.score(odd, toxicity.train(labelled)), "copies": exact_dedup.find_copies(odd),
        "quality": quality_classifier.score(odd, quality_classifier.train(labelled, odd)),
        "personal data": personal_data.find_personal_data(odd), "groups": near_dedup.find_groups(odd),
        "tokens": bpe.encode_documents(odd, definition)}
    ids = Counter(r["doc_id"] for r in odd.collect())
    for name, found in per_row.items():
        assert Counter(r["doc_id"] for r in found.collect()) == ids, name
    groups = {(r["doc_id"], r["component_id"]) for r in per_row["groups"].collect()}
    assert groups == {(1, 1), (2, 1), (None, 1), (None, None), (3, 3), (4, 4), (5, 5)}
    assert {(r["doc_id"], r["kept"]) for r in per_row["copies"].collect()} == {(None, False)} | {(i, True) for i in range(1, 6)}
    assert all(r["removed_words"] <= r["n_words"] for r in per_row["rules"].collect())
    for kept in (exact_dedup.drop_copies(odd), near_dedup.drop_near_copies(odd), mixing.mix(odd, ["lang", "source"], {}, 10_000).select(odd.columns)):
        assert kept.columns == odd.columns and kept.where("domain = 'kept'").count() == kept.count() > 0


def test_pipeline_stages_keep_odd_columns(odd, tmp_path):
    odd.selectExpr("doc_id", "1 as quality", "0 as toxic").where("doc_id is not null").distinct().write.parquet(str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for docs in (odd, odd.limit(0)):
            kept = stage(docs.sparkSession, docs, str(tmp_path))
            assert kept.columns == odd.columns and kept.count() <= docs.count(), name

"""Gradients, messages and awkward texts of the text operators. All texts, pages and numbers are made up for the tests."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from schoolrisk.llm import common, language, near_dedup, page_text, personal_data, quality_rules, toxicity


def log_likelihood(truth, own, starts, field):
    """Of one labelling, by going through all of them."""
    def energy(states):
        inner = [k for k in range(len(own)) if k not in starts]
        return (sum(o * s for o, s in zip(own, states)) + sum(field.start * states[k] for k in starts)
                + sum(field.transitions[states[k - 1], states[k]] for k in inner))

    return energy(truth) - np.log(sum(np.exp(energy(s)) for s in product((0, 1), repeat=len(own))))


def test_toxicity_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(toxicity, "TOLERANCE", 1e-12)
    truth, own, starts = (0, 1, 1, 0, 1, 0, 0), np.array([0.3, -1.2, 2.0, -0.5, 0.8, 0.1, -0.4]), np.array([0, 4])
    transitions = np.array([[0.4, -0.6], [-0.2, 0.9]])

    def at(own=own, transitions=transitions, start=-0.7):
        return log_likelihood(truth, own, starts, toxicity.Field({}, 0, start, transitions, np.zeros(4)))

    by_word, by_transition, by_start, _ = toxicity.gradient(np.array(truth, float), own, starts, toxicity.Field({}, 0, -0.7, transitions, np.zeros(4)))
    step = 1e-5
    for k in range(len(own)):
        move = step * (np.arange(len(own)) == k)
        assert by_word[k] == pytest.approx((at(own + move) - at(own - move)) / 2 / step, abs=1e-6)
    for s, t in product((0, 1), repeat=2):
        move = np.zeros((2, 2))
        move[s, t] = step
        assert by_transition[s, t] == pytest.approx((at(transitions=transitions + move) - at(transitions=transitions - move)) / 2 / step, abs=1e-6)
    assert by_start == pytest.approx((at(start=-0.7 + step) - at(start=-0.7 - step)) / 2 / step, abs=1e-6)


def test_toxic_spans_lie_on_the_word_in_any_text():
    long = "a" * 60
    field = toxicity.Field({"=bad": 9.0, f"={long}x": 9.0}, -4.0, 0.0, np.zeros((2, 2)), np.array([-5.0, 10.0, 0.0, 0.0]))
    texts = ["İstanbul one bad two", f"{long}x and {long}y", "ǅ İİİ BAD"]
    _, spans = toxicity.tag(texts, toxicity.Emissions(field))
    assert [[t[s["start"]:s["end"]] for s in found] for t, found in zip(texts, spans)] == [["bad"], [f"{long}x"], ["BAD"]]


def test_page_messages_match_enumeration():
    page = page_text.parse("<div class=a><p>one</p><section>two<p>three</p></section></div><p>four</p>")
    chance = random.Random(3)
    model = page_text.TreeModel({f: chance.uniform(-2, 2) for features in page.features for f in features}, [[0.7, -0.4], [-0.9, 0.5]])
    own = [sum(model.weights[f] for f in features) for features in page.features]
    mass, content = 0.0, np.zeros(len(own))
    for states in product((0, 1), repeat=len(own)):
        weight = np.exp(sum(o * s for o, s in zip(own, states)) + sum(model.pairs[states[page.parents[i]]][states[i]] for i in range(1, len(own))))
        mass += weight
        content += weight * np.array(states)
    assert len(own) >= 8 and np.allclose(1 / (1 + np.exp(-np.array(model.messages(page)[0]))), content / mass)


@pytest.mark.parametrize(("html", "text"), [
    ("<p>a<svg class='x'/>b <script>1</script>c</p><p>d</p>", "ab c\nd"), ("<button>menu<p>a</p><p>b</p>", "a\nb"), ("<object data='x'/><p>a</p>", "a"),
    ("<p>a</p><button><div>menu</div></button><p>b</p>", "a\nb"), ("<div><button>menu</div><p>a</p></button><p>b</p>", "a\nb"),
    ("<svg><g><title>t</title><text>x</text></g></svg><p>a</p>", "a"), ("<script>if (a</b) '<p>x</p>'</script><p>a</p>", "a"),
    ("<select><option>x<option>y</select><p>a</p>", "a"), ("<p>a</p><script>x", "a"), ("<p>a &lt;b&gt;</p>tail", "a <b>\ntail"),
    ("<button>A<button>B</button><p>a</p>", "a"), ("<noscript><p>x</p></noscript><p>a</p>", "a")])
def test_hidden_elements_hide_themselves_alone(html, text):
    page = page_text.parse(html)
    assert "\n".join(t for t in page.texts if t and t not in ("menu", "A")) == text


def test_pages_of_a_table(spark):
    html = "<body><nav><a href=x>menu</a></nav><article><h1>Title</h1><p>Some text.</p></article></body>"
    table = spark.createDataFrame([(1, "u", html, "x")] * 2 + [(2, None, None, "x"), (3, "v", "", "x"), (None, "w", html, "x")],
                                  "page_id bigint, url string, html string, text string")
    model = page_text.train(page_text.sample_pages())
    whole = "Title\nSome text."
    assert Counter(map(tuple, page_text.extract(table, model).collect())) == Counter(
        [(1, "u", whole)] * 2 + [(2, None, ""), (3, "v", ""), (None, "w", whole)])
    assert page_text.extract(table.limit(0), model).count() == 0


def test_account_numbers_before_other_words(spark):
    texts = {"IBAN BE68 5390 0754 7034 EUR 50": "BE68 5390 0754 7034", "BE68 5390 0754 7034 12 days": "BE68 5390 0754 7034",
             "to GB82WEST12345698765432, NOW": "GB82WEST12345698765432", "BE69 5390 0754 7034 wrong": None, "XBE68539007547034": None,
             "NO93 8601 1117 947": "NO93 8601 1117 947"}
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    for (text, number), r in zip(texts.items(), sorted(rows)):
        assert [text[s["start"]:s["end"]] for s in r["iban"]] == ([number] if number else [])


def test_many_matches_in_one_text_keep_their_places(spark):
    chance = random.Random(4)
    parts = ["a.b@c.de", " ", "x", "10.0.0.1", ", ", "é", "+49 30 1234567", "4539148803436467", "@", "300.1.1.1"]
    texts = ["".join(chance.choices(parts, k=k)) for k in (5, 50, 800, 3000)] + ["a@b.c " * 20_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for r in personal_data.find_personal_data(table).collect():
        text = texts[r["doc_id"]]
        expected = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(s["start"], s["end"]) for s in r["email"]] == expected
        assert all(re.fullmatch(r"[0-9. ()+-]+", text[s["start"]:s["end"]]) for kind in ("ip", "card", "phone") for s in r[kind])


@pytest.mark.parametrize("text", ["½", "² ³", "12 !?", "", None])
def test_texts_without_letters_have_no_language(text):
    model = language.LanguageModel(["de", "en"], {}, np.zeros((0, 2)), {"a": 0}, np.log([[0.9, 0.1]]))
    assert language.Scorer(model).predict(text) == ("und", 0.0)
    assert language.Scorer(model).predict("½ a")[0] == "de"


def test_a_null_host_is_not_an_empty_one(spark):
    banner = " ".join(f"b{i}" for i in range(60))
    table = spark.createDataFrame([(1, banner, None), (2, banner + "\nmore", "")], "doc_id bigint, text string, source string")
    assert all(r["kept"] for r in quality_rules.judge(table, max_texts=1).collect())


@pytest.mark.parametrize("slices", [2_000, 3])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, slices):
    """Chains of ever more different texts around shared passages; small limits cut shingles, tiles and copies into many parts."""
    monkeypatch.setattr(common, "SLICE_PARTNERS", slices)
    monkeypatch.setattr(near_dedup, "SLICE_PARTNERS", slices)
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", slices)
    monkeypatch.setattr(near_dedup, "SAMPLE_EVERY", 1)
    chance = random.Random(6)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for _ in range(12):
        own = passage + [f"w{chance.randrange(10**6)}" for _ in range(25)]
        for _ in range(8):
            own = own[:]
            own[chance.randrange(len(own))] = f"x{chance.randrange(10**6)}"
            texts += [" ".join(own)] * chance.randint(1, 3)
    sets = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in texts]
    label = list(range(len(texts)))
    changed = True
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.find_groups(table).collect()} == dict(enumerate(label))
    assert len(set(label)) > 1

"""Main text of web pages, by a probabilistic model on the tree of page elements.

Every block element and every block of text is a node that is content or not.
A node's own features (element name, words of its class and id, share of linked
text) speak for one state; potentials between parent and child carry that
through the tree. Messages pass upward from the leaves and downward from the
root, which gives every node its exact marginal. Blocks of text above one half
form the result, in page order, one line each.

Weights are learned from labelled pages, given as pairs of HTML and main text.
:func:`sample_pages` builds some from common layouts. Null and empty pages, and
pages without content, give an empty text. Repeated rows get equal results.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame

from schoolrisk.llm.common import map_batches

TOKEN = re.compile(r"""<!--(?:.*?-->|.*)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose text belongs to the block around them.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements that hold plain characters up to their end tag, never text of the page.
RAW = set("script style title textarea".split())
#: Elements with tags inside whose content is never text of the page.
HIDDEN = set("noscript template iframe svg select button object".split())
MAY_HIDE = re.compile(f"<(?:{'|'.join(sorted(HIDDEN))})", re.I)
VOID = set("area base col embed hr img input link meta param source track".split())
#: Open elements that the start of another one ends.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


@dataclass
class Page:
    """Nodes in page order: the parent's place (-1 for the root), features, and text (None for elements)."""

    parents: list[int] = field(default_factory=list)
    features: list[list[str]] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)

    def add(self, parent: int, features: list[str], text: str | None = None) -> int:
        self.parents.append(parent)
        self.features.append(features)
        self.texts.append(text)
        return len(self.parents) - 1


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it is an end tag, and attributes of each tag; raw content is passed over."""
    at = 0
    while match := TOKEN.search(html, at):
        start, at = match.span()
        name = (match[2] or "").lower()
        if name in RAW and not match[1]:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)
            yield start, at, name, False, ""
        else:
            yield start, at, name, bool(match[1]), match[3] or ""


def hidden_parts(html: str) -> dict[int, int]:
    """Where each closed hidden element begins and ends. One that its parent's end leaves open, or that never ends, hides nothing."""
    found: dict[int, int] = {}
    if not MAY_HIDE.search(html):
        return found
    stack: list[tuple[str, int]] = []
    opened: defaultdict[str, int] = defaultdict(int)
    for start, end, name, ending, attributes in tags(html):
        if not name or name in INLINE or name in VOID or name in RAW:
            continue
        if not ending:
            if name not in HIDDEN or not attributes.endswith("/"):
                stack.append((name, start))
                opened[name] += 1
        elif opened[name]:
            while True:
                last, begin = stack.pop()
                opened[last] -= 1
                if last == name:
                    break
            if name in HIDDEN:
                found[begin] = end
    return found


def parse(html: str) -> Page:
    """The tree of block elements and text blocks; unclosed and misplaced tags are tolerated."""
    hidden = hidden_parts(html)
    page = Page()
    stack = [("root", page.add(-1, ["root"]))]
    opened: defaultdict[str, int] = defaultdict(int)
    parts: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            share = "linked" if linked > 0.5 * len(text) else "plain"
            page.add(stack[-1][1], ["text", share], text)
        parts.clear()
        linked = 0

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    for start, end, name, ending, attributes in tags(html):
        if start < at:
            continue  # inside a hidden element
        piece = unescape(html[at:start])
        parts.append(piece)
        linked += len(piece) if links else 0
        at = end
        if not name:
            continue
        if name == "a":
            links = 0 if ending else 1
        if name == "br":
            parts.append(" ")
        if name in HIDDEN:
            at = hidden.get(start, end)
        if name in INLINE or name in HIDDEN or name in RAW:
            continue  # what can't be seen does not divide a text either
        flush()
        if ending:
            if opened[name]:
                while stack[-1][0] != name:
                    close()
                close()
        elif name not in VOID:
            while stack[-1][0] in ENDS.get(name, ("p",)):
                close()
            words = {w for m in NAMED.finditer(attributes) for w in re.findall(r"[a-z]+", "".join(filter(None, m.groups())).lower())}
            stack.append((name, page.add(stack[-1][1], ["<" + name, *sorted(words)])))
            opened[name] += 1
    piece = unescape(html[at:])
    parts.append(piece)
    linked += len(piece) if links else 0
    flush()
    return page


@dataclass
class TreeModel:
    """Log odds of content by feature, and log potentials [parent state][child state]."""

    weights: dict[str, float]
    pairs: list[list[float]]

    def messages(self, page: Page) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each node, what it sends up, and what its parent holds without it."""
        get = self.weights.get
        belief = [sum([get(f, 0.0) for f in features]) for features in page.features]
        (t00, t01), (t10, t11) = [[exp(v) for v in row] for row in self.pairs]
        up, above = [0.0] * len(belief), [0.0] * len(belief)
        for i in range(len(belief) - 1, 0, -1):
            odds = exp(max(-50.0, min(50.0, belief[i])))
            up[i] = log((t10 + odds * t11) / (t00 + odds * t01))
            belief[page.parents[i]] += up[i]
        for i in range(1, len(belief)):
            above[i] = belief[page.parents[i]] - up[i]
            odds = exp(max(-50.0, min(50.0, above[i])))
            belief[i] += log((t01 + odds * t11) / (t00 + odds * t10))
        return belief, up, above

    def extract(self, html: str | None) -> str:
        """Main text of a page."""
        if not html:
            return ""
        page = parse(html)
        belief, _, _ = self.messages(page)
        return "\n".join([text for text, odds in zip(page.texts, belief) if text and odds > 0])


def labels(page: Page, text: str) -> list[int]:
    """Text blocks found among the lines of the main text, and all elements around them, are content."""
    lines = {" ".join(line.split()) for line in text.split("\n")}
    found = [int(text is not None and text in lines) for text in page.texts]
    for i in range(len(found) - 1, 0, -1):
        found[page.parents[i]] |= found[i]
    return found


def train(pages: list[tuple[str, str]], rounds: int = 40, rate: float = 0.1) -> TreeModel:
    """Fit the weights to labelled pages by gradient steps on the likelihood of their labels."""
    model = TreeModel(defaultdict(float), [[0.5, -0.5], [-0.5, 0.5]])
    parsed = [(page, labels(page, text)) for page, text in ((parse(html), text) for html, text in pages)]
    for _ in range(rounds):
        for page, truth in parsed:
            belief, up, above = model.messages(page)
            own = [1 / (1 + exp(-max(-50.0, min(50.0, b)))) for b in belief]
            change = [[0.0, 0.0], [0.0, 0.0]]
            for i in range(1, len(truth)):
                # The pair's marginal: what reaches the parent without the child, times what the child holds alone.
                down = _down(above[i], model.pairs)
                joint = [[exp(model.pairs[s][c] + s * _clip(above[i]) + c * _clip(belief[i] - down)) for c in (0, 1)] for s in (0, 1)]
                whole = sum(map(sum, joint))
                for s in (0, 1):
                    for c in (0, 1):
                        change[s][c] += (truth[page.parents[i]] == s and truth[i] == c) - joint[s][c] / whole
            for s in (0, 1):
                for c in (0, 1):
                    model.pairs[s][c] = max(-3.0, min(3.0, model.pairs[s][c] + rate * change[s][c] / len(truth)))
            for features, y, p in zip(page.features, truth, own):
                for f in features:
                    model.weights[f] += rate * (y - p) - 0.0005 * model.weights[f]
    return TreeModel(dict(model.weights), model.pairs)


def _clip(x: float) -> float:
    return max(-30.0, min(30.0, x))


def _down(above: float, pairs: list[list[float]]) -> float:
    odds = exp(_clip(above))
    return log((exp(pairs[0][1]) + odds * exp(pairs[1][1])) / (exp(pairs[0][0]) + odds * exp(pairs[1][0])))


#: Elements around the main text and around everything else, as name and class, in common page layouts.
CONTENT = ["article", "main", "article post", "div content", "div article body", "div post entry", "section story text", "main article"]
OTHER = ["nav", "nav menu", "ul menu nav", "header", "div header top", "footer", "div footer bottom", "aside", "aside sidebar", "div sidebar widget",
         "div ad", "div ads banner", "div advert sponsored", "div promo", "div cookie notice", "div consent banner", "form", "form search",
         "form newsletter subscribe", "section comments", "div comment reply", "div related links", "div share social", "div breadcrumb", "div popup modal"]


def sample_pages(count: int = 150, seed: int = 5) -> list[tuple[str, str]]:
    """Made-up labelled pages in common layouts: main text among menus, notices, adverts, forms and comments.

    Texts are random words of any length everywhere, so that the model learns
    from the page's structure rather than from what its texts look like.
    """
    chance = random.Random(seed)

    def words() -> str:
        return " ".join("".join(chance.choices("aeinorst", k=chance.randint(1, 8))) for _ in range(int(exp(chance.uniform(0, 4))))) + "."

    def element(kind: str, inner: str) -> str:
        name, _, classes = kind.partition(" ")
        return f'<{name} class="{classes}">{inner}</{name}>' if classes else f"<{name}>{inner}</{name}>"

    def other() -> str:
        kind = chance.choice(OTHER)
        link = chance.random() < (0.8 if "nav" in kind or "menu" in kind else 0.3)
        texts = [f'<a href="#">{words()}</a>' if link else words() for _ in range(chance.randint(1, 5))]
        if kind.startswith("ul") or "nav" in kind:
            inner = "".join(f"<li>{t}</li>" for t in texts)
            return element(kind, inner if kind.startswith("ul") else f"<ul>{inner}</ul>")
        return element(kind, "".join(chance.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"]).format(t) for t in texts))

    pages = []
    for _ in range(count):
        lines, inner = [words()], ""
        inner += f"<h1>{lines[0]}</h1>"
        for _ in range(chance.randint(1, 8)):
            if chance.random() < 0.15:
                inner += other()
                continue
            lines.append(words())
            inner += chance.choice(["<p>{}</p>"] * 5 + ["<div><p>{}</p></div>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>",
                                                        "<table><tr><td>{}</td></tr></table>", "<p><a href='#'>{}</a></p>", "<pre>{}</pre>"]).format(lines[-1])
        body = [other() for _ in range(chance.randint(1, 4))] + [element(chance.choice(CONTENT), inner)] + [other() for _ in range(chance.randint(1, 4))]
        if chance.random() < 0.3:
            body = [f"<div class='wrapper page'>{''.join(body)}</div>"]
        pages.append((f"<html><head><title>{words()}</title></head><body>{''.join(body)}</body></html>", "\n".join(lines)))
    return pages


def extract(pages: DataFrame, model: TreeModel) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [model.extract(html) for html in batch["html"].to_pylist()]
        return pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    return map_batches(pages.select("page_id", "url", "html"), run, "page_id bigint, url string, text string")

"""Main text of web pages: a conditional random field over the page's text blocks.

A page's leaf blocks (runs of text between block-level tags) form a chain; all
other tags, unknown and custom ones too, leave a block in one piece. A
block's features are its ancestors' tags, the words in their class, id and role,
and the look of its text. Weights are trained on labelled pages; Viterbi then
labels all blocks of a page together, so that a short line amid an article
stays with it.

Character references are decoded, white space within a block becomes one space,
and blocks are joined in page order by an empty line. Scripts, styles and the
head are no text. A NULL or empty page, or one without an article, gives ''.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from civicdesk.llm.chain_crf import best_labels, marginals
from civicdesk.llm.labelled_pages import PAGES

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr img".split())
#: Where one of these begins or ends, so does a block.
BREAKS = frozenset("""
    address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt fieldset figcaption figure
    footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul
""".split())
NO_TEXT = frozenset("head script style title noscript template textarea select option svg annotation annotation-xml iframe object button".split())
#: What leaves an open head open; anything else begins the body, as </head> may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: An open paragraph ends where one of these begins.
ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_WORDS = re.compile(r"[a-z]+")


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        #: Open tags: the tag, what it adds to the features, the innermost tag that isn't inline, and whether it marks the article.
        self.open: list[tuple[str, tuple[str, ...], str | None, bool]] = []
        #: How many open tags there are of each name, and how many give each feature.
        self.tags, self.around = Counter(), Counter()
        self.text: list[str] = []
        self.linked = self.silent = self.marked = 0
        self.blocks: list[tuple[str, list[str], bool]] = []

    def flush(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.features(text), self.marked > 0))
        self.text, self.linked = [], 0

    def features(self, text: str) -> list[str]:
        inner = self.open[-1][2] if self.open else None
        return [*self.around, f"is {inner or 'bare'}", f"length {min(len(text) // 40, 3)}", f"links {2 * self.linked > len(text)}",
                f"ends {text[-1] in '.!?:;»”'}", "any"]

    def handle_starttag(self, tag, attrs):
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.close_to({"head"})
        if tag in BREAKS:
            self.flush()
            if tag in ENDS_P and self.tags["p"]:
                self.close_to({"p"})
            elif tag in CLOSES:
                self.close_to(CLOSES[tag], within=True)
        if tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            inner, found = self.open[-1][2] if self.open else None, ()
            if tag not in INLINE:
                words = {w for k, v in attrs if k in ("class", "id", "role") and v for w in _WORDS.findall(v.lower())}
                inner, found = tag, (f"in {tag}", *(f"named {w}" for w in words))
            marked = any(k == "data-main" for k, _ in attrs)
            self.open.append((tag, found, inner, marked))
            self.tags[tag] += 1
            self.around.update(found)
            self.silent += tag in NO_TEXT
            self.marked += marked

    def close_last(self):
        tag, found, _, marked = self.open.pop()
        self.tags[tag] -= 1
        for f in found:
            self.around[f] -= 1
            if not self.around[f]:
                del self.around[f]
        self.silent -= tag in NO_TEXT
        self.marked -= marked

    def close_to(self, tags, within=False):
        """Close the innermost of ``tags`` and all in it; ``within``: not past a list or table."""
        if not any(self.tags[t] for t in tags):
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self.close_last()
                return
            if within and self.open[i][0] in ("ul", "ol", "table", "dl"):
                return

    def handle_endtag(self, tag):
        if tag in BREAKS:
            self.flush()
        self.close_to({tag})

    def handle_data(self, data):
        if self.open and self.open[-1][0] == "head" and data.strip(" \t\n\f\r"):
            self.close_to({"head"})
        if not self.silent:
            self.text.append(data)
            self.linked += len(data) * any(t == "a" for t, *_ in self.open[-3:])


def page_blocks(html: str | None) -> list[tuple[str, list[str], bool]]:
    """``(text, features, labelled as main)`` of each block."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


class PageModel:
    """Two labels: 0 for what surrounds the article, 1 for the article."""

    def __init__(self, pages: list[str], rounds: int = 200, rate: float = 0.3, ridge: float = 0.01):
        data = [page_blocks(p) for p in pages]
        names = sorted({f for blocks in data for _, fs, _ in blocks for f in fs})
        self.number = {f: i for i, f in enumerate(names)}
        length = max(map(len, data))
        mask = np.array([[t < len(b) for t in range(length)] for b in data])
        gold = np.array([[t < len(b) and b[t][2] for t in range(length)] for b in data], float)
        found = np.zeros((len(data), length, len(names)))
        for i, blocks in enumerate(data):
            for t, (_, features, _) in enumerate(blocks):
                found[i, t, [self.number[f] for f in features]] = 1
        pairs = np.zeros((2, 2))
        for i, blocks in enumerate(data):
            for (_, _, a), (_, _, b) in zip(blocks, blocks[1:]):
                pairs[int(a), int(b)] += 1
        self.weights, self.steps = np.zeros(len(names)), np.zeros((2, 2))
        seen_w, seen_s = np.full(len(names), 1e-6), np.full((2, 2), 1e-6)
        for _ in range(rounds):
            scores = np.stack([np.zeros(mask.shape), found @ self.weights], -1)
            _, likely, expected = marginals(scores, mask, self.steps)
            up_w = np.einsum("bt,btf->f", gold - likely[..., 1], found) - ridge * self.weights
            up_s = pairs - expected - ridge * self.steps
            seen_w += up_w**2
            seen_s += up_s**2
            self.weights += rate * up_w / np.sqrt(seen_w)
            self.steps += rate * up_s / np.sqrt(seen_s)

    def labels(self, blocks: list[tuple[str, list[str], bool]]) -> np.ndarray:
        known = self.number
        main = [sum(self.weights[known[f]] for f in fs if f in known) for _, fs, _ in blocks]
        return best_labels(np.array([[0.0, m] for m in main]).reshape(-1, 2), self.steps)

    def extract(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return "\n\n".join(text for (text, _, _), label in zip(blocks, self.labels(blocks)) if label)


@lru_cache(1)
def default_model() -> PageModel:
    return PageModel(PAGES)


def extract_pages(pages: DataFrame, model: PageModel | None = None, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of its column ``html``; an existing ``text`` is replaced."""
    model = model or default_model()
    kept = [f for f in pages.schema if f.name not in (html, "text")]

    def extract(frames):
        for frame in frames:
            yield frame[[f.name for f in kept]].assign(text=[model.extract(h) for h in frame[html]])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "text string"])
    return pages.select(*[f.name for f in kept], html).mapInPandas(extract, schema)


def article_text(spark, tables: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).selectExpr("page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars")

"""The main text of web pages.

A page is read as a flat row of text blocks.  A small decision tree keeps or drops
each block by its number of words, its share of linked words, those of its two
neighbours, what the page's markup says about its place, and how much of the page
its markup calls an article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickstream.llm.words import rows
from tickstream.sources.tables import read_table

# Elements that start and end a text block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div
    dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li
    main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset({"hr"})
# Elements whose text is not shown as text.
HIDDEN = frozenset("""button canvas datalist head iframe noscript object script select style svg
    template textarea title audio video""".split())
# What the head of a page can hold; anything else ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
# An open element of the first kind ends when one of the second kind starts.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
            "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
ASIDE = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
MAIN = frozenset({"article", "main"})
# Words in classes, ids and roles that tell what is not the page's own text.
ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts advertising alert alertdialog banner
    breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies
    dialog disclaimer discussion disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice notices notification overlay pager pagination popup promo promotion
    recommended related replies reply respond search share sharing sidebar signup skip social sponsor
    sponsored subscribe subscription tags toolbar widget""".split())
# Class names by which an article element is a reader's comment.
COMMENT_NAMES = frozenset({"comment", "reply"})
# Words from which on a block counts as long, and the fewest labelled blocks that a rule rests on.
LONG, LEAST_BLOCKS = 30, 4
LAYOUT_WORDS = frozenset({"has", "no", "with", "without", "wrapper", "layout"})

# Blocks of made-up pages.  Columns: whether the block is main text, words, linked words, and
# place: in an article (a), in a part named as something else (x), or neither (-).  A line
# of dashes starts a new page.
LABELLED = """
0 6 6 x | 0 14 0 x | 1 9 0 a | 1 60 2 a | 1 2 0 a | 1 35 0 a | 1 1 0 a | 0 12 1 x
--
0 1 1 x | 0 1 1 x | 1 5 0 a | 1 3 0 a | 1 120 8 a | 1 12 12 a | 1 44 0 a | 0 40 0 x | 0 55 3 x
--
0 3 3 - | 0 2 2 - | 0 2 2 - | 1 7 0 - | 1 48 1 - | 1 80 4 - | 1 11 0 - | 1 52 0 - | 0 5 5 - | 0 6 2 -
--
0 25 0 x | 0 30 30 x | 1 8 0 - | 1 33 0 - | 1 29 2 - | 1 64 0 - | 0 4 4 - | 0 3 3 - | 0 9 4 -
--
0 2 2 - | 0 1 1 - | 1 6 0 - | 1 90 3 - | 1 41 0 - | 0 70 0 x | 0 22 1 x | 0 3 3 - | 0 8 3 -
--
0 18 0 x | 1 4 0 a | 1 16 0 a | 1 2 0 a | 1 2 2 a | 1 200 10 a | 0 90 0 x | 0 7 0 x
--
0 4 4 - | 0 4 4 - | 0 4 4 - | 0 5 5 - | 0 3 2 - | 0 4 4 - | 0 4 4 - | 0 6 3 -
--
0 2 2 - | 0 1 1 - | 1 7 0 - | 1 40 0 - | 1 2 0 - | 1 50 0 - | 1 3 0 - | 1 30 1 - | 0 2 2 - | 0 3 3 -
--
1 9 0 - | 1 25 0 - | 1 12 0 - | 1 6 0 - | 0 4 3 - | 0 12 0 x
--
0 6 6 x | 1 9 0 a | 1 4 4 a | 1 3 3 a | 1 5 5 a | 1 10 3 a | 1 1 1 a | 1 2 2 a | 0 20 1 x
--
0 3 3 - | 1 5 0 - | 1 18 1 - | 1 1 0 - | 1 22 0 - | 0 30 2 x | 0 2 0 x
--
0 2 0 - | 0 5 0 - | 0 4 4 - | 0 3 3 - | 1 8 0 - | 1 60 2 - | 1 45 0 - | 1 38 1 - | 0 6 0 - | 0 3 3 -
--
0 3 0 - | 0 1 1 - | 0 1 1 - | 1 6 0 - | 1 30 0 - | 1 5 0 - | 1 42 3 - | 1 71 0 - | 0 7 0 - | 0 4 0 -
--
0 6 0 - | 0 2 2 - | 0 2 2 - | 0 2 0 - | 0 4 4 - | 1 9 0 - | 1 55 0 - | 1 24 1 - | 0 5 0 - | 0 2 2 - | 0 8 0 -
--
0 4 0 - | 0 7 0 - | 0 5 5 - | 1 4 0 - | 1 90 0 - | 1 3 0 - | 1 33 0 - | 1 20 0 - | 0 5 0 - | 0 6 0 -
--
0 3 0 - | 0 2 0 - | 0 6 0 - | 0 3 0 - | 1 7 0 - | 1 28 2 - | 1 51 0 - | 0 4 0 - | 0 3 0 - | 0 2 0 -
--
0 40 0 - | 0 5 0 - | 1 7 0 a | 1 80 3 a | 1 60 0 a | 1 12 0 a | 0 35 1 - | 0 28 0 - | 0 6 0 -
--
0 22 0 - | 1 9 0 a | 1 3 0 a | 1 150 3 a | 0 50 0 - | 0 19 0 -
--
0 2 2 - | 1 6 0 - | 1 140 1 - | 1 90 0 - | 1 66 0 - | 0 3 3 - | 1 14 0 a | 0 9 9 x
--
0 35 0 - | 0 44 0 - | 0 26 1 - | 1 70 0 a | 1 55 0 a | 1 90 2 a | 0 41 0 - | 0 60 0 - | 0 33 0 -
--
0 3 3 - | 0 2 2 - | 1 50 0 - | 1 61 2 - | 0 12 12 - | 0 9 9 - | 0 15 14 - | 1 47 0 - | 0 5 5 -
--
0 14 0 - | 0 31 0 - | 1 44 0 a | 1 38 1 a | 1 11 0 a | 1 66 0 a | 0 37 0 - | 0 12 0 -
--
0 8 8 - | 1 64 0 - | 0 6 6 - | 0 11 10 - | 1 33 0 - | 1 48 1 - | 0 10 9 - | 0 7 7 - | 1 52 0 - | 0 3 3 -
--
0 2 0 - | 0 24 0 - | 1 31 0 a | 1 75 2 a | 1 5 5 a | 1 33 0 a | 0 22 0 - | 0 45 3 - | 0 4 0 -
--
0 4 4 - | 0 5 5 - | 1 34 0 - | 1 16 0 - | 1 19 1 - | 1 21 0 - | 1 13 0 - | 1 40 0 - | 0 4 0 - | 0 2 2 -
--
0 30 0 x | 0 12 0 x | 1 6 0 - | 1 44 0 - | 1 52 1 - | 0 38 0 x | 0 45 2 x | 0 25 0 x | 0 9 0 x
--
0 16 0 x | 0 21 0 x | 1 12 0 a | 0 33 0 x | 0 28 0 x | 0 47 0 x | 0 11 0 x
--
0 5 0 x | 1 39 0 - | 1 35 0 - | 0 60 0 x | 0 42 0 x | 0 14 0 x | 1 22 0 - | 0 18 0 x
"""


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: str


class BlockReader(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, str]] = []  # block elements with their place
        self._parts: list[str] = []
        self._linked, self._in_link, self._hidden = 0, False, []

    def _end_block(self):
        text = " ".join("".join(self._parts).split())
        if text:
            place = self._open[-1][1] if self._open else "-"
            words = text.count(" ") + 1
            self.blocks.append(Block(text, words, min(self._linked, words), place))
        self._parts, self._linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self._hidden == ["head"] and tag not in HEAD:
            self._hidden = []
        if self._hidden:
            if tag == self._hidden[-1] or self._hidden[-1] == "head" and tag in HIDDEN:
                self._hidden.append(tag)
            return
        if tag in HIDDEN:
            self._hidden.append(tag)
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._parts.append(" ")
        elif tag in BLOCKS:
            self._end_block()
            if self._open and tag in ENDED_BY.get(self._open[-1][0], ()):
                self._open.pop()
            if tag not in VOID:
                self._open.append((tag, self._place(tag, dict(attrs))))

    def handle_startendtag(self, tag, attrs):
        if tag == "br" or tag in BLOCKS:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
            elif tag == "head":
                self._hidden = []
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCKS:
            self._end_block()
            if any(tag == name for name, _ in self._open):
                while self._open.pop()[0] != tag:
                    pass

    def handle_data(self, data):
        if self._hidden == ["head"] and data.strip():
            self._hidden = []
        if not self._hidden:
            self._parts.append(data)
            if self._in_link:
                self._linked += len(data.split())

    def _place(self, tag: str, attrs: dict) -> str:
        around = self._open[-1][1] if self._open else "-"
        if around == "x" or tag in ("html", "body"):
            return around
        style = (attrs.get("style") or "").replace(" ", "").lower()
        if tag in ASIDE or "hidden" in attrs or "display:none" in style:
            return "x"
        if tag == "header" and around != "a":
            return "x"
        for names in (attrs.get("class"), attrs.get("id"), attrs.get("role")):
            for name in (names or "").split():
                if tag in MAIN:
                    if name.lower() in COMMENT_NAMES:
                        return "x"
                    continue
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
                if ASIDE_NAMES.intersection(words) and not LAYOUT_WORDS.intersection(words):
                    return "x"
        return "a" if tag in MAIN else around

    def close(self):
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks in page order; the end of the page closes whatever is open."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks


def features(blocks: list[Block]) -> np.ndarray:
    """Words and link density of each block and of its neighbours, its place, and the page's
    share of words in articles."""
    own = np.array([(block.words, block.linked / block.words) for block in blocks], float)
    own = own.reshape(-1, 2)
    words = own[:, 0].copy()
    # Longer blocks are as clearly text, and single links in a text say as little.
    own[:, 0], own[:, 1] = np.minimum(words, LONG), np.round(own[:, 1], 1)
    padded = np.vstack([[0, 0], own, [0, 0]])
    place = np.array([(block.place == "a", block.place == "x") for block in blocks], float)
    place = place.reshape(-1, 2)
    share = np.full((len(own), 1), (words @ place[:, 0]) / max(words.sum(), 1))
    return np.hstack([own, padded[:-2], padded[2:], place, share])


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return len(labels) * share * (1 - share)


def fit_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A decision tree: a share of main text, or (feature, limit, tree below, tree above)."""
    best = None
    if depth and 0 < y.mean() < 1:
        for feature in range(x.shape[1]):
            values = np.unique(x[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                below = x[:, feature] <= limit
                if min(below.sum(), (~below).sum()) < LEAST_BLOCKS:
                    continue
                score = _impurity(y[below]) + _impurity(y[~below])
                if best is None or score < best[0] - 1e-9:
                    best = score, feature, float(limit), below
    if best is None or best[0] >= _impurity(y) - 1e-9:
        return float(y.mean())
    _, feature, limit, below = best
    return (feature, limit, fit_tree(x[below], y[below], depth - 1),
            fit_tree(x[~below], y[~below], depth - 1))


def is_main(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, limit, below, above = tree
        tree = below if row[feature] <= limit else above
    return tree >= 0.5


def labelled_tree(table: str = LABELLED):
    """The tree learnt from a table of labelled blocks."""
    x, y = [], []
    for page in table.split("--\n"):
        lines = [line.split() for line in page.replace("\n", "|").split("|") if line.strip()]
        x.append(features([Block("", int(words), int(linked), place)
                           for _, words, linked, place in lines]))
        y += [int(label) for label, *_ in lines]
    return fit_tree(np.vstack(x), np.array(y))


def main_text(html: str | None, tree) -> str:
    blocks = page_blocks(html)
    return " ".join(block.text for block, row in zip(blocks, features(blocks))
                    if is_main(tree, row))


def _extract(batches):
    tree = labelled_tree()
    for part in rows(batches):
        page_ids, urls, pages = zip(*part)
        texts = [main_text(html, tree) for html in pages]
        yield pa.RecordBatch.from_arrays(
            [pa.array(page_ids, pa.int64()), pa.array(urls, pa.string()),
             pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each page.

    Character references are decoded, white space becomes single spaces, and
    blocks are joined by a space.  A page without ``html`` or without main text
    gives an empty text.
    """
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(read_table(spark, base, "pages"))

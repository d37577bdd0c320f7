"""Extract the main text of web pages.

A page is read as a sequence of words and tags. Words score above zero, tags below; how much
is learned from labelled pages: a word's score comes from the elements around it, a tag's from
how often it stands inside main text. One scan over the page then finds the contiguous
region with the highest sum. Elements that the learned scores mark as something else, such as
an advert between two paragraphs, count as a tag each, and their words are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pacekeeper.llm.common import in_slices, read_text_table
from pacekeeper.llm.labelled_pages import PAGES

# Comments and declarations, or a tag with its name and attributes; quoted values may hold ">".
TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?
                     |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?""", re.S | re.X)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART_OF_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "xmp", "noembed", "noframes"}
END_OF_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in RAW}
NEVER_TEXT = {"head", "template", "svg", "math", "select", "button", "datalist", "object", "audio", "video", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
UNTOLD = {"html", "body", "div"}       # elements whose name says nothing about their text

ARTICLE_HEADER = "article header"      # holds the title, where a page's own header holds the site's
LINKED = "linked text"                 # marks a block that holds nothing but links
TRAINING_STEPS = 400
TAG_SHARES = (1.0, 0.5, 0.25, 0.1)     # how much tags count against words; the labelled pages decide
HIGHEST_WORD, LOWEST_TAG, HIGHEST_TAG = 3.0, -4.0, -0.05


@dataclass
class Weights:
    """Scores of words by the marks around them, and of tags by name."""
    base: float = 1.0              # of a word that nothing else is known about
    marks: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)


@dataclass
class Item:
    """A block of text (``text`` set) or a tag (``tag`` set) of a page."""
    score: float
    text: str = ""
    tag: str = ""
    marks: frozenset[str] = frozenset()


def marks_of(name: str, attributes: str) -> set[str]:
    """The element's name and the words in its class, id and role."""
    marks = set() if name in UNTOLD else {name}
    if attributes:
        for values in NAMED.findall(attributes):
            marks.update(part.lower() for part in PART_OF_NAME.findall("".join(values)))
    return marks


class PageReader:
    """Reads a page once, from start to end, into scored blocks and tags."""

    def __init__(self, weights: Weights, keep_marks: bool = False):
        self.weights, self.keep_marks = weights, keep_marks
        self.items: list[Item] = []
        self.open: list[tuple[str, set[str], float]] = []     # name, marks it adds, score outside it
        self.names: Counter[str] = Counter()
        self.marks: set[str] = set()
        self.score = weights.base
        self.parts: list[str] = []
        self.unlinked = False

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            linked = not self.unlinked
            score = self.score + (self.weights.marks.get(LINKED, 0.0) if linked else 0.0)
            marks = frozenset(self.marks | {LINKED} if linked else self.marks) if self.keep_marks else frozenset()
            self.items.append(Item(min(score, HIGHEST_WORD) * (1 + text.count(" ")), text, marks=marks))
        self.parts, self.unlinked = [], False

    def add_tag(self, name: str) -> None:
        if self.score > 0 or self.keep_marks:
            self.items.append(Item(self.weights.tags.get(name, HIGHEST_TAG), tag=name))

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self.end_block()
            self.add_tag(name)
        if name in VOID:
            return
        told = ARTICLE_HEADER if name == "header" and "article" in self.marks else name
        added = set() if name in INLINE else marks_of(told, attributes) - self.marks
        self.open.append((name, added, self.score))
        self.names[name] += 1
        self.marks |= added
        self.score += sum(self.weights.marks.get(mark, 0.0) for mark in sorted(added))
        if name in NEVER_TEXT:
            self.score = -np.inf

    def end(self, name: str) -> None:
        """Close the element and those left open inside it; an end without a start is no tag."""
        if name not in INLINE:
            self.end_block()
        if not self.names[name]:
            return
        closed = ""
        while closed != name:
            closed, added, self.score = self.open.pop()
            self.names[closed] -= 1
            self.marks -= added
        if name not in INLINE:
            self.add_tag(name)

    def read(self, page: str) -> list[Item]:
        at = 0
        while at < len(page):
            tag = TAG.search(page, at)
            text = page[at:tag.start() if tag else len(page)]
            if text:
                self.parts.append(html.unescape(text))
                self.unlinked |= not self.names["a"] and not text.isspace()
            if tag is None:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if name in RAW and not tag[1]:
                end = END_OF_RAW[name].search(page, at)
                at = end.start() if end else len(page)
                self.end_block()
            elif name == "br":
                self.parts.append(" ")
            elif name:
                self.end(name) if tag[1] else self.start(name, tag[3])
        self.end_block()
        return self.items


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum above zero; the first of equals."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str, weights: Weights) -> str:
    """The page's main text: its blocks in order, joined by single spaces."""
    items = [item for item in PageReader(weights).read(page) if item.tag or item.score > 0]
    start, end = best_region([item.score for item in items])
    return " ".join(item.text for item in items[start:end] if item.text)


@lru_cache(maxsize=1)
def learned_weights() -> Weights:
    """Weights from the labelled pages: a logistic regression of main text on the marks around
    each block, and for each tag the log ratio of its places inside and outside main text."""
    blocks, inside, outside = [], Counter(), Counter()
    for page in PAGES:
        items = PageReader(Weights(), keep_marks=True).read(page)
        texts = [i for i, item in enumerate(items) if item.text]
        main = {i for i in texts if items[i].text.startswith("+")}
        blocks += [(items[i].marks, i in main) for i in texts]
        for a, b in zip([-1, *texts], [*texts, len(items)]):
            (inside if a in main and b in main else outside).update(item.tag for item in items[a + 1:b])
    names = sorted(set().union(*(marks for marks, _ in blocks)))
    x = np.array([[name in marks for name in names] for marks, _ in blocks], float)
    y = np.array([label for _, label in blocks], float)
    w = np.zeros(x.shape[1])
    step = 4 / np.linalg.norm(x, 2) ** 2
    for _ in range(TRAINING_STEPS):
        w += step * (x.T @ (y - 1 / (1 + np.exp(-Weights.base - x @ w))) - 0.02 * w)
    marks = dict(zip(names, w.tolist()))

    def weighted(tag_share: float) -> Weights:
        return Weights(marks=marks, tags={name: float(np.clip(
            tag_share * np.log((inside[name] + 1) / (outside[name] + 1)), LOWEST_TAG, HIGHEST_TAG))
            for name in sorted(inside | outside)})

    return max(map(weighted, TAG_SHARES), key=_pages_recovered)


def _pages_recovered(weights: Weights) -> int:
    """Labelled pages whose main text is found exactly."""
    return sum(main_text(page, weights) == " ".join(
        item.text for item in PageReader(Weights()).read(page) if item.text.startswith("+")) for page in PAGES)


def extract_main_text(pages: DataFrame, weights: Weights | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text found in ``html``, and its code points ``n_chars``.

    Left out are menus, page headers and footers, sidebars, notices, adverts, forms,
    comments by readers, scripts and styles. Character references are decoded, white space in a
    block becomes one space. Null, empty or textless pages give an empty text. Tags may
    be left open or cut off. Other columns stay, but ``text`` and ``n_chars`` of the input
    give way; ``html`` goes. Rows are handled one by one, repeated ids alike.
    """
    weights = weights or learned_weights()
    kept = pages.drop("text", "n_chars")
    schema = kept.drop("html").schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names if name != "html"}
            pages = batch.column("html").cast(pa.binary())
            texts = [main_text((page.as_py() or b"").decode("utf-8", "replace"), weights) for page in pages]
            columns["text"] = pa.array(texts, pa.string())
            columns["n_chars"] = pa.array([len(text) for text in texts], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(in_slices(run), schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_text_table(spark, tables_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", "n_chars")

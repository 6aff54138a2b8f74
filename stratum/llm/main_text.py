"""Main text of web pages by a conditional random field over text blocks.

A page is read as a sequence of leaf blocks: runs of text without a block
element between them. Every block gets features of its ancestors (tag names,
words of class and id) and of its text (length, share of links, punctuation).
A linear-chain conditional random field labels the blocks as article or not,
with the Viterbi algorithm, so that a short paragraph between two long ones
keeps its place. The field is trained by maximum likelihood on labelled pages
(:mod:`stratum.llm.labelled_pages`), a fixed and small set.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.labelled_pages import ARTICLE_WORD, labelled_pages

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text: they don't end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr "
    # formulas
    "math semantics mrow mi mo mn ms mtext mspace msup msub msubsup mmultiscripts mprescripts mover munder munderover mfrac "
    "msqrt mroot mtable mtr mtd mstyle mpadded menclose merror "
    # drawings; only their text elements are blocks
    "svg g path rect circle ellipse line polyline polygon use image tspan textpath switch foreignobject".split()
)
#: Elements whose content is not text of the page.
HIDDEN = frozenset(
    "script style noscript template title textarea iframe object select annotation annotation-xml mphantom defs desc metadata symbol".split()
)
#: Hidden elements that hold raw text: without an end tag, they reach to the end of the page.
_RAW = frozenset("script style textarea title".split())
#: Elements that end an open paragraph.
_ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
#: Elements that shape text; what holds them says more about their place on the page.
_SHAPES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd table thead tbody tr td th blockquote pre figure figcaption".split())
#: Quotes hold a value only after "=": in title=O'Brien the apostrophe is a letter.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)(?:>|\Z)""", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Block:
    """One leaf block: its text, the letters in links, and what its ancestors are called."""

    text: str
    linked: int
    names: frozenset[str] = field(default_factory=frozenset)


def blocks(html: str) -> list[Block]:
    """The leaf blocks of a page, in page order, with decoded and trimmed texts.

    Lenient like a browser: end tags without a start are skipped, missing end
    tags are implied, an unfinished page is read to its end.
    """
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    text: list[str] = []
    linked = links = 0
    names = stack[0][1]
    unclosed: set[str] = set()  # hidden elements without a further end tag

    def end_block() -> None:
        nonlocal linked
        if text:
            joined = _SPACE.sub(" ", "".join(text)).strip()
            if joined:
                found.append(Block(joined, min(linked, len(joined)), names))
            text.clear()
        linked = 0

    at, size = 0, len(html)
    while at < size:
        m = _MARKUP.search(html, at)
        if m is None or m.start() > at:
            part = html[at : m.start() if m else size]
            if "&" in part:
                part = unescape(part)
            text.append(part)
            if links:
                linked += len(part)
            if m is None:
                break
        at = m.end()
        tag = m[2]
        if tag is None:
            continue
        tag = tag.lower()
        if m[1]:
            if tag == "a":
                links = max(0, links - 1)
            if tag in INLINE:
                continue
            end_block()
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
                names = stack[-1][1]
            continue
        if tag in HIDDEN:
            if not m[3].endswith("/") and tag not in unclosed:
                close = re.compile(rf"</{re.escape(tag)}\s*(?:>|\Z)", re.IGNORECASE).search(html, at)
                if close:
                    at = close.end()
                elif tag in _RAW:
                    at = size
                else:
                    unclosed.add(tag)
            text.append(" ")
            continue
        if tag in ("svg", "mtd"):
            text.append(" ")
        if tag == "a":
            links += 1
        if tag in INLINE:
            continue
        end_block()
        links = 0 if tag != "br" else links
        if tag in VOID:
            continue
        if tag in _ENDS_P and stack[-1][0] == "p" or tag == stack[-1][0] and tag in ("li", "td", "tr", "dd", "dt", "option"):
            stack.pop()
        own = {f"<{tag}"}
        for values in _NAMED.findall(m[3]):
            own.update(w for w in _WORD.findall("".join(values).lower()) if len(w) > 1)
        names = stack[-1][1] | own
        if tag not in _SHAPES or len(own) > 1:  # the nearest holder, apart from all others
            names = frozenset(n for n in names if n[:3] != "in ") | {f"in {n}" for n in own}
        stack.append((tag, names))
    end_block()
    return found


def _features(block: Block) -> set[str]:
    text = block.text
    letters, share = len(text), block.linked / len(text)
    return {
        *block.names,
        "always",
        f"length {min(int(np.log2(letters)), 9)}",
        f"links {'all' if share > 0.8 else 'some' if share > 0.2 else 'few'}",
        "ends a sentence" if text[-1] in ".!?:;…»”\"" else "open end",
        "sign" if text[0] in "©|·•»" else "no sign",
    }


class BlockField:
    """Linear-chain conditional random field with the labels 0 (other) and 1 (article)."""

    def __init__(self, pages: list[list[tuple[Block, int]]], rounds: int = 200, ridge: float = 0.003) -> None:
        seen = sorted({f for page in pages for block, _ in page for f in _features(block)})
        self.index = {f: i for i, f in enumerate(seen)}
        self.weights, self.moves = np.zeros(len(seen)), np.zeros((2, 2))
        self._fit([p for p in pages if p], rounds, ridge)

    def _fit(self, pages: list[list[tuple[Block, int]]], rounds: int, ridge: float) -> None:
        """Gradient ascent on the log likelihood; all pages advance together, block by block."""
        longest, total = max(map(len, pages)), sum(map(len, pages))
        rows = np.zeros((total, len(self.index)))
        place, label = np.full((len(pages), longest), -1), np.zeros((len(pages), longest), int)
        at = 0
        for p, page in enumerate(pages):
            for t, (block, is_article) in enumerate(page):
                rows[at, [self.index[f] for f in _features(block)]] = 1
                place[p, t], label[p, t] = at, is_article
                at += 1
        real = place >= 0
        true_rows = np.zeros(total)
        true_rows[place[real]] = label[real]
        pairs = real[:, 1:]
        true_moves = np.zeros((2, 2))
        np.add.at(true_moves, (label[:, :-1][pairs], label[:, 1:][pairs]), 1)
        speed = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(rounds):
            score = np.zeros((len(pages), longest, 2))
            score[..., 1][real] = (rows @ self.weights)[place[real]]
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1) + score[:, t]
                ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(self.moves + (score[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(real[:, t + 1, None], step, 0)
            norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
            chance = np.exp(ahead[..., 1] + back[..., 1] - norm[:, None])
            both = np.exp(
                ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None, :] - norm[:, None, None, None]
            )
            expected = np.zeros(total)
            expected[place[real]] = chance[real]
            slopes = (
                rows.T @ (true_rows - expected) / len(pages) - ridge * self.weights,
                (true_moves - both[pairs].sum(axis=0)) / len(pages) - ridge * self.moves,
            )
            for value, slope, fast in zip((self.weights, self.moves), slopes, speed):
                fast += slope**2
                value += 0.5 * slope / np.sqrt(fast + 1e-9)

    def article(self, page: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        if not page:
            return []
        known, weights = self.index.get, self.weights
        (m00, m01), (m10, m11) = self.moves.tolist()
        other = article = 0.0
        came: list[tuple[int, int]] = []
        for t, block in enumerate(page):
            score = sum(weights[i] for f in _features(block) if (i := known(f)) is not None)
            if t:
                came.append((int(article + m10 > other + m00), int(article + m11 > other + m01)))
                other, article = max(other + m00, article + m10), max(other + m01, article + m11) + score
            else:
                article = score
        label = int(article > other)
        labels = [label]
        for steps in reversed(came):
            label = steps[label]
            labels.append(label)
        return [bool(x) for x in reversed(labels)]

    def main_text(self, html: str) -> str:
        page = blocks(html)
        return " ".join(b.text for b, keep in zip(page, self.article(page)) if keep)


@cache
def trained_field() -> BlockField:
    """The field trained on the labelled pages, once per process."""
    return BlockField([
        [(block, int(ARTICLE_WORD in block.text.lower())) for block in blocks(html)] for html in labelled_pages()
    ])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Extract the main text of every whole page.

    Returns all columns of ``pages`` plus ``main_text``: the article's blocks
    in page order, joined by one space. Null, empty and text-free pages have
    an empty main text. An input column ``main_text`` is replaced.
    """
    trained = trained_field()

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([trained.main_text(h) if h else "" for h in texts], dtype="object")

    return pages.withColumn("main_text", F.pandas_udf(extract, "string")(F.col(html_col)))

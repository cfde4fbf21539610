"""The main text of web pages by a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks. Each block is described by the
tags, classes and ids above it and by its text; the field, trained on labelled
pages, scores the sequence of kept and dropped blocks, and the Viterbi path says
which blocks are the article.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracemill.llm.sample_pages import labelled_page

TRAINING_PAGES = 1500
EPOCHS = 4
SILENT = frozenset("head title script style noscript template textarea select option svg iframe object".split())
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
FORMULA = frozenset(
    "math maction maligngroup malignmark menclose merror mfenced mfrac mi mlabeledtr mmultiscripts mn mo mover mpadded "
    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
    "none semantics annotation annotation-xml".split())
INLINE = FORMULA | frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCKS = frozenset(["p"])
CLOSED_BY_THEMSELVES = frozenset("li dt dd td th tr option".split())
_NAME_PARTS = re.compile("[a-z]+")
_COMMENT_END = re.compile("--!?>|(?<=<!--)>|(?<=<!--)->")


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]


class Field(NamedTuple):
    weights: dict[str, float]   # evidence of a feature for the article
    steps: np.ndarray           # 2 x 2, from dropped or kept to dropped or kept


class _Reader(HTMLParser):
    """Collects the leaf blocks of a page; unclosed and stray tags are taken as browsers take them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.silent = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.above: tuple[tuple[str, tuple[str, ...]], ...] = ()
        self.blocks: list[Block] = []

    def finish(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append(Block(text, _describe(text, self.linked, self.above)))
        self.pieces, self.linked = [], 0

    def _close(self, place: int) -> None:
        self.silent -= sum(tag in SILENT for tag, _ in self.open[place:])
        del self.open[place:]

    def _end_head(self) -> None:
        """The end tag of a head may be missing: it ends before the first thing that cannot stand in it."""
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag not in INLINE and tag not in SILENT:
            self.finish()
            for place in range(len(self.open) - 1, -1, -1):
                name = self.open[place][0]
                if name in CLOSED_BY_BLOCKS or name == tag and tag in CLOSED_BY_THEMSELVES:
                    self._close(place)
                    break
                if name not in INLINE:
                    break
        elif tag == "br":
            self.pieces.append(" ")
        if tag in EMPTY:
            return
        names = tuple(part for key, value in attrs if key in ("class", "id", "role") and value
                      for part in _NAME_PARTS.findall(value.lower()))
        self.open.append((tag, names))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in SILENT:
            self.finish()
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self._close(place)
                break
            if tag in INLINE and self.open[place][0] not in INLINE:
                break

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment without an end hides the rest of the page."""
        end = _COMMENT_END.search(self.rawdata, i + 2)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """``<![...>`` is a comment up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self._end_head()
        if self.silent:
            return
        if not self.pieces:
            self.above = tuple(self.open)
        self.pieces.append(data)
        if any(tag == "a" for tag, _ in self.open):
            self.linked += len(data)


def _describe(text: str, linked: int, above: tuple[tuple[str, tuple[str, ...]], ...]) -> tuple[str, ...]:
    """Features of a block: its ancestors' tags and names, and the look of its text."""
    features = {"any"}
    for tag, names in above:
        if tag not in ("html", "body"):
            features.add("in:" + tag)
        features.update("name:" + name for name in names)
    outer = [tag for tag, _ in above if tag not in INLINE]
    features.add("leaf:" + (outer[-1] if outer else ""))
    words = text.count(" ") + 1
    features.add(f"words:{min(words.bit_length(), 6)}")
    features.add(f"links:{min(3, 4 * linked // len(text))}")
    features.add("ends:" + ("stop" if text[-1] in ".!?\"'”»…" else "open"))
    if "©" in text or "copyright" in text.lower():
        features.add("copyright")
    return tuple(sorted(features))


def read_blocks(html: str) -> list[Block]:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish()
    return reader.blocks


def _evidence(weights: dict[str, float], blocks: list[Block]) -> list[float]:
    return [sum(weights.get(name, 0.0) for name in block.features) for block in blocks]


def _expect(evidence: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each block to be kept, and expected numbers of each step, by the forward-backward sums."""
    n = len(evidence)
    levels = np.stack([np.zeros(n), evidence], 1)
    ahead, behind = levels.copy(), np.zeros((n, 2))
    for t in range(1, n):
        ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + steps, 0)
    for t in range(n - 2, -1, -1):
        behind[t] = np.logaddexp.reduce(steps + levels[t + 1] + behind[t + 1], 1)
    total = np.logaddexp.reduce(ahead[-1])
    pairs = np.exp(ahead[:-1, :, None] + steps + (levels[1:] + behind[1:])[:, None, :] - total).sum(0)
    return np.exp(ahead[:, 1] + behind[:, 1] - total), pairs


def train(pages: int = TRAINING_PAGES, seed: int = 11) -> Field:
    """Fit the field to invented pages whose article blocks are known, by stochastic gradient steps."""
    rng = random.Random(seed)
    known = []
    for _ in range(pages):
        page = labelled_page(rng)
        blocks = read_blocks(page.html)
        known.append((blocks, np.array([block.text in page.main for block in blocks], float)))
    weights: dict[str, float] = {}
    squares: Counter = Counter()
    steps, step_squares = np.zeros((2, 2)), np.full((2, 2), 1e-2)
    for _ in range(EPOCHS):
        rng.shuffle(known)
        for blocks, kept in known:
            if not blocks:
                continue
            chance, pairs = _expect(np.array(_evidence(weights, blocks)), steps)
            slopes: dict[str, float] = {}
            for block, error in zip(blocks, kept - chance):
                for name in block.features:
                    slopes[name] = slopes.get(name, 0.0) + error
            for name, slope in slopes.items():
                slope -= 1e-3 * weights.get(name, 0.0)
                squares[name] += slope * slope
                weights[name] = weights.get(name, 0.0) + 0.3 * slope / (squares[name] + 1e-2) ** 0.5
            seen = np.zeros((2, 2))
            np.add.at(seen, (kept[:-1].astype(int), kept[1:].astype(int)), 1)
            slope = seen - pairs
            step_squares += slope ** 2
            steps = steps + 0.3 * slope / np.sqrt(step_squares)
    return Field({name: float(weight) for name, weight in weights.items()}, steps)


def kept_blocks(field: Field, blocks: list[Block]) -> list[bool]:
    """The most likely sequence of kept and dropped blocks."""
    (stay_out, enter), (leave, stay_in) = field.steps.tolist()
    out, inside, back = 0.0, 0.0, []
    for level in _evidence(field.weights, blocks):
        from_inside = (inside + leave > out + stay_out, inside + stay_in > out + enter)
        out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + level
        back.append(from_inside)
    state, kept = inside > out, []
    for choice in reversed(back):
        kept.append(state)
        state = choice[state]
    return kept[::-1]


def article_text(field: Field, html: str) -> str:
    blocks = read_blocks(html)
    return "\n".join(block.text for block, kept in zip(blocks, kept_blocks(field, blocks)) if kept)


def extract_articles(pages: DataFrame, field: Field | None = None) -> DataFrame:
    """Main text of every page (page_id, url, html): page_id, url, text, n_chars.

    The text holds the article's blocks in page order, one on each line, with
    character references decoded and white space inside a block as one space. It
    is empty for a page without article text, without html or with null html.
    Rows that repeat a page each get a row. Other columns are not read.
    """
    field = field or train()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article_text(field, html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")

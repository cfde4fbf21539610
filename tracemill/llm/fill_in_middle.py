"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut into prefix, middle and suffix at line ends. The cuts are found on
eight bytes at a time: the UTF-8 bytes of many texts are viewed as 64-bit
words, arithmetic on a word sets a mark in each byte that ends a line, and the marks
per word are counted and summed up. The k-th line end is then a search in
these sums and a selection among the marks of one word. The same marks on bytes that
begin a character turn places in bytes into places in characters.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.wordhash import utf8_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
CHANGED = 100           # percent of the documents that are rearranged
SUFFIX_FIRST = 50       # percent of those whose suffix comes first
_CUT = "struct<n:bigint, form:string, prefix_chars:bigint, middle_chars:bigint>"
_EACH = np.uint64(0x0101010101010101)
_LOW, _HIGH = _EACH * np.uint64(0x7F), _EACH * np.uint64(0x80)


def line_end_marks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that is a line feed."""
    other = words ^ (_EACH * np.uint64(0x0A))
    return ~(((other & _LOW) + _LOW) | other | _LOW)


def character_marks(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that begins a character, as all do but 10xxxxxx."""
    return (~words | (words << np.uint64(1))) & _HIGH


class Marks:
    """Marked bytes of a run of words, countable up to a byte and findable by number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.sums = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, places: np.ndarray) -> np.ndarray:
        """Number of marked bytes before each place."""
        word, rest = places >> 3, (places & 7).astype(np.uint64)
        inside = self.marks[word] & ((np.uint64(1) << (rest * np.uint64(8))) - np.uint64(1))
        return self.sums[word] + np.bitwise_count(inside)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Place of the marked byte of each number, counted from 0."""
        word = np.searchsorted(self.sums, numbers, "right") - 1
        marks, skip = self.marks[word], numbers - self.sums[word]
        for k in range(7):
            marks = np.where(skip > k, marks & (marks - np.uint64(1)), marks)
        lowest = marks & (~marks + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def _cut_chunk(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines, characters before the middle and characters in the middle of each text."""
    words = np.zeros(len(data) // 8 + 1, np.uint64)
    words.view(np.uint8)[:len(data)] = data
    ends, characters = Marks(line_end_marks(words)), Marks(character_marks(words))
    start, stop = offsets[:-1], offsets[1:]
    before, after = ends.before(start), ends.before(stop)
    closed = np.zeros(len(start), bool)
    some = stop > start
    closed[some] = data[stop[some] - 1] == 0x0A
    lines = after - before + (some & ~closed)
    cuts = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1)
    places = np.repeat(start[:, None], 2, axis=1)
    last = cuts > (after - before)[:, None]     # behind a last line without a line feed
    inner = (cuts > 0) & ~last
    places[last] = np.repeat(stop[:, None], 2, axis=1)[last]
    places[inner] = ends.find((before[:, None] + cuts - 1)[inner]) + 1
    first, second = characters.before(places[:, 0]), characters.before(places[:, 1])
    return lines, first - characters.before(start), second - first


def _cuts(seed: int, changed: int, suffix_first: int):
    def cut(docs: pa.Array, texts: pa.Array) -> pa.Array:
        digests = [hashlib.sha256(f"{seed}:{'' if doc is None else doc}".encode()).digest() for doc in docs.to_pylist()]
        draws = np.frombuffer(b"".join(digests), ">u4").reshape(-1, 8)[:, :4].astype(np.int64)
        parts = [_cut_chunk(data, offsets, draws[row:row + len(offsets) - 1]) for row, data, offsets in utf8_chunks(texts)]
        lines, prefix, middle = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
        plain = (lines == 0) | (draws[:, 2] % 100 >= changed)
        for mark in (PREFIX, SUFFIX, MIDDLE):
            plain |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
        form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < suffix_first, "spm", "psm"))
        return pa.StructArray.from_arrays(
            [pa.array(lines), pa.array(form.tolist(), pa.string()), pa.array(prefix, mask=plain), pa.array(middle, mask=plain)],
            ["n", "form", "prefix_chars", "middle_chars"])
    return cut


def fill_in_middle(docs: DataFrame, seed: int = SEED, changed: int = CHANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per row of ``docs``: doc_id, n (lines), form, prefix_chars, middle_chars, output.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``: the unchanged
    text, if it is empty or null, contains one of the three marks, or is drawn to stay. All draws depend
    on the seed and doc_id only, so rows that repeat a doc_id and text have the same output; a null
    doc_id counts as an empty one. Lines end at line feeds. Other columns of ``docs`` are not read.
    """
    cut = F.arrow_udf(_cuts(seed, changed, suffix_first), _CUT)
    text, first = F.coalesce("text", F.lit("")), F.col("prefix_chars")
    rest = (first + F.col("middle_chars") + 1).cast("int")
    prefix, middle = F.substr(text, F.lit(1), first.cast("int")), F.substr(
        text, (first + 1).cast("int"), F.col("middle_chars").cast("int"))
    suffix = F.substr(text, rest)
    output = F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)).when(
        F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(text)
    return docs.select("doc_id", "text", cut(F.col("doc_id"), F.col("text")).alias("cut")).select(
        "doc_id", "text", "cut.*").select("doc_id", "n", "form", "prefix_chars", "middle_chars", output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    def parts(second: str) -> tuple[Column, Column, Column]:
        left = F.substr(output, F.lit(len(PREFIX) + 1))
        one = F.substring_index(left, second, 1)
        left = F.substr(left, F.length(one) + len(second) + 1)
        two = F.substring_index(left, MIDDLE, 1)
        return one, two, F.substr(left, F.length(two) + len(MIDDLE) + 1)
    prefix, suffix, middle = parts(SUFFIX)
    behind, front, inner = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(
        form == "spm", F.concat(front, inner, behind)).otherwise(output)

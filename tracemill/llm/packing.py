"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents become pieces of at most the sequence length. Piece lengths and the
gaps of open sequences are integers up to that length, so the matching works on
length classes: a sweep from the longest class down sends every class to its
successor among the gaps (the smallest gap that holds it), ranks within a class
decide which of its pieces get the contested gaps, the gaps shrink, and the rest
sweeps on until every piece has a place. The plan is a table of rank ranges, as
large for any corpus; the pieces find their places in it on the executors.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

SEQUENCE_TOKENS = 2048
RANK_BUCKETS = 256
WORD_CACHE = 1_000_000

_GAPS = str.maketrans("\t\n\r", "   ")
_PLAIN = re.compile("[!-;=-~À-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts through a tokenizer that drops white space, each distinct word encoded once.

    White space always ends a token of such a tokenizer, so the ids of a text are
    those of its words in a row. Words of plain Latin letters, digits and signs
    are cut further into the parts that the tokenizer encodes on their own, since
    far fewer parts are distinct than words.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[ends] = True

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        known = self.parts
        pieces = [_PARTS.findall(w.lower()) for w in plain]
        new = list({p for parts in pieces for p in parts if p not in known})
        if new:
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(self.closes[ids]) + 1
            if len(cuts) == len(new):
                data, begin = ids.tobytes(), 0
                for part, end in zip(new, (cuts * 4).tolist()):
                    known[part] = data[begin:end]
                    begin = end
            else:
                for part in new:
                    known[part] = self._whole(part)
        for word, parts in zip(plain, pieces):
            self.words[word] = known[parts[0]] if len(parts) == 1 else b"".join([known[p] for p in parts])
        for word in words:
            if word not in self.words:
                self.words[word] = self._whole(word)

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.words) > WORD_CACHE:
            self.words = {}
        if len(self.parts) > WORD_CACHE:
            self.parts = {}
        split = [text.translate(_GAPS).split(" ") if "\t" in text or "\r" in text else
                 text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.words)
        if new:
            self._learn(list(new))
        ids_of = self.words.__getitem__
        for words in split:
            yield b"".join(map(ids_of, words))


def token_pieces(path: str, length: int):
    """Arrow function from (doc_id, text) to the pieces of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if path not in _encoders:  # a worker keeps its words from task to task
            _encoders[path] = WordEncoder(path)
        encoder = _encoders[path]
        gc.disable()  # the kept words form no cycles, and there are too many to look through again and again
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                row, piece, start, size, crc = [], [], [], [], []
                for k, ids in enumerate(encoder.encode(part.column("text").fill_null("").to_pylist())):
                    ids += b"\0\0\0\0"
                    for n, at in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[at:at + 4 * length]
                        row.append(k)
                        piece.append(n)
                        start.append(n * length)
                        size.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): where the pieces of each length go.

    ``counts`` has the number of pieces of each length. The pieces of a length
    with ranks from one row's first rank up to the next row's go to consecutive
    sequences, all at the row's offset.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # runs (first sequence, number) by gap
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank, gap = counts[length], 0, length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                # nothing fits: open as many sequences as these pieces fill, each met again by the next sweep
                number = -(-left // (capacity // length))
                gaps[capacity].append((opened, number))
                opened += number
                gap = length
                continue
            first, number = gaps[gap].pop()
            take = min(left, number)
            if take < number:
                gaps[gap].append((first + take, number - take))
            plan.append((length, rank, first, capacity - gap))
            gaps[gap - length].append((first, take))
            left -= take
            rank += take
            gap = min(gap, max(length, gap - length))
    return np.array(plan, np.int64).reshape(-1, 4)


def _place(plan: np.ndarray):
    """Arrow function adding sequence_id and offset to ranked pieces."""
    keys = plan[:, 0] << 48 | plan[:, 1]
    order = np.argsort(keys)
    keys, plan = keys[order], plan[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() << 48 | rank, "right") - 1
            places = [pa.array(plan[at, 2] + rank - plan[at, 1]), pa.array(plan[at, 3])]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + places,
                                             batch.schema.names[:-1] + ["sequence_id", "offset"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places of all documents in as few sequences of at most ``capacity`` tokens as best fit finds.

    ``tokenizer`` is the file of a ``tokenizers`` vocabulary that drops white
    space and marks word ends. A document's tokens are its ids followed by id 0;
    null and empty texts are the single id 0. Only documents longer than a
    sequence are cut, into pieces of ``capacity`` and a rest.

    One row per piece: doc_id, piece (from 0), start (tokens of the document
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), sequence_id, offset. The pieces of a sequence follow each other
    without gaps from offset 0. Rows that repeat a doc_id or have none are packed
    like any other. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(spark, docs.select("doc_id", "text").mapInArrow(
        token_pieces(tokenizer, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    # ranks within a length, counted in buckets so that a common length is spread over many tasks
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_BUCKETS)))
    buckets = pieces.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in buckets.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = F.sum("n").over(Window.partitionBy("length").orderBy("bucket")) - F.col("n")
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = pieces.withColumn("own", own).join(
        buckets.select("length", "bucket", before.alias("before")), ["length", "bucket"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own")).alias("rank"))
    return ranked.mapInArrow(
        _place(best_fit_plan(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

"""Lines that repeat across documents, found by one ordered pass over line hashes.

Every line long enough to count becomes a 128-bit hash with its document and
position. The hashes are dealt by range and sorted by hash, document (largest
first) and position, so a task streams over each key with its first document
in front and marks the lines of all later ones. A key that fills a large part of
the corpus spreads over many ranges: what a range can't tell about its first
and last key alone, at most the lines of a few documents, is settled together.
Per document only a compressed bitmap of the lines to keep is returned; texts
are read again to apply it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SPACE = b" \t\n\x0b\x0c\r"
_ROWS = 1 << 17
_COLUMNS = ["high", "low", "doc", "copy", "position"]
_DOC, _POSITION = 2, 4
_SCHEMA = ", ".join(f"{name} long" for name in _COLUMNS)


def _batch(rows: np.ndarray, keyed: bool = True) -> pa.RecordBatch:
    hidden = None if keyed else np.ones(len(rows), bool)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[:, k]), mask=hidden if k < 2 else None)
                                       for k in range(len(_COLUMNS))], _COLUMNS)


def _line_keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(doc, copy, text) to one row per line of at least ``min_chars`` characters."""
        digests: list[bytes] = []
        places: list[tuple[int, int, int]] = []

        def flush() -> pa.RecordBatch:
            rows = np.hstack([np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2), np.array(places, np.int64)])
            digests.clear()
            places.clear()
            return _batch(rows)

        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for doc, copy, text in zip(batch.column("doc").to_pylist(), batch.column("copy").to_pylist(), texts):
                for position, line in enumerate((text.as_py() or b"").split(b"\n")):
                    key = line.strip(SPACE).lower()
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
                        digests.append(hashlib.blake2b(key, digest_size=16).digest())
                        places.append((doc, copy, position))
                        if len(places) >= _ROWS:
                            yield flush()
        if places:
            yield flush()

    return run


def _places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For sorted rows: number of the key, place of the document within it, documents of the key, new document."""
    new_key = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))
    new_doc = new_key | np.append(True, rows[1:, _DOC] != rows[:-1, _DOC])
    key, first = np.cumsum(new_key) - 1, np.flatnonzero(new_key)
    place = np.cumsum(new_doc) - np.cumsum(new_doc)[first][key]
    documents = np.append(place[first[1:] - 1], place[-1]) + 1
    return key, place, documents[key], new_doc


def _later_documents(min_documents: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted keys to the lines to drop (without their key), and what stays open of the first and last key.

        Of a key seen in enough documents, the lines of all but the first
        document go, whatever other ranges hold. Open are the lines of the first
        document, or of all while there are too few; further documents are then
        known by one row without a position.
        """
        held, within_first = np.zeros((0, len(_COLUMNS)), np.int64), True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.vstack([held, np.column_stack([batch.column(c).to_numpy() for c in _COLUMNS])])
            key, place, documents, new_doc = _places(rows)
            enough = documents >= min_documents
            yield _batch(rows[enough & (place > 0) & (rows[:, _POSITION] >= 0)], keyed=False)
            witness = enough & (place > 0) & (place < min_documents) & new_doc
            rows[witness, _POSITION] = -1
            unsettled = witness | ~enough | (place == 0)
            if within_first and key[-1] > 0:
                yield _batch(rows[unsettled & (key == 0)])
                within_first = False
            held = rows[unsettled & (key == key[-1])]
        if len(held):
            yield _batch(held)

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for dropped in batch.column("dropped"):
            dropped = dropped.values.to_numpy()
            keep = np.ones((dropped.max() // 8 + 1) * 8, bool)
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("copy"), pa.array(packed, pa.binary())],
                                         ["doc", "copy", "keep"])


def _identity() -> list[Column]:
    """Documents without an id count as one, smaller than all others; rows that share an id are told apart by text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("copy")]


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc, copy, keep) of every document that loses lines; ``keep`` is a compressed bitmap, one bit per line.

    Lines are equal when they are so without white space at both ends and with
    A-Z as a-z. A line of at least ``min_chars`` characters found in at
    least ``min_documents`` documents stays only in the one with the largest doc_id,
    there as often as it occurs. Lines behind the end of a bitmap stay.
    """
    spark = docs.sparkSession
    keys = cut_lineage(spark, docs.select(*_identity(), "text").mapInArrow(_line_keys(min_chars), _SCHEMA))
    order = ["high", "low", F.desc("doc"), "copy", "position"]
    found = cut_lineage(spark, keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _later_documents(min_documents), _SCHEMA))
    unsettled = found.filter("high is not null")
    known = unsettled.groupBy("high", "low").agg(F.max("doc").alias("first"), F.count_distinct("doc").alias("documents"))
    settled = unsettled.join(known.filter(F.col("documents") >= min_documents), ["high", "low"]).filter(
        "doc < first and position >= 0")
    dropped = found.filter("high is null").unionByName(settled.select(*_COLUMNS)).groupBy("doc", "copy").agg(
        F.collect_list("position").alias("dropped"))
    return dropped.mapInArrow(_bitmaps, "doc long, copy long, keep binary")


def _keep_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, gone = [], [], []
        for text, keep in zip(batch.column("text").cast(pa.large_binary()), batch.column("keep")):
            text = text.as_py() or b""
            size, lost = text.count(b"\n") + 1, 0
            if keep.is_valid:
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[:size]
                lines = text.split(b"\n")
                text = b"\n".join([line for line, stays in zip(lines, bits.tolist()) if stays] + lines[len(bits):])
                lost = len(bits) - int(bits.sum())
            texts.append(text)
            sizes.append(size)
            gone.append(lost)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document without the lines that ``repeated_line_bitmaps`` drops: doc_id, n_lines, n_dropped, text.

    n_lines counts the lines before; a null or empty text is one empty line. Each row of ``docs`` gives a row,
    repeated ones too. Other columns of ``docs`` are not read.
    """
    docs = docs.select("doc_id", "text")
    keep = repeated_line_bitmaps(docs, min_chars, min_documents)
    return docs.select("*", *_identity()).join(keep, ["doc", "copy"], "left").select("doc_id", "text", "keep").mapInArrow(
        _keep_lines, "doc_id long, n_lines long, n_dropped long, text string")

"""Exact copies by deterministic block naming.

Texts that can be equal meet in one place: rows are dealt by a hash of the whole
text. There the texts are cut into blocks of a fixed size, the distinct blocks
are sorted and each gets its rank as an integer name, and then adjacent pairs
of names are named again and again until every text has a single name. Names
stand for content, not for a hash of it, so two texts share a name only if
they are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

BLOCK_BYTES = 4096
CHUNK_BYTES = 16 << 20
_NO_ID = np.iinfo(np.int64).min
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32


def fold_case(texts: pa.Array) -> pa.Array:
    """The texts with A-Z as a-z and nothing else changed; null is empty."""
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    data = pa.py_buffer(_FOLD[np.frombuffer(data, np.uint8)])
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, data], offset=texts.offset)


def name_texts(texts: pa.Array) -> np.ndarray:
    """An integer for every text, the same for two texts exactly if they are equal."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    counts = np.maximum(1, -(-np.diff(offsets) // BLOCK_BYTES))
    first = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    cuts = np.append(np.repeat(offsets[:-1], counts) + place * BLOCK_BYTES, offsets[-1])
    blocks = pa.Array.from_buffers(pa.large_binary(), len(place), [None, pa.py_buffer(cuts), data or pa.py_buffer(b"")])
    coded = blocks.dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    names = rank[coded.indices.to_numpy()]
    while counts.max() > 1:
        # the missing partner of a text's last block is 0, real names count from 1
        pairs = (counts + 1) // 2
        ends = np.concatenate([[0], np.cumsum(pairs)])
        left = np.arange(ends[-1]) * 2 - np.repeat(2 * ends[:-1] - first[:-1], pairs)
        right = np.where(left + 1 < np.repeat(first[1:], pairs), names[np.minimum(left + 1, len(names) - 1)] + 1, 0)
        names = np.unique((names[left] + 1) * (names.max() + 2) + right, return_inverse=True)[1]
        counts, first = pairs, ends
    return names


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; equal texts of a batch share a group, whose first row alone carries the text."""
    group = TaskContext.get().partitionId() << 40
    for batch in batches:
        coded = fold_case(batch.column("text")).dictionary_encode()
        index = coded.indices.to_numpy()
        ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        digests = [hashlib.sha256(x.as_buffer()).hexdigest() for x in coded.dictionary]
        order = np.lexsort((-np.arange(len(ids)), ids, index))
        top = order[np.append(index[order][1:] != index[order][:-1], True)] if len(ids) else order
        texts = np.full(len(ids), -1)
        texts[top] = index[top]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(group + index.astype(np.int64)),
             pa.array(digests, pa.string()).take(coded.indices),
             pa.array(np.bincount(index, minlength=len(digests))[index]),
             coded.dictionary.cast(pa.large_string()).take(pa.array(texts, mask=texts < 0)).cast(pa.string())],
            ["doc_id", "group", "text_sha256", "members", "text"])
        group += len(digests)


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by text hash to (group, row that stays, its group, size) of each group's text."""
    held: list[pa.RecordBatch] = []

    def named(rows: pa.RecordBatch) -> pa.RecordBatch:
        names = name_texts(rows.column("text").cast(pa.large_string()))
        ids, groups = rows.column("doc_id").fill_null(_NO_ID).to_numpy(), rows.column("group").to_numpy()
        size = np.zeros(names.max() + 1, np.int64)
        np.add.at(size, names, rows.column("members").to_numpy())
        order = np.lexsort((-groups, ids, names))
        top = np.empty(len(size), np.int64)
        top[names[order]] = order
        keep = ids[top[names]]
        return pa.RecordBatch.from_arrays(
            [pa.array(groups), pa.array(keep, mask=keep == _NO_ID), pa.array(groups[top[names]]), pa.array(size[names])],
            ["group", "keep_id", "keep_group", "group_size"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(x.nbytes for x in held) >= CHUNK_BYTES:
            rows = pa.concat_batches(held)
            hashes = rows.column("text_hash").to_numpy()
            last = int(np.searchsorted(hashes, hashes[-1]))
            if last:
                yield named(rows.slice(0, last))
            held = [rows.slice(last)]
    if held:
        yield named(pa.concat_batches(held))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    Of equal texts the row with the largest doc_id is kept (a null doc_id is the
    smallest; of rows that repeat the largest doc_id, one is kept). text_sha256
    is the hexadecimal digest of the lower-cased text. Other columns of ``docs``
    are not read.

    Each task first gathers its own equal texts and sends one copy on, so a text
    that fills a large part of the corpus reaches its place once per batch.
    """
    spark = docs.sparkSession
    rows = cut_lineage(spark, docs.select("doc_id", "text").mapInArrow(
        _gather, "doc_id long, group long, text_sha256 string, members long, text string"))
    texts = rows.filter("text is not null").select("doc_id", "group", "members", "text",
                                                   F.xxhash64("text").alias("text_hash"))
    named = texts.repartition("text_hash").sortWithinPartitions("text_hash").mapInArrow(
        _name, "group long, keep_id long, keep_group long, group_size long")
    top = F.col("text").isNotNull().alias("top")
    return rows.select("doc_id", "group", "text_sha256", top).join(named, "group").select(
        "doc_id", "keep_id", "group_size", (F.col("top") & (F.col("group") == F.col("keep_group"))).alias("kept"),
        "text_sha256")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns, whatever their names."""
    again, kept_id, digest = (free_name(docs, name) for name in ("again", "kept_id", "digest"))
    kept = exact_copies(docs).filter("kept").select(F.col("doc_id").alias(kept_id), F.col("text_sha256").alias(digest))
    # stored, so that Spark knows its size and moves the documents for it only where many ids repeat
    repeated = cut_lineage(docs.sparkSession, docs.groupBy(F.col("doc_id").alias(again)).agg(F.count("*").alias("n")).filter(
        "n > 1").select(again))
    same_id = F.col("doc_id").eqNullSafe(F.col(again))
    once = docs.join(repeated, same_id, "left_anti").join(
        kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
    # rows that share their doc_id are told apart by their text
    own = F.sha2(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), 256)
    marked = docs.join(repeated, same_id, "left_semi").select(F.struct("*").alias("row"), own.alias("own"))
    several = marked.groupBy(F.col("row.doc_id").alias("id"), "own").agg(F.first("row").alias("row"))
    several = several.join(kept, F.col("id").eqNullSafe(F.col(kept_id)) & (F.col("own") == F.col(digest)), "left_semi")
    return once.unionByName(several.select("row.*"))

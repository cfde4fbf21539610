"""Resampling of a corpus towards the word distribution of target texts.

Word features fall into a fixed number of buckets. How much more often a bucket
occurs in the target than in the corpus is its gain, and a document weighs the
mean gain of its features. Adding Gumbel noise to the weights turns the draw
without replacement into a search for the highest scores. The lowest score
that still wins is found by distributed quickselect: random pivots, exact
counts of the keys before and equal to each, and the next search only between
the two pivots around the wanted place. Only the winners are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

BUCKETS = 10_000
LONGEST = 1             # words of the longest feature
MIN_WORDS = 20          # shorter documents are not drawn
SHARE = 10              # percent of the other documents that are drawn
SEED = 2024
PIVOTS = 15
_SLICE = 1 << 20
_CACHED = 1 << 20
_ROW_BITS = 33          # of an increasing id: the place in its partition

# letters and digits, with A-Z as a-z, and every byte outside ASCII; all else separates words
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).replace(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class _Buckets(dict):
    """Bucket of each feature, remembered for the frequent ones."""

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _CACHED:
            self.clear()
        self[feature] = bucket = zlib.crc32(feature) % BUCKETS
        return bucket


def _features(text: bytes, longest: int, buckets: _Buckets) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, buckets of all features) of a text, slice by slice."""
    text, start, before = text.translate(_WORD_BYTES), 0, []
    while start < len(text):
        end = text.find(b" ", start + _SLICE)
        end = len(text) if end < 0 else end
        new = text[start:end].split()
        words, start = before + new, end
        features = new if longest == 1 else new + [
            b" ".join(words[k - size + 1:k + 1]) for size in range(2, longest + 1)
            for k in range(max(size - 1, len(before)), len(words))]
        yield len(new), np.fromiter(map(buckets.__getitem__, features), np.int64, len(features))
        before = words[len(words) - min(longest - 1, len(words)):]


def bucket_counts(texts: DataFrame, longest: int = LONGEST) -> np.ndarray:
    """How often the features of all texts fall into each bucket; one small array, whatever the size of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, buckets = np.zeros(BUCKETS, np.int64), _Buckets()
        for batch in batches:
            for text in batch.column("text").cast(pa.large_binary()):
                for _, found in _features(text.as_py() or b"", longest, buckets):
                    total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    whole, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * whole / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = _Buckets()
        for batch in batches:
            words, features, weights = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                n = size = total = 0
                for new, found in _features(text.as_py() or b"", longest, buckets):
                    n, size, total = n + new, size + len(found), total + int(gains[found].sum())
                words.append(n)
                features.append(size)
                weights.append(total // size if size else 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (words, features, weights))],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the document's id."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    return F.floor(F.lit(-1000.0) * F.ln(-F.ln(even)))


def _compare(key: tuple[int, int]) -> tuple[Column, Column]:
    """Whether a row comes before the key, and whether it equals it."""
    order, doc = F.col("order"), F.col("doc")
    return (order < key[0]) | ((order == key[0]) & (doc < key[1])), (order == key[0]) & (doc == key[1])


def select_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th smallest (order, doc) of ``keys``, counted from 1, repeated keys included; k must not exceed their number.

    Each step takes random keys as pivots and counts exactly, so it ends for any distribution of the keys; the driver
    sees only the pivots and their counts.
    """
    step = 0
    while True:
        step += 1
        pivots = sorted({tuple(row) for row in keys.orderBy(F.xxhash64("order", "doc", F.lit(step))).limit(PIVOTS).collect()})
        tests = [_compare(p) for p in pivots]
        counts = keys.agg(*[F.count_if(test) for pair in tests for test in pair]).first()
        low = high = None
        skipped = 0
        for n, pivot in enumerate(pivots):
            before, equal = counts[2 * n], counts[2 * n + 1]
            if before < k <= before + equal:
                return pivot
            if before >= k:
                high = tests[n][0] if high is None else high
            else:
                low, skipped = ~(tests[n][0] | tests[n][1]), before + equal
        for bound in (low, high):
            keys = keys if bound is None else keys.filter(bound)
        k -= skipped


def resample(docs: DataFrame, target: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS,
             longest: int = LONGEST, seed: int = SEED) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_features, weight, score and rank, null for documents not drawn.

    Drawn are ``share`` percent, rounded down, of the documents with at least ``min_words`` words: those of the
    highest scores, ties to the smaller doc_id (a null one comes last). Rows that repeat a doc_id each take part; equal
    ones are drawn in any order. A text without words, null or empty, has weight 0. If the target has no
    words, rare features of the corpus gain most. Other columns of both tables are not read.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = cut_lineage(spark, docs.select("doc_id", "text").mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + _noise(seed)).withColumn("order", -F.col("score")).withColumn(
        "doc", F.coalesce("doc_id", F.lit((1 << 63) - 1))))
    large = F.col("n_words") >= min_words
    k = scored.filter(large).count() * share // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    before, equal = _compare(select_key(scored.filter(large).select("order", "doc"), k))
    wins = large & (before | equal)
    ordered = cut_lineage(spark, scored.filter(wins).repartitionByRange("order", "doc").sortWithinPartitions(
        "order", "doc").select(*columns, F.monotonically_increasing_id().alias("place")))
    part = F.shiftright("place", _ROW_BITS)
    # one row per partition of the winners
    sizes = ordered.groupBy(part.alias("part")).count().withColumn("first", F.expr(
        "sum(count) over (order by part) - count + 1")).drop("count")
    rank = F.col("first") + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    drawn = ordered.withColumn("part", part).join(sizes, "part").select(*columns, F.when(rank <= k, rank).alias("rank"))
    return drawn.unionByName(scored.filter(~wins).select(*columns, F.lit(None).cast("long").alias("rank")))

"""Scoring text with a hashed maximum-entropy language model.

The probability of a word is that of its class given the two words before it,
times that of the word within its class, which also depends on the actual words
before it (see ``word_contexts``). Frequent words are classes of their own; the rest
fall into classes by their first letters, with room in each class for words never
seen. Classes are predicted by a softmax over hashed features: the word before,
the word before that (a skip) and both together. Counts of the whole training
text are gathered once; gradient updates then run over the counts on the
executors. Texts are scored in numpy batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.word_contexts import find_features, sum_changes
from tracemill.llm.wordhash import _BYTE_CODE, find_words, hash_words, mix, utf8_chunks
from tracemill.session import cut_lineage

CLASSES = 128           # the end of a text, OWN frequent words and classes of rarer words
OWN = 95
SHAPES = CLASSES - OWN - 1
FEATURES = 4096         # hashed pairs of preceding words, beside 2 * CLASSES single ones
UPDATES = 6
ADDED = 0.1             # to every word's count
KNOWN_WORDS = 1 << 18   # counts that every task keeps at hand; the others are joined
GROUPS = 1 << 13        # of the other words of each class, as targets of the words before them
END = np.uint64(0x5851F42D4C957F2D)

_pairs = np.arange(CLASSES * CLASSES, dtype=np.uint64)
#: The features of each pair of preceding classes (the last one first).
CONTEXT_FEATURES = np.stack([_pairs // np.uint64(CLASSES), np.uint64(CLASSES) + _pairs % np.uint64(CLASSES),
                             np.uint64(2 * CLASSES) + (mix(_pairs + np.uint64(1)) >> np.uint64(52))], 1).astype(np.int64)


class Tokens(NamedTuple):
    words: np.ndarray       # hashes, the end of each text included
    shapes: np.ndarray      # class by first letters
    bounds: np.ndarray      # tokens before each text


class Vocabulary(NamedTuple):
    own: np.ndarray         # sorted hashes of words that are classes of their own
    own_class: np.ndarray
    known: np.ndarray       # sorted hashes of frequent words
    known_count: np.ndarray
    tokens: int             # in the training text
    words: int              # distinct among them
    plain: np.ndarray       # share in its class of each known word, then of each group of other words
    room: np.ndarray        # of each class: its count with all that is added, in log10; 0 for single words


def read_tokens(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    """Yield (first row, tokens) for runs of whole texts; null is empty."""
    for row, data, offsets in utf8_chunks(texts):
        starts, bounds = find_words(data, offsets)
        size = len(starts) + len(bounds) - 1
        ends = bounds[1:] + np.arange(len(bounds) - 1)
        is_word = np.ones(size, bool)
        is_word[ends] = False
        words, shapes = np.full(size, END), np.zeros(size, np.int64)
        if len(starts):
            words[is_word] = hash_words(data, starts)
            second = _BYTE_CODE[data[np.minimum(starts + 1, len(data) - 1)]]
            last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
            second[last[np.isin(starts[last] + 1, offsets)]] = 0  # a single letter at the end of a text
            letters = _BYTE_CODE[data[starts]] * np.uint64(3) + second
            shapes[is_word] = OWN + 1 + (mix(letters) >> np.uint64(32)) % np.uint64(SHAPES)
        yield row, Tokens(words, shapes, np.append(0, ends + 1))


def _find(names: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word in sorted ``names``, -1 where it is missing."""
    if not len(names):
        return np.full(len(words), -1)
    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
    return np.where(names[at] == words, at, -1)


def _classes(vocabulary: Vocabulary, tokens: Tokens) -> np.ndarray:
    at = _find(vocabulary.own, tokens.words)
    return np.where(at >= 0, vocabulary.own_class[at] if len(vocabulary.own) else 0, tokens.shapes)


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The pair of classes before each token; before a text stand ends of texts."""
    last, skip = np.zeros((2, len(classes)), np.int64)
    last[1:], skip[2:] = classes[:-1], classes[:-2]
    last[bounds[:-1]] = 0
    skip[bounds[:-1]] = 0
    second = bounds[:-1] + 1
    skip[second[second < bounds[1:]]] = 0
    return last * CLASSES + skip


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held = [tokens for _, tokens in read_tokens(batch.column("text"))]
        if held:
            words, first, count = np.unique(np.concatenate([t.words for t in held]), return_index=True, return_counts=True)
            shapes = np.concatenate([t.shapes for t in held])[first]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(shapes), pa.array(count)],
                                             ["word", "shape", "count"])


def _count_contexts(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for _, tokens in read_tokens(batch.column("text")):
                classes = _classes(vocabulary, tokens)
                keys, count = np.unique(_contexts(classes, tokens.bounds) * CLASSES + classes, return_counts=True)
                total[keys] += count
        keys = np.flatnonzero(total)
        for part in np.array_split(keys, len(keys) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["event", "count"])
    return run


def _shared_features(vocabulary: Vocabulary, tokens: Tokens, classes: np.ndarray,
                     known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens share their class with other words, and the features of those."""
    shared = classes > OWN
    groups = KNOWN_WORDS + (classes - OWN - 1) * GROUPS + (tokens.words % np.uint64(GROUPS)).astype(np.int64)
    targets = np.where(known >= 0, known, groups)
    return shared, find_features(tokens.words, classes, ~shared, np.where(shared, targets, 0), tokens.bounds, END)[shared]


def _read_features(vocabulary: Vocabulary):
    def read(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for row, tokens in read_tokens(texts):
            shared, features = _shared_features(vocabulary, tokens, _classes(vocabulary, tokens),
                                                _find(vocabulary.known, tokens.words))
            yield row, features, np.cumsum(np.append(0, shared))[tokens.bounds]
    return read


def _log_softmax(levels: np.ndarray) -> np.ndarray:
    levels = levels - levels.max(1, keepdims=True)
    return levels - np.log(np.exp(levels).sum(1, keepdims=True))


def _slopes(weights: np.ndarray):
    """Arrow function from counted events to the gradient and the expected counts, summed over the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CLASSES ** 2, CLASSES), np.float32)
        for batch in batches:
            counts.reshape(-1)[batch.column("event").to_numpy()] += batch.column("count").to_numpy()
        seen = np.flatnonzero(counts.any(1))
        features, counts = CONTEXT_FEATURES[seen], counts[seen]
        expected = np.exp(_log_softmax(weights[features].sum(1))) * counts.sum(1, keepdims=True)
        out = np.zeros((2,) + weights.shape, np.float32)
        for k in range(features.shape[1]):
            np.add.at(out[0], features[:, k], counts - expected)
            np.add.at(out[1], features[:, k], expected)
        used = np.flatnonzero(out[1].any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([x.tobytes() for x in out[0][used]], pa.binary()),
                                          pa.array([x.tobytes() for x in out[1][used]], pa.binary())],
                                         ["feature", "slope", "expected"])
    return run


def fit_classes(events: DataFrame) -> np.ndarray:
    """Weights of the class softmax from counted events (pair of classes before, class).

    The events are at most CLASSES ** 3 rows for any corpus. Each update moves a
    weight by its gradient over its expected count, a third of it since three
    features are active at a time.
    """
    weights = np.zeros((2 * CLASSES + FEATURES, CLASSES), np.float32)
    for update in range(UPDATES):
        rows = events.mapInArrow(_slopes(weights), "feature long, slope binary, expected binary").toArrow()
        totals = np.zeros((2,) + weights.shape, np.float64)
        for k, name in enumerate(("slope", "expected")):
            values = np.frombuffer(b"".join(rows[name].to_pylist()), np.float32).reshape(-1, CLASSES)
            np.add.at(totals[k], rows["feature"].to_numpy(), values)
        expected = totals[1] + 0.5
        weights += (np.log1p(np.maximum(totals[0] / expected, -0.98)) / CONTEXT_FEATURES.shape[1]).astype(np.float32)
    return weights


def _score(vocabulary: Vocabulary, chances: np.ndarray):
    """Arrow function from texts to what is known without the rarer words' counts, and those words."""
    known_logs = np.log10(vocabulary.known_count + ADDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, tokens in read_tokens(batch.column("text")):
                n, bounds = len(tokens.bounds) - 1, tokens.bounds
                classes = _classes(vocabulary, tokens)
                at = _find(vocabulary.known, tokens.words)
                count_log = np.where(at >= 0, known_logs[at] if len(known_logs) else 0, 0)
                shared = classes > OWN
                model = chances[_contexts(classes, bounds), classes] + np.where(
                    shared, count_log - vocabulary.room[classes], 0)
                rare = at < 0
                ends = np.cumsum(np.append(0, rare))[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(n)), batch.column("doc_id").slice(first, n), pa.array(np.diff(bounds)),
                     pa.array(np.add.reduceat(~rare, bounds[:-1], dtype=np.int64)),
                     pa.array(np.add.reduceat(count_log, bounds[:-1])), pa.array(np.add.reduceat(model, bounds[:-1])),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(tokens.words[rare].view(np.int64))),
                     batch.column("key").slice(first, n)],
                    ["row", "doc_id", "n_tokens", "n_known", "base", "model", "rare", "key"])
                row += n
    return run


def _vocabulary(words: DataFrame) -> Vocabulary:
    """The bounded part of the word counts that tasks keep at hand."""
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    end = F.col("word") == int(END.view(np.int64))
    own = words.filter(~end).orderBy(F.col("count").desc(), "word").limit(OWN).toArrow()["word"].to_numpy()
    # the smallest count that leaves at most KNOWN_WORDS words
    sizes = words.groupBy("count").agg(F.count("*").alias("n")).toArrow().sort_by([("count", "descending")])
    fits = np.cumsum(sizes["n"].to_numpy()) <= KNOWN_WORDS
    least = int(sizes["count"].to_numpy()[fits][-1]) if fits.any() else np.iinfo(np.int64).max
    known = words.filter(F.col("count") >= least).select("word", "count", "shape").toArrow()
    names = known["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(names)
    own = own.astype(np.int64)
    by_shape = words.filter(~end & ~F.col("word").isin([int(x) for x in own])).groupBy("shape").agg(
        F.sum("count").alias("count"), F.count("*").alias("words")).toArrow()
    room = np.zeros(CLASSES)
    room[OWN + 1:] = np.log10(ADDED)
    room[by_shape["shape"].to_numpy()] = np.log10(by_shape["count"].to_numpy() + ADDED * (by_shape["words"].to_numpy() + 1))
    # one word never seen belongs to every group
    group = (F.col("shape") - (OWN + 1)) * GROUPS + F.col("word").bitwiseAND(F.lit(GROUPS - 1))
    others = words.filter(~end & (F.col("count") < least)).groupBy(group.alias("group")).agg(
        F.sum("count").alias("count"), F.count("*").alias("words")).toArrow()
    plain = np.ones(KNOWN_WORDS + SHAPES * GROUPS)
    plain[:len(order)] = (known["count"].to_numpy() + ADDED)[order] / 10 ** room[known["shape"].to_numpy()[order]]
    at = others["group"].to_numpy()
    plain[KNOWN_WORDS + at] = (others["count"].to_numpy() + ADDED * (others["words"].to_numpy() + 1)) / 10 ** room[
        OWN + 1 + at // GROUPS]
    names_own = np.append(own.view(np.uint64), END)
    order_own = np.argsort(names_own)
    return Vocabulary(names_own[order_own], np.append(np.arange(1, len(own) + 1), 0)[order_own], names[order],
                      known["count"].to_numpy()[order], int(totals[0]), int(totals[1]), plain, room)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of the texts of ``docs``, learnt from all texts of ``training`` (both doc_id, text).

    Tokens are words (A-Z as a-z) and one end for each text. Columns: doc_id,
    n_tokens, n_known (tokens that the training text holds), train_tokens,
    base_score (of single words by their frequency, ADDED to every count) and
    score (of the model). Null and empty texts are a single end. Rows that repeat
    a doc_id are scored each. Other columns are not read. Rows are told apart by a
    64-bit hash when contexts are looked up; should two meet, they share the mean of
    what their contexts add to ``score``.
    """
    spark = docs.sparkSession
    training = training.select("text")
    words = cut_lineage(spark, training.mapInArrow(_count_words, "word long, shape long, count long").groupBy("word").agg(
        F.min("shape").alias("shape"), F.sum("count").alias("count")))
    vocabulary = _vocabulary(words)
    events = cut_lineage(spark, training.mapInArrow(_count_contexts(vocabulary), "event long, count long").groupBy(
        "event").agg(F.sum("count").alias("count")).coalesce(6))
    chances = _log_softmax(fit_classes(events)[CONTEXT_FEATURES].sum(1)) / np.log(10)
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    scored = cut_lineage(spark, docs.mapInArrow(
        _score(vocabulary, chances.astype(np.float32)),
        "row long, doc_id long, n_tokens long, n_known long, base double, model double, rare array<long>, "
        "key long"))
    # words that tasks do not have at hand get their counts by a join, once for each text
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    rare = rare.join(words.select("word", "count"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + ADDED)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    # repeated rows have one key, so their sum is shared out
    changes = sum_changes(docs, training, _read_features(vocabulary), vocabulary.plain, vocabulary.tokens)
    changes = changes.withColumn("copies", F.lit(0)).unionByName(
        scored.select("key", F.lit(0.0).alias("change"), F.lit(1).alias("copies"))).groupBy("key").agg(
        (F.sum("change") / F.sum("copies")).alias("change"))
    each = float(np.log10(vocabulary.tokens + ADDED * (vocabulary.words + 1)))
    return scored.drop("rare").join(rare, "row", "left").join(changes, "key").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * each).alias("base_score"), (F.col("model") + logs + F.col("change")).alias("score"))

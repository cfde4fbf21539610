"""Toxicity by a small convolutional text classifier in numpy.

Every word is a sum of hashed embeddings of itself and of its beginnings, so that
inflected and compound insults share what was learnt from others. Filters one,
two and three words wide slide over the whole text and the largest response of
each is kept, so one insult in a long text counts as much as in a short one. The
decision threshold is calibrated for each language, told from the text itself by
its function words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.wordhash import NOT_LETTERS, find_words, hash_prefixes, utf8_chunks

TRAINING_TEXTS = 6000   # at most so many labelled texts of each class are learnt from
BUCKETS = 1 << 18
SIZE = 8                # of an embedding
FILTERS = 6             # of each width
WIDTHS = (1, 2, 3)
PREFIXES = (3, 4, 5, 6, 7)
STEPS = 400
BATCH = 64
_EXAMPLES = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("toxic", pa.int64())])

#: Frequent function words by language; a text counts as the language most of its words hint at.
FUNCTION_WORDS = {
    "en": "the of and to in is that for it was with",
    "de": "der die und das nicht von den mit sich des ein",
    "fr": "le la les et des est dans que une pour du",
    "es": "el los las que una por con del para se su",
}


class Words(NamedTuple):
    features: np.ndarray    # words x (1 + prefixes), buckets
    bounds: np.ndarray      # words before each text
    language: np.ndarray    # of each text, 0 if none is hinted at


class Model(NamedTuple):
    embeddings: np.ndarray  # buckets x size
    filters: np.ndarray     # size x (filters of each width times the width)
    output: np.ndarray
    bias: float
    thresholds: np.ndarray  # by language


def _word_names(words: str) -> np.ndarray:
    data = np.frombuffer(words.encode(), np.uint8)
    starts, _ = find_words(data, np.array([0, len(data)]), NOT_LETTERS)
    return hash_prefixes(data, starts, NOT_LETTERS, (3,))[0]


_hints = [np.sort(_word_names(words)) for words in FUNCTION_WORDS.values()]


def read_words(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """Yield (first row, words) for runs of whole texts; null is empty."""
    for row, data, offsets in utf8_chunks(texts):
        starts, bounds = find_words(data, offsets, NOT_LETTERS)
        hashes = hash_prefixes(data, starts, NOT_LETTERS, PREFIXES)
        hints = np.zeros((1 + len(_hints), len(bounds) - 1))
        hints[0] = 0.5
        for k, known in enumerate(_hints):
            hit = known[np.minimum(np.searchsorted(known, hashes[0]), len(known) - 1)] == hashes[0]
            hints[k + 1] = np.diff(np.append(0, np.cumsum(hit))[bounds])
        features = np.stack([(h >> np.uint64(46)).astype(np.int32) for h in hashes], 1)
        yield row, Words(features, bounds, hints.argmax(0))


def _respond(model: Model, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Responses of all filters at every word, and the word offsets padded for each text."""
    embedded = model.embeddings[words.features].sum(1)
    parts = embedded @ model.filters
    out, column = np.empty((len(parts), FILTERS * len(WIDTHS)), np.float32), 0
    last = np.zeros(len(parts), bool)
    last[words.bounds[1:][words.bounds[1:] > words.bounds[:-1]] - 1] = True
    for n, width in enumerate(WIDTHS):
        total = parts[:, column:column + FILTERS].copy()
        inside = ~last
        for k in range(1, width):
            # the k-th next word counts while it belongs to the same text
            total[:-k] += np.where(inside[:len(parts) - k, None],
                                   parts[k:, column + k * FILTERS:column + (k + 1) * FILTERS], 0)
            inside[:-1] &= ~last[1:] if k == 1 else np.append(~last[k:], np.zeros(k - 1, bool))
        out[:, n * FILTERS:(n + 1) * FILTERS] = total
        column += width * FILTERS
    return out, embedded


def _pool(responses: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    pooled = np.zeros((len(bounds) - 1, responses.shape[1]), np.float32)
    full = bounds[:-1] < bounds[1:]
    if full.any():
        pooled[full] = np.maximum(np.maximum.reduceat(responses, bounds[:-1][full]), 0)
    return pooled


def logits(model: Model, texts: pa.Array) -> np.ndarray:
    """Distance of each whole text from the threshold of its language, in log-odds."""
    out = np.empty(len(texts))
    for row, words in read_words(texts):
        pooled = _pool(_respond(model, words)[0], words.bounds)
        out[row:row + len(pooled)] = pooled @ model.output + model.bias - model.thresholds[words.language]
    return out


def _first_model(texts: pa.Array, toxic: np.ndarray, rng: np.random.Generator) -> Model:
    """Embeddings start from how much more toxic texts hold a word than others do."""
    held = np.zeros((2, BUCKETS), np.float32)
    for row, words in read_words(texts):
        for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            held[int(toxic[row + k]), np.unique(words.features[a:b])] += 1
    odds = np.log((held[1] + 1) / (toxic.sum() + 2)) - np.log((held[0] + 1) / ((~toxic).sum() + 2))
    seen = held.sum(0)
    embeddings = rng.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32) * (seen > 0)[:, None]
    embeddings[:, 0] = np.maximum(odds, -1) * seen / (seen + 10) / 2
    filters = rng.normal(0, 0.1, (SIZE, FILTERS * sum(WIDTHS))).astype(np.float32)
    column = 0
    for width in WIDTHS:
        filters[0, column:column + FILTERS] += 1
        column += width * FILTERS
    return Model(embeddings, filters, np.full(FILTERS * len(WIDTHS), 0.1, np.float32), -1.0,
                 np.zeros(1 + len(FUNCTION_WORDS)))


def _join(texts: pa.Array) -> Words:
    """The words of a few texts at once."""
    texts = [words for _, words in read_words(texts)]
    ends = np.cumsum([0] + [t.bounds[-1] for t in texts])
    return Words(np.concatenate([t.features for t in texts]),
                 np.concatenate([[0]] + [t.bounds[1:] + end for t, end in zip(texts, ends)]),
                 np.concatenate([t.language for t in texts]))


def train(texts: pa.Array, toxic: np.ndarray, share: np.ndarray, seed: int = 1) -> Model:
    """Fit the classifier; ``share`` says how many labelled texts of the corpus each one stands for.

    A fifth of the texts is set aside to calibrate the thresholds. Words are read anew
    for each step, so only the texts themselves stay in memory.
    """
    rng = np.random.default_rng(seed)
    toxic = toxic.astype(bool)
    order = rng.permutation(len(texts))
    aside, used = order[:len(texts) // 5], order[len(texts) // 5:]
    if not toxic[used].any() or toxic[used].all():
        rate = (toxic.sum() + 1) / (len(toxic) + 2)
        empty = _first_model(texts.slice(0, 0), np.zeros(0, bool), rng)
        return empty._replace(bias=float(np.log(rate / (1 - rate))))
    model = _first_model(texts.take(pa.array(used)), toxic[used], rng)
    bias = model.bias
    squares = [np.full_like(x, 1e-2) for x in (model.embeddings[:, :1], model.filters, model.output)]
    for _ in range(STEPS):
        some = rng.choice(used, min(BATCH, len(used)), replace=False)
        words, label = _join(texts.take(pa.array(some))), toxic[some]
        responses, embedded = _respond(model, words)
        pooled = _pool(responses, words.bounds)
        error = (1 / (1 + np.exp(-(pooled @ model.output + bias))) - label).astype(np.float32) / len(some)
        back = error[:, None] * model.output * (pooled > 0)
        step_out = error @ pooled + 1e-4 * model.output
        step_filters = 1e-4 * model.filters
        rows, steps = [], []
        for text in np.flatnonzero(np.diff(words.bounds)):
            a, b = words.bounds[text], words.bounds[text + 1]
            top, column = a + responses[a:b].argmax(0), 0
            for n, width in enumerate(WIDTHS):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                for k in range(width):
                    at, signal = top[own] + k, np.where(top[own] + k < b, back[text, own], 0)
                    at = np.minimum(at, b - 1)
                    columns = slice(column + k * FILTERS, column + (k + 1) * FILTERS)
                    step_filters[:, columns] += embedded[at].T * signal
                    rows.append(words.features[at])
                    steps.append((model.filters[:, columns] * signal).T)
                column += width * FILTERS
        rows, steps = np.concatenate(rows), np.concatenate(steps)
        buckets, place = np.unique(rows, return_inverse=True)
        total = np.zeros((len(buckets), SIZE), np.float32)
        for k in range(rows.shape[1]):
            np.add.at(total, place.reshape(rows.shape)[:, k], steps)
        squares[0][buckets] += (total ** 2).mean(1, keepdims=True)
        squares[1] += step_filters ** 2
        squares[2] += step_out ** 2
        model.embeddings[buckets] -= 0.05 * total / np.sqrt(squares[0][buckets])
        model.filters[:] -= 0.05 * step_filters / np.sqrt(squares[1])
        model.output[:] -= 0.05 * step_out / np.sqrt(squares[2])
        bias -= 0.5 * float(error.sum())
    model = model._replace(bias=bias)
    return model._replace(thresholds=_calibrate(model, texts.take(pa.array(aside)), toxic[aside], share[aside]))


def _calibrate(model: Model, texts: pa.Array, toxic: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Threshold of each language with the best F1 over the corpus; of all texts where a language has few.

    Without any texts the thresholds stay at even odds.
    """
    if not len(texts):
        return np.zeros(1 + len(FUNCTION_WORDS))
    found = logits(model, texts)
    language = np.concatenate([words.language for _, words in read_words(texts)])

    def best(some: np.ndarray, fallback: float) -> float:
        if toxic[some].sum() < 10 or (~toxic[some]).sum() < 10:
            return fallback
        order = np.argsort(-found[some])
        hit = np.cumsum(toxic[some][order] * share[some][order])
        taken = np.cumsum(share[some][order])
        f1 = 2 * hit / (taken + hit[-1])
        best_k = np.flatnonzero(f1 >= f1.max() - 1e-12)
        levels = np.append(found[some][order], found[some].min() - 1)
        return float((levels[best_k[0]] + levels[best_k[-1] + 1]) / 2)

    overall = best(np.ones(len(texts), bool), 0.0)
    return np.array([best(language == k, overall) for k in range(1 + len(FUNCTION_WORDS))])


def train_from(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most TRAINING_TEXTS documents of each label (doc_id, toxic), chosen by a hash of their id.

    Null labels, and labels without a document, are left out; a null text is an empty one. Rows that repeat a doc_id are
    examples of their own. Without labels of both kinds every text gets the same score.
    """
    labels = labels.filter("toxic is not null").select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
              for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select(
        "doc_id", "text", F.col("toxic").cast("long").alias("toxic"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        table = pa.Table.from_batches(batches, batches[0].schema if batches else _EXAMPLES).sort_by("doc_id")
        toxic = table["toxic"].to_numpy()
        taken = np.bincount(toxic, minlength=2)
        share = np.array([counts.get(k, 0) / max(1, taken[k]) for k in (0, 1)])[toxic]
        texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(texts, toxic, share))])], ["model"])

    # one task learns, so the texts never come to the driver
    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first() if counts else None
    return pickle.loads(fitted["model"]) if fitted else train(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0))


def toxicity(model: Model, text: Column) -> Column:
    """Score of each text from 0 to 1; from 0.5 on it counts as toxic. Null and empty texts get a score too."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(logits(model, texts), -500, 500))))
    return F.arrow_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns; each row is judged by its text alone."""
    return docs.filter(toxicity(train_from(docs, labels), F.col("text")) < 0.5)

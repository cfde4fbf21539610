"""Text quality by attention-based multiple-instance learning in numpy.

A document is a bag of passages of 64 words. Each passage is described by the make-up
of its characters and by how its words repeat, and encoded by one hidden layer.
Gated attention, learnt from nothing but the labels of whole documents, weighs
the passages, and the weighted mean of their codes gives the score. A single
passage of junk can therefore decide about a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.wordhash import find_words, hash_words, utf8_chunks

TRAINING_TEXTS = 8000   # at most so many labelled texts of each class are learnt from
PASSAGE_WORDS = 64
HIDDEN = 16
STEPS = 1500
BATCH = 128
THRESHOLD = 0.3         # scores from here on count as good

#: Character classes whose shares describe a passage: bytes of each, and the bytes above ASCII.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "|", "#*",
           "%&$@", "<>{}[]=\\^~_/+", "()'\"-"]
_class_of = np.full(256, len(CLASSES), np.uint8)
for _number, _members in enumerate(CLASSES):
    _class_of[np.frombuffer(_members.encode(), np.uint8)] = _number
LAGS = (1, 2, 3, 4)
FEATURES = len(CLASSES) + 1 + len(LAGS) + 3


class Model(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    encode: np.ndarray      # features x hidden
    encode_bias: np.ndarray
    look: np.ndarray        # hidden x hidden, attention
    gate: np.ndarray        # hidden x hidden, its gate
    weigh: np.ndarray       # hidden
    output: np.ndarray      # hidden
    bias: np.ndarray        # one number


def passages(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, passage features, passage offsets of the rows); a text without words has one passage."""
    for row, data, offsets in utf8_chunks(texts):
        starts, bounds = find_words(data, offsets)
        hashes = hash_words(data, starts)
        words = np.diff(bounds)
        number = np.maximum(1, -(-words // PASSAGE_WORDS))
        first = np.concatenate([[0], np.cumsum(number)])
        place = np.arange(first[-1]) - np.repeat(first[:-1], number)
        word = np.repeat(bounds[:-1], number) + place * PASSAGE_WORDS
        cuts = np.where(place == 0, np.repeat(offsets[:-1], number), starts[np.minimum(word, len(starts) - 1)]
                        if len(starts) else 0)
        length = np.diff(np.append(cuts, len(data)))
        held = np.diff(np.append(word, len(hashes)))
        out = np.zeros((len(cuts), FEATURES), np.float32)
        kinds = _class_of[data]
        index = np.repeat(np.arange(len(cuts)), length) * (len(CLASSES) + 1) + kinds
        counts = np.bincount(index, minlength=len(cuts) * (len(CLASSES) + 1)).reshape(len(cuts), -1)
        out[:, :len(CLASSES) + 1] = np.sqrt(counts / np.maximum(1, length)[:, None])
        owner = np.repeat(np.arange(len(cuts)), held)
        for n, lag in enumerate(LAGS):
            same = (hashes[lag:] == hashes[:-lag]) & (owner[lag:] == owner[:-lag])
            repeats = np.bincount(owner[lag:][same], minlength=len(cuts))
            out[:, len(CLASSES) + 1 + n] = repeats / np.maximum(1, held)
        order = np.lexsort((hashes, owner))
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        out[:, -3] = np.bincount(owner[order][new], minlength=len(cuts)) / np.maximum(1, held)
        out[:, -2] = np.log1p(length / np.maximum(1, held))
        out[:, -1] = np.log1p(held) / 4
        yield row, out, first


def _forward(model: Model, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    codes = np.tanh((features - model.centre) / model.scale @ model.encode + model.encode_bias)
    look, gate = np.tanh(codes @ model.look), 1 / (1 + np.exp(-(codes @ model.gate)))
    level = (look * gate) @ model.weigh
    level = np.exp(level - np.repeat(np.maximum.reduceat(level, bounds[:-1]), np.diff(bounds)))
    attention = level / np.repeat(np.add.reduceat(level, bounds[:-1]), np.diff(bounds))
    means = np.add.reduceat(codes * attention[:, None], bounds[:-1])
    return codes, look, gate, attention, means, means @ model.output + model.bias[0]


def logits(model: Model, texts: pa.Array) -> np.ndarray:
    """Log-odds of each whole text to be good."""
    out = np.empty(len(texts))
    for row, features, bounds in passages(texts):
        out[row:row + len(bounds) - 1] = _forward(model, features, bounds)[-1]
    return out


def train(features: list[np.ndarray], good: np.ndarray, share: np.ndarray, seed: int = 3) -> Model:
    """Fit by Adam on documents given as their passages' features.

    ``share`` says how many labelled documents of the corpus each one stands for.
    A fifth is set aside to put the best threshold at THRESHOLD.
    """
    rng = np.random.default_rng(seed)
    every = np.concatenate(features) if features else np.zeros((1, FEATURES), np.float32)
    shapes = [(FEATURES, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    weights = [rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) > 1 or s[0] > 1 else np.zeros(s) for s in shapes]
    model = Model(every.mean(0), every.std(0) + 0.02, *weights)
    order = rng.permutation(len(features))
    aside, used = order[:len(order) // 5], order[len(order) // 5:]
    if not len(used) or good[used].min() == good[used].max():
        rate = ((good * share).sum() + 1) / (share.sum() + 2)
        return model._replace(output=np.zeros(HIDDEN), bias=np.array([np.log(rate / (1 - rate))]))
    first, second = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
    for step in range(1, STEPS + 1):
        some = rng.choice(used, min(BATCH, len(used)), replace=False)
        bounds = np.concatenate([[0], np.cumsum([len(features[i]) for i in some])])
        x = np.concatenate([features[i] for i in some])
        codes, look, gate, attention, means, found = _forward(model, x, bounds)
        error = (1 / (1 + np.exp(-found)) - good[some]) / len(some)
        each = np.repeat(error, np.diff(bounds))
        to_codes = each[:, None] * attention[:, None] * model.output
        value = codes @ model.output
        to_level = each * attention * (value - np.repeat(means @ model.output, np.diff(bounds)))
        to_look = to_level[:, None] * model.weigh * gate * (1 - look ** 2)
        to_gate = to_level[:, None] * model.weigh * look * gate * (1 - gate)
        to_codes = (to_codes + to_look @ model.look.T + to_gate @ model.gate.T) * (1 - codes ** 2)
        slopes = [((x - model.centre) / model.scale).T @ to_codes, to_codes.sum(0), codes.T @ to_look, codes.T @ to_gate,
                  (look * gate).T @ to_level, means.T @ error, error.sum(keepdims=True)]
        rate = 0.01 * min(1, 2 - 2 * step / STEPS)
        for k, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope ** 2
            weights[k] -= rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    if not len(aside):
        return model
    bounds = np.concatenate([[0], np.cumsum([len(features[i]) for i in aside])])
    level = _threshold(_forward(model, np.concatenate([features[i] for i in aside]), bounds)[-1], good[aside], share[aside])
    return model._replace(bias=model.bias - level + np.log(THRESHOLD / (1 - THRESHOLD)))


def _threshold(found: np.ndarray, good: np.ndarray, share: np.ndarray) -> float:
    """The level with the fewest errors over the corpus, in the middle of its range."""
    order = np.argsort(found)
    wrong = np.cumsum(np.where(good[order] == 1, share[order], -share[order]))
    wrong = np.append(0, wrong)
    levels = np.concatenate([[found.min() - 1], (found[order][1:] + found[order][:-1]) / 2, [found.max() + 1]])
    best = np.flatnonzero(wrong <= wrong.min() + 1e-9)
    return float((levels[best[0]] + levels[best[-1]]) / 2)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = [x[a:b].tobytes() for _, x, bounds in passages(batch.column("text"))
                    for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(features, pa.binary())],
                                         ["doc_id", "quality", "features"])


def train_from(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit on at most TRAINING_TEXTS documents of each label (doc_id, quality), chosen by a hash of their id.

    Null labels, and labels without a document, are left out; a null text is an empty one. Rows that repeat a doc_id are
    examples of their own. Without labels of both kinds every text gets the same score.
    """
    labels = labels.filter("quality is not null").select("doc_id", "quality").distinct()
    counts = {r["quality"]: r["n"] for r in labels.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = [labels.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
              for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(chosen[0].union(chosen[1]), "doc_id").select(
        "doc_id", "quality", "text").mapInArrow(_describe, "doc_id long, quality int, features binary")
    rows = rows.toArrow().sort_by("doc_id")
    good = rows["quality"].to_numpy()
    taken = np.bincount(good, minlength=2)
    share = np.array([counts.get(k, 0) / max(1, taken[k]) for k in (0, 1)])[good]
    return train([np.frombuffer(x, np.float32).reshape(-1, FEATURES) for x in rows["features"].to_pylist()], good, share)


def quality(model: Model, text: Column) -> Column:
    """Score of each text from 0 to 1, higher for better ones; null and empty texts get a score too."""
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(logits(model, texts), -500, 500))))
    return F.arrow_udf(score, "double")(text)

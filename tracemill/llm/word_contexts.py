"""How the words that stand before a word change its share of its class.

Within a class, the log-linear model gives every word its plain frequency, raised by
the weight of one hashed feature: the word together with what stands before it. That
is the word before, or the two words before where the last one is a frequent word,
which says little by itself. There is a weight for every such pair in the training
text, so the model grows with it.

A feature's upper 45 bits name the context and the class, its lower 19 bits the target:
the word, or the group of a word that is too rare to be known to every task. Counted
features are dealt by context over shards, whose number grows with the training text.
Texts send their features to the shards in packed blocks, and each shard answers with
sums per text. Within a shard, six bytes name a feature; contexts that meet in them
share their counts, and the chances of a class still sum to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracemill.llm.wordhash import mix

PULL = 1.0                  # seen words that the plain frequencies weigh as much as, in each context
SHARD_TOKENS = 1 << 22      # training tokens for each shard
LEAST_SHARDS = 16
TARGET_BITS = np.uint64(19)
BYTES = 6
BLOCK_SCHEMA = "shard int, asks boolean, features binary, more binary"

#: From texts to runs of whole texts: first row, their features, and how many stand before each text and after the last.
FeatureReader = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def find_features(words: np.ndarray, classes: np.ndarray, frequent: np.ndarray, targets: np.ndarray,
                  bounds: np.ndarray, end: np.uint64) -> np.ndarray:
    """The feature of each token; ``end`` stands before every text."""
    last, skip = np.full((2, len(words)), end)
    last[1:], skip[2:] = words[:-1], words[:-2]
    both = np.ones(len(words), bool)
    both[1:] = frequent[:-1]
    starts, second = bounds[:-1], bounds[:-1] + 1
    last[starts] = skip[starts] = end
    both[starts] = True
    skip[second[second < bounds[1:]]] = end
    context = mix(mix(last + np.where(both, mix(skip), np.uint64(0))) + classes.astype(np.uint64))
    return (context >> TARGET_BITS << TARGET_BITS) | targets.astype(np.uint64)


def _blocks(shards: int, features: np.ndarray, more: np.ndarray, asks: bool) -> pa.RecordBatch:
    """One row for each shard with its features and the number that belongs to each."""
    shard = ((features >> TARGET_BITS) % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    used, begins = np.unique(shard[order], return_index=True)
    ends = np.append(begins[1:], len(order))
    packed = np.ascontiguousarray(features[order].view(np.uint8).reshape(-1, 8)[:, :BYTES])
    more = more.astype(np.int64)[order]
    cuts = list(zip(begins, ends, strict=False))
    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(np.full(len(used), asks)),
         pa.array([packed[a:b].tobytes() for a, b in cuts], pa.binary()),
         pa.array([more[a:b].tobytes() for a, b in cuts], pa.binary())], ["shard", "asks", "features", "more"])


def _unpack(features: bytes) -> np.ndarray:
    wide = np.zeros((len(features) // BYTES, 8), np.uint8)
    wide[:, :BYTES] = np.frombuffer(features, np.uint8).reshape(-1, BYTES)
    return wide.view(np.uint64)[:, 0]


def _pack_training(shards: int, read_features: FeatureReader):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features for _, features, _ in read_features(batch.column("text"))]
            if found:
                yield _blocks(shards, *np.unique(np.concatenate(found), return_counts=True), False)
    return run


def _pack_texts(shards: int, read_features: FeatureReader):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, features, ends in read_features(batch.column("text")):
                yield _blocks(shards, features, np.repeat(keys[first:first + len(ends) - 1], np.diff(ends)), True)
    return run


class Shard:
    """Counted features of one shard, and the weights that follow from them.

    Only one feature speaks for a word, so the gradient of the likelihood, with a pull
    of PULL words towards the plain shares, vanishes at weights known in closed form.
    """

    def __init__(self, plain: np.ndarray):
        self.plain = plain                          # share of each target in its class
        self.names, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.added, self.n_added, self.ready = [], 0, False

    def add(self, names: np.ndarray, counts: np.ndarray) -> None:
        self.added.append((names, counts))
        self.n_added += len(names)
        if self.n_added > SHARD_TOKENS:             # repeated features take no room of their own
            self._merge()

    def _merge(self) -> None:
        names, counts = (np.concatenate(x) for x in zip((self.names, self.counts), *self.added, strict=True))
        order = np.argsort(names)
        self.names, begins = np.unique(names[order], return_index=True)
        self.counts = np.add.reduceat(counts[order], begins, dtype=np.int64) if len(names) else self.counts
        self.added, self.n_added = [], 0

    def _fit(self) -> None:
        self._merge()
        targets = (self.names & ((np.uint64(1) << TARGET_BITS) - np.uint64(1))).astype(np.int64)
        self.gains = np.log10(1 + self.counts / (PULL * self.plain[targets]))
        self.contexts, begins = np.unique(self.names >> TARGET_BITS, return_index=True)
        seen = np.add.reduceat(self.counts, begins) if len(begins) else np.zeros(0)
        self.sums = np.log10(1 + seen / PULL)
        self.ready = True

    def changes(self, features: np.ndarray) -> np.ndarray:
        """What each feature adds to the log10 probability of its word."""
        if not self.ready:
            self._fit()
        if not len(self.names):
            return np.zeros(len(features))
        at = np.minimum(np.searchsorted(self.names, features), len(self.names) - 1)
        contexts = features >> TARGET_BITS
        of = np.minimum(np.searchsorted(self.contexts, contexts), len(self.contexts) - 1)
        return (np.where(self.names[at] == features, self.gains[at], 0)
                - np.where(self.contexts[of] == contexts, self.sums[of], 0))


def _answer(plain: np.ndarray):
    """Arrow function from rows sorted by shard, training before texts that ask, to sums per text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, None
        for batch in batches:
            for k in range(batch.num_rows):
                name, asks, features, more = (column[k].as_py() for column in batch.columns)
                if name != current:
                    current, shard = name, Shard(plain)
                features, more = _unpack(features), np.frombuffer(more, np.int64)
                if not asks:
                    shard.add(features, more)
                    continue
                begins = np.flatnonzero(np.append(True, more[1:] != more[:-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(more[begins]), pa.array(np.add.reduceat(shard.changes(features), begins))], ["key", "change"])
    return run


def sum_changes(texts: DataFrame, training: DataFrame, read_features: FeatureReader, plain: np.ndarray,
                tokens: int) -> DataFrame:
    """What the contexts add to the log10 probability of each of ``texts`` (key, text): rows (key, change) to be summed.

    ``training`` (text) has ``tokens`` tokens, and ``plain`` is each target's share of
    its class. A text without features, or an empty table, gives no rows; texts of one
    key are summed together.
    """
    shards = (LEAST_SHARDS + tokens // SHARD_TOKENS) | 1    # odd, so that it is independent of a feature's low bits
    blocks = training.select("text").mapInArrow(_pack_training(shards, read_features), BLOCK_SCHEMA).unionByName(
        texts.select("key", "text").mapInArrow(_pack_texts(shards, read_features), BLOCK_SCHEMA))
    return blocks.repartitionById(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(
        _answer(plain), "key long, change double")

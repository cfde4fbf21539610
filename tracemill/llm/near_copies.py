"""Near-copies by a chosen-path similarity join over word shingles.

Every text is the set of its five-word shingles. A run of the join starts with
all texts in one node and splits each node on shingles that its texts share
with probability equal to their similarity (coordinates of a min-wise
signature, drawn per node). Nodes branch with factor 1 / similarity, so a
similar pair is expected to stay together on one path at any depth, while
others part. Small nodes are compared by brute force over the exact shingle
sets, and runs are repeated until a pair at the threshold is found with the target recall.

A large node whose texts are alike on average is not split: it holds a group of near-copies, which
meet in most nodes of most runs. Such nodes, and those still large at the last level, are joined to one
crowd, whose texts are all compared with each other once: slice by slice, so that no task holds more
than two slices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm.wordhash import mix, word_chunks
from tracemill.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
SIGNATURE = 64          # min-wise values per text
SIGNS = 16              # values of a signature that tell how alike a group is
NODE_LIMIT = 64         # larger nodes are split further
ALIKE = 0.5             # large nodes of this mean similarity stay whole: a split would leave most pairs together
MAX_DEPTH = 6
TILE = 1024             # texts per slice of a crowd
TILE_WORDS = 2_000_000  # words per slice of a crowd
_COLUMN_BLOCK = 4096
_FOUND = "text_id long, links long, root long"
_SKETCH = "doc_id long, text_id long, words long, signature binary, signs short"

_rng = np.random.default_rng(77)
_FACTORS = _rng.integers(0, 1 << 31, SIGNATURE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _rng.integers(0, 1 << 32, SIGNATURE, dtype=np.uint64).astype(np.uint32)
_WORD_FACTORS = np.array([pow(0xC2B2AE3D27D4EB4F, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of each row and their row offsets.

    A row of fewer words than a shingle has one of all its words; one without words has none.
    """
    size = SHINGLE_WORDS
    counts = np.diff(bounds)
    total = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        total[:len(words) - k] += words[k:] * _WORD_FACTORS[k]
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(number)])
    index = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], number)
    found = total[index]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[row]:bounds[row + 1]]
        found[offsets[row]] = (own * _WORD_FACTORS[:len(own)]).sum() + np.uint64(len(own))
    return mix(found), offsets


def _segments(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty) -> np.ndarray:
    """``ufunc`` over each row's values; ``empty`` for rows without any."""
    out = np.full(len(offsets) - 1, empty, values.dtype)
    full = offsets[:-1] < offsets[1:]
    if full.any():
        out[full] = ufunc.reduceat(values, offsets[:-1][full])
    return out


def _text_ids(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A number for each row's sequence of words."""
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    ordered = mix(words + (place + 1).astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    return mix(_segments(np.add, ordered, bounds, 0)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, text_id, words, min-wise signature, signs of its first values)."""
    for batch in batches:
        n = batch.num_rows
        names, count = np.zeros(n, np.int64), np.zeros(n, np.int64)
        signature = np.zeros((n, SIGNATURE), np.uint32)
        for row, words, bounds in word_chunks(batch.column("text")):
            rows = slice(row, row + len(bounds) - 1)
            count[rows], names[rows] = np.diff(bounds), _text_ids(words, bounds)
            shingles, offsets = shingle_hashes(words, bounds)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for k in range(SIGNATURE):
                signature[rows, k] = _segments(np.minimum, short * _FACTORS[k] + _TERMS[k], offsets, 0)
        packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * SIGNATURE), n, [None, pa.py_buffer(signature)])
        signs = np.packbits(signature[:, :SIGNS] * np.uint32(0x9E3779B1) >> np.uint32(31) == 1, axis=1).view(np.int16)[:, 0]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names), pa.array(count), packed.cast(pa.binary()), pa.array(signs)],
            ["doc_id", "text_id", "words", "signature", "signs"])


def pack_set(shingles: np.ndarray) -> bytes:
    """The distinct shingles by the upper 40 bits of their hashes, which tells the shingles of two texts apart."""
    return np.unique(shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpack_set(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // 5, 8), np.uint8)
    whole[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
    return whole.reshape(-1).view("<u8")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text) to (text_id, packed set of its shingles)."""
    for batch in batches:
        names, sets = [], []
        for _, words, bounds in word_chunks(batch.column("text")):
            shingles, offsets = shingle_hashes(words, bounds)
            names.append(_text_ids(words, bounds))
            sets += [pack_set(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        if sets:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(sets, pa.binary())],
                                             ["text_id", "shingles"])


def overlaps(values: np.ndarray, rows: np.ndarray, n: int, first: int = 0) -> np.ndarray:
    """Counts of the distinct values that two of n rows share; rows[i] is the row of values[i].

    Counts the first rows against the rest, or all rows against each other if ``first`` is 0.
    """
    out = np.zeros((first or n, n - first), np.float32)
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    new = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)
    name = np.cumsum(new) - 1
    shared = np.bincount(name)[name] > 1 if len(values) else new
    rows, name = rows[shared], name[shared]
    if not len(name):
        return out
    name = np.cumsum(np.concatenate([[0], name[1:] != name[:-1]]))
    for low in range(0, int(name[-1]) + 1, _COLUMN_BLOCK):
        a, b = np.searchsorted(name, [low, low + _COLUMN_BLOCK])
        part = np.zeros((n, min(_COLUMN_BLOCK, int(name[-1]) + 1 - low)), np.float32)
        part[rows[a:b], name[a:b] - low] = 1
        out += part[:first or n] @ part[first:].T
    return out


def compare_node(node: int, ids: np.ndarray, sets: list[np.ndarray], nodes: list[np.ndarray], similarity: float,
                 first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text of a node, and the smallest text of its linked group there.

    Compares the first texts with the rest, or all with each other if ``first`` is 0. ``nodes`` lists
    the nodes that hold each text: a pair counts as a link only in the first node it shares, so that no link
    is counted twice.
    """
    n = len(ids)
    left, right = slice(0, first or n), slice(first, n)
    size = np.array([len(x) for x in sets], np.float64)
    both = overlaps(np.concatenate(sets), np.repeat(np.arange(n), [len(x) for x in sets]), n, first)
    linked = both >= similarity * (size[left, None] + size[None, right] - both) - 1e-6
    if not first:
        np.fill_diagonal(linked, False)
    links, root = np.zeros(n, np.int64), ids.copy()
    if linked.any():
        before = [x[x < node] for x in nodes]
        again = overlaps(np.concatenate(before), np.repeat(np.arange(n), [len(x) for x in before]), n, first) > 0
        links[left] = (linked & ~again).sum(1)
        if first:
            links[right] = (linked & ~again).sum(0)
    while linked.any():
        last, none = root.copy(), np.iinfo(np.int64).max
        root[left] = np.minimum(root[left], np.where(linked, root[None, right], none).min(1))
        root[right] = np.minimum(root[right], np.where(linked, root[left, None], none).min(0))
        if (last == root).all():
            break
    return links, root


def _found(node: int, texts: list[tuple], similarity: float, first: int = 0) -> pa.Table:
    """(text_id, links, smallest linked text) of the linked ones among texts (text_id, shingles, nodes)."""
    ids, sets, nodes = zip(*texts)
    ids = np.array(ids, np.int64)
    links, root = compare_node(node, ids, [unpack_set(x) for x in sets], [np.array(x, np.int64) for x in nodes],
                               similarity, first)
    some = (links > 0) | (root != ids)
    return pa.table([pa.array(ids[some]), pa.array(links[some]), pa.array(root[some])], ["text_id", "links", "root"])


def _compare_nodes(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts sorted by node to the links within each node."""
        node, held = None, []
        for batch in batches:
            for of, *text in zip(*(batch.column(c).to_pylist() for c in ["node", "text_id", "shingles", "nodes"])):
                if held and of != node:
                    yield from _found(node, held, similarity).to_batches()
                    held = []
                node = of
                held.append(text)
        if held:
            yield from _found(node, held, similarity).to_batches()

    return run


def _compare_slices(similarity: float):
    def run(pair: pa.Table) -> pa.Table:
        """The links between two slices of a crowd, or within the only one."""
        slices = [[tuple(text.values()) for text in texts] for texts in pair.column("texts").to_pylist()]
        if len(slices) == 1 and pair.column("slice")[0] != pair.column("other")[0]:  # no text fell into the other slice
            return pa.table([pa.array([], pa.int64())] * 3, ["text_id", "links", "root"])
        return _found(pair.column("node")[0].as_py(), sum(slices, []), similarity, len(slices[0]) if slices[1:] else 0)

    return run


def survival(similarity: float, depth: int) -> float:
    """Chance that one run keeps a pair of the given similarity together for ``depth`` splits."""
    alive, extra = 1.0, 1 / similarity - 1
    for _ in range(depth):
        kept = similarity * alive
        alive = (1 - extra) * kept + extra * (1 - (1 - kept) ** 2)
    return alive


def _children(similarity: float):
    """Nodes that a text enters below ``node``: one, or two with chance 1 / similarity - 1."""
    def child(k: int):
        place = F.pmod(F.xxhash64("node", F.lit(k)), F.lit(SIGNATURE)).cast("int")
        return F.xxhash64("node", place, F.substring("signature", place * 4 + 1, F.lit(4)))
    twice = F.pmod(F.xxhash64("node", F.lit(3)), F.lit(10_000)) < round(10_000 * (1 / similarity - 1))
    return F.explode(F.array_distinct(F.when(twice, F.array(child(1), child(2))).otherwise(F.array(child(1)))))


def _likeness() -> Column:
    """Mean similarity of the texts of a group, estimated from their signs.

    Equal values of a signature have equal signs and others cancel out, so the square of the mean of
    a value's signs (1 or -1) is the share of the pairs of texts that agree in it.
    """
    means = [2 * F.sum(F.getbit("signs", F.lit(k))) / F.count("*") - 1 for k in range(SIGNS)]
    return sum((x * x for x in means), F.lit(0.0)) / SIGNS


def _nodes(spark: SparkSession, texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Nodes of all runs that are not split further: (node, text_id, members).

    These are the small ones, those of the last level and those of texts so alike that most would stay together.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - survival(similarity, MAX_DEPTH)))
    level = texts.select("text_id", "signature", "signs", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("node"))
    done = None
    for depth in range(MAX_DEPTH):
        level = level.select("text_id", "signs", _children(similarity).alias("node"))
        members = level.groupBy("node").agg(F.count("*").alias("members")).filter("members > 1")
        level = cut_lineage(spark, level.join(members, "node"))
        mixed = None
        if depth < MAX_DEPTH - 1:
            mixed = cut_lineage(spark, level.filter(F.col("members") > NODE_LIMIT).groupBy("node").agg(
                _likeness().alias("likeness")).filter(F.col("likeness") < ALIKE).select("node"))
        last = mixed is None or mixed.isEmpty()
        whole = (level if last else level.join(mixed, "node", "left_anti")).select("node", "text_id", "members")
        done = whole if done is None else done.unionByName(whole)
        if last:
            break
        level = level.join(mixed, "node", "left_semi").select("text_id", "node").join(
            texts.select("text_id", "signature", "signs"), "text_id")
    done = cut_lineage(spark, done)
    # nodes of equal members compare the same pairs: one of them is enough
    same = done.groupBy("node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_id")).alias("x"),
                                    F.bit_xor(F.xxhash64("text_id", F.lit(1))).alias("y"))
    return done.join(same.groupBy("n", "x", "y").agg(F.min("node").alias("node")).select("node"), "node")


def connect(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b): (id, component), where the component is its smallest id.

    Alternates the large-star and small-star steps until the edges stay the
    same; each step is an aggregation and a join, so no component is gathered.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    last = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", "least")).filter("a != b").distinct()
        edges = cut_lineage(spark, small)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == last:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        last = state


def _join_large(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Small nodes, and crowds in place of larger ones: (node, text_id, slices).

    A large node belongs to the crowd of the largest node that most of its texts are in, and
    a crowd has all texts of its nodes. A small node whose texts all meet in a crowd is left out.
    """
    large = nodes.filter(F.col("members") > NODE_LIMIT)
    places = large.groupBy("text_id").agg(F.collect_list(F.struct("members", "node")).alias("places"))
    crowd_of = places.select(F.array_max("places").alias("widest"), F.explode("places.node").alias("node")).groupBy(
        "node", "widest").agg(F.count("*").alias("n")).groupBy("node").agg(
        F.max_by("widest.node", F.struct("n", "widest")).alias("crowd"))
    crowds = large.join(crowd_of, "node").select(F.col("crowd").alias("node"), "text_id").distinct()
    sizes = crowds.join(texts.select("text_id", "words"), "text_id").groupBy("node").agg(F.greatest(
        F.ceil(F.count("*") / TILE), F.ceil(F.sum("words") / TILE_WORDS)).cast("int").alias("slices"))
    small = nodes.filter(F.col("members") <= NODE_LIMIT).select("node", "text_id").join(
        crowds.groupBy("text_id").agg(F.min("node").alias("crowd")), "text_id", "left")
    apart = small.groupBy("node").agg(F.min("crowd").alias("a"), F.max("crowd").alias("b"),
                                      F.count_if(F.col("crowd").isNull()).alias("n")).filter("n > 0 or a != b")
    return small.join(apart, "node", "left_semi").select("node", "text_id", F.lit(1).alias("slices")).unionByName(
        crowds.join(sizes, "node"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: its class of near-copies and the number of its links.

    Columns: doc_id, class_id (smallest doc_id of all documents connected by
    links, that is by shingle sets of at least the given Jaccard similarity), n_links (other texts
    linked to it), copies (documents of the same word sequence, itself
    included), kept (true for the document with the class_id of its class).

    Texts of equal words enter the join once, whatever their number. Null and
    empty texts have no shingles: each is a class of its own. A class has a null
    class_id only if none of its documents has a doc_id. Rows that repeat a
    doc_id each get a row. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(spark, docs.mapInArrow(_sketch, _SKETCH))
    texts = cut_lineage(spark, sketches.filter("words > 0").groupBy("text_id").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("words").alias("words"),
        F.first("signature").alias("signature"), F.first("signs").alias("signs")))
    nodes = cut_lineage(spark, _join_large(cut_lineage(spark, _nodes(spark, texts, similarity, recall)), texts))
    held = nodes.groupBy("text_id").agg(F.sort_array(F.collect_list("node")).alias("nodes"))

    def with_sets(places: DataFrame) -> DataFrame:
        own = held.join(places, "text_id", "left_semi")
        firsts = texts.join(own, "text_id", "left_semi").select(F.col("first_doc").alias("id"))
        sets = docs.join(firsts, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text").mapInArrow(
            _shingle_sets, "text_id long, shingles binary").join(own, "text_id").dropDuplicates(["text_id"])
        return places.join(sets, "text_id")

    found = cut_lineage(spark, with_sets(nodes.filter("slices = 1")).repartition("node").sortWithinPartitions(
        "node").select("node", "text_id", "shingles", "nodes").mapInArrow(_compare_nodes(similarity), _FOUND))
    sliced = nodes.filter("slices > 1")
    if not sliced.isEmpty():
        slice_of = F.pmod(F.xxhash64("text_id"), "slices").cast("int").alias("slice")
        other = F.explode(F.expr("sequence(0, slices - 1)")).alias("other")
        pairs = with_sets(sliced).groupBy("node", "slices", slice_of).agg(
            F.collect_list(F.struct("text_id", "shingles", "nodes")).alias("texts")).select("node", "slice", "texts", other)
        found = found.unionByName(cut_lineage(spark, pairs.groupBy(
            "node", F.least("slice", "other").alias("a"), F.greatest("slice", "other").alias("b")).applyInArrow(
            _compare_slices(similarity), _FOUND)))
    classes = connect(spark, found.select(F.col("text_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed(
        "id", "text_id")
    links = found.groupBy("text_id").agg(F.sum("links").alias("n_links"))
    texts = texts.select("text_id", "first_doc", "copies").join(links, "text_id", "left").join(
        classes, "text_id", "left").withColumn("component", F.coalesce("component", "text_id"))
    first = texts.groupBy("component").agg(F.min("first_doc").alias("class_doc"))
    texts = texts.join(first, "component").select("text_id", "copies", "n_links", "class_doc")
    class_id = F.when(F.col("words") == 0, F.col("doc_id")).otherwise(F.col("class_doc"))
    return sketches.select("doc_id", "text_id", "words").join(texts, "text_id", "left").select(
        "doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(1)).alias("copies"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))

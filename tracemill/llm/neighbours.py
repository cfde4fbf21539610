"""Nearest neighbours by query-centred collision counting.

Every block of vectors keeps one sorted array for each random projection. A query
opens a window around its own projection in each array; the windows widen
together with the search radius (virtual rehashing), and a vector that lies in
enough windows at once is verified by its exact distance. The search ends when
as many verified vectors as asked for lie within the radius.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 48
WINDOW = 2.7            # width of a window at radius 1; a vector at the radius lies inside with chance 0.82
COLLISIONS = 0.68       # share of the windows that must hold a vector
GROWTH = 1.25           # of the radius from step to step
STEPS = 5
BLOCK = 8192            # vectors or queries that meet in one task
FIRST_LOOK = 256        # vectors whose distances bound the largest radius


def nearest_in_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, distance) of up to ``k`` nearest vectors of one block for each query."""
    axes = np.random.default_rng(5).normal(size=(vectors.shape[1], PROJECTIONS))
    lines = (vectors @ axes).T
    order = np.argsort(lines, 1, kind="stable")
    lines = np.take_along_axis(lines, order, 1)
    needed = int(np.ceil(COLLISIONS * PROJECTIONS))
    found = []

    def distance(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.sqrt(((vectors[rows] - query) ** 2).sum(1))

    for name, query in zip(query_ids, queries):
        place = query @ axes
        rows = np.arange(min(len(ids), FIRST_LOOK + k))
        lengths = distance(rows, query)
        own = ids[rows] == name
        rows, lengths = rows[~own], lengths[~own]
        limit = np.sort(lengths)[min(k, len(lengths)) - 1] if len(lengths) else 0.0
        verified = np.zeros(len(ids), bool)
        verified[rows] = True
        verified[ids == name] = True
        for step in range(STEPS if len(ids) > len(verified[verified]) else 0):
            radius = limit * GROWTH ** (step + 1 - STEPS)
            half = radius * WINDOW / 2
            windows = [own_order[np.searchsorted(line, p - half):np.searchsorted(line, p + half, "right")]
                       for line, own_order, p in zip(lines, order, place)]
            count = np.bincount(np.concatenate(windows), minlength=len(ids))
            new = np.flatnonzero((count >= needed) & ~verified)
            verified[new] = True
            rows, lengths = np.append(rows, new), np.append(lengths, distance(new, query))
            if np.count_nonzero(lengths <= radius) >= k:
                break
        best = np.lexsort((ids[rows], lengths))[:k]
        found.append((np.full(len(best), name), ids[rows[best]], lengths[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, both (vec_id, embedding).

    Columns: query_id, rank (from 1), vec_id, score (Euclidean distance of the
    original vectors in double precision); ties go to the smaller vec_id. A row
    with the query's own vec_id is no neighbour of it. Vectors that are null,
    zero or hold null or non-finite components take no part, nor do rows without
    a vec_id; of rows that repeat a vec_id each is a neighbour of its own. Fewer
    than ``k`` vectors give fewer rows. Vectors must have one length.

    Blocks of vectors meet blocks of queries, and each pair of blocks returns its
    nearest only, so no task holds more than two blocks.
    """
    vectors = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    queries = queries.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    blocks = [max(1, -(-df.count() // BLOCK)) for df in (vectors, queries)]

    def deal(df: DataFrame, own: int, name: str, other: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks[own])).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            return table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(table), -1)
        columns = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(left) and len(right):
            order = np.argsort(left["vec_id"].to_numpy(), kind="stable")
            columns = nearest_in_block(left["vec_id"].to_numpy()[order], matrix(left)[order],
                                       right["vec_id"].to_numpy(), matrix(right), k)
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})

    found = deal(vectors, 0, "vectors", "queries").groupBy("vectors", "queries").cogroup(
        deal(queries, 1, "queries", "vectors").groupBy("vectors", "queries")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

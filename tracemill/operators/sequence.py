"""Skew-safe neighbours and positions within ordered sequences.

A conversation or an agent object can hold a large share of all events (a
kiosk thread that never ends). A plain ``Window.partitionBy(key)`` would sort
such a key inside one task. These helpers split every key into time buckets:
the window runs per ``(key, bucket)``, and only the first and last element of
each bucket meet in a small per-key window over bucket summaries. The bucket
must be a non-decreasing function of the first ordering column, so bucket
order agrees with element order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

_ROW_BITS = 33      # of an increasing id: the place in its partition
_BKT = "_seq_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _with_bucket(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str]:
    if isinstance(bucket, str):
        return df, bucket
    return df.withColumn(_BKT, bucket), _BKT


def with_neighbours(df: DataFrame, key: str | Sequence[str], order: Sequence[str], bucket: Column | str,
                    carry: Sequence[str], next_col: str | None = "_next",
                    prev_col: str | None = "_prev", summary_source: DataFrame | None = None) -> DataFrame:
    """Add the next and/or previous element's ``carry`` columns as structs.

    ``next_col``/``prev_col`` hold ``struct(carry...)`` of the following or
    preceding element of the same key in ``order``; NULL at the ends. The
    order columns must break all ties.

    ``summary_source`` may give a cheaper frame with the same elements (for
    example before exact copies were removed, which cannot change a first or
    last element); the per-bucket first and last elements are then computed
    from it with map-side partial aggregation instead of re-deriving ``df``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = F.struct(*[F.col(c) for c in carry])
    order_key = F.struct(*[F.col(c) for c in order])
    b, bk = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, bk).orderBy(*_cols(order))
    if next_col:
        b = b.withColumn(next_col, F.lead(payload).over(w))
    if prev_col:
        b = b.withColumn(prev_col, F.lag(payload).over(w))
    src = b
    if summary_source is not None:
        src, _ = _with_bucket(summary_source, bucket if not isinstance(bucket, str) else F.col(bucket))
        if bk != _BKT and bk not in summary_source.columns:
            raise ValueError("summary_source lacks the bucket column")
    edges = src.groupBy(*keys, bk).agg(F.min_by(payload, order_key).alias("_first"),
                                        F.max_by(payload, order_key).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(bk)
    sel = [*keys, bk]
    if next_col:
        sel.append(F.lead("_first").over(wb).alias("_bkt_next_first"))
    if prev_col:
        sel.append(F.lag("_last").over(wb).alias("_bkt_prev_last"))
    edges = edges.select(*sel)
    out = b.join(edges, on=[*keys, bk], how="left")
    if next_col:
        out = out.withColumn(next_col, F.coalesce(F.col(next_col), F.col("_bkt_next_first")))
    if prev_col:
        out = out.withColumn(prev_col, F.coalesce(F.col(prev_col), F.col("_bkt_prev_last")))
    out = out.drop("_bkt_next_first", "_bkt_prev_last")
    return out.drop(_BKT) if bk == _BKT else out


def with_position(df: DataFrame, key: str, order: Sequence[str], bucket: Column | str,
                  name: str = "position") -> DataFrame:
    """Add the 1-based rank of each element within its key, in ``order``.

    Rank = elements in earlier buckets of the key (a running sum over a small
    per-key table of bucket counts) + row number inside the bucket.
    """
    b, bk = _with_bucket(df, bucket)
    w = Window.partitionBy(key, bk).orderBy(*_cols(order))
    b = b.withColumn("_rn", F.row_number().over(w))
    counts = b.groupBy(key, bk).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(key, bk, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_before"))
    out = b.join(counts, on=[key, bk], how="left")
    out = out.withColumn(name, (F.col("_before") + F.col("_rn")).cast("long")).drop("_rn", "_before")
    return out.drop(_BKT) if bk == _BKT else out


def with_running_sum(df: DataFrame, key: str, order: Sequence[str], bucket: Column | str, value: Column,
                     name: str = "running") -> DataFrame:
    """Add the running sum of ``value`` over each key's elements in ``order`` (current row included).

    Sums run per ``(key, bucket)``; each bucket adds the total of the key's
    earlier buckets, taken from a small per-key window over bucket totals.
    """
    b, bk = _with_bucket(df, bucket)
    b = b.withColumn("_v", value)
    w = (Window.partitionBy(key, bk).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    b = b.withColumn("_in", F.sum("_v").over(w))
    totals = b.groupBy(key, bk).agg(F.sum("_v").alias("_t"))
    wb = Window.partitionBy(key).orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, bk, F.coalesce(F.sum("_t").over(wb), F.lit(0)).alias("_before"))
    out = b.join(totals, on=[key, bk], how="left")
    out = out.withColumn(name, (F.col("_before") + F.col("_in")).cast("long")).drop("_v", "_in", "_before")
    return out.drop(_BKT) if bk == _BKT else out


def ordered_list(df: DataFrame, key: str, order: Sequence[str], bucket: Column, value: Column,
                 name: str = "items") -> DataFrame:
    """Per key, the list of ``value`` in ``order``.

    Lists are first built per ``(key, bucket)`` with map-side partial
    aggregation, then concatenated per key in bucket order, so no task sorts a
    whole hot key at once. The final list of a key is whole by definition.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    part = (df.withColumn(_BKT, bucket)
            .groupBy(key, _BKT)
            .agg(F.sort_array(F.collect_list(F.struct(order_key.alias("k"), value.alias("v")))).alias("_p")))
    part = part.select(key, F.struct(F.col(_BKT).alias("b"), F.transform("_p", lambda x: x["v"]).alias("vs")).alias("_bp"))
    return (part.groupBy(key)
            .agg(F.sort_array(F.collect_list("_bp")).alias("_bps"))
            .select(key, F.flatten(F.transform("_bps", lambda x: x["vs"])).alias(name)))


def with_number(df: DataFrame, order: Sequence[str], name: str, after: int = 0) -> DataFrame:
    """Number all rows in ``order``, from ``after`` + 1 and without gaps.

    Rows are sorted by range; each partition then gets the numbers that follow those of the
    partitions before it, for which only one count per partition meets in one place.
    """
    placed = cut_lineage(df.sparkSession, df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", _ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    first = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_first"))
    number = F.col("_first") + F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1) + F.lit(after + 1)
    return placed.withColumn("_part", part).join(first, "_part").withColumn(name, number.cast("long")).drop(
        "_part", "_place", "_first")

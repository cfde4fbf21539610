"""An order store on files whose merges rewrite only the parts that they change.

Orders lie in parts of neighbouring ids. Status changes mostly concern recent orders, so a merge touches few parts
however large the store is. It writes those anew beside the old ones and then lists them; a merge that breaks off
before that leaves the store as it was, and readers that have begun keep their files. Ids must not be NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import lifecycle as lc
from tracemill.session import cut_lineage

PART_ORDERS = 1 << 20
_LISTING = "part long, number long, merge string"


def _part(order_id: str, part_orders: int) -> Column:
    return F.floor(F.col(order_id) / F.lit(part_orders)).cast("long")


def _add(spark: SparkSession, store: str, orders: DataFrame, part_orders: int, number: int) -> None:
    """Write the orders as new parts, then list these as the ones that count."""
    merge = f"m{uuid.uuid4().hex}"
    orders.withColumn("part", _part("id", part_orders)).withColumn("merge", F.lit(merge)).repartition("part").write.mode(
        "append").partitionBy("merge", "part").parquet(f"{store}/rows")
    written = orders.select(_part("id", part_orders).alias("part")).distinct()
    written.select("part", F.lit(number).cast("long").alias("number"), F.lit(merge).alias("merge")).coalesce(1).write.mode(
        "append").parquet(f"{store}/listing")


def create_store(orders: DataFrame, store: str, part_orders: int = PART_ORDERS) -> None:
    """Begin a store; ``part_orders`` ids share a part and must stay the same for all its merges."""
    orders.limit(0).write.mode("error").parquet(f"{store}/columns")
    _add(orders.sparkSession, store, orders, part_orders, 0)


def _listed(spark: SparkSession, store: str) -> list:
    """The merge that wrote each part last: one row for each part, not for each order."""
    return spark.read.schema(_LISTING).parquet(f"{store}/listing").groupBy("part").agg(
        F.max(F.struct("number", "merge")).alias("last")).select("part", "last.*").collect()


def read_orders(spark: SparkSession, store: str, parts: set[int] | None = None) -> DataFrame:
    """The store's orders as of now, or those of some parts; no other files are read."""
    names = [f"{r.merge}/{r.part}" for r in _listed(spark, store) if parts is None or r.part in parts]
    schema = spark.read.parquet(f"{store}/columns").schema.add("merge", "string").add("part", "long")
    return spark.read.schema(schema).parquet(f"{store}/rows").where(F.concat_ws("/", "merge", "part").isin(names)).drop("merge", "part")


def merge_status(spark: SparkSession, store: str, replayed: DataFrame, part_orders: int = PART_ORDERS) -> int:
    """Give orders the last status that ``replayed`` requests led to; returns how many parts were written anew.

    Requests for unknown orders and those that the store has already taken in change nothing.
    """
    last = cut_lineage(spark, lc.last_changes(replayed))
    named = {r.part for r in last.select(_part("order_id", part_orders).alias("part")).distinct().collect()}
    now = read_orders(spark, store, named).select(F.col("id").alias("order_id"), "status", "last_modified")
    news = now.join(last, "order_id").where(
        (F.col("status") != F.col("change.status_after")) | (F.col("last_modified") < F.col("change.requested_at")))
    parts = {r.part for r in news.select(_part("order_id", part_orders).alias("part")).distinct().collect()}
    if parts:
        merged = lc.with_changes(read_orders(spark, store, parts), last)
        _add(spark, store, merged, part_orders, max(r.number for r in _listed(spark, store)) + 1)
    return len(parts)

"""Jobs over the order store, order requests, tool commands and status requests.

Each ``run_*`` function takes a session and the folder holding the parquet
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import display_order_id
from tracemill.operators import lifecycle as lc
from tracemill.operators import orders as od
from tracemill.operators import replay as rp
from tracemill.session import cut_lineage, work_dir
from tracemill.sources import order_store
from tracemill.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _evaluated(spark: SparkSession, folder: str) -> DataFrame:
    return od.evaluate_requests(_t(spark, folder, "order_requests"), _t(spark, folder, "menu_stock"))


def run_order_validation(spark: SparkSession, folder: str) -> DataFrame:
    return od.validation(_evaluated(spark, folder))


def run_line_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return od.line_prices(_evaluated(spark, folder))


def run_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return od.order_totals(_evaluated(spark, folder))


def _add_missing(spark: SparkSession, path: str, rows: DataFrame, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet."""
    rows.limit(0).write.mode("ignore").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path).select(key).distinct()
    rows.join(stored, key, "left_anti").write.mode("append").parquet(path)


def load_requests(spark: SparkSession, store: str, evaluated: DataFrame) -> None:
    """Add the accepted requests that the store's ``orders`` lack, and their ``order_lines``.

    Requests are told apart by their id, and new orders take the numbers after all in use, so no two ever clash.
    Lines are stored before their orders: every order is complete, and one whose load was broken off is
    loaded again under a new number. One load runs at a time.
    """
    accepted = evaluated.where(F.col("verdict") == "accepted")
    for name, table in zip(["orders", "order_lines"], od.new_orders(accepted.limit(0), 0, 0)):
        table.limit(0).write.mode("ignore").parquet(f"{store}/{name}")
    orders, lines = spark.read.parquet(f"{store}/orders"), spark.read.parquet(f"{store}/order_lines")
    known = orders.select("request_id").where("request_id is not null").distinct()
    in_lines = lines.agg(F.max("id"), F.max("order_id")).first()
    last = max(orders.agg(F.max("id")).first()[0] or 0, in_lines[1] or 0)
    added, its_lines = od.new_orders(accepted.join(known, "request_id", "left_anti"), last, in_lines[0] or 0)
    its_lines.write.mode("append").parquet(f"{store}/order_lines")
    added.write.mode("append").parquet(f"{store}/orders")


def run_order_intake(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate and price requests; add new pending orders, their lines and rejected requests to a store.

    Earlier orders stay, and a rerun adds none.
    """
    base = (out_dir or work_dir(spark, "order_intake")).rstrip("/")
    ev = cut_lineage(spark, _evaluated(spark, folder))
    load_requests(spark, base, ev)
    _add_missing(spark, f"{base}/rejected_requests", od.rejected_requests(ev), "request_id")
    return ev.select("request_id", "verdict", "offenders", "total")


def run_order_store_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load the requests into a copy of the order store that already holds orders; returns all its orders."""
    base = (out_dir or work_dir(spark, "order_store_load")).rstrip("/")
    orders = _t(spark, folder, "shop_orders")
    orders.select("id", display_order_id(F.col("id")).alias("display_id"), F.lit(None).cast("string").alias("request_id"),
                  "thread_id", "customer", "status", "total", "created_at", "last_modified").write.mode("error").parquet(
        f"{base}/orders")
    _t(spark, folder, "shop_order_lines").select(
        "id", "order_id", F.lit(None).cast("int").alias("line_no"), "name", "quantity", "price", "size", "extras").write.mode(
        "error").parquet(f"{base}/order_lines")
    load_requests(spark, base, cut_lineage(spark, _evaluated(spark, folder)))
    return od.store_listing(spark.read.parquet(f"{base}/orders"), spark.read.parquet(f"{base}/order_lines"))


def run_availability_details(spark: SparkSession, folder: str) -> DataFrame:
    return od.availability_details(_t(spark, folder, "shop_orders"), _t(spark, folder, "shop_order_lines"),
                                   _t(spark, folder, "menu_stock"))


def run_item_demand(spark: SparkSession, folder: str) -> DataFrame:
    return od.item_demand(_t(spark, folder, "order_requests"), _t(spark, folder, "menu_stock"))


def run_order_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return od.order_lookup(_t(spark, folder, "order_commands"), _t(spark, folder, "shop_orders"))


def run_order_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return od.order_receipts(_t(spark, folder, "shop_orders"), _t(spark, folder, "shop_order_lines"))


def run_availability_check(spark: SparkSession, folder: str) -> DataFrame:
    return od.availability_check(_t(spark, folder, "shop_orders"), _t(spark, folder, "shop_order_lines"),
                                 _t(spark, folder, "menu_stock"))


def run_stock_alternatives(spark: SparkSession, folder: str) -> DataFrame:
    return od.stock_alternatives(_t(spark, folder, "menu_stock"))


def run_prep_time_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return od.prep_time_estimates(_t(spark, folder, "shop_orders"), _t(spark, folder, "shop_order_lines"))


# --- lifecycle ------------------------------------------------------------------

def _replayed_status(spark: SparkSession, folder: str) -> DataFrame:
    return lc.replay_status(_t(spark, folder, "status_requests"))


def run_transition_check(spark: SparkSession, folder: str) -> DataFrame:
    return lc.check_transitions(_t(spark, folder, "status_requests"))


def run_status_replay(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed_status(spark, folder).select(*lc.STATUS_REPLAY_COLUMNS)


def run_transition_violation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return lc.transition_violation_rates(_replayed_status(spark, folder))


def run_final_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return lc.final_status_funnel(_replayed_status(spark, folder))


def run_order_store_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Begin an order store with the stored orders, then merge the accepted status changes into it."""
    store = f"{(out_dir or work_dir(spark, 'order_store_upsert')).rstrip('/')}/orders"
    order_store.create_store(_t(spark, folder, "shop_orders"), store)
    order_store.merge_status(spark, store, _replayed_status(spark, folder))
    return order_store.read_orders(spark, store)


# --- command replay -------------------------------------------------------------

def _resolved(spark: SparkSession, folder: str, tools: list[str] | None = None) -> DataFrame:
    return rp.resolve_commands(_t(spark, folder, "order_commands"), _t(spark, folder, "shop_orders"), tools)


def run_discount_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return rp.discount_ledger(_resolved(spark, folder, ["calculate_total"]), _t(spark, folder, "shop_orders"))


def run_partial_refund_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return rp.partial_refund_ledger(_resolved(spark, folder, ["offer_partial_refund"]),
                                    _t(spark, folder, "shop_orders"))


def run_full_refund_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return rp.full_refund_ledger(_resolved(spark, folder, ["offer_refund"]), _t(spark, folder, "shop_orders"))


def run_inventory_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return rp.inventory_snapshot(_t(spark, folder, "menu_stock"), _resolved(spark, folder, rp.STOCK_TOOLS))


def _replayed(spark: SparkSession, folder: str, full: bool) -> DataFrame:
    tools = None if full else ["update_stock", *rp.STOCK_TOOLS]
    return rp.replay_threads(_resolved(spark, folder, tools), _t(spark, folder, "shop_orders"),
                             _t(spark, folder, "shop_order_lines"), _t(spark, folder, "menu_stock"), full=full)


def run_stock_allocation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stock-only replay; writes final stock per conversation and item, returns the allocations."""
    base = (out_dir or work_dir(spark, "stock_allocation")).rstrip("/")
    _replayed(spark, folder, full=False).write.mode("overwrite").parquet(f"{base}/replay")
    rep = spark.read.parquet(f"{base}/replay")
    rp.final_stock(rep, _t(spark, folder, "menu_stock")).write.mode("overwrite").parquet(f"{base}/final_stock")
    return rp.stock_allocation(rep)


def replay_commands(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Run the full replay once and write its outputs; returns the written replay rows."""
    base = out_dir.rstrip("/")
    _replayed(spark, folder, full=True).write.mode("overwrite").parquet(f"{base}/replay")
    rep = spark.read.parquet(f"{base}/replay")
    orders = _t(spark, folder, "shop_orders")
    changed = rp.final_orders(rep).select(F.col("order_id").alias("id"), F.col("status_after").alias("_s"),
                                          F.col("total_after").alias("_t"), F.col("ts").alias("_ts"),
                                          F.col("changed").alias("_changed"))
    final_orders = orders.join(changed, "id", "left").select(
        "id", "thread_id", "customer",
        F.coalesce("_s", "status").alias("status"), F.coalesce("_t", "total").alias("total"), "created_at",
        F.when(F.col("_changed"), F.greatest("_ts", "last_modified")).otherwise(F.col("last_modified"))
        .alias("last_modified"))
    final_orders.write.mode("overwrite").parquet(f"{base}/final_orders")
    rp.final_stock(rep, _t(spark, folder, "menu_stock")).write.mode("overwrite").parquet(f"{base}/final_stock")
    rep.where("kind = 'audit'").select("command_id", "order_id", "from_status", "to_status", "ts") \
        .write.mode("overwrite").parquet(f"{base}/status_audit")
    return rep


def run_order_command_replay(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    rep = replay_commands(spark, folder, out_dir or work_dir(spark, "order_command_replay"))
    return rp.command_results(rep)


def run_negative_total_orders(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    rep = replay_commands(spark, folder, out_dir or work_dir(spark, "negative_total_orders"))
    return rp.negative_total_orders(rep)


def run_stock_depletion(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    rep = replay_commands(spark, folder, out_dir or work_dir(spark, "stock_depletion"))
    return rp.stock_depletion(rep, _t(spark, folder, "menu_stock"))


def run_tool_rejection_rates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    rep = replay_commands(spark, folder, out_dir or work_dir(spark, "tool_rejection_rates"))
    return rp.tool_rejection_rates(rep, _resolved(spark, folder))


def run_order_command_replay_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Audit trail of the orders: every status change that replaying the commands makes."""
    rep = replay_commands(spark, folder, out_dir or work_dir(spark, "order_command_replay_audit"))
    return rp.status_changes(rep)


def run_stock_movements(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ledger of every stock change in each conversation."""
    rep = replay_commands(spark, folder, out_dir or work_dir(spark, "stock_movements"))
    return rp.stock_movements(rep, _resolved(spark, folder, ["reset_inventory"]), _t(spark, folder, "menu_stock"))

"""Ledgers of status changes and stock movements that the command replay leaves behind."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tracemill.operators import replay as rp
from tracemill.operators.lifecycle import ALLOWED_TRANSITIONS
from tracemill.plans import orders_plans


@pytest.fixture(scope="module")
def small(spark):
    """Two orders of one conversation; all rows are made up for the test."""
    menu = spark.createDataFrame([("tea", 5, 1.0), ("bun", 3, 2.0), ("Éclair", 1, 3.0)], "name string, stock long, price double")
    orders = spark.createDataFrame([(1, "pending", 9.0), (2, "inventory_confirmed", 4.0)],
                                   "id long, status string, total double").withColumn(
        "last_modified", F.lit("2026-03-01").cast("timestamp"))
    lines = spark.createDataFrame([(1, 1, "tea", 2), (2, 1, "tea", 1), (3, 1, "bun", 3), (4, 2, "bun", 1)],
                                  "id long, order_id long, name string, quantity long")
    tools = [("check_inventory", "ORD0001", None, None), ("update_stock", "1", None, None),
             ("prepare_order", "1", None, None), ("update_stock", "2", None, None), ("set_item_stock", None, "bun", 7),
             ("set_item_stock", None, "cake", 7), ("reset_inventory", None, None, None), ("get_order", "1", None, None)]
    commands = spark.createDataFrame(
        [(10 + i, "t", i, tool, ref, None, item, stock, True) for i, (tool, ref, item, stock) in enumerate(tools)],
        "command_id long, thread_id string, seq long, tool string, order_ref string, percent int, item_name string, "
        "stock_value long, outcome boolean").withColumn("ts", F.lit("2026-03-02").cast("timestamp"))
    resolved = rp.resolve_commands(commands, orders)
    return rp.replay_threads(resolved, orders, lines, menu), resolved, menu


def test_each_status_change_is_listed(small):
    changes = sorted((r.command_id, r.change_no, r.order_id, r.from_status, r.to_status)
                     for r in rp.status_changes(small[0]).collect())
    assert changes == [
        (10, 1, 1, "pending", "inventory_confirmed"), (12, 1, 1, "inventory_confirmed", "in_preparation"),
        (12, 2, 1, "in_preparation", "completed"), (13, 1, 2, "inventory_confirmed", "inventory_issues")]


def test_each_stock_movement_is_listed(small):
    moves = sorted((r.command_id, r.change_no, r.order_id or 0, r.name, r.stock_before, r.stock_after)
                   for r in rp.stock_movements(*small).collect())
    assert moves == [
        (11, 1, 1, "tea", 5, 3), (11, 2, 1, "tea", 3, 2), (11, 3, 1, "bun", 3, 0), (14, 1, 0, "bun", 0, 7),
        (16, 1, 0, "bun", 7, 3), (16, 2, 0, "tea", 2, 5), (16, 3, 0, "Éclair", 1, 1)]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_changes_form_chains(spark, request, tables, scratch):
    folder = request.getfixturevalue(tables)
    menu = {r.name: r.stock for r in spark.read.parquet(f"{folder}/menu_stock.parquet").collect()}
    moves = orders_plans.run_stock_movements(spark, folder, scratch).collect()
    final = {(r.thread_id, r.name): r.stock for r in spark.read.parquet(f"{scratch}/final_stock").collect()}
    now = {}
    for r in sorted(moves, key=lambda r: (r.seq, r.command_id, r.change_no)):
        assert now.get((r.thread_id, r.name), menu[r.name]) == r.stock_before
        now[r.thread_id, r.name] = r.stock_after
    assert moves and all(final[key] == stock for key, stock in now.items())
    assert len({(r.command_id, r.change_no) for r in moves}) == len(moves)

    seq = {r.command_id: r.seq for r in spark.read.parquet(f"{folder}/order_commands.parquet").collect()}
    by_order = defaultdict(list)
    for r in rp.status_changes(spark.read.parquet(f"{scratch}/replay")).collect():
        assert r.to_status in ALLOWED_TRANSITIONS[r.from_status]
        by_order[r.thread_id, r.order_id].append(r)
    for changes in by_order.values():
        changes.sort(key=lambda r: (seq[r.command_id], r.command_id, r.change_no))
        assert all(a.to_status == b.from_status for a, b in zip(changes, changes[1:]))

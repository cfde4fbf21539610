"""Order rules on small hand-built tables: pricing, folds, stock and the lifecycle."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tracemill.operators import lifecycle as lc
from tracemill.operators import replay as rp

# A small made-up menu with the shop's item names and prices.
MENU = [("espresso", 2.50, 20, "coffee"), ("latte", 4.00, 15, "coffee"), ("cappuccino", 3.75, 18, "coffee"),
        ("americano", 3.00, 22, "coffee"), ("croissant", 2.75, 8, "pastry"), ("muffin", 3.25, 12, "pastry"),
        ("sandwich", 6.50, 5, "food")]
T = dt.datetime(2026, 3, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame([Row(name=n, price=p, stock=s, category=c, last_modified=T) for n, p, s, c in MENU])


LINE = "struct<name:string,quantity:bigint,size:string,extras:array<string>>"
REQ_SCHEMA = f"request_id string, thread_id string, customer string, requested_at timestamp, lines array<{LINE}>"


def requests(spark, rows):
    return spark.createDataFrame([(r, "t1", "Ann", T, lines) for r, lines in rows], REQ_SCHEMA)


def test_status_replay_example(spark):
    seq = ["completed", "inventory_confirmed", "in_preparation", "completed", "refunded", "refunded"]
    reqs = spark.createDataFrame([(i + 1, 9, i + 1, T, s, "ctx") for i, s in enumerate(seq)],
                                 "request_id long, order_id long, seq long, requested_at timestamp, "
                                 "to_status string, context string")
    out = sorted(lc.replay_status(reqs).collect(), key=lambda r: r.seq)
    assert [r.accepted for r in out] == [False, True, True, True, True, False]
    assert out[-1].status_after == "refunded"
    checks = sorted(lc.check_transitions(reqs).collect(), key=lambda r: r.seq)
    assert [r.is_valid for r in checks] == [False, False, True, True, True, False]


def cmd_frame(spark, rows):
    return spark.createDataFrame(rows, "command_id long, thread_id string, seq long, ts timestamp, tool string, "
                                       "order_ref string, percent int, item_name string, stock_value long, "
                                       "outcome boolean")


def test_discount_then_refund_and_stock_allocation(spark, menu):
    orders = spark.createDataFrame([Row(id=i, thread_id="t1", customer="c", status="inventory_confirmed",
                                        total=13.25, created_at=T, last_modified=T) for i in (1, 2, 3, 4)])
    lines = spark.createDataFrame([Row(id=1, order_id=1, name="sandwich", quantity=3, price=1.0),
                                   Row(id=2, order_id=1, name="sandwich", quantity=3, price=1.0),
                                   Row(id=3, order_id=2, name="sandwich", quantity=3, price=1.0),
                                   Row(id=4, order_id=3, name="sandwich", quantity=3, price=1.0),
                                   Row(id=5, order_id=4, name="sandwich", quantity=2, price=1.0)])
    cmds = cmd_frame(spark, [
        (1, "t1", 1, T, "update_stock", "ORD0001", None, None, None, None),   # 6 > 5: fails, deducts nothing
        (2, "t1", 2, T, "update_stock", " ord2 ", None, None, None, None),    # 3 of 5
        (3, "t1", 3, T, "update_stock", "3", None, None, None, None),         # 3 > 2: fails
        (4, "t1", 4, T, "update_stock", "order #4", None, None, None, None),  # unresolved
        (5, "t1", 5, T, "update_stock", "ORD0004", None, None, None, None),   # 2 of 2
        (6, "t1", 6, T, "calculate_total", "ORD0002", 10, None, None, None),
        (7, "t1", 7, T, "offer_partial_refund", "ORD0002", None, None, None, None),
        (8, "t1", 8, T, "offer_partial_refund", "ORD0003", 150, None, None, None),
    ])
    resolved = rp.resolve_commands(cmds, orders)
    alloc = {r.command_id: (r.allocated, r.units)
             for r in rp.stock_allocation(rp.replay_threads(resolved, orders, lines, menu, full=False)).collect()}
    assert alloc == {1: (False, 0), 2: (True, 3), 3: (False, 0), 4: (False, 0), 5: (True, 2)}
    disc = rp.discount_ledger(resolved, orders).collect()[0]
    assert disc.new_total == pytest.approx(11.925)
    refunds = {r.command_id: r for r in rp.partial_refund_ledger(resolved, orders).collect()}
    assert refunds[7].new_total == pytest.approx(13.25 / 2)
    assert refunds[8].new_total == pytest.approx(-6.625)
    full = rp.replay_threads(resolved, orders, lines, menu, full=True)
    final_stock = {r.item: r.stock for r in full.where("kind = 'stock'").collect()}
    assert final_stock["sandwich"] == 0
    totals = {r.command_id: r.total_after for r in rp.command_results(full).collect()}
    assert totals[7] == pytest.approx(11.925 / 2)
    neg = rp.negative_total_orders(full).collect()
    assert [(r.order_id, r.changes) for r in neg] == [(3, 1)]


def test_store_merge_is_idempotent(spark, sf001, scratch):
    from tracemill.plans import orders_plans
    from tracemill.sources import order_store
    first = orders_plans.run_order_store_upsert(spark, sf001, out_dir=scratch)
    requests = lc.replay_status(spark.read.parquet(f"{sf001}/status_requests.parquet"))
    assert order_store.merge_status(spark, f"{scratch}/orders", requests) == 0
    again = order_store.read_orders(spark, f"{scratch}/orders")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.count() == spark.read.parquet(f"{sf001}/shop_orders.parquet").count()


def test_empty_store_takes_merges(spark, sf001, scratch):
    from tracemill.sources import order_store
    order_store.create_store(spark.read.parquet(f"{sf001}/shop_orders.parquet").limit(0), f"{scratch}/store")
    requests = lc.replay_status(spark.read.parquet(f"{sf001}/status_requests.parquet"))
    assert order_store.merge_status(spark, f"{scratch}/store", requests) == 0
    assert order_store.read_orders(spark, f"{scratch}/store").count() == 0


def test_store_merge_writes_only_changed_parts(spark, sf001, scratch):
    from tracemill.sources import order_store
    store, rows = f"{scratch}/store", spark.read.parquet(f"{sf001}/shop_orders.parquet")
    requests = lc.replay_status(spark.read.parquet(f"{sf001}/status_requests.parquet")).cache()
    order_store.create_store(rows, store, part_orders=10)
    some = requests.where("order_id < 25")
    assert order_store.merge_status(spark, store, some, 10) <= 3
    # a merge that broke off before it was listed does not count
    rows.limit(5).withColumn("part", F.lit(0)).withColumn("merge", F.lit("broken")).write.mode("append").partitionBy(
        "merge", "part").parquet(f"{store}/rows")
    for wanted in (some, requests):
        order_store.merge_status(spark, store, wanted, 10)
        found = order_store.read_orders(spark, store)
        assert sorted(map(tuple, found.collect())) == sorted(
            map(tuple, lc.with_changes(rows, lc.last_changes(wanted)).select(found.columns).collect()))


def _python_ledger(cmds, orders, tool, default):
    """Plain-Python fold of one percentage tool over each order's commands."""
    import re
    totals = {r.id: r.total for r in orders}
    out = {}
    seen = set()
    rows = sorted((c for c in cmds if c.tool == tool), key=lambda c: (c.seq, c.command_id))
    for c in rows:
        if c.command_id in seen or c.order_ref is None:
            continue
        seen.add(c.command_id)
        rest = c.order_ref.upper().replace("ORD", "").strip()
        if not re.fullmatch(r"[+-]?[0-9]+", rest) or int(rest) not in totals:
            continue
        oid = int(rest)
        p = default if c.percent is None else c.percent
        old = totals[oid]
        new = old - old * (p / 100)
        totals[oid] = new
        out[c.command_id] = (oid, old, new)
    return out


def test_ledgers_match_python_fold(spark, odd):
    from tracemill.plans import orders_plans
    cmds = spark.read.parquet(f"{odd}/order_commands.parquet").collect()
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet").collect()
    want = _python_ledger(cmds, orders, "calculate_total", 0)
    got = {r.command_id: (r.order_id, r.old_total, r.new_total)
           for r in orders_plans.run_discount_ledger(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, (oid, old, new) in want.items():
        assert got[k][0] == oid and got[k][1] == pytest.approx(old) and got[k][2] == pytest.approx(new)
    want = _python_ledger(cmds, orders, "offer_partial_refund", 50)
    got = {r.command_id: (r.order_id, r.old_total, r.new_total)
           for r in orders_plans.run_partial_refund_ledger(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k, (oid, old, new) in want.items():
        assert got[k][0] == oid and got[k][1] == pytest.approx(old) and got[k][2] == pytest.approx(new)


def test_bucketed_status_replay_equals_single_bucket(spark, odd):
    from compare import canon
    reqs = spark.read.parquet(f"{odd}/status_requests.parquet")
    one = sorted(canon(tuple(r)) for r in lc.replay_status(reqs, seq_bucket=1 << 40).collect())
    tiny = sorted(canon(tuple(r)) for r in lc.replay_status(reqs, seq_bucket=2).collect())
    assert one == tiny


def test_bucketed_ledger_equals_single_bucket(spark, odd):
    from tracemill.operators import replay
    cmds = spark.read.parquet(f"{odd}/order_commands.parquet")
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet")
    resolved = replay.resolve_commands(cmds, orders, ["calculate_total"])
    resolved = resolved.where("order_id is not null and tool = 'calculate_total'")
    whole = {r.c.command_id: r.o.new_total for r in replay._ordered_fold(resolved, orders, "total", 0).collect()}
    split = {r.c.command_id: r.o.new_total
             for r in replay._ordered_fold(resolved, orders, "total", 0, seq_bucket=1).collect()}
    assert whole.keys() == split.keys()
    for k, v in whole.items():
        assert split[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_order_intake_rerun_creates_no_second_order(spark, odd, scratch):
    from tracemill.plans import orders_plans
    first = orders_plans.run_order_intake(spark, odd, out_dir=scratch)
    accepted = first.where("verdict = 'accepted'").count()
    ids_once = sorted(r.id for r in spark.read.parquet(f"{scratch}/orders").collect())
    orders_plans.run_order_intake(spark, odd, out_dir=scratch)
    orders = spark.read.parquet(f"{scratch}/orders")
    assert orders.count() == accepted == len(ids_once)
    assert sorted(r.id for r in orders.collect()) == ids_once
    assert orders.where("display_id not like 'ORD%' or status <> 'pending'").count() == 0
    lines = spark.read.parquet(f"{scratch}/order_lines")
    priced = orders_plans.run_line_pricing(spark, odd)
    assert lines.count() == priced.count()


def test_replay_keeps_large_order_ids_and_settings_without_a_value(spark, menu):
    big = 2305843009213706297      # above the integers that a double holds exactly
    orders = spark.createDataFrame([Row(id=big, thread_id="t1", customer="c", status="pending", total=8.0,
                                        created_at=T, last_modified=T)])
    lines = spark.createDataFrame([Row(id=1, order_id=big, name="latte", quantity=2, price=8.0)])
    cmds = cmd_frame(spark, [
        (1, "t1", 1, T, "get_order", "nonsense", None, None, None, None),
        (2, "t1", 2, T, "set_item_stock", None, None, "latte", None, None),
        (3, "t1", 3, T, "check_inventory", str(big), None, None, None, None),
        (4, "t1", 4, T, "set_item_stock", None, None, "latte", 2, None),
        (5, "t1", 5, T, "update_stock", str(big), None, None, None, None)])
    replayed = rp.replay_threads(rp.resolve_commands(cmds, orders), orders, lines, menu)
    found = {r.command_id: (r.order_id, r.applied) for r in rp.command_results(replayed).collect()}
    assert found == {1: (None, False), 2: (None, False), 3: (big, True), 4: (None, True), 5: (big, True)}
    stock = {r.name: r.stock for r in rp.final_stock(replayed, menu).collect()}
    assert stock == {name: 0 if name == "latte" else left for name, _, left, _ in MENU}
    depletion = {r.name: (r.threads, r.sold_out, r.units_deducted)
                 for r in rp.stock_depletion(replayed, menu).collect()}
    assert depletion["latte"] == (1, 1, 2) and depletion["muffin"] == (1, 0, 0)


def test_order_named_by_two_conversations_ends_once(spark, menu):
    later = T + dt.timedelta(hours=1)
    orders = spark.createDataFrame([Row(id=1, thread_id="t1", customer="c", status="pending", total=8.0,
                                        created_at=T, last_modified=T)])
    lines = spark.createDataFrame([Row(id=1, order_id=1, name="latte", quantity=2, price=8.0)])
    cmds = cmd_frame(spark, [(1, "t1", 1, T, "calculate_total", "1", 50, None, None, None),
                             (2, "t2", 1, later, "calculate_total", "1", 150, None, None, None),
                             (3, "t3", 1, later, "get_order", "1", None, None, None, None)])
    replayed = rp.replay_threads(rp.resolve_commands(cmds, orders), orders, lines, menu)
    assert [(r.order_id, r.total_after, r.ts, r.changed) for r in rp.final_orders(replayed).collect()] == [
        (1, -4.0, later, True)]
    assert [tuple(r) for r in rp.negative_total_orders(replayed).collect()] == [(1, -4.0, 2)]


def test_long_conversation_is_handed_back_in_batches(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(rp, "_OUT_ROWS", 10)
    row = {"thread_id": "t", "part": 0, "is_command": True, "tool": "reset_inventory", "ts": 0}
    batches = [pa.RecordBatch.from_pylist([{**row, "command_id": 7 * b + i} for i in range(7)]) for b in range(9)]
    out = list(rp._replay_sorted(iter(batches), True))
    assert [n for b in out for n in b.column("command_id").to_pylist()] == list(range(63))
    assert max(b.num_rows for b in out) == 10


def test_second_intake_keeps_the_first_orders(spark, menu, scratch):
    from tracemill.plans import orders_plans
    menu.write.parquet(f"{scratch}/a/menu_stock.parquet")
    menu.write.parquet(f"{scratch}/b/menu_stock.parquet")
    for folder, rows in [("a", [("A", [("latte", 1, None, [])])]), ("b", [("B", [("muffin", 2, None, [])]),
                                                                         ("C", [("soup", 1, None, [])])])]:
        requests(spark, rows).write.parquet(f"{scratch}/{folder}/order_requests.parquet")
    for folder in "abab":
        orders_plans.run_order_intake(spark, f"{scratch}/{folder}", out_dir=f"{scratch}/store")
    stored = spark.read.parquet(f"{scratch}/store/orders")
    assert sorted(r.request_id for r in stored.collect()) == ["A", "B"]
    assert spark.read.parquet(f"{scratch}/store/order_lines").count() == 2
    assert spark.read.parquet(f"{scratch}/store/rejected_requests").count() == 1


def test_stock_replay_split_at_resets_equals_plain_replay(spark, monkeypatch):
    """Commands are made up; conversation None has no name."""
    import random
    monkeypatch.setattr(rp, "_SEQ_BUCKET", 7)
    rng = random.Random(2)
    stock = {"tea": 6, "bun": 4, "pie": 0}
    menu = spark.createDataFrame([(n, s, 1.0) for n, s in stock.items()], "name string, stock long, price double")
    wanted = {o: [(rng.choice(list(stock)[:2]), rng.randint(1, 3)) for _ in range(rng.randint(0, 2))] for o in range(1, 9)}
    orders = spark.createDataFrame([(o, "pending", 1.0, dt.datetime(2026, 3, 1)) for o in wanted],
                                   "id long, status string, total double, last_modified timestamp")
    lines = spark.createDataFrame([(10 * o + i, o, *line) for o, ls in wanted.items() for i, line in enumerate(ls)],
                                  "id long, order_id long, name string, quantity long")
    rows, allocated, final = [], {}, {}
    for thread in ("hot", "calm", None):
        now = dict(stock)
        for seq in range({"hot": 120, "calm": 9}.get(thread, 30)):
            tool = rng.choice(["update_stock"] * 5 + ["set_item_stock", "reset_inventory"])
            order, item, value = rng.randint(1, 8), rng.choice(["tea", "pie", "cake"]), rng.randint(0, 5)
            rows.append((len(rows), thread, seq, dt.datetime(2026, 3, 2), tool, str(order) if tool == "update_stock" else None,
                         None, item, value, None))
            if tool == "reset_inventory":
                now = dict(stock)
            elif tool == "set_item_stock":
                now |= {item: value} if item in stock else {}
            else:
                left = dict(now)
                for name, quantity in wanted[order]:
                    left[name] -= quantity
                allocated[len(rows) - 1] = min(left.values()) >= 0
                now = left if min(left.values()) >= 0 else now
        final |= {(thread, name): left for name, left in now.items()}
    rng.shuffle(rows)
    commands = spark.createDataFrame(rows, "command_id long, thread_id string, seq long, ts timestamp, tool string, "
                                           "order_ref string, percent int, item_name string, stock_value long, outcome boolean")
    replayed = rp.replay_threads(rp.resolve_commands(commands, orders), orders, lines, menu, full=False).cache()
    assert {r.command_id: r.allocated for r in rp.stock_allocation(replayed).collect()} == allocated
    found = {(r.thread_id, r.name): r.stock for r in rp.final_stock(replayed, menu).collect() if r.thread_id}
    assert found == {key: left for key, left in final.items() if key[0]}

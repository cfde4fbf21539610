"""Replay of recorded tool commands against stored orders and per-conversation stock.

Commands apply in ``(seq, command_id)`` order within their conversation
(``thread_id``), which is also the inventory scope. Order-level ledgers
(discounts, partial and full refunds) depend only on the order's own
commands and run as ordered folds per order. Stock depends on every earlier
command of the conversation, including rejected ones, so it is replayed as a
fold over rows sorted by conversation and command order: conversations run in
parallel, each one command by command, and so do the stretches between resets
where only stock matters. A task holds the orders of the
conversation at hand and the stock of the items they name, not its commands.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.columns import parse_order_ref
from tracemill.operators.lifecycle import ALLOWED_TRANSITIONS
from tracemill.operators.sequence import with_number, with_position, with_running_sum

ORDER_TOOLS = ["check_inventory", "update_stock", "calculate_total", "prepare_order", "remake_order_item",
               "estimate_prep_time", "offer_partial_refund", "offer_refund", "get_order"]
STOCK_TOOLS = ["reset_inventory", "set_item_stock"]
DEFAULT_DISCOUNT_PERCENT = 0
DEFAULT_PARTIAL_REFUND_PERCENT = 50


def resolve_commands(commands: DataFrame, orders: DataFrame, tools: list[str] | None = None) -> DataFrame:
    """De-duplicated commands with the stored order id their reference resolves to (or NULL).

    ``tools`` keeps only those tools; the filter runs before de-duplication
    (copies are exact), so it reaches the parquet scan.
    """
    if tools is not None:
        commands = commands.where(F.col("tool").isin(tools))
    c = commands.dropDuplicates(["command_id"]).withColumn("_ref_id", parse_order_ref(F.col("order_ref")))
    ids = orders.select(F.col("id").alias("_oid"))
    j = c.join(ids, c["_ref_id"] == ids["_oid"], "left")
    return j.withColumn("order_id", F.col("_oid")).drop("_ref_id", "_oid")


# Commands of one order in a bucket of this many sequence numbers are folded together.
SEQ_BUCKET = 4096


def _ordered_fold(cmds: DataFrame, orders: DataFrame, init_col: str, default: int,
                  seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Compounding percentage changes per order, in (seq, command_id) order.

    Each bucket of ``seq_bucket`` sequence numbers folds its commands in
    order. A bucket's effect on the total is a factor, so the start total of
    every bucket is the stored total times the factors of the earlier buckets
    (composed over one small row per bucket). An order whose commands fall into
    one bucket is folded exactly as one sequence; others are split, at the cost
    of float rounding in the last digits.
    """
    c = cmds.withColumn("_b", F.floor(F.col("seq") / seq_bucket))
    per_bucket = c.groupBy("order_id", "_b").agg(
        F.array_sort(F.collect_list(F.struct("seq", "command_id", "percent"))).alias("_cs"))

    def shrink(acc, x):
        p = F.coalesce(x["percent"], F.lit(default)).cast("double")
        return acc - acc * (p / F.lit(100.0))

    per_bucket = per_bucket.withColumn("_factor", F.aggregate("_cs", F.lit(1.0), shrink))
    totals = orders.select(F.col("id").alias("order_id"), F.col(init_col).alias("_init"))
    factors = (per_bucket.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("_b", "_factor"))).alias("_fs"))
               .join(totals, "order_id"))
    init = F.struct(F.col("_init").alias("cur"), F.array().cast("array<struct<b:bigint,start:double>>").alias("out"))
    starts = factors.select("order_id", F.inline(F.aggregate("_fs", init, lambda acc, f: F.struct(
        (acc["cur"] * f["_factor"]).alias("cur"),
        F.concat(acc["out"], F.array(F.struct(f["_b"].alias("b"), acc["cur"].alias("start")))).alias("out")))["out"]))
    j = per_bucket.join(starts.withColumnRenamed("b", "_b"), ["order_id", "_b"])
    out_t = "array<struct<old_total:double,delta:double,new_total:double>>"
    init2 = F.struct(F.col("start").alias("cur"), F.array().cast(out_t).alias("out"))
    folded = j.select("order_id", "_cs", F.aggregate("_cs", init2, _percent_step(default))["out"].alias("_o"))
    return folded.select("order_id", F.inline(F.arrays_zip(F.col("_cs").alias("c"), F.col("_o").alias("o"))))


def _percent_step(default: int):
    def step(acc, x):
        p = F.coalesce(x["percent"], F.lit(default)).cast("double")
        delta = acc["cur"] * (p / F.lit(100.0))
        new = acc["cur"] - delta
        rec = F.struct(acc["cur"].alias("old_total"), delta.alias("delta"), new.alias("new_total"))
        return F.struct(new.alias("cur"), F.concat(acc["out"], F.array(rec)).alias("out"))
    return step


def discount_ledger(resolved: DataFrame, orders: DataFrame) -> DataFrame:
    cmds = resolved.where((F.col("tool") == "calculate_total") & F.col("order_id").isNotNull())
    rows = _ordered_fold(cmds, orders, "total", DEFAULT_DISCOUNT_PERCENT)
    return rows.select(F.col("c.command_id").alias("command_id"), "order_id", F.col("c.percent").alias("percent"),
                       F.col("o.old_total").alias("old_total"), F.col("o.delta").alias("discount"),
                       F.col("o.new_total").alias("new_total"))


def partial_refund_ledger(resolved: DataFrame, orders: DataFrame) -> DataFrame:
    cmds = resolved.where((F.col("tool") == "offer_partial_refund") & F.col("order_id").isNotNull())
    rows = _ordered_fold(cmds, orders, "total", DEFAULT_PARTIAL_REFUND_PERCENT)
    return rows.select(F.col("c.command_id").alias("command_id"), "order_id", F.col("c.percent").alias("percent"),
                       F.col("o.delta").alias("refund"), F.col("o.old_total").alias("old_total"),
                       F.col("o.new_total").alias("new_total"))


def full_refund_ledger(resolved: DataFrame, orders: DataFrame) -> DataFrame:
    """Only the first refund of an order stored as completed is accepted; it refunds the whole total."""
    cmds = resolved.where((F.col("tool") == "offer_refund") & F.col("order_id").isNotNull())
    ranked = with_position(cmds, "order_id", ["seq", "command_id"], F.floor(F.col("seq") / 4096), name="_n")
    o = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_st"), F.col("total").alias("_tot"))
    j = ranked.join(o, "order_id")
    accepted = (F.col("_st") == "completed") & (F.col("_n") == 1)
    after = F.when(F.col("_st") == "completed", F.lit("refunded")).otherwise(F.col("_st"))
    return j.select("command_id", "order_id", accepted.alias("accepted"),
                    F.when(accepted, F.col("_tot")).alias("refund_amount"), after.alias("status_after"))


def _menu_stock(menu: DataFrame) -> DataFrame:
    return menu.select("name", F.col("stock").cast("long").alias("menu_stock"), "price").dropDuplicates(["name"])


def inventory_snapshot(menu: DataFrame, resolved: DataFrame) -> DataFrame:
    """Final stock per conversation and menu item after resets and manual settings.

    The later of an item's last valid setting and the conversation's last
    reset decides its stock, so this is an aggregate (``max_by``), not a fold.
    Every conversation with such a command gets a row for every menu item.
    A setting without a value leaves the stock as it was.
    """
    stock_cmds = resolved.where(F.col("tool").isin(STOCK_TOOLS))
    last_reset = (stock_cmds.groupBy("thread_id")
                  .agg(F.max(F.when(F.col("tool") == "reset_inventory", F.struct("seq", "command_id"))).alias("_r")))
    sets = stock_cmds.where((F.col("tool") == "set_item_stock") & F.col("stock_value").isNotNull())
    last_set = sets.groupBy("thread_id", F.col("item_name").alias("name")).agg(
        F.max_by("stock_value", F.struct("seq", "command_id")).alias("_v"),
        F.max(F.struct("seq", "command_id")).alias("_s"))
    j = last_reset.crossJoin(_menu_stock(menu)).join(last_set, ["thread_id", "name"], "left")
    use_set = F.col("_s").isNotNull() & (F.col("_r").isNull() | (F.col("_s") > F.col("_r")))
    return j.select("thread_id", "name", F.when(use_set, F.col("_v")).otherwise(F.col("menu_stock"))
                    .cast("long").alias("stock"), "price")


_REPLAYED = pa.schema([
    ("kind", pa.string()), ("thread_id", pa.string()), ("command_id", pa.int64()), ("order_id", pa.int64()),
    ("tool", pa.string()), ("applied", pa.bool_()), ("status_after", pa.string()), ("total_after", pa.float64()),
    ("allocated", pa.bool_()), ("units", pa.int64()), ("item", pa.string()), ("stock", pa.int64()),
    ("from_status", pa.string()), ("to_status", pa.string()), ("ts", pa.int64()), ("change_no", pa.int32()),
    ("stock_before", pa.int64()), ("seq", pa.int64())])
REPLAY_SCHEMA = ("kind string, thread_id string, command_id long, order_id long, tool string, applied boolean, "
                 "status_after string, total_after double, allocated boolean, units long, item string, stock long, "
                 "from_status string, to_status string, ts long, change_no int, stock_before long, seq long")
# Output rows are handed back in batches of about this many rows.
_OUT_ROWS = 10_000
# Sequence numbers of a conversation whose resets are counted together.
_SEQ_BUCKET = 4096


class Conversation:
    """Orders and stock of one conversation while its commands apply one after another.

    ``stock`` holds only items whose stock differs from the menu's; ``menu``
    holds the menu stock of the items that orders and settings name. Times are
    microseconds since 1970. ``part`` numbers the parts of a split conversation.
    """

    def __init__(self, thread_id: str | None, full: bool, part: int | None = None):
        self.thread_id, self.full, self.part = thread_id, full, part
        self.menu: dict[str, int] = {}
        self.stock: dict[str, int] = {}
        self.orders: dict[int, dict] = {}
        self.out: list[dict] = []
        self.moves = 0      # status changes of the command at hand

    def _emit(self, kind: str, **values) -> None:
        self.out.append({"kind": kind, "thread_id": self.thread_id, **values})

    def _in_stock(self, name: str) -> int | None:
        return self.stock.get(name, self.menu.get(name))

    def _move(self, row: dict, order: dict, to: str) -> bool:
        if to not in ALLOWED_TRANSITIONS.get(order["status"], []):
            return False
        self.moves += 1
        self._emit("audit", command_id=row["command_id"], order_id=row["order_id"], tool=row["tool"],
                   change_no=self.moves, from_status=order["status"], to_status=to, ts=row["ts"])
        order.update(status=to, ts=row["ts"], changed=True)
        return True

    def _deduct(self, lines: list[tuple[str, int]]) -> list[int] | None:
        """Take all lines from stock and return what each line found there, or take nothing and return None."""
        left: dict[str, int] = {}
        found = []
        for name, quantity in lines:
            have = left.get(name, self._in_stock(name))
            if have is None or have < quantity:
                return None
            found.append(have)
            left[name] = have - quantity
        self.stock.update(left)
        return found

    def add_stored(self, row: dict) -> None:
        """Take in one line of a stored order (line fields NULL for an order without lines)."""
        order = self.orders.setdefault(row["order_id"], {"status": row["status"], "total": row["total"],
                                                         "ts": row["last_modified"], "lines": [], "changed": False})
        if row["line_id"] is not None:
            order["lines"].append((row["item_name"], row["quantity"]))
            if row["menu_stock"] is not None:
                self.menu[row["item_name"]] = row["menu_stock"]

    def apply(self, row: dict) -> None:
        tool, told = row["tool"], {k: row[k] for k in ("command_id", "tool", "ts")}
        self.moves = 0
        if tool == "reset_inventory":
            if self.full:
                for name, left in self.stock.items():
                    self._emit("reset", item=name, stock_before=left, **told)
            self.stock.clear()
            self._emit("command", applied=True, **told)
        elif tool == "set_item_stock":
            known = row["menu_stock"] is not None and row["stock_value"] is not None
            if known:
                self.menu[row["item_name"]] = row["menu_stock"]
                if self.full:
                    self._emit("set", item=row["item_name"], change_no=1, stock_before=self._in_stock(row["item_name"]),
                               stock=row["stock_value"], seq=row["seq"], **told)
                self.stock[row["item_name"]] = row["stock_value"]
            self._emit("command", applied=known, **told)
        elif not self.full:
            order = self.orders.get(row["order_id"])
            allocated = order is not None and self._deduct(order["lines"]) is not None
            self._emit("command", order_id=row["order_id"], allocated=allocated,
                       units=sum(quantity for _, quantity in order["lines"]) if allocated else 0, **told)
        elif row["order_id"] not in self.orders:
            self._emit("command", order_id=row["order_id"], applied=False, **told)
        else:
            order = self.orders[row["order_id"]]
            applied = self._apply_to_order(row, order)
            self._emit("command", order_id=row["order_id"], applied=applied, status_after=order["status"],
                       total_after=order["total"], **told)

    def _apply_to_order(self, row: dict, order: dict) -> bool:
        tool, lines = row["tool"], order["lines"]
        if tool == "check_inventory":
            if any(self._in_stock(name) is None for name, _ in lines):
                return False
            enough = all(self._in_stock(name) >= quantity for name, quantity in lines)
            return self._move(row, order, "inventory_confirmed" if enough else "inventory_issues")
        if tool == "update_stock":
            if order["status"] != "inventory_confirmed":
                return False
            found = self._deduct(lines)
            if found is None:
                self._move(row, order, "inventory_issues")
                return False
            for number, ((name, quantity), before) in enumerate(zip(lines, found), 1):
                self._emit("deduct", command_id=row["command_id"], order_id=row["order_id"], tool=tool, seq=row["seq"],
                           item=name, units=quantity, change_no=number, stock_before=before, stock=before - quantity)
            return True
        if tool == "prepare_order":
            if order["status"] != "inventory_confirmed" or not self._move(row, order, "in_preparation"):
                return False
            self._move(row, order, "completed" if row["outcome"] else "preparation_error")
            return True
        if tool == "remake_order_item":
            wanted = row["item_name"].lower() if row["item_name"] else None
            if all(name != wanted for name, _ in lines):
                return False
            return self._move(row, order, "completed") if row["outcome"] else True
        if tool in ("calculate_total", "offer_partial_refund"):
            default = DEFAULT_DISCOUNT_PERCENT if tool == "calculate_total" else DEFAULT_PARTIAL_REFUND_PERCENT
            percent = default if row["percent"] is None else row["percent"]
            order.update(total=order["total"] - order["total"] * (percent / 100), ts=row["ts"], changed=True)
            return True
        if tool == "offer_refund":
            if not self._move(row, order, "refunded"):
                return False
            order["total"] = 0.0
        return True     # the other tools only read

    def finish(self) -> None:
        if self.part == 0:      # later parts begin with the menu's stock again
            for name, left in self.stock.items():
                self._emit("stock", item=name, stock=left)
        for order_id, order in self.orders.items():
            self._emit("order", order_id=order_id, status_after=order["status"], total_after=order["total"],
                       ts=order["ts"], applied=order["changed"])


def _replay_sorted(batches: Iterator[pa.RecordBatch], full: bool) -> Iterator[pa.RecordBatch]:
    """Replay rows sorted by conversation and part, its stored orders first and then its commands in order."""
    now = None
    for batch in batches:
        for row in batch.to_pylist():
            if now is None or (row["thread_id"], row["part"]) != (now.thread_id, now.part):
                done = now.out if now else []
                if now:
                    now.finish()
                now = Conversation(row["thread_id"], full, row["part"])
                now.out = done
            if row["is_command"]:
                now.apply(row)
            else:
                now.add_stored(row)
            if len(now.out) >= _OUT_ROWS:
                yield pa.RecordBatch.from_pylist(now.out, _REPLAYED)
                now.out = []
    if now:
        now.finish()
        yield pa.RecordBatch.from_pylist(now.out, _REPLAYED)


def replay_threads(resolved: DataFrame, orders: DataFrame, lines: DataFrame, menu: DataFrame,
                   full: bool = True) -> DataFrame:
    """Replay every conversation's commands; one output frame with a ``kind`` column.

    ``full=True`` applies all order rules (lifecycle, stock, pricing,
    refunds). ``full=False`` replays only stock: resets, settings and the
    all-or-nothing deduction of ``update_stock`` without a status check.

    A reset gives every item its menu stock again. When only stock is replayed, a
    conversation is therefore split at its resets and the parts run in parallel.
    Orders keep their status across resets, so the full replay takes it whole.

    Rows of kind ``stock`` tell the items whose stock ends up set or reduced;
    all others keep the menu's (see ``final_stock``).
    """
    cmds = resolved.select("command_id", "thread_id", "seq", F.unix_micros("ts").alias("ts"), "tool", "order_id",
                           "percent", "item_name", "stock_value", "outcome")
    if not full:
        cmds = _split_at_resets(cmds.where(F.col("tool").isin(["update_stock", *STOCK_TOOLS])))
    else:
        cmds = cmds.withColumn("part", F.lit(0).cast("long"))
    in_menu = _menu_stock(menu).select(F.col("name").alias("item_name"), "menu_stock")
    refs = cmds.where(F.col("order_id").isNotNull()).select("thread_id", "part", "order_id").distinct()
    o = orders.select(F.col("id").alias("order_id"), "status", "total",
                      F.unix_micros("last_modified").alias("last_modified"))
    ln = lines.select("order_id", F.col("id").alias("line_id"), F.col("name").alias("item_name"), "quantity")
    store = refs.join(o, "order_id").join(ln, "order_id", "left").withColumn("is_command", F.lit(False))
    both = (cmds.withColumn("is_command", F.lit(True)).unionByName(store, allowMissingColumns=True)
            .join(in_menu, "item_name", "left"))
    # An explicit partition count keeps adaptive execution from merging all
    # conversations into one Python task.
    n = int(cmds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = both.repartition(n, "thread_id", "part").sortWithinPartitions(
        "thread_id", "part", "is_command", "seq", "command_id", "order_id", "line_id")
    replayed = ordered.mapInArrow(lambda batches: _replay_sorted(batches, full), REPLAY_SCHEMA)
    return replayed.withColumn("ts", F.timestamp_micros("ts"))


def _split_at_resets(cmds: DataFrame) -> DataFrame:
    """Number the parts of each conversation backwards, so that its last one is 0; a reset begins a part."""
    is_reset = F.when(F.col("tool") == "reset_inventory", 1).otherwise(0)
    begun = with_running_sum(cmds, "thread_id", ["seq", "command_id"], F.expr(f"seq div {_SEQ_BUCKET}"), is_reset, "_begun")
    resets = cmds.groupBy("thread_id").agg(F.sum(is_reset).alias("_resets"))
    # commands without a conversation stay together
    return begun.join(resets, "thread_id", "left").withColumn(
        "part", F.coalesce(F.col("_resets") - F.col("_begun"), F.lit(0))).drop("_resets", "_begun")


def final_stock(replayed: DataFrame, menu: DataFrame) -> DataFrame:
    """Stock of every menu item at the end of every conversation that has a command."""
    threads = replayed.where(F.col("kind") == "command").select("thread_id").distinct()
    changed = replayed.where(F.col("kind") == "stock").select("thread_id", F.col("item").alias("name"), "stock")
    return threads.crossJoin(_menu_stock(menu)).join(changed, ["thread_id", "name"], "left").select(
        "thread_id", "name", F.coalesce("stock", "menu_stock").alias("stock"))


def final_orders(replayed: DataFrame) -> DataFrame:
    """One row per order that a command names: its status, total and time at the end, and whether it changed.

    Conversations do not see each other's changes. Where several name an order,
    the one that changed it last decides.
    """
    state = F.struct("status_after", "total_after", "ts", F.col("applied").alias("changed"))
    return (replayed.where(F.col("kind") == "order").groupBy("order_id")
            .agg(F.max_by(state, F.struct("applied", "ts", "thread_id")).alias("s")).select("order_id", "s.*"))


def command_results(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("kind") == "command").select(
        "command_id", "order_id", "tool", "applied", "status_after", "total_after")


def status_changes(replayed: DataFrame) -> DataFrame:
    """Every status change of an order, numbered within the command that made it."""
    return replayed.where(F.col("kind") == "audit").select(
        "command_id", "change_no", "thread_id", "order_id", "tool", "from_status", "to_status",
        F.col("ts").alias("changed_at"))


def stock_movements(replayed: DataFrame, resolved: DataFrame, menu: DataFrame) -> DataFrame:
    """Every change of an item's stock within its conversation, with the stock directly before and after.

    An applied deduction gives one row per order line, in line order, a setting one row. A reset gives one row for
    every menu item, numbered by name; only items whose stock differed from the menu's come from the replay.
    """
    columns = ["command_id", "change_no", "thread_id", "seq", "tool", "order_id", "name", "stock_before", "stock_after"]
    single = replayed.where(F.col("kind").isin("deduct", "set")).withColumnsRenamed(
        {"item": "name", "stock": "stock_after"}).select(columns)
    changed = replayed.where(F.col("kind") == "reset").select("command_id", F.col("item").alias("name"), "stock_before")
    items = with_number(_menu_stock(menu), ["name"], "change_no")
    resets = resolved.where(F.col("tool") == "reset_inventory").select("command_id", "thread_id", "seq", "tool")
    every = resets.crossJoin(items).join(changed, ["command_id", "name"], "left").select(
        "command_id", F.col("change_no").cast("int").alias("change_no"), "thread_id", "seq", "tool",
        F.lit(None).cast("long").alias("order_id"), "name",
        F.coalesce("stock_before", "menu_stock").alias("stock_before"), F.col("menu_stock").alias("stock_after"))
    return single.unionByName(every)


def stock_allocation(replayed_stock: DataFrame) -> DataFrame:
    return replayed_stock.where((F.col("kind") == "command") & (F.col("tool") == "update_stock")).select(
        "command_id", "thread_id", "order_id", F.coalesce(F.col("allocated"), F.lit(False)).alias("allocated"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"))


def negative_total_orders(replayed: DataFrame) -> DataFrame:
    finals = final_orders(replayed).where(F.col("total_after") < 0).select(
        "order_id", F.col("total_after").alias("final_total"))
    changes = (replayed.where((F.col("kind") == "command") & F.col("applied")
                              & F.col("tool").isin("calculate_total", "offer_partial_refund"))
               .groupBy("order_id").agg(F.count(F.lit(1)).alias("changes")))
    return finals.join(changes, "order_id", "left").select(
        "order_id", "final_total", F.coalesce(F.col("changes"), F.lit(0)).cast("long").alias("changes"))


def stock_depletion(replayed: DataFrame, menu: DataFrame) -> DataFrame:
    """Per menu item: conversations considered, sold out at the end, and units deducted."""
    threads = replayed.where(F.col("kind") == "command").agg(F.countDistinct("thread_id").alias("threads"))
    changed = replayed.where(F.col("kind") == "stock").groupBy(F.col("item").alias("name")).agg(
        F.count("thread_id").alias("_changed"), F.count_if(F.col("stock") == 0).alias("_empty"))
    deducted = (replayed.where(F.col("kind") == "deduct").groupBy(F.col("item").alias("name"))
                .agg(F.sum("units").alias("_u")))
    j = _menu_stock(menu).crossJoin(threads).join(changed, "name", "left").join(deducted, "name", "left")
    # conversations that never changed the item end with the menu's stock
    untouched = F.when(F.col("menu_stock") == 0, F.col("threads") - F.coalesce("_changed", F.lit(0))).otherwise(0)
    return j.select("name", "threads", (F.coalesce("_empty", F.lit(0)) + untouched).alias("sold_out"),
                    F.coalesce("_u", F.lit(0)).cast("long").alias("units_deducted"))


def tool_rejection_rates(replayed: DataFrame, resolved: DataFrame) -> DataFrame:
    res = replayed.where(F.col("kind") == "command").select("command_id", "tool", "applied")
    unresolved = resolved.select("command_id", (F.col("order_ref").isNotNull() & F.col("order_id").isNull())
                                 .alias("_unres"))
    j = res.join(unresolved, "command_id")
    return (j.groupBy("tool").agg(F.count(F.lit(1)).alias("commands"), F.count_if("applied").alias("applied"),
                                  F.count_if("_unres").alias("unresolved"))
            .withColumn("rejected", F.col("commands") - F.col("applied"))
            .withColumn("rejected_share", F.col("rejected") / F.col("commands"))
            .select("tool", "commands", "applied", "rejected", "unresolved", "rejected_share"))

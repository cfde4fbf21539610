"""Order lifecycle: allowed status transitions and replay of requested changes.

Eight states, fifteen allowed moves; ``refunded`` and ``cancelled`` are
terminal and there are no self-loops. Status text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.sequence import with_neighbours

# Allowed transitions: from-status -> the statuses it may move to.
ALLOWED_TRANSITIONS = {
    "pending": ["inventory_confirmed", "inventory_issues", "cancelled"],
    "inventory_confirmed": ["in_preparation", "inventory_issues", "cancelled"],
    "inventory_issues": ["pending", "cancelled"],
    "in_preparation": ["completed", "preparation_error", "cancelled"],
    "preparation_error": ["completed", "in_preparation", "cancelled"],
    "completed": ["refunded"],
    "refunded": [],
    "cancelled": [],
}
START_STATUS = "pending"

# Requests of one order in a bucket of this many sequence numbers share a window partition.
SEQ_BUCKET = 4096


def transitions_map(allowed: dict[str, list[str]] = ALLOWED_TRANSITIONS) -> Column:
    pairs = []
    for src, dsts in allowed.items():
        pairs += [F.lit(src), F.array(*[F.lit(d) for d in dsts]).cast("array<string>")]
    return F.create_map(*pairs)


def is_allowed(from_status: Column, to_status: Column,
               allowed: dict[str, list[str]] = ALLOWED_TRANSITIONS) -> Column:
    targets = F.try_element_at(transitions_map(allowed), from_status)
    return F.coalesce(F.array_contains(targets, to_status), F.lit(False))


def check_transitions(requests: DataFrame) -> DataFrame:
    """from_status = the previous request's to_status (pending first); is_valid per allowed pairs.

    Copies of a request are adjacent in (seq, request_id) order and are
    dropped by a ``lag`` over the same window that finds the previous request.
    """
    b = requests.withColumn("_seq_bucket_r", F.floor(F.col("seq") / SEQ_BUCKET))
    w = Window.partitionBy("order_id", "_seq_bucket_r").orderBy("seq", "request_id")
    d = (b.withColumn("_p", F.lag("request_id").over(w))
         .where(F.col("_p").isNull() | (F.col("_p") != F.col("request_id"))).drop("_p"))
    nb = with_neighbours(d, "order_id", ["seq", "request_id"], "_seq_bucket_r",
                         carry=["to_status"], next_col=None, prev_col="_prev", summary_source=b)
    frm = F.coalesce(F.col("_prev.to_status"), F.lit(START_STATUS))
    return nb.select("request_id", "order_id", "seq", frm.alias("from_status"), "to_status",
                     is_allowed(frm, F.col("to_status")).alias("is_valid"))


def _step(tmap: Column, state: Column, to_status: Column) -> Column:
    ok = F.coalesce(F.array_contains(F.try_element_at(tmap, state), to_status), F.lit(False))
    return F.when(ok, to_status).otherwise(state)


def replay_status(requests: DataFrame, seq_bucket: int = SEQ_BUCKET) -> DataFrame:
    """Apply each order's requests in (seq, request_id) order from pending.

    A legal request moves the state; an illegal one leaves it unchanged, so
    the state depends on earlier accept decisions. The replay is split into
    buckets of ``seq_bucket`` sequence numbers so a hot order is not folded in
    one task: each bucket first computes its transfer function (the end state
    for each of the eight start states), the functions of an order's buckets
    are composed in order (one small row per bucket) to find every bucket's
    start state, and each bucket then replays its own requests from there.
    """
    tmap = transitions_map()
    states = list(ALLOWED_TRANSITIONS)
    state_arr = F.array(*[F.lit(x) for x in states])
    d = (requests.withColumn("_b", F.floor(F.col("seq") / seq_bucket))
         .repartition("order_id", "_b")
         .dropDuplicates(["order_id", "_b", "request_id"]))
    per_bucket = d.groupBy("order_id", "_b").agg(F.array_sort(F.collect_list(F.struct(
        "seq", "request_id", "to_status", "requested_at", "context"))).alias("_rs"))
    per_bucket = per_bucket.withColumn("_fn", F.transform(
        state_arr, lambda s0: F.aggregate("_rs", s0, lambda st, x: _step(tmap, st, x["to_status"]))))
    fns = per_bucket.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("_b", "_fn"))).alias("_fns"))
    init = F.struct(F.lit(START_STATUS).alias("cur"),
                    F.array().cast("array<struct<b:bigint,start:string>>").alias("out"))
    starts = fns.select("order_id", F.inline(F.aggregate("_fns", init, lambda acc, f: F.struct(
        F.element_at(f["_fn"], F.array_position(state_arr, acc["cur"]).cast("int")).alias("cur"),
        F.concat(acc["out"], F.array(F.struct(f["_b"].alias("b"), acc["cur"].alias("start")))).alias("out")))["out"]))
    j = per_bucket.join(starts.withColumnRenamed("b", "_b"), ["order_id", "_b"])
    out_t = "array<struct<request_id:bigint,from_status:string,accepted:boolean,status_after:string>>"
    init2 = F.struct(F.col("start").alias("state"), F.array().cast(out_t).alias("out"))

    def replay(acc, x):
        new_state = _step(tmap, acc["state"], x["to_status"])
        ok = F.coalesce(F.array_contains(F.try_element_at(tmap, acc["state"]), x["to_status"]), F.lit(False))
        rec = F.struct(x["request_id"].alias("request_id"), acc["state"].alias("from_status"),
                       ok.alias("accepted"), new_state.alias("status_after"))
        return F.struct(new_state.alias("state"), F.concat(acc["out"], F.array(rec)).alias("out"))

    folded = j.select("order_id", "_rs", F.aggregate("_rs", init2, replay)["out"].alias("_out"))
    rows = folded.select("order_id", F.inline(F.arrays_zip(F.col("_rs").alias("r"), F.col("_out").alias("o"))))
    return rows.select(F.col("r.request_id").alias("request_id"), "order_id", F.col("r.seq").alias("seq"),
                       F.col("o.from_status").alias("from_status"), F.col("r.to_status").alias("to_status"),
                       F.col("o.accepted").alias("accepted"), F.col("o.status_after").alias("status_after"),
                       F.col("r.requested_at").alias("requested_at"), F.col("r.context").alias("context"))


STATUS_REPLAY_COLUMNS = ["request_id", "order_id", "seq", "from_status", "to_status", "accepted", "status_after"]


def final_statuses(replayed: DataFrame) -> DataFrame:
    return replayed.groupBy("order_id").agg(
        F.max_by("status_after", F.struct("seq", "request_id")).alias("final_status"))


def final_status_funnel(replayed: DataFrame) -> DataFrame:
    finals = final_statuses(replayed)
    total = finals.count()
    return (finals.groupBy(F.col("final_status").alias("status")).agg(F.count(F.lit(1)).alias("orders"))
            .withColumn("share", F.col("orders") / F.lit(float(max(total, 1)))))


def transition_violation_rates(replayed: DataFrame) -> DataFrame:
    return (replayed.groupBy("context").agg(F.count(F.lit(1)).alias("requests"),
                                            F.count_if(~F.col("accepted")).alias("rejected"))
            .withColumn("rejected_share", F.col("rejected") / F.col("requests")))


def last_changes(replayed: DataFrame) -> DataFrame:
    """The last accepted request of each order, as ``change``."""
    return (replayed.where("accepted").groupBy("order_id")
            .agg(F.max_by(F.struct("status_after", "requested_at"), F.struct("seq", "request_id")).alias("change")))


def with_changes(orders: DataFrame, last: DataFrame) -> DataFrame:
    """Orders with an accepted request take its status; last_modified moves forward."""
    j = orders.join(last, orders["id"] == last["order_id"], "left")
    changed = F.col("change").isNotNull()
    return j.select("id", "thread_id", "customer",
                    F.when(changed, F.col("change.status_after")).otherwise(F.col("status")).alias("status"),
                    "total", "created_at",
                    F.when(changed, F.greatest(F.col("change.requested_at"), F.col("last_modified")))
                    .otherwise(F.col("last_modified")).alias("last_modified"))

"""Streams fed in several micro-batches with a restart equal their batch results."""

import os

from pyspark.sql import functions as F

from compare import canon
from tracemill.operators import lifecycle as lc
from tracemill.operators import traces as tr
from tracemill.sources.tables import read_table
from tracemill.streaming import message_stream, status_stream, trace_stream, usage_stream
from tracemill.streaming.common import run_until_caught_up


def rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=repr)


def feed(df, folder, parts, key):
    """Append ``df`` to ``folder`` in ``parts`` files, split by a hash of ``key``."""
    split = df.withColumn("_part", F.abs(F.xxhash64(F.col(key))) % parts)
    for p in range(parts):
        split.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_hourly_usage_stream_with_restart(spark, sf001, scratch):
    log = read_table(spark, sf001, "agent_event_log")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    # copies of the same event land in different files, and late rows arrive last
    feed(log, src, 2, "case_id")
    run_until_caught_up(usage_stream.start_hourly_usage(spark, src, out, name=None, max_files_per_trigger=1))
    feed(log.where("input_tokens is not null"), src, 2, "time_timestamp")
    run_until_caught_up(usage_stream.start_hourly_usage(spark, src, out, name=None, max_files_per_trigger=1))
    assert rows(usage_stream.current_totals(spark, out)) == rows(usage_stream.hourly_usage(log))


def test_message_dedup_stream_with_restart(spark, sf001, scratch):
    updates = read_table(spark, sf001, "chat_updates")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    feed(updates, src, 2, "update_id")
    run_until_caught_up(message_stream.start_message_dedup(spark, src, out, name=None, max_files_per_trigger=1))
    feed(updates.where("seq % 3 = 0"), src, 1, "update_id")
    run_until_caught_up(message_stream.start_message_dedup(spark, src, out, name=None, max_files_per_trigger=1))
    got = spark.read.parquet(os.path.join(out, "messages"))
    keys = message_stream.KEY
    assert got.count() == got.select(*keys).distinct().count()
    assert rows(got.select(*keys)) == rows(updates.select(*keys).distinct())


def test_status_stream_single_batch_equals_replay(spark, sf001, scratch):
    reqs = read_table(spark, sf001, "status_requests")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    feed(reqs, src, 1, "request_id")
    run_until_caught_up(status_stream.start_status_audit(spark, src, out, name=None))
    got = spark.read.parquet(os.path.join(out, "audit"))
    want = lc.replay_status(reqs).select(*lc.STATUS_REPLAY_COLUMNS).withColumn("stale", F.lit(False))
    assert rows(got) == rows(want)


def test_status_stream_reports_stale_requests(spark, scratch):
    schema = "request_id long, order_id long, seq long, requested_at timestamp, to_status string, context string"
    # made-up requests of one order; the second file repeats one and brings an older one late
    first = spark.createDataFrame([(1, 5, 1, None, "inventory_confirmed", "c"), (2, 5, 3, None, "in_preparation", "c")],
                                  schema)
    late = spark.createDataFrame([(3, 5, 2, None, "cancelled", "c"), (2, 5, 3, None, "in_preparation", "c"),
                                  (4, 5, 4, None, "completed", "c")], schema)
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    first.coalesce(1).write.parquet(src)
    run_until_caught_up(status_stream.start_status_audit(spark, src, out, name=None))
    late.coalesce(1).write.mode("append").parquet(src)
    run_until_caught_up(status_stream.start_status_audit(spark, src, out, name=None))
    got = {r.request_id: (r.accepted, r.status_after, r.stale)
           for r in spark.read.parquet(os.path.join(out, "audit")).collect()}
    assert got == {1: (True, "inventory_confirmed", False), 2: (True, "in_preparation", False),
                   3: (False, "in_preparation", True), 4: (True, "completed", False)}


def test_trace_stream_equals_batch_across_restart(spark, sf001, scratch):
    traces = read_table(spark, sf001, "trace_exports")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    feed(traces, src, 3, "export_path")
    run_until_caught_up(trace_stream.start_trace_log(spark, src, out, name=None, max_files_per_trigger=1))
    # the same traces delivered again must not add events
    feed(traces.limit(20), src, 1, "export_path")
    run_until_caught_up(trace_stream.start_trace_log(spark, src, out, name=None, max_files_per_trigger=1))
    got = trace_stream.events_of(spark, out)
    want = tr.event_log(tr.walk(tr.normalize_traces(traces))).select(*tr.EVENT_COLUMNS)
    assert rows(got) == rows(want)
    rejected = spark.read.parquet(os.path.join(out, "rejected")).select("export_path", "trace_id", "reason")
    assert rows(rejected) == rows(tr.rejected(tr.walk(tr.normalize_traces(traces))))


def test_hourly_usage_with_bounded_dedup_state(spark, sf001, scratch):
    log = read_table(spark, sf001, "agent_event_log")
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    feed(log, src, 1, "case_id")
    run_until_caught_up(usage_stream.start_hourly_usage(spark, src, out, name=None, dedup_watermark="3650 days"))
    assert rows(usage_stream.current_totals(spark, out)) == rows(usage_stream.hourly_usage(log))


def test_status_stream_keeps_neighbouring_orders_in_one_group(spark, scratch):
    rows = [(k, k, 1, None, "preparing", "staff") for k in range(64)]
    spark.createDataFrame(rows, status_stream.REQUEST_SCHEMA).write.parquet(f"{scratch}/src")
    query = status_stream.start_status_audit(spark, f"{scratch}/src", f"{scratch}/out", name=None)
    run_until_caught_up(query)
    assert spark.read.parquet(f"{scratch}/out/audit").count() == 64
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1

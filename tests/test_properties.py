"""Results do not depend on partitioning or row order, counts add up, and plans stay in the JVM."""

from pyspark.sql import functions as F

from compare import canon
from tracemill.operators import discovery as disc
from tracemill.operators import eventlog as el
from tracemill.operators import lifecycle as lc
from tracemill.operators import messages as ms
from tracemill.operators import ocel
from tracemill.operators import traces as tr
from tracemill.sources.tables import read_table


def rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=repr)


def shuffled(df, n):
    return df.repartition(n).orderBy(F.rand(seed=n))


def test_partitioning_does_not_change_results(spark, odd):
    log = read_table(spark, odd, "agent_event_log")
    for make in [lambda l: el.handover_flags(l), lambda l: ocel.event_object(el.enriched_log(l)),
                 lambda l: disc.ocdfg_edges(disc.object_links(el.enriched_log(l))),
                 lambda l: disc.activity_follows_counts(l)]:
        assert rows(make(log)) == rows(make(shuffled(log, 7))) == rows(make(shuffled(log, 1)))
    reqs = read_table(spark, odd, "status_requests")
    assert rows(lc.replay_status(reqs)) == rows(lc.replay_status(shuffled(reqs, 5)))
    chats = read_table(spark, odd, "chat_updates")
    assert rows(ms.final_replies(ms.dedup_messages(chats))) == \
        rows(ms.final_replies(ms.dedup_messages(shuffled(chats, 3))))


def test_tiny_buckets_give_same_neighbours(spark, odd):
    """Splitting every case into many buckets must not change any neighbour."""
    from tracemill.operators.sequence import with_neighbours, with_position
    log = el.dedup_log(read_table(spark, odd, "agent_event_log"))
    order = el.LOG_ORDER
    coarse = with_neighbours(log, "case_id", order, F.lit(0), carry=["identity_id"])
    fine = with_neighbours(log, "case_id", order, F.substring("time_timestamp", 1, 19), carry=["identity_id"])
    pick = ["identity_id", "_next", "_prev"]
    assert rows(coarse.select(*pick)) == rows(fine.select(*pick))
    from tracemill.operators.sequence import with_running_sum
    one = F.when(F.col("concept_name") == "user_prompt", 1).otherwise(0)
    rc = with_running_sum(log, "case_id", order, F.lit(0), one).select("identity_id", "running")
    rf = with_running_sum(log, "case_id", order, F.substring("time_timestamp", 1, 19), one).select(
        "identity_id", "running")
    assert rows(rc) == rows(rf)
    pc = with_position(log, "case_id", order, F.lit(0)).select("identity_id", "position")
    pf = with_position(log, "case_id", order, F.substring("time_timestamp", 1, 19)).select("identity_id", "position")
    assert rows(pc) == rows(pf)


def test_links_point_to_known_events_and_objects(spark, odd):
    enr = el.enriched_log(read_table(spark, odd, "agent_event_log"))
    links = ocel.event_object(enr)
    events = ocel.ocel_events(enr).select(F.col("ocel_id").alias("ocel_event_id"))
    objects = ocel.ocel_objects(enr).select(F.col("ocel_id").alias("ocel_object_id"))
    assert links.join(events, "ocel_event_id", "left_anti").count() == 0
    assert links.join(objects, "ocel_object_id", "left_anti").count() == 0


def test_edges_per_object_are_events_minus_one(spark, odd):
    links = disc.object_links(el.enriched_log(read_table(spark, odd, "agent_event_log")))
    per_object = links.select("ocel_object_id", "ocel_event_id").distinct().groupBy("ocel_object_id").count()
    expected = per_object.agg(F.sum(F.col("count") - 1)).collect()[0][0]
    assert disc.ocdfg_edges(links).agg(F.sum("occurrences")).collect()[0][0] == expected


def test_ingest_counts_add_up(spark, odd):
    walked = tr.walk(tr.normalize_traces(read_table(spark, odd, "trace_exports")))
    s = tr.ingest_summary(walked).collect()[0]
    assert s.total == s.successful + s.failed
    assert s.total == read_table(spark, odd, "trace_exports").select("export_path").distinct().count()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_row_python_udfs_and_prune_columns(spark, sf001):
    log = read_table(spark, sf001, "agent_event_log")
    for df in [el.handover_flags(log), disc.ocdfg_edges(disc.object_links(el.enriched_log(log))),
               disc.usage_by_agent(log), tr.event_log(tr.walk(tr.normalize_traces(
                   read_table(spark, sf001, "trace_exports"))))]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = _plan(disc.usage_by_tool(log))
    assert "ReadSchema: struct<case_id" not in plan or "message" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(concept_name), EqualTo(concept_name,execute_tool)]" in plan


def test_session_time_zone_does_not_change_results(spark, odd):
    """Times are zone-less text and nanoseconds; a session zone with daylight saving must not matter."""
    log = read_table(spark, odd, "agent_event_log")
    traces = read_table(spark, odd, "trace_exports")
    jobs = [lambda: disc.case_cycle_times(log), lambda: disc.activity_follows_counts(log),
            lambda: disc.ocdfg_edges(disc.object_links(el.enriched_log(log))),
            lambda: ocel.nested_event_records(el.enriched_log(log)),
            lambda: tr.event_log(tr.walk(tr.normalize_traces(traces)))]
    before = [rows(j()) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        after = [rows(j()) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after

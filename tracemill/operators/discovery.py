"""Process discovery and usage analytics as tables.

Object-centric directly-follows graph (nodes, edges, start and end
activities), activity/object-type usage, flattening on one object type,
variable arcs, variants of conversations and usage profiles. Every result is
an aggregate whose size depends on the number of activities, agents or
variants, not on the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.columns import micros_between, parse_ms_text
from tracemill.operators.eventlog import LOG_ORDER, dedup_log, hour_of_ms_text
from tracemill.operators.ocel import link_rows
from tracemill.operators.sequence import ordered_list, with_neighbours, with_position, with_running_sum
from tracemill.session import cut_lineage

# An object's events are ordered by event time, then by the flat log order.
OBJECT_ORDER = ["ocel_time", "time_timestamp", "time_finished", "ocel_event_id"]


def object_bucket():
    """Hour of the zone-less event time as text; sorts like the time and ignores the session zone."""
    return F.date_format(F.col("ocel_time"), "yyyy-MM-dd HH")


def object_links(enriched: DataFrame) -> DataFrame:
    """Event-object links with activity (event type), object type and order keys."""
    return link_rows(enriched).withColumnRenamed("event_type", "activity")


def event_object_type_counts(links: DataFrame) -> DataFrame:
    return (links.groupBy("activity", "object_type")
            .agg(F.countDistinct("ocel_event_id").alias("events"), F.count(F.lit(1)).alias("links")))


def ocdfg_nodes(links: DataFrame) -> DataFrame:
    pairs = links.select("activity", "object_type", "ocel_event_id", "ocel_object_id").distinct()
    return (pairs.groupBy("activity", "object_type")
            .agg(F.countDistinct("ocel_event_id").alias("events"),
                 F.countDistinct("ocel_object_id").alias("objects"),
                 F.count(F.lit(1)).alias("links")))


OBJECT_BUCKET = "_object_bucket"


def _object_events(links: DataFrame) -> DataFrame:
    """An object meets an event once, whatever the qualifier.

    Repeated (object, event) links are adjacent in the object order, so a
    ``lag`` over the per-object window drops them without an aggregation.
    """
    b = links.withColumn(OBJECT_BUCKET, object_bucket())
    w = Window.partitionBy("ocel_object_id", OBJECT_BUCKET).orderBy(*OBJECT_ORDER)
    return (b.withColumn("_prev_ev", F.lag("ocel_event_id").over(w))
            .where(F.col("_prev_ev").isNull() | (F.col("_prev_ev") != F.col("ocel_event_id")))
            .drop("_prev_ev"))


def ocdfg_edges(links: DataFrame) -> DataFrame:
    """Directly-follows pairs per object; aggregated per (object type, source, target)."""
    seq = with_neighbours(_object_events(links), "ocel_object_id", OBJECT_ORDER, OBJECT_BUCKET,
                          carry=["activity", "ocel_event_id", "ocel_time"], prev_col=None,
                          summary_source=links.withColumn(OBJECT_BUCKET, object_bucket()))
    occ = seq.where(F.col("_next").isNotNull()).select(
        "object_type", F.col("activity").alias("source"), F.col("_next.activity").alias("target"),
        "ocel_object_id", F.col("ocel_event_id").alias("a"), F.col("_next.ocel_event_id").alias("b"),
        (micros_between(F.col("ocel_time"), F.col("_next.ocel_time")) / F.lit(1000.0)).alias("elapsed_ms"))
    return (occ.groupBy("object_type", "source", "target")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.countDistinct("a", "b").alias("event_pairs"),
                 F.countDistinct("ocel_object_id").alias("objects"),
                 F.avg("elapsed_ms").alias("mean_elapsed_ms")))


def ocdfg_endpoints(links: DataFrame) -> DataFrame:
    """Start and end activities of objects (partial aggregation per object)."""
    order_key = F.struct(*[F.col(c) for c in OBJECT_ORDER])
    # repeated links of an event cannot change an object's first or last event
    ends = (links.groupBy("ocel_object_id", "object_type")
            .agg(F.min_by("activity", order_key).alias("start"), F.max_by("activity", order_key).alias("end")))
    both = ends.select("object_type", F.inline(F.array(
        F.struct(F.col("start").alias("activity"), F.lit("start").alias("kind")),
        F.struct(F.col("end").alias("activity"), F.lit("end").alias("kind")))))
    return both.groupBy("object_type", "activity", "kind").agg(F.count(F.lit(1)).alias("objects"))


def object_positions(links: DataFrame) -> DataFrame:
    """Each object's events with their rank in it."""
    return with_position(_object_events(links), "ocel_object_id", OBJECT_ORDER, OBJECT_BUCKET)


def flatten_by_type(links: DataFrame, object_type: str) -> DataFrame:
    """Each object of ``object_type`` becomes a case; position ranks its events."""
    ranked = object_positions(links.where(F.col("object_type") == F.lit(object_type)))
    return ranked.select(F.col("ocel_object_id").alias("case_id"), F.col("ocel_event_id").alias("event_id"),
                         "activity", "ocel_time", "position")


def variable_arcs(links: DataFrame, threshold: float) -> DataFrame:
    """Share of an activity's events linked to exactly one object of a type."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    per_event = (links.groupBy("activity", "object_type", "ocel_event_id")
                 .agg(F.countDistinct("ocel_object_id").alias("n")))
    return (per_event.groupBy("activity", "object_type")
            .agg(F.avg(F.when(F.col("n") == 1, 1.0).otherwise(0.0)).alias("share_single"))
            .withColumn("is_variable", F.col("share_single") < F.lit(threshold)))


# --- flat-log analytics ------------------------------------------------------

_VARIANT = ["n", "x", "y"]
_LIST_PART = 1 << 16     # events of a case that are put in order together


def _variants(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per case the fingerprint of its activities in order and its first start, and the events in their places.

    A fingerprint is the number of events and two checksums of (position, activity). These add up over any split of a
    long case, so cases are compared without bringing their lists together.
    """
    events = dedup_log(log.select("case_id", "concept_instance", *LOG_ORDER))
    placed = cut_lineage(log.sparkSession, with_position(events, "case_id", LOG_ORDER, hour_of_ms_text()).select(
        "case_id", "position", F.col("concept_instance").alias("activity"), "time_timestamp"))
    cases = placed.groupBy("case_id").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("position", "activity")).alias("x"),
        F.bit_xor(F.xxhash64("activity", "position")).alias("y"), F.min("time_timestamp").alias("first"))
    return cases, placed


def _with_lists(counts: DataFrame, cases: DataFrame, placed: DataFrame) -> DataFrame:
    """Add each variant's list of activities, read from one case that follows it."""
    examples = cases.groupBy(*_VARIANT).agg(F.min("case_id").alias("case_id"))
    lists = ordered_list(placed.join(examples.select("case_id"), "case_id", "left_semi"), "case_id", ["position"],
                         F.expr(f"position div {_LIST_PART}"), F.col("activity"), name="variant")
    return counts.join(examples.join(lists, "case_id").select(*_VARIANT, "variant"), _VARIANT)


def trace_variants(log: DataFrame) -> DataFrame:
    """Distinct activity sequences of conversations with case counts and shares.

    The number of cases is computed first as one scalar, so the shares need neither a global window nor a cross join.
    """
    cases, placed = _variants(log)
    counts = cut_lineage(log.sparkSession, cases.groupBy(*_VARIANT).agg(F.count("*").alias("cases")))
    total = counts.agg(F.sum("cases")).first()[0] or 1
    return _with_lists(counts, cases, placed).select("variant", "cases", (F.col("cases") / F.lit(float(total))).alias("share"))


def variants_over_time(log: DataFrame) -> DataFrame:
    """Variants of the conversations that start in each month, with their share of these."""
    cases, placed = _variants(log)
    counts = cases.groupBy(F.trunc(F.to_date(F.substring("first", 1, 10)), "month").alias("month_start"), *_VARIANT).agg(
        F.count("*").alias("cases"))
    totals = counts.groupBy("month_start").agg(F.sum("cases").alias("all_cases"))
    return _with_lists(counts, cases, placed).join(totals, "month_start").select(
        "month_start", "variant", "cases", (F.col("cases") / F.col("all_cases")).alias("share"))


def activity_follows_counts(log: DataFrame) -> DataFrame:
    b = log.withColumn("_case_bucket", hour_of_ms_text())
    w = Window.partitionBy("case_id", "_case_bucket").orderBy(*LOG_ORDER)
    d = (b.withColumn("_prev_id", F.lag("identity_id").over(w))
         .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("identity_id"))).drop("_prev_id"))
    seq = with_neighbours(d, "case_id", LOG_ORDER, "_case_bucket",
                          carry=["concept_instance", "time_timestamp"], prev_col=None, summary_source=b)
    occ = seq.where(F.col("_next").isNotNull()).select(
        F.col("concept_instance").alias("source"), F.col("_next.concept_instance").alias("target"), "case_id",
        (micros_between(parse_ms_text(F.col("time_finished")), parse_ms_text(F.col("_next.time_timestamp")))
         / F.lit(1000.0)).alias("gap"))
    return (occ.groupBy("source", "target")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("case_id").alias("cases"),
                 F.avg("gap").alias("mean_gap_ms")))


def turn_summary(log: DataFrame) -> DataFrame:
    """One row per conversation turn: the events from a user prompt up to the next prompt.

    Turn numbers count the prompts up to each event in case order (a skew-safe
    running sum), so events before a case's first prompt form turn 0. Per turn:
    start (earliest start), end (latest finish), duration, events, model and
    tool calls, and the agents involved.
    """
    b = log.withColumn("_case_bucket", hour_of_ms_text())
    w = Window.partitionBy("case_id", "_case_bucket").orderBy(*LOG_ORDER)
    d = (b.withColumn("_prev_id", F.lag("identity_id").over(w))
         .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("identity_id"))).drop("_prev_id"))
    is_prompt = F.when(F.col("concept_name") == "user_prompt", 1).otherwise(0)
    t = with_running_sum(d, "case_id", LOG_ORDER, "_case_bucket", is_prompt, name="turn")
    agg = t.groupBy("case_id", "turn").agg(
        F.min(parse_ms_text(F.col("time_timestamp"))).alias("turn_start"),
        F.max(parse_ms_text(F.col("time_finished"))).alias("turn_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("concept_name") == "call_llm").alias("llm_calls"),
        F.count_if(F.col("concept_name") == "execute_tool").alias("tool_calls"),
        F.countDistinct(F.when(F.col("org_resource") != "user", F.col("org_resource"))).alias("agents"))
    return agg.select("case_id", "turn", "turn_start", "turn_end",
                      F.floor(micros_between(F.col("turn_start"), F.col("turn_end")) / F.lit(1000)).cast("long")
                      .alias("duration_ms"), "events", "llm_calls", "tool_calls", "agents")


def _zero_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def usage_by_agent(log: DataFrame) -> DataFrame:
    d = dedup_log(log)
    return d.groupBy("org_resource").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("concept_name") == "call_llm").alias("llm_calls"),
        F.count_if(F.col("concept_name") == "execute_tool").alias("tool_calls"),
        _zero_sum("duration").alias("duration_ns"), _zero_sum("input_tokens").alias("input_tokens"),
        _zero_sum("response_tokens").alias("response_tokens"), F.countDistinct("case_id").alias("cases"))


def usage_by_model(log: DataFrame) -> DataFrame:
    # copies are exact, so filtering before de-duplication is the same and reaches the scan
    d = dedup_log(log.where(F.col("concept_name") == "call_llm"))
    return d.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"), _zero_sum("duration").alias("duration_ns"),
        _zero_sum("input_tokens").alias("input_tokens"), _zero_sum("response_tokens").alias("response_tokens"),
        (F.avg("duration") / F.lit(1e6)).alias("mean_duration_ms"))


def usage_by_tool(log: DataFrame) -> DataFrame:
    d = dedup_log(log.where(F.col("concept_name") == "execute_tool"))
    return d.groupBy("org_resource", "tool").agg(
        F.count(F.lit(1)).alias("calls"), _zero_sum("duration").alias("duration_ns"),
        (F.avg("duration") / F.lit(1e6)).alias("mean_duration_ms"))


def usage_by_case(log: DataFrame) -> DataFrame:
    d = dedup_log(log)
    return d.groupBy("case_id").agg(
        F.count_if(F.col("concept_name") == "user_prompt").alias("turns"),
        F.count_if(F.col("concept_name") == "call_llm").alias("llm_calls"),
        F.count_if(F.col("concept_name") == "execute_tool").alias("tool_calls"),
        F.countDistinct(F.when(F.col("org_resource") != "user", F.col("org_resource"))).alias("agents"),
        _zero_sum("input_tokens").alias("input_tokens"), _zero_sum("response_tokens").alias("response_tokens"))


def case_cycle_times(log: DataFrame) -> DataFrame:
    d = dedup_log(log)
    agg = d.groupBy("case_id").agg(
        F.min(parse_ms_text(F.col("time_timestamp"))).alias("first_start"),
        F.max(parse_ms_text(F.col("time_finished"))).alias("last_finish"),
        F.count(F.lit(1)).alias("events"))
    cycle = micros_between(F.col("first_start"), F.col("last_finish"))
    return agg.select("case_id", "first_start", "last_finish",
                      F.floor(cycle / F.lit(1000)).cast("long").alias("cycle_ms"), "events")


def llm_latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    d = dedup_log(log.where((F.col("concept_name") == "call_llm") & F.col("duration").isNotNull()))
    q = F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy)
    agg = d.groupBy("org_resource", "model").agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
    return agg.select("org_resource", "model", "calls",
                      *[(F.col("_q")[i] / F.lit(1e6)).alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def daily_active_cases_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct conversations per UTC day (HyperLogLog++; copies do not matter)."""
    return (log.select(F.to_date(F.substring("time_timestamp", 1, 10)).alias("day"), "case_id")
            .groupBy("day").agg(F.approx_count_distinct("case_id", rsd).alias("cases")))


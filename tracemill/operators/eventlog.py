"""Flat event log -> enriched object-centric rows.

Every event gets an object-centric event type and time, an actor object
(the user, or a case-specific agent), an optional message object (prompt or
response), a handover flag when work passes from one agent to another, and a
link from an agent response to the prompt it directly answers. Handover
events are then expanded into one row per involved agent.

Order within a conversation is ``(time_timestamp, time_finished, identity_id)``.
Neighbours are looked up per case only (interleaved cases never mix), using
the bucketed windows of :mod:`tracemill.operators.sequence` so one very long
conversation is not sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.columns import micros_between, nullif_empty, parse_ms_text
from tracemill.operators.sequence import with_neighbours

LOG_ORDER = ["time_timestamp", "time_finished", "identity_id"]
CASE_BUCKET = "_case_bucket"


def hour_of_ms_text(col: str = "time_timestamp") -> Column:
    """Hour prefix of millisecond text; sorts like the text itself."""
    return F.substring(F.col(col), 1, 13)


def dedup_log(log: DataFrame) -> DataFrame:
    """Rows repeated exactly (same identity_id) count once."""
    return log.dropDuplicates(["identity_id"])


def _typed_with_bucket(log: DataFrame) -> DataFrame:
    return type_events(log.withColumn(CASE_BUCKET, hour_of_ms_text())
                       .withColumn("message", nullif_empty(F.col("message"))))


def prepare_log(log: DataFrame) -> DataFrame:
    """De-duplicate, turn empty messages into NULL, and type every event.

    Copies share case, time and id, so they are adjacent in the per-case
    order; a ``lag`` over the same window that later finds neighbours drops
    them without an extra aggregation or sort.
    """
    typed = _typed_with_bucket(log)
    w = Window.partitionBy("case_id", CASE_BUCKET).orderBy(*LOG_ORDER)
    return (typed.withColumn("_prev_id", F.lag("identity_id").over(w))
            .where(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("identity_id")))
            .drop("_prev_id"))


def type_events(df: DataFrame) -> DataFrame:
    """Event type, event time, actor object and message object of each event."""
    is_llm = F.col("concept_name") == F.lit("call_llm")
    has_msg = F.col("message").isNotNull()
    event_type = (F.when((F.col("concept_name") == F.lit("execute_tool")) & F.col("tool").isNotNull(), F.col("tool"))
                  .when(is_llm & has_msg, F.lit("agent_response"))
                  .otherwise(F.col("concept_name")))
    msg_type = (F.when(F.col("concept_instance") == F.lit("prompt"), F.lit("prompt"))
                .when(is_llm & has_msg, F.lit("response")))
    agent_id = F.when(F.lower(F.col("org_resource")).contains("agent"),
                      F.concat(F.col("case_id"), F.lit("_"), F.col("org_resource"))).otherwise(F.col("case_id"))
    return (df.withColumn("event_id", F.col("identity_id"))
            .withColumn("event_type", event_type)
            .withColumn("ocel_time", parse_ms_text(F.col("time_finished")))
            .withColumn("object_id_agent", agent_id)
            .withColumn("object_type_agent", F.col("org_resource"))
            .withColumn("object_type_message", msg_type)
            .withColumn("object_id_message", F.concat(msg_type, F.lit("_"), F.col("identity_id"))))


def with_case_neighbours(typed: DataFrame, raw_log: DataFrame | None = None) -> DataFrame:
    """Add ``_next`` and ``_prev`` structs of the same case's adjacent events."""
    summary = _typed_with_bucket(raw_log) if raw_log is not None else None
    return with_neighbours(typed, "case_id", LOG_ORDER, CASE_BUCKET,
                           carry=["event_type", "org_resource", "object_id_agent", "identity_id", "time_timestamp"],
                           summary_source=summary)


def flag_handovers(nb: DataFrame) -> DataFrame:
    """Handover flag, next resource and related prompt of every event."""
    nxt, prv = F.col("_next"), F.col("_prev")
    flag = ((F.col("event_type") == F.lit("call_llm"))
            & (nxt["event_type"] == F.lit("call_llm"))
            & (F.col("org_resource") != nxt["org_resource"]))
    related = F.when((F.col("event_type") == F.lit("agent_response"))
                     & (prv["event_type"] == F.lit("user_prompt")),
                     F.concat(F.lit("prompt_"), prv["identity_id"]))
    return (nb.withColumn("handover_flag", F.coalesce(flag, F.lit(False)))
            .withColumn("next_resource", nxt["org_resource"])
            .withColumn("related_prompt", related))


def enrich(log: DataFrame) -> DataFrame:
    """Prepared, typed and flagged events (one row per event)."""
    return flag_handovers(with_case_neighbours(prepare_log(log), raw_log=log))


def expand_handovers(flagged: DataFrame) -> DataFrame:
    """One row per (event, actor): a handover becomes two rows with the same event id.

    Both handover rows get type ``{from}_handover_{to}``, keep time, duration,
    model and tokens, and lose the message object and prompt link. ``_role``
    is ``self`` for the performing actor and ``next`` for the receiving one;
    ``_kind`` tells prompt, response, llm, handover and tool events apart.
    """
    flag = F.col("handover_flag")
    handover_type = F.concat(F.col("org_resource"), F.lit("_handover_"), F.col("next_resource"))
    kind = (F.when(flag, F.lit("handover"))
            .when(F.col("event_type") == F.lit("user_prompt"), F.lit("prompt"))
            .when(F.col("event_type") == F.lit("agent_response"), F.lit("response"))
            .when(F.col("concept_name") == F.lit("call_llm"), F.lit("llm"))
            .otherwise(F.lit("other")))
    null_s = F.lit(None).cast("string")
    own = F.struct(F.lit("self").alias("role"), F.col("object_id_agent").alias("oid"),
                   F.col("object_type_agent").alias("otype"))
    other = F.struct(F.lit("next").alias("role"), F.col("_next")["object_id_agent"].alias("oid"),
                     F.col("next_resource").alias("otype"))
    actors = F.when(flag, F.array(own, other)).otherwise(F.array(own))
    return (flagged
            .withColumn("_kind", kind)
            .withColumn("event_type", F.when(flag, handover_type).otherwise(F.col("event_type")))
            .withColumn("object_id_message", F.when(flag, null_s).otherwise(F.col("object_id_message")))
            .withColumn("object_type_message", F.when(flag, null_s).otherwise(F.col("object_type_message")))
            .withColumn("related_prompt", F.when(flag, null_s).otherwise(F.col("related_prompt")))
            .withColumn("_actor", F.explode(actors))
            .withColumn("object_id_agent", F.col("_actor.oid"))
            .withColumn("object_type_agent", F.col("_actor.otype"))
            .withColumn("_role", F.col("_actor.role"))
            .drop("_actor"))


ENRICHED_COLUMNS = ["event_id", "case_id", "event_type", "ocel_time", "object_id_agent", "object_type_agent",
                    "object_id_message", "object_type_message", "related_prompt", "duration", "model",
                    "input_tokens", "response_tokens"]


def enriched_log(log: DataFrame) -> DataFrame:
    """The full enriched log with helper columns (``_role``, ``_kind``, order keys, message)."""
    return expand_handovers(enrich(log)).drop("_next", "_prev", CASE_BUCKET)


# --- single-step views ------------------------------------------------------

def typed_events(log: DataFrame) -> DataFrame:
    return (dedup_log(log).withColumn("message", nullif_empty(F.col("message")))
            .transform(type_events)
            .select("event_id", "case_id", "event_type", "ocel_time"))


def actor_objects(log: DataFrame) -> DataFrame:
    return (dedup_log(log).withColumn("message", nullif_empty(F.col("message")))
            .transform(type_events)
            .select("event_id", F.col("object_id_agent").alias("object_id"),
                    F.col("object_type_agent").alias("object_type")))


def message_objects(log: DataFrame) -> DataFrame:
    return (dedup_log(log).withColumn("message", nullif_empty(F.col("message")))
            .transform(type_events)
            .where(F.col("object_id_message").isNotNull())
            .select("event_id", F.col("object_id_message").alias("object_id"),
                    F.col("object_type_message").alias("object_type")))


def handover_flags(log: DataFrame) -> DataFrame:
    return enrich(log).select("event_id", "handover_flag", "next_resource")


def prompt_links(log: DataFrame) -> DataFrame:
    return enrich(log).where(F.col("related_prompt").isNotNull()).select("event_id", "related_prompt")


def handover_matrix(log: DataFrame) -> DataFrame:
    return (enrich(log).where("handover_flag")
            .groupBy(F.col("org_resource").alias("from_agent"), F.col("next_resource").alias("to_agent"))
            .agg(F.count(F.lit(1)).alias("handovers"), F.countDistinct("case_id").alias("cases")))


def handover_latency(log: DataFrame) -> DataFrame:
    """How long the receiving agent takes to start after a handover, per pair of agents.

    Gap = start of the next event (the receiving agent's model call) minus the
    finish of the handing agent's model call, in milliseconds; it may be
    negative when the calls overlap.
    """
    flagged = enrich(log).where("handover_flag")
    gap = micros_between(parse_ms_text(F.col("time_finished")),
                         parse_ms_text(F.col("_next.time_timestamp"))) / F.lit(1000.0)
    return (flagged.withColumn("_gap", gap)
            .groupBy(F.col("org_resource").alias("from_agent"), F.col("next_resource").alias("to_agent"))
            .agg(F.count(F.lit(1)).alias("handovers"), F.avg("_gap").alias("mean_gap_ms"),
                 F.min("_gap").alias("min_gap_ms"), F.max("_gap").alias("max_gap_ms")))

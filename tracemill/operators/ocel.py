"""Object-centric (OCEL 2.0) tables from the enriched log.

All tables derive from the rows of
:func:`tracemill.operators.eventlog.expand_handovers`; none needs a join back
to the flat log, because every enriched row already carries its event's
attributes. A handover event appears once in the event tables and twice
(once per agent) in the event-object relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import iso_micro_text
from tracemill.schemas import OBJECT_OBJECT_SCHEMA

# Attribute names in catalogue order and their OCEL value types.
ATTRIBUTE_TYPES = [("model", "string"), ("duration", "integer"), ("input_tokens", "integer"),
                   ("response_tokens", "integer"), ("message", "string")]
# Event attributes registered per kind of event type (prompt, response, llm and
# handover, everything else such as tools).
EVENT_KIND_ATTRIBUTES = {
    "prompt": [],
    "response": ["duration", "input_tokens", "response_tokens"],
    "llm": ["model", "duration", "input_tokens", "response_tokens"],
    "handover": ["model", "duration", "input_tokens", "response_tokens"],
    "other": ["duration"],
}
# Object types that carry the message text; all other object types carry none.
MESSAGE_OBJECT_TYPES = ["prompt", "response"]

# Type registry of the shop, used by strict conversion. Event types: the prompt and model kinds,
# then the tools the agents can call.
REGISTERED_CORE_EVENT_TYPES = ["agent_response", "call_llm", "user_prompt"]
REGISTERED_TOOL_EVENT_TYPES = ["prepare_order", "estimate_prep_time", "process_order", "check_inventory",
                               "update_stock", "get_order", "remake_order_item", "transfer_to_customer_service",
                               "offer_refund", "offer_partial_refund", "get_alternatives", "calculate_total",
                               "transfer_to_order_agent", "transfer_to_barista", "transfer_to_inventory"]
# Agents of the shop; a handover type is registered for every ordered pair of two different agents.
REGISTERED_AGENTS = ["order_agent", "barista_agent", "inventory_agent", "customer_service_agent"]
REGISTERED_OBJECT_TYPES = ["agent", "user", "prompt", "response", "order_agent", "barista_agent", "inventory_agent",
                           "customer_service_agent"]
# So many unregistered types are named when strict conversion stops.
TYPES_IN_MESSAGE = 20


def registered_event_types() -> list[str]:
    handovers = [f"{a}_handover_{b}" for a in REGISTERED_AGENTS for b in REGISTERED_AGENTS if a != b]
    return REGISTERED_CORE_EVENT_TYPES + REGISTERED_TOOL_EVENT_TYPES + handovers


def unregistered_types(enriched: DataFrame) -> DataFrame:
    """Rows (kind, type) of every event or object type present but not registered."""
    ev = (enriched.where(~F.col("event_type").isin(registered_event_types()))
          .select(F.lit("event").alias("kind"), F.col("event_type").alias("type")))
    ob = (ocel_objects(enriched).where(~F.col("ocel_type").isin(REGISTERED_OBJECT_TYPES))
          .select(F.lit("object").alias("kind"), F.col("ocel_type").alias("type")))
    return ev.unionByName(ob).distinct()


def check_registered(enriched: DataFrame) -> None:
    """Raise when the log holds event or object types outside the registry (strict conversion)."""
    missing = unregistered_types(enriched).orderBy("kind", "type").take(TYPES_IN_MESSAGE + 1)
    if missing:
        more = ", and more" if len(missing) > TYPES_IN_MESSAGE else ""
        raise ValueError(f"unregistered types: {[tuple(r) for r in missing[:TYPES_IN_MESSAGE]]}{more}")


def _registered(attr: str):
    kinds = [k for k, attrs in EVENT_KIND_ATTRIBUTES.items() if attr in attrs]
    return F.col("_kind").isin(kinds)


def ocel_events(enriched: DataFrame) -> DataFrame:
    """One row per event; a handover (two enriched rows) appears once."""
    return (enriched.where(F.col("_role") == F.lit("self"))
            .select(F.col("event_id").alias("ocel_id"), F.col("event_type").alias("ocel_type"), "ocel_time"))


def ocel_objects(enriched: DataFrame) -> DataFrame:
    """Distinct non-NULL actor and message objects with their types."""
    pairs = enriched.select(F.inline(F.array(
        F.struct(F.col("object_id_agent").alias("ocel_id"), F.col("object_type_agent").alias("ocel_type")),
        F.struct(F.col("object_id_message").alias("ocel_id"), F.col("object_type_message").alias("ocel_type")))))
    return pairs.where(F.col("ocel_id").isNotNull()).dropDuplicates(["ocel_id"])


def link_rows(enriched: DataFrame) -> DataFrame:
    """Every (event, object, qualifier) link with the event's and object's context."""
    links = F.array(
        F.struct(F.col("object_id_agent").alias("oid"), F.col("object_type_agent").alias("q"),
                 F.col("object_type_agent").alias("otype")),
        F.struct(F.col("object_id_message").alias("oid"), F.col("object_type_message").alias("q"),
                 F.col("object_type_message").alias("otype")),
        F.struct(F.col("related_prompt").alias("oid"), F.lit("prompt").alias("q"), F.lit("prompt").alias("otype")))
    return (enriched.withColumn("_l", F.explode(links))
            .where(F.col("_l.oid").isNotNull())
            .select(F.col("event_id").alias("ocel_event_id"), F.col("_l.oid").alias("ocel_object_id"),
                    F.col("_l.q").alias("ocel_qualifier"), F.col("_l.otype").alias("object_type"),
                    F.col("event_type"), "ocel_time", "time_timestamp", "time_finished", "identity_id"))


def event_object(enriched: DataFrame) -> DataFrame:
    """The event-object relation. Rows are distinct by construction: events are
    de-duplicated and one enriched row never repeats an object."""
    return link_rows(enriched).select("ocel_event_id", "ocel_object_id", "ocel_qualifier")


def object_object(spark: SparkSession) -> DataFrame:
    """Conversion creates no object-to-object relations: an empty, typed table."""
    return spark.createDataFrame([], OBJECT_OBJECT_SCHEMA)


def type_maps(events: DataFrame, objects: DataFrame) -> DataFrame:
    ev = events.select(F.lit("event").alias("kind"), "ocel_type").distinct()
    ob = objects.select(F.lit("object").alias("kind"), "ocel_type").distinct()
    return ev.unionByName(ob).withColumn("ocel_type_map", F.col("ocel_type"))


def typed_event_tables(enriched: DataFrame) -> DataFrame:
    """The union of the per-type event tables; unregistered attributes are NULL."""
    ev = enriched.where(F.col("_role") == F.lit("self"))
    cols = [F.concat(F.lit("event_"), F.col("event_type")).alias("table_name"),
            F.col("event_id").alias("ocel_id"), "ocel_time"]
    for attr in ["model", "duration", "input_tokens", "response_tokens"]:
        cols.append(F.when(_registered(attr), F.col(attr)).alias(attr))
    return ev.select(*cols)


def typed_object_tables(enriched: DataFrame) -> DataFrame:
    """The union of the per-type object tables; message text for prompts and responses."""
    actors = (enriched.select(F.col("object_id_agent").alias("ocel_id"), F.col("object_type_agent").alias("t"))
              .dropDuplicates(["ocel_id"])
              .select(F.concat(F.lit("object_"), F.col("t")).alias("table_name"), "ocel_id",
                      F.lit(None).cast("string").alias("message")))
    messages = (enriched.where(F.col("object_id_message").isNotNull())
                .select(F.concat(F.lit("object_"), F.col("object_type_message")).alias("table_name"),
                        F.col("object_id_message").alias("ocel_id"), "message"))
    return actors.unionByName(messages)


def _attribute_list(attrs: list[str]):
    types = dict(ATTRIBUTE_TYPES)
    return F.array(*[F.struct(F.lit(a).alias("name"), F.lit(types[a]).alias("type")) for a in attrs]) if attrs \
        else F.array().cast("array<struct<name:string,type:string>>")


def type_catalog(enriched: DataFrame, strict: bool = False) -> DataFrame:
    """Every event and object type present, with attribute names and value types.

    Unregistered types get the default attributes of their kind; with
    ``strict=True`` they raise instead.
    """
    if strict:
        check_registered(enriched)
    ev = enriched.where(F.col("_role") == F.lit("self")).select("event_type", "_kind").distinct()
    expr = None
    for kind, names in EVENT_KIND_ATTRIBUTES.items():
        expr = (F.when(F.col("_kind") == F.lit(kind), _attribute_list(names)) if expr is None
                else expr.when(F.col("_kind") == F.lit(kind), _attribute_list(names)))
    events = ev.select(F.lit("event").alias("kind"), F.concat(F.lit("event_"), F.col("event_type")).alias("name"),
                       expr.alias("attributes"))
    objects = ocel_objects(enriched).select("ocel_type").distinct().select(
        F.lit("object").alias("kind"), F.concat(F.lit("object_"), F.col("ocel_type")).alias("name"),
        F.when(F.col("ocel_type").isin(MESSAGE_OBJECT_TYPES), _attribute_list(["message"]))
        .otherwise(_attribute_list([])).alias("attributes"))
    # a tool could share its name with another kind of event; keep one row per type
    events = events.groupBy("kind", "name").agg(F.max("attributes").alias("attributes"))
    return events.unionByName(objects)


def nested_event_records(enriched: DataFrame) -> DataFrame:
    """One self-contained record per event with attributes and relationships nested.

    One shuffle by event id groups the (one or two) enriched rows of an event.
    """
    text_of = {"model": F.col("model"), "duration": F.col("duration").cast("string"),
               "input_tokens": F.col("input_tokens").cast("string"),
               "response_tokens": F.col("response_tokens").cast("string")}
    attrs = F.filter(F.array(*[
        F.struct(F.lit(a).alias("name"), F.when(_registered(a), text_of[a]).alias("value"))
        for a in ["model", "duration", "input_tokens", "response_tokens"]]), lambda x: x["value"].isNotNull())
    links = F.filter(F.array(
        F.struct(F.col("object_id_agent").alias("objectId"), F.col("object_type_agent").alias("qualifier")),
        F.struct(F.col("object_id_message").alias("objectId"), F.col("object_type_message").alias("qualifier")),
        F.struct(F.col("related_prompt").alias("objectId"), F.lit("prompt").alias("qualifier"))),
        lambda x: x["objectId"].isNotNull())
    rows = enriched.select("event_id", "event_type", "ocel_time", "_role", attrs.alias("_attrs"), links.alias("_links"))
    grouped = rows.groupBy("event_id").agg(
        F.first("event_type").alias("event_type"), F.first("ocel_time").alias("ocel_time"),
        F.max_by("_attrs", F.col("_role") == F.lit("self")).alias("attributes"),
        F.flatten(F.collect_list("_links")).alias("_links"))
    return grouped.select(
        F.col("event_id").alias("id"), F.concat(F.lit("event_"), F.col("event_type")).alias("type"),
        iso_micro_text(F.col("ocel_time")).alias("time"), "attributes",
        F.array_sort(F.array_distinct("_links")).alias("relationships"))


def nested_object_records(typed_objects: DataFrame, object_links: DataFrame, as_of_text: str) -> DataFrame:
    """One self-contained record per object; ``as_of_text`` stamps every attribute."""
    rels = (object_links.groupBy("ocel_source_id")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("ocel_target_id").alias("objectId"),
                                                       F.col("ocel_qualifier").alias("qualifier")))).alias("rels")))
    attrs = F.when(F.col("message").isNotNull(), F.array(F.struct(
        F.lit("message").alias("name"), F.col("message").alias("value"), F.lit(as_of_text).alias("time")))) \
        .otherwise(F.array().cast("array<struct<name:string,value:string,time:string>>"))
    obj = typed_objects.select(F.col("ocel_id").alias("id"), F.col("table_name").alias("type"),
                               attrs.alias("attributes"))
    out = obj.join(rels, obj["id"] == rels["ocel_source_id"], "left")
    return out.select("id", "type", "attributes",
                      F.coalesce(F.col("rels"), F.array().cast("array<struct<objectId:string,qualifier:string>>"))
                      .alias("relationships"))


def as_of_text(ts_iso: str) -> str:
    """Normalise a caller-given UTC instant text to ISO with microseconds and a trailing Z."""
    from datetime import datetime, timezone
    t = datetime.fromisoformat(ts_iso.replace("Z", "+00:00"))
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"

"""Jobs over the flat agent event log: object-centric conversion, discovery and usage.

Each ``run_*`` function takes a session and the folder holding
``agent_event_log.parquet`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import agent_design
from tracemill.operators import discovery as disc
from tracemill.operators import eventlog as el
from tracemill.operators import ocel
from tracemill.schemas import FLAT_LOG_COLUMNS, FLAT_LOG_SCHEMA
from tracemill.session import cut_lineage, work_dir
from tracemill.sources import eventlog_io, ocel_json
from tracemill.sources.tables import read_table

LOG_TABLE = "agent_event_log"
# Instant stamped on object attributes when the caller names none.
DEFAULT_AS_OF = "2026-07-01T00:00:00Z"


def load_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LOG_TABLE, FLAT_LOG_COLUMNS, schema=FLAT_LOG_SCHEMA)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return el.enriched_log(load_log(spark, folder))


def _enriched_stored(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched log written once, for jobs that read it in several branches."""
    return cut_lineage(spark, _enriched(spark, folder))


# --- per-event steps ---------------------------------------------------------

def run_typed_events(spark: SparkSession, folder: str) -> DataFrame:
    return el.typed_events(load_log(spark, folder))


def run_actor_objects(spark: SparkSession, folder: str) -> DataFrame:
    return el.actor_objects(load_log(spark, folder))


def run_message_objects(spark: SparkSession, folder: str) -> DataFrame:
    return el.message_objects(load_log(spark, folder))


def run_handover_flags(spark: SparkSession, folder: str) -> DataFrame:
    return el.handover_flags(load_log(spark, folder))


def run_prompt_links(spark: SparkSession, folder: str) -> DataFrame:
    return el.prompt_links(load_log(spark, folder))


def run_handover_expansion(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(spark, folder).select(*el.ENRICHED_COLUMNS)


def run_handover_latency(spark: SparkSession, folder: str) -> DataFrame:
    return el.handover_latency(load_log(spark, folder))


def run_handover_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return el.handover_matrix(load_log(spark, folder))


# --- object-centric tables ---------------------------------------------------

def run_ocel_events(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.ocel_events(_enriched(spark, folder))


def run_ocel_objects(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.ocel_objects(_enriched(spark, folder))


def run_event_object_links(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.event_object(_enriched(spark, folder))


def run_object_object_links(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.object_object(spark)


def run_ocel_type_maps(spark: SparkSession, folder: str) -> DataFrame:
    enr = _enriched_stored(spark, folder)
    return ocel.type_maps(ocel.ocel_events(enr), ocel.ocel_objects(enr))


def run_typed_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.typed_event_tables(_enriched(spark, folder))


def run_typed_object_tables(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.typed_object_tables(_enriched_stored(spark, folder))


def run_ocel_type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.type_catalog(_enriched_stored(spark, folder))


def run_nested_event_records(spark: SparkSession, folder: str) -> DataFrame:
    return ocel.nested_event_records(_enriched(spark, folder))


def run_nested_object_records(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    if as_of == "now":
        as_of = datetime.now(timezone.utc).isoformat()
    enr = _enriched_stored(spark, folder)
    return ocel.nested_object_records(ocel.typed_object_tables(enr), ocel.object_object(spark),
                                      ocel.as_of_text(as_of))


def convert_event_log(spark: SparkSession, log: DataFrame, out_dir: str) -> dict[str, str]:
    """Convert a flat log to OCEL tables under ``out_dir``; returns table -> path.

    The enriched log is written once and every table is derived from that
    written copy, which cuts the lineage and avoids recomputing the windows.
    Typed tables are written partitioned by ``table_name`` (one folder per
    event or object type).
    """
    base = out_dir.rstrip("/")
    paths = {n: f"{base}/{n}" for n in ["enriched", "events", "objects", "event_object", "object_object",
                                         "event_map_type", "object_map_type", "event_tables", "object_tables",
                                         "type_catalog"]}
    el.enriched_log(log).write.mode("error").parquet(paths["enriched"])
    enr = spark.read.parquet(paths["enriched"])
    events, objects = ocel.ocel_events(enr), ocel.ocel_objects(enr)
    events.write.mode("error").parquet(paths["events"])
    objects.write.mode("error").parquet(paths["objects"])
    ocel.event_object(enr).write.mode("error").parquet(paths["event_object"])
    ocel.object_object(spark).write.mode("error").parquet(paths["object_object"])
    maps = ocel.type_maps(spark.read.parquet(paths["events"]), spark.read.parquet(paths["objects"]))
    maps.where("kind = 'event'").drop("kind").write.mode("error").parquet(paths["event_map_type"])
    maps.where("kind = 'object'").drop("kind").write.mode("error").parquet(paths["object_map_type"])
    ocel.typed_event_tables(enr).write.mode("error").partitionBy("table_name").parquet(paths["event_tables"])
    ocel.typed_object_tables(enr).write.mode("error").partitionBy("table_name").parquet(paths["object_tables"])
    ocel.type_catalog(enr).write.mode("error").parquet(paths["type_catalog"])
    return paths


def run_event_log_to_ocel(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Convert the log, write all OCEL tables, and return the event-object relation with context."""
    out_dir = out_dir or work_dir(spark, "event_log_to_ocel")
    paths = convert_event_log(spark, load_log(spark, folder), out_dir)
    enr = spark.read.parquet(paths["enriched"])
    return ocel.link_rows(enr).select("ocel_event_id", "event_type", "ocel_time", "ocel_object_id",
                                      "object_type", "ocel_qualifier")


def export_ocel(spark: SparkSession, log: DataFrame, out_dir: str, as_of: str = DEFAULT_AS_OF,
                single_document: bool = True, compression: str = "none") -> str:
    """Write the OCEL 2.0 records of a flat log as JSON Lines under ``ocel_jsonl`` and, unless told otherwise, as
    one document too; returns the path of the document, or else of the JSON Lines. ``compression`` holds for both."""
    base = out_dir.rstrip("/")
    el.enriched_log(log).write.mode("error").option("compression", "zstd").parquet(f"{base}/enriched")
    enr = spark.read.parquet(f"{base}/enriched")
    catalog = ocel.type_catalog(enr)
    ev_types = catalog.where("kind = 'event'").select("name", "attributes")
    ob_types = catalog.where("kind = 'object'").select("name", "attributes")
    events = ocel.nested_event_records(enr)
    objects = ocel.nested_object_records(ocel.typed_object_tables(enr), ocel.object_object(spark),
                                         ocel.as_of_text(as_of))
    lines = f"{base}/ocel_jsonl"
    ocel_json.write_jsonl(ev_types, ob_types, events, objects, lines, compression)
    if not single_document:
        return lines
    sections, path = ocel_json.read_jsonl(spark, lines), f"{base}/ocel.json"
    ocel_json.write_document(spark, *(sections[name] for name in ocel_json.SECTIONS), path, compression,
                             sort=False)
    return path


def run_ocel_json_export(spark: SparkSession, folder: str, out_dir: str | None = None,
                         as_of: str = DEFAULT_AS_OF, compression: str = "gzip") -> DataFrame:
    out_dir = out_dir or work_dir(spark, "ocel_json_export")
    export_ocel(spark, load_log(spark, folder), out_dir, as_of, compression=compression)
    return ocel_json.record_listing(ocel_json.read_jsonl(spark, f"{out_dir.rstrip('/')}/ocel_jsonl"))


def run_ocel_json_import(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export the log as one document, load that and return its event-object relation."""
    out_dir = out_dir or work_dir(spark, "ocel_json_import")
    path = export_ocel(spark, load_log(spark, folder), out_dir, compression="gzip")
    sections = ocel_json.read_document_records(spark, path)
    tables = ocel_json.tables_from_records(sections["events"], sections["objects"])
    base = out_dir.rstrip("/")
    for name, df in tables.items():
        df.write.mode("error").parquet(f"{base}/imported/{name}")
    return spark.read.parquet(f"{base}/imported/event_object")


# --- discovery ----------------------------------------------------------------

def _links(spark: SparkSession, folder: str, stored: bool = False, object_type: str | None = None) -> DataFrame:
    links = disc.object_links(_enriched(spark, folder))
    if object_type is not None:
        links = links.where(F.col("object_type") == object_type)
    # sequences read the links in several branches (rows and bucket summaries); those store them once, without texts
    return cut_lineage(spark, links.drop("ocel_qualifier", "identity_id")) if stored else links


def run_event_object_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return disc.event_object_type_counts(_links(spark, folder))


def run_ocdfg_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return disc.ocdfg_nodes(_links(spark, folder))


def run_ocdfg_edges(spark: SparkSession, folder: str) -> DataFrame:
    return disc.ocdfg_edges(_links(spark, folder, stored=True))


def run_ocdfg_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return disc.ocdfg_endpoints(_links(spark, folder))


def run_flatten_ocel_by_type(spark: SparkSession, folder: str, object_type: str = "order_agent") -> DataFrame:
    return disc.flatten_by_type(_links(spark, folder, stored=True, object_type=object_type), object_type)


def run_variable_arcs(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    return disc.variable_arcs(_links(spark, folder), threshold)


def run_process_discovery_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write node, edge, start/end and type-usage tables; return the edges."""
    base = (out_dir or work_dir(spark, "process_discovery_report")).rstrip("/")
    # the graph needs no texts, so they are neither shuffled nor stored
    el.enriched_log(load_log(spark, folder)).drop("message").write.mode("error").option("compression", "zstd").parquet(
        f"{base}/enriched")
    links = disc.object_links(spark.read.parquet(f"{base}/enriched"))
    disc.ocdfg_nodes(links).write.mode("error").parquet(f"{base}/nodes")
    disc.ocdfg_edges(links).write.mode("error").parquet(f"{base}/edges")
    disc.ocdfg_endpoints(links).write.mode("error").parquet(f"{base}/endpoints")
    disc.event_object_type_counts(links).write.mode("error").parquet(f"{base}/activity_object_types")
    return spark.read.parquet(f"{base}/edges")


# --- flat-log analytics --------------------------------------------------------

def run_trace_variants(spark: SparkSession, folder: str) -> DataFrame:
    return disc.trace_variants(load_log(spark, folder))


def run_variants_over_time(spark: SparkSession, folder: str) -> DataFrame:
    return disc.variants_over_time(load_log(spark, folder))


def run_activity_follows_counts(spark: SparkSession, folder: str) -> DataFrame:
    return disc.activity_follows_counts(load_log(spark, folder))


def run_usage_by_agent(spark: SparkSession, folder: str) -> DataFrame:
    return disc.usage_by_agent(load_log(spark, folder))


def run_usage_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return disc.usage_by_model(load_log(spark, folder))


def run_usage_by_tool(spark: SparkSession, folder: str) -> DataFrame:
    return disc.usage_by_tool(load_log(spark, folder))


def run_usage_by_case(spark: SparkSession, folder: str) -> DataFrame:
    return disc.usage_by_case(load_log(spark, folder))


def run_turn_summary(spark: SparkSession, folder: str) -> DataFrame:
    return disc.turn_summary(load_log(spark, folder))


def run_case_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    return disc.case_cycle_times(load_log(spark, folder))


def run_llm_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return disc.llm_latency_quantiles(load_log(spark, folder))


def run_daily_active_cases_approx(spark: SparkSession, folder: str) -> DataFrame:
    return disc.daily_active_cases_approx(load_log(spark, folder))


def run_agent_design_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return agent_design.design_violations(load_log(spark, folder))


# --- file round trips -----------------------------------------------------------

def run_event_log_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    path = f"{(out_dir or work_dir(spark, 'event_log_csv')).rstrip('/')}/log_csv"
    eventlog_io.write_log_csv(load_log(spark, folder), path)
    return eventlog_io.read_log_csv(spark, path)


def run_event_log_json_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    path = f"{(out_dir or work_dir(spark, 'event_log_json')).rstrip('/')}/log_jsonl"
    eventlog_io.write_log_json(load_log(spark, folder), path)
    return eventlog_io.read_log_json(spark, path)


def run_ocpn_discovery(spark: SparkSession, folder: str, variable_threshold: float = 0.9,
                       noise_threshold: float = 0.0) -> DataFrame:
    """Object-centric Petri net (places, transitions, arcs per object type, merged on activities)."""
    from tracemill.operators import petri
    return petri.discover_ocpn(_links(spark, folder, stored=True), variable_threshold, noise_threshold)


def run_net_conformance(spark: SparkSession, folder: str, noise_threshold: float = 0.0) -> DataFrame:
    """Per object type, how well its net fits the log and how little it allows beyond it.

    Agents that a model drives and agents that follow a script are judged together, as one log.
    """
    from tracemill.operators import conformance, petri
    log = load_log(spark, folder).unionByName(
        read_table(spark, folder, "scripted_event_log", FLAT_LOG_COLUMNS, schema=FLAT_LOG_SCHEMA))
    links = cut_lineage(spark, disc.object_links(el.enriched_log(log)).drop("ocel_qualifier", "identity_id"))
    sequences = cut_lineage(spark, petri.object_sequences(links))
    return conformance.pair_conformance(sequences, petri.mine_logs(sequences, noise_threshold)).withColumnRenamed(
        "log", "object_type")

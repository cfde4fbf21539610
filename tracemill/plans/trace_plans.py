"""Jobs over exported agent traces: scanning, validation and flattening to a flat event log.

Each ``run_*`` function takes a session and the folder holding
``trace_exports.parquet`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import traces as tr
from tracemill.session import cut_lineage, work_dir
from tracemill.sources import eventlog_io
from tracemill.sources.tables import read_table
from tracemill.sources.traces import read_trace_files
from tracemill.schemas import TRACE_ROW_SCHEMA

TRACE_TABLE = "trace_exports"


def load_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Exported traces read with the explicit trace schema."""
    return read_table(spark, folder, TRACE_TABLE, schema=TRACE_ROW_SCHEMA)


def _norm(spark: SparkSession, folder: str) -> DataFrame:
    return tr.normalize_traces(load_traces(spark, folder))


def _walked(spark: SparkSession, folder: str) -> DataFrame:
    return tr.walk(_norm(spark, folder))


def run_trace_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    return tr.store_scan(_norm(spark, folder))


def run_trace_roots(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trace_roots(_norm(spark, folder))


def run_span_edges(spark: SparkSession, folder: str) -> DataFrame:
    return tr.span_edges(_norm(spark, folder))


def run_agent_span_flags(spark: SparkSession, folder: str) -> DataFrame:
    return tr.agent_span_flags(_walked(spark, folder))


def run_agent_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return tr.agent_resolution(_walked(spark, folder))


def run_agent_steps(spark: SparkSession, folder: str) -> DataFrame:
    return tr.agent_steps(_walked(spark, folder))


def run_rejected_traces(spark: SparkSession, folder: str) -> DataFrame:
    return tr.rejected(_walked(spark, folder))


def run_rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return tr.rejection_reasons(_walked(spark, folder))


def run_trace_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return tr.ingest_summary(_walked(spark, folder))


def run_prompt_events(spark: SparkSession, folder: str) -> DataFrame:
    return tr.prompt_events(_walked(spark, folder)).select(
        "export_path", "span_id", "case_id", "time_timestamp", "time_finished", "concept_instance", "concept_name",
        "org_resource", "message", "duration")


def run_llm_events(spark: SparkSession, folder: str) -> DataFrame:
    return tr.llm_events(_walked(spark, folder)).select(
        "export_path", "span_id", "case_id", "time_timestamp", "time_finished", "concept_instance", "concept_name",
        "org_resource", "message", "duration", "model", "input_tokens", "response_tokens")


def run_response_text(spark: SparkSession, folder: str) -> DataFrame:
    return tr.llm_events(_walked(spark, folder)).select("export_path", "span_id", "message")


def run_tool_events(spark: SparkSession, folder: str) -> DataFrame:
    return tr.tool_events(_walked(spark, folder)).select(
        "export_path", "span_id", "case_id", "time_timestamp", "time_finished", "concept_instance", "concept_name",
        "org_resource", "tool", "duration")


def run_event_stamping(spark: SparkSession, folder: str) -> DataFrame:
    return tr.event_log(_walked(spark, folder)).select(
        "export_path", "span_id", "concept_name", "identity_id", "time_timestamp", "time_finished", "duration")


def flatten_traces(spark: SparkSession, traces: DataFrame, out_dir: str, unreadable: DataFrame | None = None,
                   repeated: bool = True) -> dict[str, str]:
    """Flatten traces, write the event log (parquet and ordered CSV), rejections and the summary.

    ``unreadable`` (export_path) lists files that hold no trace; they count as rejected.
    """
    base = out_dir.rstrip("/")
    paths = {n: f"{base}/{n}" for n in ["walked", "events", "event_log_csv", "rejected", "summary"]}
    tr.walk(tr.normalize_traces(traces, repeated), materialize=False).write.mode("error").parquet(paths["walked"])
    w = spark.read.parquet(paths["walked"])
    tr.event_log(w).write.mode("error").parquet(paths["events"])
    ev = spark.read.parquet(paths["events"])
    eventlog_io.write_log_csv(ev, paths["event_log_csv"], order=["time_timestamp", "trace_id", "pos"])
    rejected, summary = tr.rejected(w), tr.ingest_summary(w)
    if unreadable is not None:
        rejected = rejected.unionByName(unreadable.select(
            "export_path", F.lit(None).cast("string").alias("trace_id"), F.lit(tr.UNREADABLE).alias("reason")))
        n = unreadable.agg(F.count("*")).first()[0]
        summary = summary.select(F.col("total") + n, "successful", F.col("failed") + n).toDF(*summary.columns)
    rejected.write.mode("error").parquet(paths["rejected"])
    summary.write.mode("error").parquet(paths["summary"])
    return paths


def run_trace_export_to_event_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    paths = flatten_traces(spark, load_traces(spark, folder),
                           out_dir or work_dir(spark, "trace_export_to_event_log"))
    return spark.read.parquet(paths["events"]).select(*tr.EVENT_COLUMNS)


def trace_files_to_event_log(spark: SparkSession, root: str, out_dir: str | None = None, spelled: bool = False) -> DataFrame:
    """Flatten all trace files below ``root`` into one event log that names the file of each event.

    Next to the log, ``out_dir`` gets the rejected traces and unreadable files with their reasons, and the counts.
    """
    # each file is read once: flattening and the list of unreadable ones use the stored rows
    files = cut_lineage(spark, read_trace_files(spark, root, spelled=spelled))
    readable, unreadable = (files.where(F.col("corrupt_record").isNull()), files.where(F.col("corrupt_record").isNotNull()))
    paths = flatten_traces(spark, readable.drop("corrupt_record"), out_dir or work_dir(spark, "trace_files_to_event_log"),
                           unreadable, repeated=False)
    return spark.read.parquet(paths["events"]).select("export_path", "span_id", *[
        c for c in tr.EVENT_COLUMNS if c != "span_id"])


def trace_file_scan(spark: SparkSession, root: str, spelled: bool = False) -> DataFrame:
    """Ids, span location and span count of every trace file below ``root``."""
    return tr.store_scan(tr.normalize_traces(
        read_trace_files(spark, root, spelled=spelled).drop("corrupt_record"), repeated=False))

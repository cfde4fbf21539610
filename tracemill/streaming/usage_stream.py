"""Hourly per-agent event and token totals of the event log, maintained as a stream.

Copies of an event (same ``identity_id``) are dropped by streaming
de-duplication; the hourly aggregate is kept as state and each micro-batch
emits the hours it changed (update mode). ``foreachBatch`` writes those
changes to a changelog folder per batch id (overwritten if a batch is
replayed after a failure), and the current totals are the latest change of
each key. No watermark is set by default, so rows that arrive late, however
late, still count; ``dedup_watermark`` bounds the de-duplication state when
the caller accepts dropping copies older than that delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.columns import parse_ms_text
from tracemill.schemas import FLAT_LOG_SCHEMA
from tracemill.streaming.common import read_table_stream, run_until_caught_up


def hourly_usage(events: DataFrame, dedup_watermark: str | None = None) -> DataFrame:
    """Streaming (or batch) hourly totals per agent of de-duplicated events.

    With ``dedup_watermark`` (for example ``"2 days"``) copies are recognised
    only within that delay of event time, which bounds the de-duplication
    state; rows later than the watermark are then dropped by Spark.
    """
    ts = parse_ms_text(F.col("time_timestamp"))
    if dedup_watermark:
        d = (events.withColumn("_event_time", ts.cast("timestamp"))
             .withWatermark("_event_time", dedup_watermark)
             .dropDuplicatesWithinWatermark(["identity_id"]))
    else:
        d = events.dropDuplicates(["identity_id"])
    return (d.withColumn("_ts", ts)
            .groupBy(F.window("_ts", "1 hour").alias("w"), "org_resource")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("input_tokens"), F.lit(0)).cast("long").alias("input_tokens"),
                 F.coalesce(F.sum("response_tokens"), F.lit(0)).cast("long").alias("response_tokens"))
            .select(F.col("w.start").alias("hour_start"), "org_resource", "events", "input_tokens",
                    "response_tokens"))


def start_hourly_usage(spark: SparkSession, source_folder: str, out_dir: str, name: str | None = "agent_event_log",
                       max_files_per_trigger: int | None = None, dedup_watermark: str | None = None):
    """Start the stream over ``source_folder``; changes go to ``{out_dir}/changes``."""
    base = out_dir.rstrip("/")
    stream = read_table_stream(spark, source_folder, name, FLAT_LOG_SCHEMA, max_files_per_trigger)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{base}/changes/batch_id={batch_id}"))

    return (hourly_usage(stream, dedup_watermark).writeStream.outputMode("update")
            .option("checkpointLocation", f"{base}/checkpoint")
            .foreachBatch(write_changes).trigger(availableNow=True).start())


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = spark.read.parquet(f"{out_dir.rstrip('/')}/changes")
    latest = F.max_by(F.struct("events", "input_tokens", "response_tokens"), "batch_id")
    return (changes.groupBy("hour_start", "org_resource").agg(latest.alias("_v"))
            .select("hour_start", "org_resource", "_v.events", "_v.input_tokens", "_v.response_tokens"))


def hourly_usage_stream(spark: SparkSession, source_folder: str, out_dir: str,
                        name: str | None = "agent_event_log") -> DataFrame:
    run_until_caught_up(start_hourly_usage(spark, source_folder, out_dir, name))
    return current_totals(spark, out_dir)

"""Incremental flattening of newly arrived trace files into the event log.

Each micro-batch holds new trace rows only (the file source tracks which
files were read in its checkpoint). Rows whose ``export_path`` was processed
by an earlier batch are skipped, so a trace delivered twice contributes its
events once. Events, rejections and the processed paths are written per
batch id; a batch replayed after a failure overwrites only its own folder,
so earlier output is never rewritten and nothing is duplicated. Event ids
are the same as in a batch run because they derive from trace and span ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import traces as tr
from tracemill.schemas import TRACE_ROW_SCHEMA
from tracemill.streaming.common import read_table_stream, run_until_caught_up

def _process_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    processed_path = f"{base}/processed"
    done = spark.read.parquet(processed_path).where(F.col("batch_id") < batch_id).select("export_path")
    fresh = batch.dropDuplicates(["export_path"]).join(done, "export_path", "left_anti")
    part = f"batch_id={batch_id}"
    tr.walk(tr.normalize_traces(fresh, repeated=False), materialize=False).write.mode("overwrite").parquet(f"{base}/walked/{part}")
    w = spark.read.parquet(f"{base}/walked/{part}")
    tr.event_log(w).write.mode("overwrite").parquet(f"{base}/events/{part}")
    tr.rejected(w).write.mode("overwrite").parquet(f"{base}/rejected/{part}")
    # marks the batch's traces as processed, last, once their events are written
    w.select("export_path").write.mode("overwrite").parquet(f"{processed_path}/{part}")


def _init_tables(spark: SparkSession, base: str) -> None:
    """Create the output tables with an empty part (batch -1), so the first batch can read them."""
    empty = {"processed": "export_path string", "events": tr.EVENT_SCHEMA + ", export_path string, pos int",
             "rejected": "export_path string, trace_id string, reason string"}
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{base}/{name}/batch_id=-1")


def start_trace_log(spark: SparkSession, source_folder: str, out_dir: str, name: str | None = "trace_exports",
                    max_files_per_trigger: int | None = None):
    base = out_dir.rstrip("/")
    _init_tables(spark, base)
    stream = read_table_stream(spark, source_folder, name, TRACE_ROW_SCHEMA, max_files_per_trigger)
    return (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint")
            .foreachBatch(lambda df, bid: _process_batch(spark, base, df, bid))
            .trigger(availableNow=True).start())


def events_of(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/events").select(*tr.EVENT_COLUMNS)


def trace_log_stream(spark: SparkSession, source_folder: str, out_dir: str,
                     name: str | None = "trace_exports") -> DataFrame:
    run_until_caught_up(start_trace_log(spark, source_folder, out_dir, name))
    return events_of(spark, out_dir)

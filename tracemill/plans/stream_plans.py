"""Streaming jobs run to completion over a folder of tables.

Each ``run_*`` function starts the stream over the table's files with a
fresh checkpoint, processes everything available, stops, and returns the
stream's current result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracemill.session import work_dir
from tracemill.streaming import message_stream, status_stream, trace_stream, usage_stream


def run_hourly_usage_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return usage_stream.hourly_usage_stream(spark, folder, out_dir or work_dir(spark, "hourly_usage_stream"))


def run_message_dedup_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return message_stream.message_dedup_stream(spark, folder, out_dir or work_dir(spark, "message_dedup_stream"))


def run_status_audit_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return status_stream.status_audit_stream(spark, folder, out_dir or work_dir(spark, "status_audit_stream"))


def run_trace_log_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    return trace_stream.trace_log_stream(spark, folder, out_dir or work_dir(spark, "trace_log_stream"))

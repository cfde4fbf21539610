"""Jobs over the agent message stream (``chat_updates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import messages as ms
from tracemill.session import work_dir
from tracemill.sources.tables import read_table

CHAT_TABLE = "chat_updates"


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CHAT_TABLE)


def run_content_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return ms.content_normalization(_updates(spark, folder))


def run_message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ms.dedup_messages(_updates(spark, folder)).select(*ms.MESSAGE_COLUMNS)


def run_final_replies(spark: SparkSession, folder: str) -> DataFrame:
    return ms.final_replies(ms.dedup_messages(_updates(spark, folder)))


def run_chat_reply_extraction(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write de-duplicated messages with normalised text, then the final reply of each turn."""
    base = (out_dir or work_dir(spark, "chat_reply_extraction")).rstrip("/")
    kept = ms.dedup_messages(_updates(spark, folder)).withColumn("text", ms.normalized_text(F.col("content")))
    kept.write.mode("error").parquet(f"{base}/messages")
    ms.final_replies(spark.read.parquet(f"{base}/messages")).write.mode("error").parquet(f"{base}/replies")
    return spark.read.parquet(f"{base}/replies")

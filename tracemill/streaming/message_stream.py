"""Per-turn de-duplication of the agent message stream.

Streaming ``dropDuplicates`` on (thread, turn, name, content) keeps the first
arrival of each message; the kept rows go to a parquet sink whose checkpoint
makes the output exactly once across restarts. Without a watermark every
late copy is still recognised; ``watermark`` bounds the state at the cost of
treating copies later than the delay as new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracemill.streaming.common import read_table_stream, run_until_caught_up

CHAT_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()), T.StructField("thread_id", T.StringType()),
    T.StructField("turn", T.LongType()), T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("namespace", T.StringType()), T.StructField("node", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("msg_type", T.StringType()),
    T.StructField("content", T.StringType()),
])
KEY = ["thread_id", "turn", "name", "content"]


def start_message_dedup(spark: SparkSession, source_folder: str, out_dir: str, name: str | None = "chat_updates",
                        max_files_per_trigger: int | None = None, watermark: str | None = None):
    base = out_dir.rstrip("/")
    stream = read_table_stream(spark, source_folder, name, CHAT_SCHEMA, max_files_per_trigger)
    if watermark:
        kept = stream.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(KEY)
    else:
        kept = stream.dropDuplicates(KEY)
    return (kept.select("thread_id", "turn", "name", "content", "update_id", "seq", "ts")
            .writeStream.format("parquet").option("path", f"{base}/messages")
            .option("checkpointLocation", f"{base}/checkpoint").outputMode("append")
            .trigger(availableNow=True).start())


def message_dedup_stream(spark: SparkSession, source_folder: str, out_dir: str,
                         name: str | None = "chat_updates") -> DataFrame:
    run_until_caught_up(start_message_dedup(spark, source_folder, out_dir, name))
    return spark.read.parquet(f"{out_dir.rstrip('/')}/messages").select(*KEY, "update_id", "seq")

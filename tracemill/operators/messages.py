"""Agent message stream: content normalisation, per-turn de-duplication, final replies.

Content is JSON text: a string, or a list of blocks. Normalisation, the
emptiness test and de-duplication are built-in expressions; grouping is per
``(thread_id, turn)``, so a long conversation is spread over its turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.functions.columns import py_strip

# Agents whose messages are shown to the customer as the turn's reply.
REPLY_AGENTS = ["order_agent", "barista_agent", "customer_service_agent"]


def normalized_text(content: Column) -> Column:
    """A JSON string gives its value; a list joins its blocks' texts by spaces and strips;
    any other JSON value gives its JSON text."""
    v = F.try_parse_json(content)
    kind = F.schema_of_variant(v)
    blocks = F.try_variant_get(v, "$", "array<variant>")

    def block_text(e):
        k = F.schema_of_variant(e)
        return (F.when(k == F.lit("STRING"), F.try_variant_get(e, "$", "string"))
                .when(k.startswith("OBJECT"), F.coalesce(F.try_variant_get(e, "$.text", "string"), F.lit("")))
                .when(k == F.lit("NULL"), F.lit("None"))
                .otherwise(F.to_json(e)))

    joined = py_strip(F.array_join(F.transform(blocks, block_text), " "))
    return (F.when(kind == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
            .when(kind.startswith("ARRAY"), joined)
            .otherwise(content))


def is_empty_content(content: Column) -> Column:
    """True for an empty JSON string or an empty list."""
    v = F.try_parse_json(content)
    kind = F.schema_of_variant(v)
    return ((kind == F.lit("STRING")) & (F.try_variant_get(v, "$", "string") == F.lit(""))) | \
        (kind.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))


def content_normalization(updates: DataFrame) -> DataFrame:
    return updates.select("update_id", normalized_text(F.col("content")).alias("text"))


MESSAGE_COLUMNS = ["update_id", "thread_id", "turn", "seq", "name", "msg_type", "content"]


def dedup_messages(updates: DataFrame) -> DataFrame:
    """Keep the first update (by seq, update_id) of each (thread, turn, name, content).

    A ``min`` aggregate with map-side partial aggregation: repeated messages
    collapse before the shuffle, so even a turn with very many repeats never
    sends them all to one task.
    """
    first = F.min(F.struct("seq", "update_id", "msg_type", "ts")).alias("_k")
    kept = updates.groupBy("thread_id", "turn", "name", "content").agg(first)
    return kept.select(F.col("_k.update_id").alias("update_id"), "thread_id", "turn", F.col("_k.seq").alias("seq"),
                       "name", F.col("_k.msg_type").alias("msg_type"), "content", F.col("_k.ts").alias("ts"))


def final_replies(kept: DataFrame) -> DataFrame:
    """Per turn, the last kept non-empty message (by seq) from a customer-facing agent."""
    qualifies = F.col("name").isin(REPLY_AGENTS) & ~F.coalesce(is_empty_content(F.col("content")), F.lit(False))
    pick = F.max_by(F.struct(F.col("name").alias("from_agent"), normalized_text(F.col("content")).alias("reply")),
                    F.when(qualifies, F.struct("seq", "update_id")))
    agg = kept.groupBy("thread_id", "turn").agg(pick.alias("_r"))
    return agg.select("thread_id", "turn", F.col("_r.from_agent").alias("from_agent"),
                      F.col("_r.reply").alias("reply"))

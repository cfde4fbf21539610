"""Training dialogues seen through the eyes of each participant.

For every participant of a conversation the dialogue is rendered with that
speaker as the assistant and all others as named users; only the assistant's
words are marked for training. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 256        # turns in one row; longer conversations continue in further parts
CONTEXT_ROLE = "system"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _message(turn: Column) -> Column:
    """One turn as the participant of the row sees it, with its rendered head and body."""
    is_context = F.coalesce(turn["role"] == CONTEXT_ROLE, F.lit(False))
    own = F.coalesce(turn["role"] == F.col("perspective"), F.lit(False))
    role = F.when(is_context, CONTEXT_ROLE).when(own, "assistant").otherwise("user")
    name = F.when(~is_context & ~own, F.coalesce(turn["role"], F.lit("unknown")))
    # markers inside a text must not read as turns
    body = F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.struct(turn["turn"].alias("turn"), role.alias("role"), name.alias("name"), turn["text"].alias("content"),
                    own.alias("trained"),
                    F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")),
                             F.lit("\n")).alias("head"),
                    F.concat(body, F.lit(CLOSE)).alias("body"))


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row per conversation, participant and part: (conv_id, turn, role, text) as training dialogues.

    Columns: conv_id, perspective (the participant), part (PART_TURNS turn numbers
    each, from 0; system turns of part 0 head the others too), messages (turn, role, name, content, trained), text (the
    rendered part) and spans (start and length in characters of what is trained
    on: the participant's words and their end marks).

    Participants are all roles but the system's, which everybody sees as context.
    A turn without a role is spoken by the user "unknown", who gets no rendering;
    a null text is an empty turn; turns without a number come first. Rows that
    repeat a turn in every respect are one turn; others of the same number are
    ordered by role and text. A conversation without participants has no rows.
    Other columns of ``turns`` are not read.
    """
    part = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS).alias("part")
    parts = turns.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    speakers = turns.filter(F.col("role").isNotNull() & (F.col("role") != CONTEXT_ROLE)).select(
        F.col("conv_id").alias("speaks_in"), F.col("role").alias("perspective")).distinct()
    # what everybody sees at the start is repeated in every later part
    context = parts.filter("part = 0").select(F.col("conv_id").alias("opens"), F.filter(
        "turns", lambda t: t["role"] == CONTEXT_ROLE).alias("context"))
    parts = parts.join(context, F.col("conv_id").eqNullSafe(F.col("opens")), "left").select("conv_id", "part", F.when(
        (F.col("part") == 0) | F.col("context").isNull(), F.col("turns")).otherwise(F.concat("context", "turns")).alias("turns"))
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("speaks_in"))).select(
        "conv_id", "perspective", "part", F.transform("turns", _message).alias("all"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def mark(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(message["head"])
        span = F.struct(begin.alias("start"), F.length(message["body"]).alias("length"))
        return F.struct((begin + F.length(message["body"])).alias("at"),
                        F.when(message["trained"], F.array_append(state["spans"], span)).otherwise(
                            state["spans"]).alias("spans"))

    return seen.select(
        "conv_id", "perspective", "part",
        F.transform("all", lambda m: m.dropFields("head", "body")).alias("messages"),
        F.array_join(F.transform("all", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        F.aggregate("all", start, mark, lambda s: s["spans"]).alias("spans"))

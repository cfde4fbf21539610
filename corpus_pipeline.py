"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (session, documents, folder of tables) that returns a
DataFrame. ``run`` stores what a stage returns and hands it on to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import exact_copies, mixing, near_copies, packing, toxicity
from tracemill.llm.corpus_queries import PACKING_VOCABULARY
from tracemill.session import cut_lineage
from tracemill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled ones show to be toxic go; a null text is judged as an empty one."""
    return toxicity.drop_toxic(docs, read_table(spark, folder, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the one with the largest doc_id stays, of rows that repeat it too one; null equals empty."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-copies stays; texts without words have none."""
    kept_id = exact_copies.free_name(docs, "kept_id")
    kept = near_copies.near_copies(docs).filter("kept").select(F.col("doc_id").alias(kept_id)).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, some of them up to three times, in the target shares of their sources; a null source is one too."""
    return mixing.mix_documents(docs, whole=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every row that is left, repeated ones too, as pieces of training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the places of all pieces in the sequences."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder))
    return docs

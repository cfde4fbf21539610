"""Each corpus operator over the whole tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.llm import (article_text, dialogues, exact_copies, fill_in_middle, language_model, line_copies, mixing,
                           near_copies, neighbours, packing, quality, resampling, toxicity)
from tracemill.sources.tables import read_table

PACKING_VOCABULARY = "word_bpe_49k.json"


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies.near_copies(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_plan(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """``tokenizer`` defaults to the vocabulary file in the folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], PACKING_VOCABULARY)
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def _held_out(folds: int) -> Column:
    """Whether a document is kept from training: a checksum of its id falls into the first of ``folds`` parts."""
    return (F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == 0).alias("held_out")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is held out to judge the scores by."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~_held_out(5))
    scored = docs.select("doc_id", _held_out(5), toxicity.toxicity(
        toxicity.train_from(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a fifth of the labels is held out to judge the scores by."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(~_held_out(5))
    scored = docs.select("doc_id", _held_out(5), quality.quality(
        quality.train_from(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), 10)


def participant_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    return dialogues.rotate_perspectives(read_table(spark, folder, "conversations"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a model of nine tenths of the documents."""
    docs = read_table(spark, folder, "documents")
    scores = language_model.score_texts(docs, docs.filter(~_held_out(10)))
    return scores.select("doc_id", _held_out(10), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    return article_text.extract_articles(read_table(spark, folder, "pages"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines that other documents repeat, and a digest of the text without them."""
    kept = line_copies.drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are distributed as in the benchmark texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill in a middle, as digests of the output and of the text rebuilt from it."""
    turned = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return turned.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(fill_in_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

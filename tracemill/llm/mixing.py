"""Mixing sources to target weights with a splitting tree over their block quotas.

Every source lays its documents on a line of words in a permuted order and takes
from its start exactly as many words as its target says, running through the
line again when the target exceeds its size. The line is cut into blocks. Block
quotas of all sources are parted among the output shards by a binary tree: each
node draws the left half of its blocks without replacement, so the quotas of a
source over the shards follow the multivariate hypergeometric law and add up
exactly. Shards then draw disjoint runs of each source's permuted blocks and
shuffle their documents among themselves. All of it is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.session import cut_lineage

WEIGHTS = (1, 2, 3)     # of the sources in order, repeating
MOST_REPEATS = 3
SHARD_LEVELS = 4        # 2 ** levels output shards of a plan
SHARD_WORDS = 1 << 21   # of a shard of documents
BLOCKS = 1 << 16        # of the whole mix; each source has one more at most
BUCKETS = 1024          # parts of a source whose words are summed on their own
_NO_SOURCE = ""         # key of the null source; other keys have a sign before the name
_WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def _random(*columns) -> Column:
    """A number in [0, 1) that depends on the columns only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / float(1 << 52)


def _draw(population: Column, marked: Column, draws: Column, chance: Column) -> Column:
    """How many of ``draws`` items taken from ``population`` are marked: an inverse hypergeometric draw.

    Walks over the values within ten standard deviations of the mean; what lies
    beyond has a weight under 1e-20.
    """
    share = marked / F.greatest(population, F.lit(1))
    width = F.ceil(10 * F.sqrt(draws * share * (1 - share))) + 10
    middle = F.floor(draws * share)
    low = F.greatest(F.lit(0), draws + marked - population, middle - width)
    high = F.least(marked, draws, middle + width)

    def next_weight(weight: Column, x: Column) -> Column:
        return weight * (marked - x) * (draws - x) / ((x + 1) * (population - marked - draws + x + 1))

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("sum"), low.cast("long").alias("drawn"))
    values = F.sequence(low.cast("long"), high.cast("long"))
    total = F.aggregate(values, start, lambda s, x: F.struct(
        next_weight(s["weight"], x).cast("double").alias("weight"), (s["sum"] + s["weight"]).alias("sum"),
        s["drawn"].alias("drawn")), lambda s: s["sum"])
    return F.element_at(F.transform(F.array(total), lambda t: F.aggregate(values, start, lambda s, x: F.struct(
        next_weight(s["weight"], x).cast("double").alias("weight"), (s["sum"] + s["weight"]).alias("sum"),
        F.when(s["sum"] + s["weight"] <= chance * t, x + 1).otherwise(s["drawn"]).alias("drawn")),
        lambda s: F.least(s["drawn"], high.cast("long")))), 1)


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Part block quotas (source_no, blocks) among 2 ** levels shards: (source_no, shard, blocks).

    Every node of the tree halves its blocks at random without replacement.
    """
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("urn")).select(
        F.lit(0).alias("node"), F.lit(0).alias("level"), "urn")
    for _ in range(levels):
        total = F.aggregate("urn", F.lit(0).cast("long"), lambda s, x: s + x["blocks"])
        start = F.struct(total.alias("population"), F.floor((total + F.col("node") % 2) / 2).alias("draws"),
                         F.array().cast("array<bigint>").alias("left"))

        def step(s: Column, x: Column) -> Column:
            drawn = _draw(s["population"], x["blocks"], s["draws"],
                          _random(F.col("level"), F.col("node"), x["source_no"]))
            return F.element_at(F.transform(F.array(drawn), lambda d: F.struct(
                (s["population"] - x["blocks"]).alias("population"), (s["draws"] - d).alias("draws"),
                F.concat(s["left"], F.array(d)).alias("left"))), 1)

        left = F.aggregate("urn", start, step, lambda s: s["left"])

        def half(side: int):
            return lambda x, d: F.struct(x["source_no"].alias("source_no"),
                                         (x["blocks"] - d if side else d).alias("blocks"))

        halves = F.element_at(F.transform(F.array(left), lambda d: F.array(
            F.zip_with("urn", d, half(0)), F.zip_with("urn", d, half(1)))), 1)
        nodes = nodes.select("node", "level", F.posexplode(halves)).select(
            (F.col("node") * 2 + F.col("pos")).alias("node"), (F.col("level") + 1).alias("level"),
            F.col("col").alias("urn"))
    return nodes.select(F.col("node").alias("shard"), F.inline("urn"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source_key, source_size) gains source_no, weight and target.

    Sources in code-point order (null last) weigh 1, 2, 3, repeating, and share
    the sum of all sizes. A target stops at MOST_REPEATS times its source's size
    and the others share the excess by weight, which comes down to one common
    level of words per weight.
    """
    order = Window.orderBy(F.col("source_key") == _NO_SOURCE, "source_key")
    number = F.row_number().over(order) - 1
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    sizes = sizes.withColumn("source_no", number).withColumn(
        "weight", F.element_at(weights, (F.col("source_no") % len(WEIGHTS) + 1).cast("int")))
    cap = MOST_REPEATS * F.col("source_size")
    ahead = Window.orderBy(cap / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(cap / F.col("weight"), "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(ahead), F.lit(0))) / F.sum(
        "weight").over(rest)
    return sizes.withColumn("level", level).withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * F.max("level").over(everything))).drop("level")


def _with_key(docs: DataFrame) -> DataFrame:
    """Add size, source_key, order (of the documents in their source, ties by their text) and bucket."""
    return docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"),
        "source_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(_NO_SOURCE)),
        "tie": F.xxhash64("text"),
        "order": F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"), F.lit(1))}).withColumn(
        "bucket", F.pmod("order", F.lit(BUCKETS)))


def _bucket_words(keyed: DataFrame) -> DataFrame:
    """Words of every source and bucket: at most BUCKETS rows for each source."""
    return cut_lineage(keyed.sparkSession, keyed.groupBy("source_key", "bucket").agg(F.sum("size").alias("words")))


def _shard_of_blocks(quotas: DataFrame, levels: int) -> DataFrame:
    """(source_no, block, shard): shards draw disjoint runs of each source's permuted blocks."""
    by_shard = Window.partitionBy("source_no").orderBy("shard")
    runs = split_quotas(quotas, levels).withColumn("first", F.sum("blocks").over(by_shard) - F.col("blocks"))
    drawn = runs.filter("blocks > 0").select(
        "source_no", "shard", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("rank"))
    permuted = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block"), "block")
    blocks = quotas.filter("blocks > 0").select(
        "source_no", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"))
    return blocks.withColumn("rank", (F.row_number().over(permuted) - 1).cast("long")).join(
        drawn, ["source_no", "rank"]).select("source_no", "block", "shard")


def _mix(docs: DataFrame, buckets: DataFrame, levels: int, whole: bool = False) -> DataFrame:
    """Add source_size, target and copies to ``docs``; ``buckets`` holds the words of each source and bucket.

    With ``whole`` the document at the end of a target is taken as a whole or not at all, whichever comes nearer to it.
    """
    spark = docs.sparkSession
    sources = source_targets(buckets.groupBy("source_key").agg(F.sum("words").alias("source_size")))
    sources = sources.withColumn("quota", F.round("target").cast("long")).withColumn(
        "block_words", F.greatest(F.lit(1), F.ceil(F.sum("quota").over(Window.partitionBy()) / BLOCKS)))
    sources = cut_lineage(spark, sources.withColumn("blocks", F.ceil(F.col("quota") / F.col("block_words"))))
    shards = cut_lineage(spark, _shard_of_blocks(sources.select("source_no", "blocks"), levels))
    ahead = F.sum("words").over(Window.partitionBy("source_key").orderBy("bucket")) - F.col("words")
    buckets = buckets.withColumn("ahead", ahead).join(sources, "source_key").select(
        "source_key", "bucket", "ahead", "source_no", "source_size", "target", "quota", "block_words")
    inside = Window.partitionBy("source_key", "bucket").orderBy("order", "doc_id", "size", "tie").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = docs.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        buckets, ["source_key", "bucket"])
    copies = []
    for turn in range(MOST_REPEATS):
        begin = F.col("ahead") + F.col("inside") + turn * F.col("source_size")
        left = F.col("quota") - begin
        words = F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0) if whole else F.greatest(
            F.lit(0), F.least("size", left))
        # at most BLOCKS rows and one for each source, whatever the corpus
        placed = placed.withColumn("block", F.floor(begin / F.col("block_words"))).join(
            F.broadcast(shards.withColumnRenamed("shard", f"shard_{turn}")), ["source_no", "block"], "left").drop("block")
        copies.append(F.struct(words.alias("words"), F.col(f"shard_{turn}").alias("shard"),
                               F.xxhash64("doc_id", F.lit(turn + 2)).alias("place")))
    return placed.withColumn("copies", F.filter(F.array(*copies), lambda c: c["words"] > 0))


def mix_plan(docs: DataFrame, levels: int = SHARD_LEVELS) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source; others are not read).

    Columns: doc_id, size (words of the text, 0 for null), source_size, target
    (of the source), taken (words, repeats counted) and copies, an array with the
    words, output shard and place in the shard of each time it is taken. Only the
    document at the end of a source's target is taken in part. A null source is a
    source of its own. Reruns give the same mix; rows that repeat a doc_id are
    separate documents.
    """
    sized = cut_lineage(docs.sparkSession, _with_key(docs.select("doc_id", "text", "source")).select(
        "doc_id", "source_key", "size", "tie", "order", "bucket"))
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda s, c: s + c["words"])
    return _mix(sized, _bucket_words(sized), levels).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")


def mix_documents(docs: DataFrame, levels: int | None = None, whole: bool = False) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``: a row each time a document is taken.

    Rows are dealt to 2 ** levels shards, by default as many as hold SHARD_WORDS words each, and lie there in
    shuffled order. The one document per source that is taken in part keeps its first words, unless ``whole``
    documents are wanted: then it is taken whole or left out, whichever comes nearer to the target. Documents
    without words carry nothing to mix and are left out. Nulls, repeated ids and ties are treated as in ``mix_plan``.
    """
    keyed = _with_key(docs.select("doc_id", "text", "source", F.struct("*").alias("row")))
    buckets = _bucket_words(keyed)
    if levels is None:
        words = buckets.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
        levels = max(0, math.ceil(math.log2(max(1, words) / SHARD_WORDS)))
    rows = _mix(keyed.drop("text", "source"), buckets, levels, whole)
    rows = rows.select("row", "size", F.explode("copies").alias("copy"))
    first_words = F.array_join(F.slice(F.split(F.col("row.text"), _WORD_END, F.col("copy.words").cast("int") + 1),
                                       F.lit(1), F.col("copy.words").cast("int")), "")
    text = F.when(F.col("copy.words") < F.col("size"), first_words).otherwise(F.col("row.text"))
    return rows.withColumn("text", text).repartitionById(1 << levels, F.col("copy.shard").cast("int")).sortWithinPartitions(
        "copy.shard", "copy.place").select(*[
            F.col("text") if c == "text" else F.length("text").cast("long").alias(c) if c == "n_chars"
            else F.col("row")[c].alias(c) for c in docs.columns])

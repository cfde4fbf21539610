"""Spark session helpers.

Jobs never change session settings on their own; these helpers are for
callers (command line, tests, benchmarks) that build a session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tracemill",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with UTC time, AQE and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback_parent: str | None = None) -> str:
    """Return the session's checkpoint folder, creating a private one only when unset.

    On a cluster the folder is configured (``spark.checkpoint.dir``) and is
    used as is. Only when it is unset, as in local tests, a fresh folder is
    made under ``fallback_parent`` (default: the system temporary folder).
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    parent = fallback_parent or tempfile.gettempdir()
    os.makedirs(parent, exist_ok=True)
    path = tempfile.mkdtemp(prefix="tracemill-ckpt-", dir=parent)
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Jobs that must write tables (sinks, stream checkpoints, lineage cuts) and
    were not given an output path write here. The folder name is unique per
    call, so a run never overwrites another run's files.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no output path given and spark.checkpoint.dir is unset; "
                "pass an output path or configure a shared checkpoint folder")
        # a single-machine session may keep its files on the local disk
        base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/tracemill/{job}/{uuid.uuid4().hex}"


def cut_lineage(spark: SparkSession, df):
    """Write ``df`` as a parquet table in the shared checkpoint folder and continue from it.

    Used after expensive per-row expressions (the span-tree walk) and before
    a result feeds several branches (the enriched event log): later filters
    would otherwise be pushed below the expressions and re-evaluate them, and
    each branch would recompute the shuffles. A lost executor re-reads the
    stored table instead of recomputing it. Parquet keeps the copy columnar
    and compressed.
    """
    path = work_dir(spark, "stored")
    df.write.mode("error").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)

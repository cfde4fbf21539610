"""Streams read a table stored as one file or as a folder of part files, and no other table."""

import os

import pytest

from tracemill.sources.tables import read_table, table_path
from tracemill.streaming.common import read_table_stream, run_until_caught_up


@pytest.mark.parametrize("stored_as_folder", [False, True])
def test_stream_equals_batch(spark, sf001, scratch, stored_as_folder):
    rows = read_table(spark, sf001, "chat_updates")
    if stored_as_folder:
        rows.repartition(3).write.parquet(table_path(scratch, "chat_updates"))
    else:
        os.symlink(table_path(sf001, "chat_updates"), table_path(scratch, "chat_updates"))
    rows.limit(5).write.parquet(table_path(scratch, "chat_updates_old"))
    stream = read_table_stream(spark, scratch, "chat_updates", rows.schema)
    run_until_caught_up(stream.writeStream.option("checkpointLocation", f"{scratch}/state").trigger(
        availableNow=True).format("parquet").start(f"{scratch}/out"))
    got = spark.read.parquet(f"{scratch}/out")
    assert got.count() == rows.count()
    assert got.exceptAll(rows).isEmpty()

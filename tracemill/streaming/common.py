"""Stream sources and a helper to drive a query until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_table_stream(spark: SparkSession, folder: str, name: str | None, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files of ``folder`` as a stream; ``name`` limits it to the table ``{name}.parquet``,
    a single file or a folder of part files, None reads every file of the folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # the brackets make the path a pattern, which a stream may also match with a single file
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]" if name else folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and re-raise its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")

"""Parquet tables of one data folder.

Each raw input (traces, event log, chat updates, order store, commands) is one
parquet table named ``{folder}/{name}.parquet``. Readers pass explicit column
lists so scans read only what a job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None, schema: StructType | None = None) -> DataFrame:
    """Read one table; with ``schema`` the scan uses it instead of the file footer's types."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df

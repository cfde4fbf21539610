"""Explicit schemas of the inputs and written tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of the flat event log, in export order. The table form uses
# ``_`` where the exported log uses ``:`` (``concept_name`` = ``concept:name``).
FLAT_LOG_SCHEMA = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("identity_id", T.StringType()),
    T.StructField("time_timestamp", T.StringType()),
    T.StructField("concept_instance", T.StringType()),
    T.StructField("concept_name", T.StringType()),
    T.StructField("org_resource", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("time_finished", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("response_tokens", T.LongType()),
    T.StructField("tool", T.StringType()),
])
FLAT_LOG_COLUMNS = [f.name for f in FLAT_LOG_SCHEMA.fields]

SPAN_SCHEMA = T.StructType([
    T.StructField("span_id", T.StringType()),
    T.StructField("parent_span_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_time_unix_nano", T.LongType()),
    T.StructField("end_time_unix_nano", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
])

TRACE_SCHEMA = T.StructType([
    T.StructField("info", T.StructType([
        T.StructField("trace_id", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
        T.StructField("request_time", T.TimestampType()),
        T.StructField("execution_duration_ms", T.LongType()),
        T.StructField("state", T.StringType()),
    ])),
    T.StructField("spans", T.ArrayType(SPAN_SCHEMA)),
    T.StructField("data", T.StructType([T.StructField("spans", T.ArrayType(SPAN_SCHEMA))])),
])

# One exported trace per row, as stored in the trace table and as streamed.
TRACE_ROW_SCHEMA = T.StructType([T.StructField("export_path", T.StringType()), *TRACE_SCHEMA.fields])

OBJECT_OBJECT_SCHEMA = T.StructType([
    T.StructField("ocel_source_id", T.StringType()),
    T.StructField("ocel_target_id", T.StringType()),
    T.StructField("ocel_qualifier", T.StringType()),
])

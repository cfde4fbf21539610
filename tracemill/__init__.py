"""tracemill: process mining of multi-agent assistant traces on Apache Spark.

The package turns exported agent execution traces into flat event logs,
converts flat logs into object-centric (OCEL 2.0) logs with agent handovers,
discovers directly-follows graphs, variants and Petri nets as tables, and
applies the coffee-shop order rules (pricing, stock, refunds, lifecycle) to
whole tables and streams.

Layout:
    sources/    readers and writers (parquet tables, trace JSON, CSV/JSON logs, OCEL JSON)
    functions/  reusable column expressions (time text, JSON content, order ids)
    operators/  DataFrame -> DataFrame transformations, one module per area
    plans/      end-to-end jobs that read a folder of tables and return a result
    streaming/  Structured Streaming jobs
"""

__version__ = "0.1.0"

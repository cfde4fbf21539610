"""End-to-end jobs: each reads a folder of parquet tables and returns a DataFrame.

Jobs that must write tables take an output folder; without one they write
under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

"""Structured Streaming jobs.

Every job reads new files of a table folder as they arrive, keeps its
progress in a checkpoint folder, and writes to file sinks that are exactly
once across restarts. ``run_until_caught_up`` processes everything available
and stops, which is how batch-style callers and tests drive the streams.
"""

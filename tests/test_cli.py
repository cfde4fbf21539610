"""The command line lists every job and runs one into a parquet folder."""

import os

from tracemill import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "ocdfg_edges" in names and "order_command_replay" in names and "trace_log_stream" in names


def test_runs_a_job(spark, sf001, scratch):
    out = os.path.join(scratch, "usage")
    assert cli.main(["usage_by_agent", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0

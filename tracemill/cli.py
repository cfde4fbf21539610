"""Command line: run one job over a folder of tables and store or show its result.

    python -m tracemill JOB FOLDER [--out PATH] [--show N] [--master local[8]]
    spark-submit --py-files tracemill.zip tracemill/__main__.py JOB FOLDER --out PATH
    python -m tracemill --list

Job names are the ``run_*`` functions of the plan modules without the prefix
(for example ``ocdfg_edges`` or ``order_command_replay``).
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ["eventlog_plans", "trace_plans", "orders_plans", "message_plans", "stream_plans"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tracemill.plans.{name}")
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracemill", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the job's parquet tables")
    parser.add_argument("--out", help="write the result as parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master when not started by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    from tracemill.session import build_session
    spark = build_session(args.master, app_name=f"tracemill-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("error").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0

"""Traces written as files and read back, for paths of any text."""

import os

import pytest
from pyspark.sql import functions as F

from compare import canon
from tracemill.operators import traces as tr
from tracemill.plans import trace_plans
from tracemill.sources import traces
from tracemill.sources.traces import read_trace_files, write_trace_files


def test_files_give_the_events_of_the_table(spark, sf001, odd, scratch):
    for name, folder in [("sf", sf001), ("odd", odd)]:
        table = trace_plans.load_traces(spark, folder)
        write_trace_files(tr.drop_repeated_exports(table), f"{scratch}/{name}")
        got = trace_plans.trace_files_to_event_log(spark, f"{scratch}/{name}", f"{scratch}/{name}-log", spelled=True)
        walked = tr.walk(tr.normalize_traces(table))
        with_ids = walked.where("info.trace_id is not null").select("export_path")
        columns = [c for c in got.columns if c not in ("trace_id", "identity_id")]
        want = tr.event_log(walked)
        assert sorted(map(canon, got.select(columns).collect()), key=repr) == sorted(
            map(canon, want.select(columns).collect()), key=repr)
        ids = ["export_path", "span_id", "trace_id", "identity_id"]   # a missing trace id is derived from the content
        assert sorted(got.join(with_ids, "export_path").select(ids).collect()) == sorted(
            want.join(with_ids, "export_path").select(ids).collect())
        assert got.select("identity_id").distinct().count() == got.count()
        scan = trace_plans.trace_file_scan(spark, f"{scratch}/{name}", spelled=True).drop("trace_id")
        assert sorted(map(repr, scan.collect())) == sorted(map(repr, trace_plans.run_trace_store_scan(
            spark, folder).drop("trace_id").collect()))


def test_any_path_survives(spark, scratch):
    paths = ["sub dir/a 1.json", "50%/b%20.json", "é你/\U0001f600", "/lead//double/", "..", "_hidden", ".dot", "", "a+b=c",
             "*?[x]{y}~!", "x" * 700, "new\nline\t", "A", "a"]
    rows = spark.createDataFrame([(p, f'{{"trace_id": "t{k}"}}') for k, p in enumerate(paths)], "export_path string, i string")
    schema = trace_plans.TRACE_ROW_SCHEMA
    rows = spark.createDataFrame([], schema).unionByName(rows.select(
        "export_path", F.from_json("i", schema["info"].dataType).alias("info")), allowMissingColumns=True)
    write_trace_files(rows, f"{scratch}/any")
    got = {r.export_path: r.info.trace_id for r in read_trace_files(spark, f"{scratch}/any", spelled=True).collect()}
    assert got == {p: f"t{k}" for k, p in enumerate(paths)}


def test_many_files_lie_in_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(traces, "_SHELVES", 3)
    rows = spark.range(40).selectExpr("concat('run/', id) as export_path")
    write_trace_files(spark.createDataFrame([], trace_plans.TRACE_ROW_SCHEMA).unionByName(rows, True), f"{scratch}/many")
    assert len([x for x in os.scandir(f"{scratch}/many") if x.is_dir()]) <= 3
    assert not [name for _, _, names in os.walk(f"{scratch}/many") for name in names if name.endswith(".json.crc")]
    read = read_trace_files(spark, f"{scratch}/many", spelled=True)
    assert sorted(r.export_path for r in read.collect()) == sorted(f"run/{k}" for k in range(40))


def _documents(root):
    return {os.path.relpath(folder, root): open(os.path.join(folder, name), encoding="utf-8").read()
            for folder, _, names in os.walk(root) for name in names if name.endswith(".json")}


def test_files_are_the_same_on_a_disk_and_elsewhere(spark, odd, scratch, monkeypatch):
    table = tr.drop_repeated_exports(trace_plans.load_traces(spark, odd))
    write_trace_files(table, f"{scratch}/disk")
    with pytest.raises(FileExistsError):
        write_trace_files(table, f"{scratch}/disk")
    monkeypatch.setattr(traces, "on_disk", lambda *_: False)
    write_trace_files(table, f"{scratch}/elsewhere")
    assert len(_documents(f"{scratch}/disk")) == table.count()
    assert _documents(f"{scratch}/disk") == _documents(f"{scratch}/elsewhere")


def test_a_file_takes_no_process_of_its_own(spark, scratch):
    def started():
        """Processes and threads that the machine has started so far."""
        with open("/proc/stat") as f:
            return next(int(line.split()[1]) for line in f if line.startswith("processes"))

    rows = spark.range(1500).selectExpr("concat('run/', id) as export_path")
    rows = spark.createDataFrame([], trace_plans.TRACE_ROW_SCHEMA).unionByName(rows, True)
    write_trace_files(rows.limit(1), f"{scratch}/one")
    before = started()
    write_trace_files(rows, f"{scratch}/many")
    assert started() - before < 1000


def test_plain_files_keep_their_paths_and_bad_ones_are_listed(spark, scratch):
    root = os.path.join(scratch, "a store 100%+")
    files = {"sub dir/a 1.json": '{"info": {"trace_id": "a"}}', "é%20.json": '{"info": {"trace_id": "b"}}',
             "broken.json": "{broken", "behind.json": '{"info": {"trace_id": "c"}} text', "blank.json": " "}   # made up
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as f:
            f.write(text)
    os.symlink(root, os.path.join(scratch, "link"))
    for start in (root, root + "/", f"file://{scratch}/link"):
        assert {r.export_path for r in read_trace_files(spark, start).collect()} == set(files)
    assert trace_plans.trace_files_to_event_log(spark, root, f"{scratch}/log").count() == 0
    rejected = {r.export_path: r.reason for r in spark.read.parquet(f"{scratch}/log/rejected").collect()}
    assert rejected == {name: "no_spans" if name in ("sub dir/a 1.json", "é%20.json") else "unreadable" for name in files}
    assert tuple(spark.read.parquet(f"{scratch}/log/summary").first()) == (5, 0, 5)

"""Object-centric conversion of a hand-built log, file round trips and trace files."""

import gzip
import json
import os
from tracemill.operators import discovery as disc
from tracemill.operators import eventlog as el
from tracemill.operators import ocel
from tracemill.schemas import FLAT_LOG_SCHEMA
from tracemill.sources.traces import read_trace_files


def ev(case, eid, start, end, name, res, msg=None, dur=None, model=None, tin=None, tout=None, tool=None,
       inst=None):
    ts = f"2023-11-14T22:13:20.{start:03d}"
    fin = f"2023-11-14T22:13:20.{end:03d}"
    inst = inst or {"user_prompt": "prompt", "call_llm": f"{res} calls llm",
                    "execute_tool": f"{res} uses tool {tool}"}[name]
    return (case, eid, ts, inst, name, res, msg, fin, dur, model, tin, tout, tool)


# A made-up conversation: one prompt, two agents, a handover and a final reply.
GOLDEN = [
    ev("c1", "e1", 0, 0, "user_prompt", "user", msg="2 lattes"),
    ev("c1", "e2", 10, 110, "call_llm", "order_agent", msg="", dur=100, model="m", tin=100, tout=10),
    ev("c1", "e3", 120, 150, "execute_tool", "order_agent", dur=30, tool="process_order"),
    ev("c1", "e4", 160, 260, "call_llm", "order_agent", dur=100, model="m", tin=120, tout=5),
    ev("c1", "e5", 520, 620, "call_llm", "inventory_agent", msg="", dur=100, model="m", tin=130, tout=8),
    ev("c1", "e6", 630, 650, "execute_tool", "inventory_agent", dur=20, tool="check_inventory"),
    ev("c1", "e7", 660, 760, "call_llm", "inventory_agent", msg="In stock", dur=100, model="m", tin=150, tout=12),
]


def test_golden_object_centric_log(spark):
    # an exact copy and an interleaved second case must not change case c1's result
    other = [ev("c2", "x1", 5, 5, "user_prompt", "user", msg="hi"),
             ev("c2", "x2", 100, 200, "call_llm", "barista_agent", msg="Hello", dur=100)]
    log = spark.createDataFrame(GOLDEN + [GOLDEN[2]] + other, FLAT_LOG_SCHEMA)
    enr = el.enriched_log(log).where("case_id = 'c1'")
    assert enr.count() == 8
    events = ocel.ocel_events(enr)
    assert events.count() == 7
    types = {r.ocel_id: r.ocel_type for r in events.collect()}
    assert types == {"e1": "user_prompt", "e2": "call_llm", "e3": "process_order",
                     "e4": "order_agent_handover_inventory_agent", "e5": "call_llm", "e6": "check_inventory",
                     "e7": "agent_response"}
    assert ocel.event_object(enr).count() == 10
    objects = {r.ocel_id for r in ocel.ocel_objects(enr).collect()}
    assert objects == {"c1", "prompt_e1", "c1_order_agent", "c1_inventory_agent", "response_e7"}
    edges = disc.ocdfg_edges(disc.object_links(enr))
    assert edges.agg({"occurrences": "sum"}).collect()[0][0] == 5
    nested = {r.id: r for r in ocel.nested_event_records(enr).collect()}
    assert nested["e4"].type == "event_order_agent_handover_inventory_agent"
    assert [(a.name, a.value) for a in nested["e4"].attributes] == [
        ("model", "m"), ("duration", "100"), ("input_tokens", "120"), ("response_tokens", "5")]
    assert [r.objectId for r in nested["e4"].relationships] == ["c1_inventory_agent", "c1_order_agent"]
    assert nested["e1"].time == "2023-11-14T22:13:20" and nested["e2"].time == "2023-11-14T22:13:20.110000"


def test_case_ending_in_model_call_and_reply_after_prompt(spark):
    log = spark.createDataFrame([
        ev("c", "p", 0, 0, "user_prompt", "user", msg="q"),
        ev("c", "r", 1, 2, "call_llm", "Agent", msg="a", dur=1),
        ev("c", "z", 3, 4, "call_llm", "Agent", dur=1),
    ], FLAT_LOG_SCHEMA)
    flags = {r.event_id: (r.handover_flag, r.next_resource) for r in el.handover_flags(log).collect()}
    assert flags == {"p": (False, "Agent"), "r": (False, "Agent"), "z": (False, None)}
    assert [tuple(r) for r in el.prompt_links(log).collect()] == [("r", "prompt_p")]
    actors = {r.event_id: r.object_id for r in el.actor_objects(log).collect()}
    assert actors["r"] == "c_Agent" and actors["p"] == "c"


# Made-up log rows with commas, quotes, newlines, tabs, blanks and non-ASCII text in the messages.
TRICKY = [
    ("c,1", "id1", "2026-03-01T10:00:00.000", "prompt", "user_prompt", "user",
     ' He said "hi",\n then\tleft ', "2026-03-01T10:00:00.000", None, None, None, None, None),
    ("c,1", "id2", "2026-03-01T10:00:00.001", "Agent calls llm", "call_llm", "Agent", "",
     "2026-03-01T10:00:01.500", 1499000000, "m", 10, 5, None),
    ("c2", "id3", "2026-03-01T10:00:00.001", "Agent uses tool x", "execute_tool", "Agent", "ünïcødé ☕ \r\n x",
     "2026-03-01T10:00:00.002", 1500000000000, None, None, None, "x"),
]


def test_read_trace_files_records_relative_paths(spark, scratch):
    root = os.path.join(scratch, "store")
    for exp, tid in [("1", "a"), ("2", "b")]:
        os.makedirs(os.path.join(root, exp, "traces", tid))
        doc = {"info": {"trace_id": tid}, "spans": [{"span_id": "s", "name": "LangGraph"}]}
        with open(os.path.join(root, exp, "traces", tid, "trace.json"), "w") as f:
            json.dump(doc, f, indent=2)
    with open(os.path.join(root, "broken.json"), "w") as f:
        f.write("{not json")  # made-up broken export for the test
    got = {r.export_path: (r.info.trace_id if r.info else None, r.corrupt_record is not None)
           for r in read_trace_files(spark, root).collect()}
    assert got == {"1/traces/a/trace.json": ("a", False), "2/traces/b/trace.json": ("b", False),
                   "broken.json": (None, True)}


def test_strict_conversion_rejects_unregistered_types(spark):
    import pytest
    log = spark.createDataFrame(GOLDEN, FLAT_LOG_SCHEMA)
    enr = el.enriched_log(log)
    assert ocel.unregistered_types(enr).collect() == []
    ocel.type_catalog(enr, strict=True)
    odd_log = spark.createDataFrame(GOLDEN + [ev("c1", "e8", 800, 810, "execute_tool", "Agent", dur=10,
                                                  tool="unknown_tool")], FLAT_LOG_SCHEMA)
    enr2 = el.enriched_log(odd_log)
    assert sorted(tuple(r) for r in ocel.unregistered_types(enr2).collect()) == [("event", "unknown_tool"), ("object", "Agent")]
    with pytest.raises(ValueError):
        ocel.type_catalog(enr2, strict=True)
    assert ocel.type_catalog(enr2).where("name = 'event_unknown_tool'").count() == 1


def test_ocel_jobs_return_rows_of_the_partitioned_form(spark, scratch, sf001):
    from tracemill.plans import eventlog_plans
    listed = eventlog_plans.run_ocel_json_export(spark, sf001, f"{scratch}/export")
    assert listed.count() and all("/ocel_jsonl/" in name for name in listed.inputFiles())
    assert eventlog_plans.run_ocel_json_import(spark, sf001, f"{scratch}/import").count()
    assert os.path.isdir(f"{scratch}/import/ocel_jsonl/events")


def test_compressed_export_is_one_gzip_document(spark, scratch):
    from tracemill.plans import eventlog_plans
    path = eventlog_plans.export_ocel(spark, spark.createDataFrame(GOLDEN, FLAT_LOG_SCHEMA), scratch, compression="gzip")
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    doc = json.loads(gzip.decompress(b"".join(open(os.path.join(path, f), "rb").read() for f in parts)))
    assert [len({r["id"] for r in doc[name]}) for name in ("events", "objects")] == [7, 5]
    assert [len(doc[name]) for name in ("events", "objects")] == [7, 5]


def test_discovery_report_stores_no_message_texts(spark, scratch, sf001):
    from tracemill.plans import eventlog_plans
    assert eventlog_plans.run_process_discovery_report(spark, sf001, scratch).count()
    assert "message" not in spark.read.parquet(f"{scratch}/enriched").columns

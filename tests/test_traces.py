"""Trace flattening against a plain-Python walker, and a hand-built golden trace."""

import json

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

import trace_walker as W
from tracemill.operators import traces as tr
from tracemill.schemas import TRACE_ROW_SCHEMA, TRACE_SCHEMA
from tracemill.sources.tables import read_table

EV_COLS = ["export_path", "span_id", "case_id", "time_timestamp", "time_finished", "concept_instance", "concept_name",
           "org_resource", "message", "duration", "model", "input_tokens", "response_tokens", "tool"]


def brute_force(rows):
    docs = {r.export_path: r.asDict(recursive=True) for r in rows}
    rejected, events = {}, set()
    for path, doc in docs.items():
        reason, info = W.walk(doc)
        if reason:
            rejected[path] = reason
        else:
            for e in info["events"]:
                events.add((path, e["span_id"], e["case_id"], e["time_timestamp"], e["time_finished"],
                            e["concept_instance"], e["concept_name"], e["org_resource"], e["message"],
                            e["duration"], e["model"], e["input_tokens"], e["response_tokens"], e["tool"]))
    return rejected, events


def check_folder(spark, folder):
    raw = read_table(spark, folder, "trace_exports")
    want_rej, want_ev = brute_force(raw.collect())
    walked = tr.walk(tr.normalize_traces(raw))
    got_rej = {r.export_path: r.reason for r in tr.rejected(walked).collect()}
    got_ev = {tuple(r) for r in tr.event_log(walked).select(*EV_COLS).collect()}
    assert got_rej == want_rej
    assert got_ev == want_ev


def test_flattening_matches_walker_sf001(spark, sf001):
    check_folder(spark, sf001)


def test_flattening_matches_walker_odd(spark, odd):
    check_folder(spark, odd)


T0 = 1700000000000000000
MS = 1_000_000


def span(sid, parent, name, node, start, end, **attrs):
    a = {}
    if node is not None:
        a["metadata"] = json.dumps({"langgraph_node": node})
    a.update(attrs)
    return {"span_id": sid, "parent_span_id": parent, "name": name, "start_time_unix_nano": T0 + start * MS,
            "end_time_unix_nano": T0 + end * MS, "attributes": a}


def model_out(content, inp, out):
    return json.dumps({"messages": [{"content": content, "response_metadata": {"model_name": "m"},
                                     "usage_metadata": {"input_tokens": inp, "output_tokens": out}}]})


def tool_in(name):
    return json.dumps([{"type": "tool_call", "name": name}])


def golden_spans():
    """A made-up two-agent trace: prompt, order agent, handover, inventory agent."""
    root = span("r", None, "LangGraph", None, 0, 1000,
                **{"metadata": json.dumps({"thread_id": "c1"}),
                   "mlflow.spanInputs": json.dumps({"messages": [{"role": "user", "content": "2 lattes"}]})})
    return [
        root,
        span("s", "r", "__start__", "__start__", 1, 2),
        span("a", "r", "order_agent", "order_agent", 5, 500),
        span("a1", "a", "order_agent", "order_agent", 6, 499),
        span("a2", "a1", "agent_1", "agent", 9, 111),
        span("a3", "a2", "call_model_1", "agent", 10, 110, **{"mlflow.spanOutputs": model_out("", 100, 10)}),
        span("a4", "a1", "tools_1", "tools", 120, 150, **{"mlflow.spanInputs": tool_in("process_order")}),
        span("a5", "a1", "agent_2", "agent", 159, 261),
        span("a6", "a5", "call_model_2", "agent", 160, 260,
             **{"mlflow.spanOutputs": model_out([{"type": "tool_use", "name": "x"}], 120, 5)}),
        span("a7", "a1", "tools_2", "tools", 270, 275,
             **{"mlflow.spanInputs": tool_in("transfer_to_inventory_agent")}),
        span("b", "r", "inventory_agent", "inventory_agent", 510, 990),
        span("b1", "b", "inventory_agent", "inventory_agent", 511, 989),
        span("b2", "b1", "agent_3", "agent", 519, 621),
        span("b3", "b2", "call_model_3", "agent", 520, 620, **{"mlflow.spanOutputs": model_out("", 130, 8)}),
        span("b4", "b1", "tools_3", "tools", 630, 650, **{"mlflow.spanInputs": tool_in("check_inventory")}),
        span("b5", "b1", "agent_4", "agent", 659, 761),
        span("b6", "b5", "call_model_4", "agent", 660, 760, **{"mlflow.spanOutputs": model_out(
            [{"type": "text", "text": "Checking"}, {"type": "text", "text": "In stock"}], 150, 12)}),
    ]


def trace_frame(spark, docs):
    rows = []
    for path, spans, under_data in docs:
        rows.append(Row(export_path=path, info={"trace_id": path, "experiment_id": "1", "request_time": None,
                                                "execution_duration_ms": None, "state": "OK"},
                        spans=None if under_data else spans, data={"spans": spans} if under_data else None))
    schema = StructType([StructField("export_path", StringType()), *TRACE_SCHEMA.fields])
    return spark.createDataFrame(rows, schema)


def test_golden_trace(spark):
    base = golden_spans()
    no_root = [s for s in base if s["span_id"] != "r"]
    two_kids = base + [span("a1b", "a", "order_agent", "order_agent", 6, 7)]
    no_tool_input = [dict(s, attributes={"metadata": json.dumps({"langgraph_node": "tools"})})
                     if s["span_id"] == "a4" else s for s in base]
    two_models = base + [span("a3b", "a2", "call_model_9", "agent", 11, 12,
                              **{"mlflow.spanOutputs": model_out("x", 1, 1)})]
    df = trace_frame(spark, [("golden", base, False), ("under_data", base, True), ("no_root", no_root, False),
                             ("two_kids", two_kids, False), ("no_tool_input", no_tool_input, False),
                             ("two_models", two_models, False)])
    walked = tr.walk(tr.normalize_traces(df))
    rejected = {r.export_path: r.reason for r in tr.rejected(walked).collect()}
    assert rejected == {"no_root": "no_root", "two_kids": "wrapper_children", "no_tool_input": "bad_tool_input"}
    events = tr.event_log(walked).where("export_path = 'golden'").orderBy("time_timestamp").collect()
    assert [(e.concept_name, e.org_resource, e.time_timestamp[-12:], e.time_finished[-12:]) for e in events] == [
        ("user_prompt", "user", "22:13:20.000", "22:13:20.000"),
        ("call_llm", "order_agent", "22:13:20.010", "22:13:20.110"),
        ("execute_tool", "order_agent", "22:13:20.120", "22:13:20.150"),
        ("call_llm", "order_agent", "22:13:20.160", "22:13:20.260"),
        ("call_llm", "inventory_agent", "22:13:20.520", "22:13:20.620"),
        ("execute_tool", "inventory_agent", "22:13:20.630", "22:13:20.650"),
        ("call_llm", "inventory_agent", "22:13:20.660", "22:13:20.760"),
    ]
    assert [e.message for e in events] == ["2 lattes", "", None, None, "", None, "In stock"]
    assert [e.tool for e in events if e.tool] == ["process_order", "check_inventory"]
    assert events[1].duration == 100 * MS and events[0].duration is None
    under = tr.event_log(walked).where("export_path = 'under_data'").count()
    assert under == 7
    # the step with two model spans is skipped, the rest of its trace stays
    assert tr.event_log(walked).where("export_path = 'two_models'").count() == 6
    ids = [r.identity_id for r in tr.event_log(walked).collect()]
    assert len(ids) == len(set(ids))


def test_parts_of_the_golden_trace(spark):
    norm = tr.normalize_traces(trace_frame(spark, [("golden", golden_spans(), False), ("empty", [], False)]))
    walked = tr.walk(norm)

    def rows(df):
        return sorted(tuple(r)[1:] for r in df.where("export_path = 'golden'").collect())

    assert rows(tr.store_scan(norm)) == [("golden", True, "1", "spans", 17)]
    assert [tuple(r) for r in tr.trace_roots(norm).collect()] == [("golden", "r", "c1")]
    edges = rows(tr.span_edges(norm))
    assert [e[:2] for e in edges] == [
        ("a", "a1"), ("a1", "a2"), ("a1", "a4"), ("a1", "a5"), ("a1", "a7"), ("a2", "a3"), ("a5", "a6"), ("b", "b1"),
        ("b1", "b2"), ("b1", "b4"), ("b1", "b5"), ("b2", "b3"), ("b5", "b6"), ("r", "a"), ("r", "b"), ("r", "s")]
    assert edges[2][2:] == ("tools_1", "tools")
    assert [span_id for span_id, is_agent in rows(tr.agent_span_flags(walked)) if is_agent] == ["a1", "b1"]
    assert rows(tr.agent_resolution(walked)) == [("a", "order_agent"), ("b", "inventory_agent")]
    assert rows(tr.agent_steps(walked)) == [
        ("a", "a2", "order_agent", "llm"), ("a", "a4", "order_agent", "tool"), ("a", "a5", "order_agent", "llm"),
        ("a", "a7", "order_agent", "tool"), ("b", "b2", "inventory_agent", "llm"),
        ("b", "b4", "inventory_agent", "tool"), ("b", "b5", "inventory_agent", "llm")]


def test_event_ids_stable_across_partitionings(spark, sf001):
    raw = read_table(spark, sf001, "trace_exports")
    a = {(r.trace_id, r.span_id): r.identity_id
         for r in tr.event_log(tr.walk(tr.normalize_traces(raw))).collect()}
    b = {(r.trace_id, r.span_id): r.identity_id
         for r in tr.event_log(tr.walk(tr.normalize_traces(raw.repartition(7, "info")))).collect()}
    assert a == b


def test_empty_input_gives_empty_log(spark):
    df = trace_frame(spark, [("only_bad", [span("x", None, "other", None, 0, 1)], False)])
    walked = tr.walk(tr.normalize_traces(df))
    assert tr.event_log(walked).count() == 0
    summary = tr.ingest_summary(walked).collect()[0]
    assert (summary.total, summary.successful, summary.failed) == (1, 0, 1)
    empty = tr.ingest_summary(tr.walk(tr.normalize_traces(df.limit(0)))).collect()[0]
    assert (empty.total, empty.successful, empty.failed) == (0, 0, 0)


def test_rejection_reasons_match_walker(spark, odd):
    from collections import Counter
    raw = read_table(spark, odd, "trace_exports")
    total, rejected = Counter(), Counter()
    for r in raw.dropDuplicates(["export_path"]).collect():
        doc = r.asDict(recursive=True)
        exp = (doc.get("info") or {}).get("experiment_id")
        total[exp] += 1
        reason, _ = W.walk(doc)
        if reason:
            rejected[(exp, reason)] += 1
    got = {(r.experiment_id, r.reason): (r.traces, r.share)
           for r in tr.rejection_reasons(tr.walk(tr.normalize_traces(raw))).collect()}
    assert got == {k: (v, v / total[k[0]]) for k, v in rejected.items()}


def test_documents_that_share_a_file_stay_apart(spark, tmp_path):
    from tracemill.sources.traces import read_trace_files
    # made-up documents: a valid one, one with text behind its metadata, and one that is no JSON
    texts = [json.dumps({"info": {"trace_id": name}, "spans": [
        {"span_id": "s", "name": "LangGraph", "attributes": {"metadata": metadata}}]})
        for name, metadata in [("a", '{"thread_id": "t"}'), ("b", '{"thread_id": "t"} junk')]] + ["{broken"]
    (tmp_path / "day.json").write_text("\n".join([*texts, "", texts[0]]))
    read = read_trace_files(spark, str(tmp_path), multi_line=False)
    assert all(r.export_path.startswith("day.json#") for r in read.collect())
    walked = tr.walk(tr.normalize_traces(read))
    assert sorted((r.info.trace_id if r.info else "", r.case_id or "") for r in walked.collect()) == [
        ("", ""), ("a", "t"), ("b", "")]


def test_walk_of_a_large_trace_takes_near_linear_time(spark):
    """Made-up traces of one agent with many steps; the larger one has eight times the spans."""
    import time
    times = []
    for steps in (2_500, 20_000):
        trace = F.expr(f"""named_struct('export_path', 'x', 'info', named_struct('trace_id', 'x'), 'data', null, 'spans', concat(
            array(named_struct('span_id', 'root', 'parent_span_id', null, 'name', 'LangGraph', 'attributes',
                  map('metadata', '{{"thread_id": "t"}}', 'mlflow.spanInputs', '{{"messages": []}}'))),
            flatten(transform(sequence(1, {steps}), i -> array(
                named_struct('span_id', 's' || i, 'parent_span_id', 'root', 'name', 'agent_x', 'attributes',
                             map('metadata', '{{"langgraph_node": "a"}}', 'mlflow.spanInputs', null)),
                named_struct('span_id', 'm' || i, 'parent_span_id', 's' || i, 'name', 'call_model', 'attributes',
                             map('metadata', '{{}}', 'mlflow.spanOutputs', '{{"messages": [{{"content": "hi"}}]}}')))))))""")
        row = spark.range(1).select(trace.alias("t")).select("t.*")
        row = spark.createDataFrame([], TRACE_ROW_SCHEMA).unionByName(
            row.select(*[F.from_json(F.to_json(F.struct(c)), StructType([f]))[c].alias(c)
                         for f in TRACE_ROW_SCHEMA.fields for c in [f.name]]))
        start = time.monotonic()
        assert tr.event_log(tr.walk(tr.normalize_traces(row, repeated=False))).count() == steps + 1
        times.append(time.monotonic() - start)
    assert times[1] < 20 * times[0]

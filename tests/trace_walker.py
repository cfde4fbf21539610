"""A plain-Python walker over trace documents, used as a brute-force check of the Spark jobs.

It follows the rules directly, one trace at a time, on collected rows of small
test tables.
"""

from __future__ import annotations

import datetime as dt
import json

REASONS = ["no_spans", "no_root", "no_thread_id", "bad_root_input", "bad_metadata", "wrapper_children",
           "no_llm_output", "bad_tool_input"]


def _loads(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def _node(span):
    meta, ok = _loads((span.get("attributes") or {}).get("metadata"))
    if not ok or not isinstance(meta, dict) or "langgraph_node" not in meta or meta["langgraph_node"] is None:
        return None
    v = meta["langgraph_node"]
    return v if isinstance(v, str) else json.dumps(v)


def ms_text(ns):
    t = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ns // 1000)
    return t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]


def walk(doc):
    """Returns (reason, info) where info holds root, case, agents, steps and events."""
    spans = doc.get("spans")
    if spans is None:
        spans = (doc.get("data") or {}).get("spans")
    if spans is None:
        return "no_spans", None
    spans = [dict(s) for s in spans]

    def kids(s):
        return [c for c in spans if c.get("parent_span_id") is not None and c.get("parent_span_id") == s.get("span_id")]

    def is_agent(s):
        for c in kids(s):
            if (c.get("name") or "").startswith("agent_") and any(
                    (g.get("name") or "").startswith("call_model") for g in kids(c)):
                return True
            if _node(c) == "tools":
                return True
        return False

    roots = [s for s in spans if s.get("name") == "LangGraph"]
    info = {"root": roots[0] if roots else None}
    if not roots:
        return "no_root", info
    root = roots[0]
    meta, ok = _loads((root.get("attributes") or {}).get("metadata"))
    case = meta.get("thread_id") if ok and isinstance(meta, dict) else None
    if case is not None and not isinstance(case, str):
        case = json.dumps(case)
    info["case"] = case
    if case is None:
        return "no_thread_id", info
    inp, ok = _loads((root.get("attributes") or {}).get("mlflow.spanInputs"))
    if not ok or not isinstance(inp, dict) or not isinstance(inp.get("messages"), list):
        return "bad_root_input", info
    if is_agent(root):
        agents = [(root, "Agent")]
    else:
        agents = [(c, "Agent" if c.get("name") == "LangGraph" else _node(c)) for c in kids(root)
                  if c.get("name") == "LangGraph" or _node(c) != "__start__"]
    info["agents"] = agents
    if any(_node(c) is None for c in kids(root)) or any(_node(k) is None for a, _ in agents for k in kids(a)):
        return "bad_metadata", info
    steps = []
    for a, name in agents:
        if is_agent(a):
            holder = a
        else:
            if len(kids(a)) != 1:
                return "wrapper_children", info
            holder = kids(a)[0]
        for c in kids(holder):
            n = c.get("name") or ""
            if n.startswith("agent"):
                steps.append((a, name, c, "llm"))
            elif n.startswith("tools"):
                steps.append((a, name, c, "tool"))
    info["steps"] = steps
    events = []
    user = None
    for m in inp["messages"]:
        if isinstance(m, dict) and (m.get("role") == "user" or m.get("type") == "human"):
            c = m.get("content")
            user = c if isinstance(c, str) or c is None else json.dumps(c, separators=(",", ":"))
    events.append({"span_id": root["span_id"], "kind": "prompt", "case_id": case, "st": root["start_time_unix_nano"],
                   "en": None, "concept_name": "user_prompt", "concept_instance": "prompt", "org_resource": "user",
                   "message": user, "model": None, "input_tokens": None, "response_tokens": None, "tool": None})
    for a, name, s, kind in steps:
        if kind == "llm":
            models = [g for g in kids(s) if (g.get("name") or "").startswith("call_model")]
            if len(models) != 1:
                continue
            g = models[0]
            out, ok = _loads((g.get("attributes") or {}).get("mlflow.spanOutputs"))
            msgs = out.get("messages") if ok and isinstance(out, dict) else None
            if not isinstance(msgs, list) or not msgs or not isinstance(msgs[0], dict):
                return "no_llm_output", info
            m0 = msgs[0]
            content = m0.get("content")
            text = None
            if isinstance(content, str):
                text = content
            elif isinstance(content, list):
                for b in content:
                    if isinstance(b, dict) and b.get("type") == "text":
                        text = b.get("text")
            usage = m0.get("usage_metadata") or {}
            meta = m0.get("response_metadata") or {}
            events.append({"span_id": g["span_id"], "kind": "llm", "case_id": case, "st": g["start_time_unix_nano"],
                           "en": g["end_time_unix_nano"], "concept_name": "call_llm",
                           "concept_instance": f"{name} calls llm", "org_resource": name, "message": text,
                           "model": meta.get("model_name"), "input_tokens": usage.get("input_tokens"),
                           "response_tokens": usage.get("output_tokens"), "tool": None})
    for a, name, s, kind in steps:
        if kind == "tool":
            inp2, ok = _loads((s.get("attributes") or {}).get("mlflow.spanInputs"))
            if not ok or not isinstance(inp2, list) or not inp2 or not isinstance(inp2[0], dict):
                return "bad_tool_input", info
            first = inp2[0]
            tool = "unknown_tool"
            if first.get("type") == "tool_call":
                tool = first.get("name") or "unknown_tool"
            if tool.startswith("transfer_to_"):
                continue
            events.append({"span_id": s["span_id"], "kind": "tool", "case_id": case, "st": s["start_time_unix_nano"],
                           "en": s["end_time_unix_nano"], "concept_name": "execute_tool",
                           "concept_instance": f"{name} uses tool {tool}", "org_resource": name, "message": None,
                           "model": None, "input_tokens": None, "response_tokens": None, "tool": tool})
    for e in events:
        e["duration"] = None if e["en"] is None else e["en"] - e["st"]
        e["time_timestamp"] = ms_text(e["st"])
        e["time_finished"] = ms_text(e["st"] + (e["duration"] or 0))
    info["events"] = events
    return None, info


def row_to_doc(row) -> dict:
    d = row.asDict(recursive=True)
    return d

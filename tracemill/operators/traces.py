"""Span trees of exported agent traces -> one flat event log.

A trace is one row holding its spans as an array. The tree has fixed depth
(root -> agent span -> optional wrapper -> steps -> model calls), so the walk
is a handful of higher-order functions over that array inside one row: no
recursion and no join. An index of each span's children is built once per trace, so the
walk takes time in proportion to the spans. It passes positions in the span array on; the
text of a span is read where its event is built. Only exports that repeat are
shuffled. Span attributes are JSON text; each is parsed once per span.

A trace that cannot be flattened is rejected as a whole with the first
failing reason, in this order: ``no_spans``, ``no_root``, ``no_thread_id``,
``bad_root_input``, ``bad_metadata``, ``wrapper_children``,
``no_llm_output``, ``bad_tool_input``. Traces that hold only a prompt, and
model calls with NULL usage, are not failures.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.columns import ms_text_from_ns, whole_json
from tracemill.session import cut_lineage

UNREADABLE = "unreadable"
REJECTION_REASONS = ["no_spans", "no_root", "no_thread_id", "bad_root_input", "bad_metadata",
                     "wrapper_children", "no_llm_output", "bad_tool_input"]
ROOT = "nullif(array_position(sp.name, 'LangGraph'), 0) - 1"
EVENT_SCHEMA = ("trace_id string, span_id string, case_id string, identity_id string, time_timestamp string, "
                "concept_instance string, concept_name string, org_resource string, message string, "
                "time_finished string, duration bigint, model string, input_tokens bigint, response_tokens bigint, "
                "tool string")
EVENT_COLUMNS = ["trace_id", "span_id", "case_id", "identity_id", "time_timestamp", "concept_instance",
                 "concept_name", "org_resource", "message", "time_finished", "duration", "model", "input_tokens",
                 "response_tokens", "tool"]


def index_children(spans: pa.Array, parents: pa.Array) -> pa.Array:
    """Per trace: its span positions sorted by parent, and where each span's children begin there and how many they are.

    Takes the lists of span ids and of parent ids of a batch of traces. Children keep the order of the array.
    """
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy()
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    ids, above = spans.flatten(), parents.flatten()
    codes = pa.concat_arrays([ids, above]).dictionary_encode().indices
    codes = pc.fill_null(pc.cast(codes, pa.int64()), -1).to_numpy() + 1
    keys = codes + np.tile(np.repeat(np.arange(len(sizes)), sizes), 2) * (codes.max(initial=0) + 1)
    own, parent = keys[:len(ids)], keys[len(ids):]
    order = np.argsort(parent, kind="stable")
    first = np.searchsorted(parent[order], own)
    number = np.where(codes[:len(ids)] > 0, np.searchsorted(parent[order], own, "right") - first, 0)
    offsets = pa.array(bounds, pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32()))
         for x in (place[order], first - np.repeat(bounds[:-1], sizes), number)], ["spans", "first", "number"])


def _children(span: str) -> str:
    """Positions of the children of the span at a position."""
    return f"slice(kids.spans, get(kids.first, {span}) + 1, get(kids.number, {span}))"


def _span(position: str, field: str) -> str:
    return f"get(sp, {position}).{field}"


ROOT_MESSAGES = f"try_variant_get(try_parse_json({whole_json('get(sp, root).inp')}), '$.messages', 'array<variant>')"


def _flag_agents(df: DataFrame) -> DataFrame:
    """Add ``drives``: whether each span drives an agent loop.

    It does when a child named ``agent_*`` has a ``call_model*`` child, or a
    child's node is ``tools``. Unknown answers (missing ids) count as false.
    """
    df = df.withColumn("has_model", F.expr(f"""transform(sp, (x, i) -> coalesce(exists(
        {_children('i')}, g -> startswith({_span('g', 'name')}, 'call_model')), false))"""))
    return df.withColumn("drives", F.expr(f"""transform(sp, (x, i) -> coalesce(exists({_children('i')}, c ->
        (startswith({_span('c', 'name')}, 'agent_') and get(has_model, c))
        or coalesce({_span('c', 'node')} = 'tools', false)), false))""")).drop("has_model")


def drop_repeated_exports(traces: DataFrame) -> DataFrame:
    """One row per ``export_path``; exports that occur once stay where they are."""
    again = cut_lineage(traces.sparkSession, traces.groupBy("export_path").count().where("count > 1").select("export_path"))
    same = F.col("export_path").eqNullSafe(F.col("again"))
    again = again.withColumnRenamed("export_path", "again")
    return traces.join(again, same, "left_anti").unionByName(
        traces.join(again, same, "left_semi").dropDuplicates(["export_path"]))


def normalize_traces(traces: DataFrame, repeated: bool = True) -> DataFrame:
    """De-duplicate exports and parse every span's attributes once.

    Adds ``trace_id`` (``info.trace_id`` or a content hash), ``spans_at`` and
    ``sp``: the chosen span array with position, node and the attribute text that an event may need.
    ``repeated`` tells whether exports may occur more than once.
    """
    d = drop_repeated_exports(traces) if repeated else traces
    # the content is rendered with a fixed zone so the id does not depend on the session
    content = F.to_json(F.struct(*[F.col(c) for c in d.columns]),
                        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    fallback = F.concat(F.lit("sha256-"), F.sha2(content, 256))
    raw = F.coalesce(F.col("spans"), F.col("data.spans"))
    spans_at = (F.when(F.col("spans").isNotNull(), F.lit("spans"))
                .when(F.col("data.spans").isNotNull(), F.lit("data.spans")).otherwise(F.lit("none")))
    sp = F.expr(f"""transform(coalesce(spans, data.spans), (s, i) -> named_struct(
        'pos', i, 'span_id', s.span_id, 'parent', s.parent_span_id, 'name', s.name,
        'st', s.start_time_unix_nano, 'en', s.end_time_unix_nano,
        'meta', {whole_json("try_element_at(s.attributes, 'metadata')")},
        'node', get_json_object({whole_json("try_element_at(s.attributes, 'metadata')")}, '$.langgraph_node'),
        'inp', case when s.name = 'LangGraph' or startswith(s.name, 'tools')
               then try_element_at(s.attributes, 'mlflow.spanInputs') end,
        'out', case when startswith(s.name, 'call_model') then try_element_at(s.attributes, 'mlflow.spanOutputs') end))""")
    out = d.select("export_path", "info", F.coalesce(F.col("info.trace_id"), fallback).alias("trace_id"),
                   F.col("info.trace_id").isNotNull().alias("has_trace_id"),
                   F.col("info.experiment_id").alias("experiment_id"), spans_at.alias("spans_at"),
                   F.coalesce(F.size(raw), F.lit(0)).cast("long").alias("span_count"), sp.alias("sp"))
    return out


def walk(norm: DataFrame, materialize: bool = True) -> DataFrame:
    """Root, case, agents with their steps, and the rejection reason of every trace.

    The walk is a chain of array expressions that reference each other. A
    later filter on one of them (the rejection reason) would be pushed below
    the chain and re-evaluate it per reference, so by default the result is
    written to the session's shared checkpoint folder and read back
    (``materialize=False`` for callers that write it themselves).
    """
    index = F.arrow_udf(index_children, "struct<spans:array<int>, first:array<int>, number:array<int>>")
    w = norm.withColumn("kids", index(F.col("sp.span_id"), F.col("sp.parent")))
    w = _flag_agents(w).withColumn("root", F.expr(ROOT).cast("int"))
    w = w.withColumn("case_id", F.get_json_object(F.expr(_span("root", "meta")), "$.thread_id"))
    # per agent: its span, name, children and the span that holds its steps
    w = w.withColumn("agents", F.expr(f"""case when get(drives, root) then array(named_struct('span', root, 'agent', 'Agent'))
        else transform(filter({_children('root')}, a -> {_span('a', 'name')} = 'LangGraph'
                              or not coalesce({_span('a', 'node')} = '__start__', false)),
                       a -> named_struct('span', a, 'agent', case when {_span('a', 'name')} = 'LangGraph' then 'Agent'
                                                             else {_span('a', 'node')} end)) end"""))
    w = w.withColumn("agents", F.expr(f"""transform(agents, a -> named_struct(
        'span', a.span, 'agent', a.agent, 'holder', case when get(drives, a.span) then a.span
            when get(kids.number, a.span) = 1 then get({_children('a.span')}, 0) end))"""))
    # steps: model-calling or tool-calling children
    w = w.withColumn("agents", F.expr(f"""transform(agents, a -> named_struct(
        'span', a.span, 'agent', a.agent, 'holder', a.holder,
        'steps', transform(filter({_children('a.holder')}, h -> startswith({_span('h', 'name')}, 'agent')
                                                                or startswith({_span('h', 'name')}, 'tools')),
                           h -> named_struct('span', h, 'kind', case when startswith({_span('h', 'name')}, 'agent') then 'llm'
                                                                else 'tool' end,
                                             'models', filter({_children('h')}, m -> startswith({_span('m', 'name')}, 'call_model'))))))"""))
    steps = "flatten(transform(agents, a -> coalesce(a.steps, array())))"
    first_reply = f"try_variant_get(try_parse_json({whole_json(_span('s.models[0]', 'out'))}), '$.messages[0]')"
    reason = F.expr(f"""case
        when sp is null then 'no_spans'
        when root is null then 'no_root'
        when case_id is null then 'no_thread_id'
        when {ROOT_MESSAGES} is null then 'bad_root_input'
        when exists({_children('root')}, r -> {_span('r', 'node')} is null)
          or exists(agents, a -> exists({_children('a.span')}, k -> {_span('k', 'node')} is null)) then 'bad_metadata'
        when exists(agents, a -> a.holder is null) then 'wrapper_children'
        when exists({steps}, s -> s.kind = 'llm' and size(s.models) = 1
               and ({first_reply} is null or is_variant_null({first_reply}))) then 'no_llm_output'
        when exists({steps}, s -> s.kind = 'tool' and not coalesce(startswith(schema_of_variant(
               try_variant_get(try_parse_json({whole_json(_span('s.span', 'inp'))}), '$[0]')), 'OBJECT'), false))
          then 'bad_tool_input'
        end""")
    w = w.withColumn("reason", reason).drop("kids")
    return cut_lineage(w.sparkSession, w) if materialize else w


def trace_roots(norm: DataFrame) -> DataFrame:
    """Root span and conversation of every trace that has spans; needs no walk of the tree."""
    roots = norm.where(F.size("sp") > 0).select("export_path", F.expr(f"get(sp, cast({ROOT} as int))").alias("root"))
    return roots.select("export_path", F.col("root.span_id").alias("root_span_id"),
                        F.get_json_object("root.meta", "$.thread_id").alias("case_id"))


def span_edges(norm: DataFrame) -> DataFrame:
    """Parent and child of every span whose parent is in its trace, chosen inside the array before it is expanded."""
    return norm.select("export_path", F.inline(F.expr("""transform(
        filter(sp, c -> array_contains(sp.span_id, c.parent)), c -> named_struct(
            'parent_span_id', c.parent, 'child_span_id', c.span_id, 'child_name', c.name, 'child_node', c.node))""")))


def agent_span_flags(walked: DataFrame) -> DataFrame:
    flagged = walked.select("export_path", F.expr(
        "transform(sp, (x, i) -> named_struct('span_id', x.span_id, 'is_agent', get(drives, i)))").alias("f"))
    return flagged.select("export_path", F.inline("f"))


def rejected(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("reason").isNotNull()).select(
        "export_path", F.col("info.trace_id").alias("trace_id"), "reason")


def accepted(walked: DataFrame) -> DataFrame:
    return walked.where(F.col("reason").isNull())


def agent_resolution(walked: DataFrame) -> DataFrame:
    return accepted(walked).select("export_path", F.inline(F.expr(
        f"transform(agents, a -> named_struct('span_id', {_span('a.span', 'span_id')}, 'agent', a.agent))")))


def agent_steps_rows(walked: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per step of accepted traces: agent, and the spans of the agent, the step and its only model call.

    The spans are picked inside the row, so the array is not repeated for each step.
    """
    wanted = "true" if kind is None else f"s.kind = '{kind}'"
    steps = F.expr(f"""flatten(transform(agents, a -> transform(filter(a.steps, s -> {wanted}), s -> named_struct(
        'agent', a.agent, 'kind', s.kind, 'agent_span_id', {_span('a.span', 'span_id')}, 'span', get(sp, s.span),
        'model', case when size(s.models) = 1 then get(sp, s.models[0]) end))))""")
    return accepted(walked).select("export_path", "trace_id", "case_id", F.inline(steps))


def agent_steps(walked: DataFrame) -> DataFrame:
    return agent_steps_rows(walked).select("export_path", "agent_span_id", F.col("span.span_id").alias("step_span_id"),
                                           "agent", "kind")


def _stamp(df: DataFrame, kind: str) -> DataFrame:
    """identity_id, duration and millisecond text times from ``st``/``en`` nanoseconds."""
    digest = F.sha2(F.concat_ws("\u0001", F.col("trace_id"), F.col("span_id"), F.lit(kind)), 256)
    ident = F.concat_ws("-", *[F.substring(digest, a, n) for a, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]])
    duration = (F.col("en") - F.col("st")) if kind != "prompt" else F.lit(None).cast("long")
    return (df.withColumn("identity_id", ident).withColumn("duration", duration)
            .withColumn("time_timestamp", ms_text_from_ns(F.col("st")))
            .withColumn("time_finished", ms_text_from_ns(F.col("st") + F.coalesce(F.col("duration"), F.lit(0)))))


def prompt_events(walked: DataFrame) -> DataFrame:
    last_user = F.expr(f"""try_element_at(filter({ROOT_MESSAGES}, m ->
        coalesce(try_variant_get(m, '$.role', 'string') = 'user', false)
        or coalesce(try_variant_get(m, '$.type', 'string') = 'human', false)), -1)""")
    content = F.expr("try_variant_get(_m, '$.content')")
    msg = F.when(F.expr("schema_of_variant(try_variant_get(_m, '$.content'))") == "STRING",
                 F.expr("try_variant_get(_m, '$.content', 'string')")).otherwise(F.to_json(content))
    root = F.expr("get(sp, root)")
    a = accepted(walked).select("export_path", "trace_id", "case_id", root["span_id"].alias("span_id"), root["st"].alias("st"),
                                root["en"].alias("en"), root["pos"].alias("pos"), last_user.alias("_m"))
    a = a.withColumn("message", msg).drop("_m")
    return (_stamp(a, "prompt").withColumn("concept_instance", F.lit("prompt"))
            .withColumn("concept_name", F.lit("user_prompt")).withColumn("org_resource", F.lit("user"))
            .withColumn("model", F.lit(None).cast("string"))
            .withColumn("input_tokens", F.lit(None).cast("long")).withColumn("response_tokens", F.lit(None).cast("long"))
            .withColumn("tool", F.lit(None).cast("string")))


def response_text(content_variant: str) -> F.Column:
    """A string is kept; a list gives its last ``text`` block's text; anything else NULL."""
    c = content_variant
    return F.expr(f"""case
        when schema_of_variant({c}) = 'STRING' then try_variant_get({c}, '$', 'string')
        when startswith(schema_of_variant({c}), 'ARRAY') then try_variant_get(try_element_at(filter(
            try_variant_get({c}, '$', 'array<variant>'),
            b -> coalesce(try_variant_get(b, '$.type', 'string') = 'text', false)), -1), '$.text', 'string')
        end""")


def llm_events(walked: DataFrame) -> DataFrame:
    m = agent_steps_rows(walked, "llm").where(F.col("model").isNotNull()).withColumnRenamed("model", "m")
    m = m.select("export_path", "trace_id", "case_id", "agent", F.col("m.span_id").alias("span_id"),
                 F.col("m.st").alias("st"), F.col("m.en").alias("en"), F.col("m.pos").alias("pos"),
                 F.expr("try_variant_get(try_parse_json(m.out), '$.messages[0]')").alias("_o"))
    m = (m.withColumn("_c", F.expr("try_variant_get(_o, '$.content')"))
         .withColumn("message", response_text("_c"))
         .withColumn("model", F.expr("try_variant_get(_o, '$.response_metadata.model_name', 'string')"))
         .withColumn("input_tokens", F.expr("try_variant_get(_o, '$.usage_metadata.input_tokens', 'bigint')"))
         .withColumn("response_tokens", F.expr("try_variant_get(_o, '$.usage_metadata.output_tokens', 'bigint')"))
         .drop("_o", "_c"))
    return (_stamp(m, "llm").withColumn("concept_instance", F.concat(F.col("agent"), F.lit(" calls llm")))
            .withColumn("concept_name", F.lit("call_llm")).withColumnRenamed("agent", "org_resource")
            .withColumn("tool", F.lit(None).cast("string")))


def tool_events(walked: DataFrame) -> DataFrame:
    first = F.expr("try_variant_get(try_parse_json(span.inp), '$[0]')")
    t = agent_steps_rows(walked, "tool").select(
        "export_path", "trace_id", "case_id", "agent", F.col("span.span_id").alias("span_id"), F.col("span.st").alias("st"),
        F.col("span.en").alias("en"), F.col("span.pos").alias("pos"), first.alias("_f"))
    name = F.expr("""case when coalesce(try_variant_get(_f, '$.type', 'string') = 'tool_call', false)
                          then coalesce(try_variant_get(_f, '$.name', 'string'), 'unknown_tool')
                          else 'unknown_tool' end""")
    t = t.withColumn("tool", name).drop("_f").where(~F.col("tool").startswith("transfer_to_"))
    return (_stamp(t, "tool").withColumn("concept_instance", F.concat(F.col("agent"), F.lit(" uses tool "), F.col("tool")))
            .withColumn("concept_name", F.lit("execute_tool")).withColumnRenamed("agent", "org_resource")
            .withColumn("message", F.lit(None).cast("string")).withColumn("model", F.lit(None).cast("string"))
            .withColumn("input_tokens", F.lit(None).cast("long")).withColumn("response_tokens", F.lit(None).cast("long")))


def event_log(walked: DataFrame) -> DataFrame:
    """Union of prompt, model-call and tool events of accepted traces (with ``export_path`` and ``pos``)."""
    cols = ["export_path", "pos", *EVENT_COLUMNS]
    return (prompt_events(walked).select(*cols)
            .unionByName(llm_events(walked).select(*cols))
            .unionByName(tool_events(walked).select(*cols)))


def ingest_summary(walked: DataFrame) -> DataFrame:
    return walked.agg(F.count(F.lit(1)).cast("long").alias("total"),
                      F.count_if(F.col("reason").isNull()).cast("long").alias("successful"),
                      F.count_if(F.col("reason").isNotNull()).cast("long").alias("failed"))


def store_scan(norm: DataFrame) -> DataFrame:
    return norm.select("export_path", "trace_id", "has_trace_id", "experiment_id", "spans_at", "span_count")


def rejection_reasons(walked: DataFrame) -> DataFrame:
    """Rejected traces per experiment and reason, with the share of the experiment's traces.

    Two partial aggregates (rejections per reason, traces per experiment)
    joined on the experiment; a NULL experiment is a group of its own.
    """
    rejected_counts = (walked.where(F.col("reason").isNotNull())
                       .groupBy("experiment_id", "reason").agg(F.count(F.lit(1)).alias("traces")))
    totals = walked.groupBy(F.col("experiment_id").alias("_exp")).agg(F.count(F.lit(1)).alias("_all"))
    j = rejected_counts.join(totals, rejected_counts["experiment_id"].eqNullSafe(totals["_exp"]))
    return j.select("experiment_id", "reason", "traces", (F.col("traces") / F.col("_all")).alias("share"))

"""Reference SQL (DuckDB dialect) for the event-log jobs, used as independent tests.

Each constant is a complete query over the table ``agent_event_log``. The
shared prefix states the enrichment (typing, objects, handovers, prompt
links) with plain window functions over whole cases.
"""

_ENRICHED = """
with d as (select distinct on (identity_id) * from agent_event_log),
t as (
  select *, identity_id as event_id, nullif(message, '') as msg,
    case when concept_name = 'execute_tool' and tool is not null then tool
         when concept_name = 'call_llm' and nullif(message, '') is not null then 'agent_response'
         else concept_name end as event_type,
    cast(replace(time_finished, 'T', ' ') as timestamp) as ocel_time,
    case when contains(lower(org_resource), 'agent') then case_id || '_' || org_resource else case_id end
      as object_id_agent,
    org_resource as object_type_agent,
    case when concept_instance = 'prompt' then 'prompt'
         when concept_name = 'call_llm' and nullif(message, '') is not null then 'response' end
      as object_type_message
  from d),
n as (
  select *,
    lead(event_type) over w as next_type, lead(org_resource) over w as next_resource,
    lead(object_id_agent) over w as next_agent_id,
    lag(event_type) over w as prev_type, lag(identity_id) over w as prev_id
  from t window w as (partition by case_id order by time_timestamp, time_finished, identity_id)),
f as (
  select *,
    coalesce(event_type = 'call_llm' and next_type = 'call_llm' and org_resource <> next_resource, false)
      as handover_flag,
    case when event_type = 'agent_response' and prev_type = 'user_prompt' then 'prompt_' || prev_id end
      as related_prompt,
    object_type_message || '_' || identity_id as object_id_message
  from n),
enriched as (
  select event_id, case_id, event_type, ocel_time, object_id_agent, object_type_agent, object_id_message,
         object_type_message, related_prompt, duration, model, input_tokens, response_tokens, 'self' as role,
         msg as message, time_timestamp, time_finished, identity_id, concept_name,
         case when event_type = 'user_prompt' then 'prompt' when event_type = 'agent_response' then 'response'
              when concept_name = 'call_llm' then 'llm' else 'other' end as kind
  from f where not handover_flag
  union all
  select event_id, case_id, org_resource || '_handover_' || next_resource, ocel_time, object_id_agent,
         object_type_agent, null, null, null, duration, model, input_tokens, response_tokens, 'self',
         msg, time_timestamp, time_finished, identity_id, concept_name, 'handover'
  from f where handover_flag
  union all
  select event_id, case_id, org_resource || '_handover_' || next_resource, ocel_time, next_agent_id,
         next_resource, null, null, null, duration, model, input_tokens, response_tokens, 'next',
         msg, time_timestamp, time_finished, identity_id, concept_name, 'handover'
  from f where handover_flag),
links as (
  select event_id as ocel_event_id, object_id_agent as ocel_object_id, object_type_agent as ocel_qualifier,
         object_type_agent as object_type, event_type as activity, ocel_time, time_timestamp, time_finished
  from enriched
  union all
  select event_id, object_id_message, object_type_message, object_type_message, event_type, ocel_time,
         time_timestamp, time_finished
  from enriched where object_id_message is not null
  union all
  select event_id, related_prompt, 'prompt', 'prompt', event_type, ocel_time, time_timestamp, time_finished
  from enriched where related_prompt is not null)
"""

TYPED_EVENTS_SQL = _ENRICHED + "select event_id, case_id, event_type, ocel_time from t"

ACTOR_OBJECTS_SQL = _ENRICHED + """
select event_id, object_id_agent as object_id, object_type_agent as object_type from t"""

MESSAGE_OBJECTS_SQL = _ENRICHED + """
select event_id, object_type_message || '_' || identity_id as object_id, object_type_message as object_type
from t where object_type_message is not null"""

HANDOVER_FLAGS_SQL = _ENRICHED + "select event_id, handover_flag, next_resource from f"

PROMPT_LINKS_SQL = _ENRICHED + "select event_id, related_prompt from f where related_prompt is not null"

HANDOVER_EXPANSION_SQL = _ENRICHED + """
select event_id, case_id, event_type, ocel_time, object_id_agent, object_type_agent, object_id_message,
       object_type_message, related_prompt, duration, model, input_tokens, response_tokens
from enriched"""

HANDOVER_MATRIX_SQL = _ENRICHED + """
select org_resource as from_agent, next_resource as to_agent, count(*) as handovers,
       count(distinct case_id) as cases
from f where handover_flag group by 1, 2"""

HANDOVER_LATENCY_SQL = _ENRICHED + """,
g as (select org_resource as from_agent, next_resource as to_agent,
             (epoch_us(cast(replace(lead_ts, 'T', ' ') as timestamp))
              - epoch_us(cast(replace(time_finished, 'T', ' ') as timestamp))) / 1000.0 as gap
      from (select *, lead(time_timestamp) over (partition by case_id order by time_timestamp, time_finished,
                                                  identity_id) as lead_ts from f) where handover_flag)
select from_agent, to_agent, count(*) as handovers, avg(gap) as mean_gap_ms, min(gap) as min_gap_ms,
       max(gap) as max_gap_ms
from g group by 1, 2"""

OCEL_EVENTS_SQL = _ENRICHED + """
select event_id as ocel_id, event_type as ocel_type, ocel_time from enriched where role = 'self'"""

OCEL_OBJECTS_SQL = _ENRICHED + """
select distinct object_id_agent as ocel_id, object_type_agent as ocel_type from enriched
union
select distinct object_id_message, object_type_message from enriched where object_id_message is not null"""

EVENT_OBJECT_LINKS_SQL = _ENRICHED + """
select distinct ocel_event_id, ocel_object_id, ocel_qualifier from links"""

EVENT_LOG_TO_OCEL_SQL = _ENRICHED + """
select distinct ocel_event_id, activity as event_type, ocel_time, ocel_object_id, object_type, ocel_qualifier
from links"""

OCEL_TYPE_MAPS_SQL = _ENRICHED + """
select distinct 'event' as kind, event_type as ocel_type, event_type as ocel_type_map from enriched
union
select distinct 'object', object_type_agent, object_type_agent from enriched
union
select distinct 'object', object_type_message, object_type_message from enriched
where object_type_message is not null"""

TYPED_EVENT_TABLES_SQL = _ENRICHED + """
select 'event_' || event_type as table_name, event_id as ocel_id, ocel_time,
  case when kind in ('llm', 'handover') then model end as model,
  case when kind <> 'prompt' then duration end as duration,
  case when kind in ('llm', 'handover', 'response') then input_tokens end as input_tokens,
  case when kind in ('llm', 'handover', 'response') then response_tokens end as response_tokens
from enriched where role = 'self'"""

TYPED_OBJECT_TABLES_SQL = _ENRICHED + """
select distinct 'object_' || object_type_agent as table_name, object_id_agent as ocel_id,
       cast(null as varchar) as message from enriched
union all
select 'object_' || object_type_message, object_id_message, message from enriched
where object_id_message is not null"""

EVENT_OBJECT_TYPE_COUNTS_SQL = _ENRICHED + """
select activity, object_type, count(distinct ocel_event_id) as events, count(*) as links
from links group by 1, 2"""

OCDFG_NODES_SQL = _ENRICHED + """
select activity, object_type, count(distinct ocel_event_id) as events, count(distinct ocel_object_id) as objects,
       count(*) as links
from (select distinct activity, object_type, ocel_event_id, ocel_object_id from links) group by 1, 2"""

_OBJECT_SEQ = """,
oe as (select distinct on (ocel_object_id, ocel_event_id) * from links),
seq as (
  select *, lead(activity) over w as next_activity, lead(ocel_event_id) over w as next_event,
         lead(ocel_time) over w as next_time,
         row_number() over w as position,
         row_number() over (partition by ocel_object_id order by ocel_time desc, time_timestamp desc,
                            time_finished desc, ocel_event_id desc) as rpos
  from oe window w as (partition by ocel_object_id order by ocel_time, time_timestamp, time_finished, ocel_event_id))
"""

OCDFG_EDGES_SQL = _ENRICHED + _OBJECT_SEQ + """
select object_type, activity as source, next_activity as target, count(*) as occurrences,
       count(distinct (ocel_event_id, next_event)) as event_pairs, count(distinct ocel_object_id) as objects,
       avg(epoch_us(next_time) - epoch_us(ocel_time)) / 1000.0 as mean_elapsed_ms
from seq where next_event is not null group by 1, 2, 3"""

PROCESS_DISCOVERY_REPORT_SQL = OCDFG_EDGES_SQL

OCDFG_ENDPOINTS_SQL = _ENRICHED + _OBJECT_SEQ + """
select object_type, activity, 'start' as kind, count(*) as objects from seq where position = 1 group by 1, 2
union all
select object_type, activity, 'end', count(*) from seq where rpos = 1 group by 1, 2"""

FLATTEN_OCEL_BY_TYPE_SQL = _ENRICHED + _OBJECT_SEQ + """
select ocel_object_id as case_id, ocel_event_id as event_id, activity, ocel_time, position
from seq where object_type = 'order_agent'"""

VARIABLE_ARCS_SQL = _ENRICHED + """
select activity, object_type, avg(case when n = 1 then 1.0 else 0.0 end) as share_single,
       avg(case when n = 1 then 1.0 else 0.0 end) < 0.9 as is_variable
from (select activity, object_type, ocel_event_id, count(distinct ocel_object_id) as n from links group by 1, 2, 3)
group by 1, 2"""

_DEDUP = "with d as (select distinct on (identity_id) * from agent_event_log)\n"

TRACE_VARIANTS_SQL = _DEDUP + """,
v as (select case_id, list(concept_instance order by time_timestamp, time_finished, identity_id) as variant
      from d group by 1)
select variant, count(*) as cases, count(*) / (select count(*) from v) as share from v group by 1"""

VARIANTS_OVER_TIME_SQL = _DEDUP + """,
v as (select case_id, list(concept_instance order by time_timestamp, time_finished, identity_id) as variant,
             date_trunc('month', cast(substr(min(time_timestamp), 1, 10) as date)) as month_start
      from d group by 1)
select cast(month_start as date) as month_start, variant, count(*) as cases,
       count(*) / sum(count(*)) over (partition by v.month_start) as share
from v group by v.month_start, variant"""

ACTIVITY_FOLLOWS_COUNTS_SQL = _DEDUP + """,
s as (select case_id, concept_instance as source,
             lead(concept_instance) over w as target,
             epoch_ms(cast(replace(lead(time_timestamp) over w, 'T', ' ') as timestamp))
               - epoch_ms(cast(replace(time_finished, 'T', ' ') as timestamp)) as gap
      from d window w as (partition by case_id order by time_timestamp, time_finished, identity_id))
select source, target, count(*) as occurrences, count(distinct case_id) as cases, avg(gap) as mean_gap_ms
from s where target is not null group by 1, 2"""

USAGE_BY_AGENT_SQL = _DEDUP + """
select org_resource, count(*) as events, count(*) filter (concept_name = 'call_llm') as llm_calls,
  count(*) filter (concept_name = 'execute_tool') as tool_calls,
  coalesce(sum(duration), 0) as duration_ns, coalesce(sum(input_tokens), 0) as input_tokens,
  coalesce(sum(response_tokens), 0) as response_tokens, count(distinct case_id) as cases
from d group by 1"""

USAGE_BY_MODEL_SQL = _DEDUP + """
select model, count(*) as calls, coalesce(sum(duration), 0) as duration_ns,
  coalesce(sum(input_tokens), 0) as input_tokens, coalesce(sum(response_tokens), 0) as response_tokens,
  avg(duration) / 1e6 as mean_duration_ms
from d where concept_name = 'call_llm' group by 1"""

USAGE_BY_TOOL_SQL = _DEDUP + """
select org_resource, tool, count(*) as calls, coalesce(sum(duration), 0) as duration_ns,
  avg(duration) / 1e6 as mean_duration_ms
from d where concept_name = 'execute_tool' group by 1, 2"""

USAGE_BY_CASE_SQL = _DEDUP + """
select case_id, count(*) filter (concept_name = 'user_prompt') as turns,
  count(*) filter (concept_name = 'call_llm') as llm_calls,
  count(*) filter (concept_name = 'execute_tool') as tool_calls,
  count(distinct org_resource) filter (org_resource <> 'user') as agents,
  coalesce(sum(input_tokens), 0) as input_tokens, coalesce(sum(response_tokens), 0) as response_tokens
from d group by 1"""

CASE_CYCLE_TIMES_SQL = _DEDUP + """
select case_id, min(cast(replace(time_timestamp, 'T', ' ') as timestamp)) as first_start,
  max(cast(replace(time_finished, 'T', ' ') as timestamp)) as last_finish,
  (epoch_ms(max(cast(replace(time_finished, 'T', ' ') as timestamp)))
    - epoch_ms(min(cast(replace(time_timestamp, 'T', ' ') as timestamp)))) as cycle_ms,
  count(*) as events
from d group by 1"""

TURN_SUMMARY_SQL = _DEDUP + """,
t as (select *, sum(case when concept_name = 'user_prompt' then 1 else 0 end)
                  over (partition by case_id order by time_timestamp, time_finished, identity_id
                        rows between unbounded preceding and current row) as turn
      from d)
select case_id, turn, min(cast(replace(time_timestamp, 'T', ' ') as timestamp)) as turn_start,
  max(cast(replace(time_finished, 'T', ' ') as timestamp)) as turn_end,
  epoch_ms(max(cast(replace(time_finished, 'T', ' ') as timestamp)))
    - epoch_ms(min(cast(replace(time_timestamp, 'T', ' ') as timestamp))) as duration_ms,
  count(*) as events, count(*) filter (concept_name = 'call_llm') as llm_calls,
  count(*) filter (concept_name = 'execute_tool') as tool_calls,
  count(distinct org_resource) filter (org_resource <> 'user') as agents
from t group by case_id, turn"""

DAILY_ACTIVE_CASES_APPROX_SQL = """
select cast(substr(time_timestamp, 1, 10) as date) as day, count(distinct case_id) as cases
from agent_event_log group by 1"""

EVENT_LOG_CSV_ROUNDTRIP_SQL = """
select case_id, identity_id, time_timestamp, concept_instance, concept_name, org_resource,
  nullif(message, '') as message, time_finished, duration, model, input_tokens, response_tokens, tool
from agent_event_log"""

EVENT_LOG_JSON_EXPORT_SQL = "select * from agent_event_log"

AGENT_DESIGN_CONFORMANCE_SQL = """
with judged as (
  select distinct on (identity_id) * from agent_event_log
  where org_resource in ('order_agent', 'inventory_agent', 'barista_agent', 'customer_service_agent')),
e as (select *, lag(org_resource) over (partition by case_id order by time_timestamp, time_finished, identity_id) as before
      from judged)
select identity_id as event_id, 'tool' as kind, case_id, org_resource as agent, tool as target from e
where concept_name = 'execute_tool' and tool not like 'transfer\\_to\\_%' escape '\\' and tool <> 'get_order'
  and not (org_resource = 'order_agent' and tool in ('process_order', 'calculate_total')
    or org_resource = 'inventory_agent' and tool in ('check_inventory', 'update_stock', 'get_alternatives')
    or org_resource = 'barista_agent' and tool in ('prepare_order', 'remake_order_item', 'estimate_prep_time')
    or org_resource = 'customer_service_agent' and tool in ('offer_refund', 'offer_partial_refund'))
union all
select identity_id, 'handover', case_id, before, org_resource from e
where before <> org_resource and before <> 'customer_service_agent' and org_resource <> 'customer_service_agent'
  and not (before = 'order_agent' and org_resource = 'inventory_agent'
    or before = 'inventory_agent' and org_resource = 'barista_agent')"""

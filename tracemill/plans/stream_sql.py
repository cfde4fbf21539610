"""Reference SQL (DuckDB dialect) for the streaming jobs' final results."""

from tracemill.plans import orders_sql

HOURLY_USAGE_STREAM_SQL = """
with d as (select distinct on (identity_id) * from agent_event_log)
select date_trunc('hour', cast(replace(time_timestamp, 'T', ' ') as timestamp)) as hour_start, org_resource,
       count(*) as events, coalesce(sum(input_tokens), 0) as input_tokens,
       coalesce(sum(response_tokens), 0) as response_tokens
from d group by 1, 2"""

STATUS_AUDIT_STREAM_SQL = ("select request_id, order_id, seq, from_status, to_status, accepted, status_after, "
                           "false as stale from (" + orders_sql.STATUS_REPLAY_SQL + ")")

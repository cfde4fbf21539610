"""Reference SQL (DuckDB dialect) for the message jobs."""

_KEPT = """
with k as (
  select * from (
    select *, row_number() over (partition by thread_id, turn, name, content order by seq, update_id) as rn
    from chat_updates) where rn = 1)
"""

MESSAGE_DEDUP_SQL = _KEPT + "select update_id, thread_id, turn, seq, name, msg_type, content from k"

FINAL_REPLIES_SQL = _KEPT + """,
q as (select *, row_number() over (partition by thread_id, turn order by seq desc, update_id desc) as r
      from k where name in ('order_agent', 'barista_agent', 'customer_service_agent')
        and content not in ('""', '[]') and not (json_valid(content) and json_type(content) = 'ARRAY'
                                                   and json_array_length(content) = 0)
        and not (json_valid(content) and json_type(content) = 'VARCHAR' and (content ->> '$') = '')),
turns as (select distinct thread_id, turn from chat_updates)
select t.thread_id, t.turn, q.name as from_agent,
  case when json_type(q.content) = 'VARCHAR' then q.content ->> '$'
       else trim(array_to_string(list_transform(cast(q.content as json[]), lambda b:
              case when json_type(b) = 'VARCHAR' then b ->> '$'
                   when json_type(b) = 'OBJECT' then coalesce(b ->> 'text', '') else cast(b as varchar) end), ' '),
            ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) end as reply
from turns t left join q on q.thread_id = t.thread_id and q.turn = t.turn and q.r = 1"""

CHAT_REPLY_EXTRACTION_SQL = FINAL_REPLIES_SQL

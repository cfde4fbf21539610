"""Reference SQL (DuckDB dialect) for the order jobs, used as independent tests."""

_REQUEST_LINES = """
with r as (select distinct on (request_id) * from order_requests),
l as (
  select r.request_id, r.thread_id, r.customer, u.pos as line_no, u.line,
         trim(lower(u.line.name), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as name
  from r left join lateral (select unnest(r.lines) as line, generate_subscripts(r.lines, 1) as pos) u on true),
p as (
  select l.*, m.price as menu_price, m.name is not null as known,
    list_filter(coalesce(line.extras, []), lambda e: not list_contains(
      ['soy milk', 'oat milk', 'almond milk', 'extra shot', 'decaf', 'whipped cream', 'vanilla syrup',
       'caramel syrup', 'hot', 'cold', 'iced'], lower(e))) as bad,
    coalesce(line.quantity, 1) as qty,
    len(list_filter(coalesce(line.extras, []), lambda e: not list_contains(['hot', 'cold', 'iced'], lower(e))))
      as paid
  from l left join menu_stock m on m.name = l.name),
priced as (
  select *, menu_price * qty + paid * 0.5 * qty
            - case when line.size = 'small' then 0.5 * qty else 0 end
            + case when line.size = 'large' then 0.75 * qty else 0 end as price
  from p),
v as (
  select request_id, any_value(thread_id) as thread_id, any_value(customer) as customer,
    arg_min(bad, line_no) filter (where known and len(bad) > 0) as first_bad,
    list(name order by line_no) filter (where line_no is not null and not known) as unknown
  from priced group by request_id),
verdicts as (
  select request_id, thread_id, customer,
    case when first_bad is not null then 'invalid_extras' when len(unknown) > 0 then 'unknown_items'
         else 'accepted' end as verdict,
    case when first_bad is not null then first_bad when len(unknown) > 0 then unknown
         else []::varchar[] end as offenders
  from v)
"""

ORDER_VALIDATION_SQL = _REQUEST_LINES + "select request_id, verdict, offenders from verdicts"

LINE_PRICING_SQL = _REQUEST_LINES + """
select p.request_id, cast(line_no as int) as line_no, name, qty as quantity, line.size as size, price
from priced p join verdicts v using (request_id) where v.verdict = 'accepted' and line_no is not null"""

ORDER_TOTALS_SQL = _REQUEST_LINES + """
select v.request_id, v.thread_id, v.customer, coalesce(sum(price), 0) as total,
       coalesce(sum(qty) filter (where line_no is not null), 0) as items, 'pending' as status
from verdicts v join priced p using (request_id) where v.verdict = 'accepted'
group by v.request_id, v.thread_id, v.customer"""

ORDER_LOOKUP_SQL = """
with refs as (select distinct order_ref from order_commands where order_ref is not null),
p as (select order_ref,
        case when regexp_full_match(trim(replace(upper(order_ref), 'ORD', ''), ' ' || chr(9) || chr(10) || chr(13)),
                                    '[+-]?[0-9]+')
             then try_cast(trim(replace(upper(order_ref), 'ORD', ''), ' ' || chr(9) || chr(10) || chr(13)) as bigint)
        end as oid
      from refs)
select order_ref, o.id is not null as found, o.id as order_id,
       case when o.id is not null then 'ORD' || printf('%04d', o.id) end as display_id, o.status, o.total
from p left join shop_orders o on o.id = p.oid"""

AVAILABILITY_CHECK_SQL = """
with l as (
  select l.order_id, l.id, l.name, m.stock is not null as known,
    case when m.stock >= l.quantity then 'available' when m.stock > 0 then 'partial' else 'out_of_stock' end as st
  from shop_order_lines l left join menu_stock m on m.name = l.name),
a as (
  select order_id, arg_min(name, id) filter (where not known) as missing,
         coalesce(list(name order by id) filter (where st <> 'available'), []::varchar[]) as unavailable
  from l group by order_id)
select o.id as order_id,
  case when a.missing is null then coalesce(len(a.unavailable), 0) = 0 end as all_available,
  case when a.missing is null then coalesce(a.unavailable, []::varchar[]) end as unavailable_items,
  case when a.missing is not null then 'item_not_found: ' || a.missing end as error,
  case when a.missing is null then
    case when coalesce(len(a.unavailable), 0) = 0 then 'inventory_confirmed' else 'inventory_issues' end end
    as outcome
from shop_orders o left join a on a.order_id = o.id"""

AVAILABILITY_DETAILS_SQL = """
select l.id as line_id, l.order_id, l.name, l.quantity as requested, m.stock as available,
  case when m.stock >= l.quantity then 'available' when m.stock > 0 then 'partial' else 'out_of_stock' end as status
from shop_order_lines l join menu_stock m on m.name = l.name
where l.order_id in (select id from shop_orders) and l.order_id not in (
  select order_id from shop_order_lines where name not in (select name from menu_stock))"""

ITEM_DEMAND_SQL = """
with r as (select distinct on (request_id) request_id, lines from order_requests),
l as (select request_id, unnest(lines) as line from r),
d as (
  select trim(lower(line.name), ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) as asked,
    count(distinct request_id) as requests, sum(coalesce(line.quantity, 1)) as units
  from l where line.name is not null group by 1)
select coalesce(m.name, d.asked) as name, m.name is not null as on_menu, m.category, m.price, m.stock,
  coalesce(d.requests, 0) as requests, coalesce(d.units, 0) as units
from menu_stock m full join d on m.name = d.asked"""

STOCK_ALTERNATIVES_SQL = """
select a.name as item, b.name as alternative, b.price, b.stock
from menu_stock a join menu_stock b on a.category = b.category and a.name <> b.name and b.stock > 0"""

PREP_TIME_ESTIMATES_SQL = """
select o.id as order_id, coalesce(sum(l.quantity), 0) as items, 2 + 1.5 * (coalesce(sum(l.quantity), 0) - 1) as minutes
from shop_orders o left join shop_order_lines l on l.order_id = o.id group by o.id"""

_ALLOWED = """
allowed(f, t) as (values
  ('pending', 'inventory_confirmed'), ('pending', 'inventory_issues'), ('pending', 'cancelled'),
  ('inventory_confirmed', 'in_preparation'), ('inventory_confirmed', 'inventory_issues'),
  ('inventory_confirmed', 'cancelled'), ('inventory_issues', 'pending'), ('inventory_issues', 'cancelled'),
  ('in_preparation', 'completed'), ('in_preparation', 'preparation_error'), ('in_preparation', 'cancelled'),
  ('preparation_error', 'completed'), ('preparation_error', 'in_preparation'),
  ('preparation_error', 'cancelled'), ('completed', 'refunded'))"""

TRANSITION_CHECK_SQL = "with" + _ALLOWED + """,
d as (select distinct on (request_id) * from status_requests),
s as (select *, coalesce(lag(to_status) over (partition by order_id order by seq, request_id), 'pending') as fs
      from d)
select request_id, order_id, seq, fs as from_status, to_status,
       exists (select 1 from allowed a where a.f = s.fs and a.t = s.to_status) as is_valid
from s"""

STATUS_REPLAY_SQL = "with recursive" + _ALLOWED + """,
d as (select distinct on (request_id) *, row_number() over (partition by order_id order by seq, request_id) as rn
      from (select distinct on (request_id) * from status_requests)),
walk as (
  select d.order_id, d.rn, d.request_id, d.seq, d.to_status, 'pending' as from_status,
         exists (select 1 from allowed a where a.f = 'pending' and a.t = d.to_status) as accepted,
         case when exists (select 1 from allowed a where a.f = 'pending' and a.t = d.to_status)
              then d.to_status else 'pending' end as status_after
  from d where rn = 1
  union all
  select d.order_id, d.rn, d.request_id, d.seq, d.to_status, w.status_after,
         exists (select 1 from allowed a where a.f = w.status_after and a.t = d.to_status),
         case when exists (select 1 from allowed a where a.f = w.status_after and a.t = d.to_status)
              then d.to_status else w.status_after end
  from walk w join d on d.order_id = w.order_id and d.rn = w.rn + 1)
select request_id, order_id, seq, from_status, to_status, accepted, status_after from walk"""

_REPLAYED = "with replayed as (" + STATUS_REPLAY_SQL + ")"

FINAL_STATUS_FUNNEL_SQL = _REPLAYED + """,
last as (select order_id, arg_max(status_after, (seq, request_id)) as status from replayed group by order_id)
select status, count(*) as orders, count(*) / (select count(*) from last) as share from last group by status"""

TRANSITION_VIOLATION_RATES_SQL = _REPLAYED + """
select r.context, count(*) as requests, count(*) filter (where not p.accepted) as rejected,
       count(*) filter (where not p.accepted) / count(*) as rejected_share
from replayed p join (select distinct on (request_id) request_id, context from status_requests) r using (request_id)
group by r.context"""

FULL_REFUND_LEDGER_SQL = """
with c as (select distinct on (command_id) *,
             case when regexp_full_match(trim(replace(upper(order_ref), 'ORD', ''), ' ' || chr(9) || chr(10) || chr(13)),
                                         '[+-]?[0-9]+')
                  then try_cast(trim(replace(upper(order_ref), 'ORD', ''), ' ' || chr(9) || chr(10) || chr(13)) as bigint)
             end as oid
           from order_commands),
r as (select c.command_id, o.id as order_id, o.status, o.total,
             row_number() over (partition by o.id order by c.seq, c.command_id) as n
      from c join shop_orders o on o.id = c.oid where c.tool = 'offer_refund')
select command_id, order_id, status = 'completed' and n = 1 as accepted,
       case when status = 'completed' and n = 1 then total end as refund_amount,
       case when status = 'completed' then 'refunded' else status end as status_after
from r"""

INVENTORY_SNAPSHOT_SQL = """
with c as (select distinct on (command_id) * from order_commands where tool in ('reset_inventory', 'set_item_stock')),
th as (select distinct thread_id from c),
cells as (select th.thread_id, m.name, m.price, m.stock from th, menu_stock m),
lr as (select thread_id, max((seq, command_id)) as r from c where tool = 'reset_inventory' group by 1),
ls as (select thread_id, item_name, arg_max(stock_value, (seq, command_id)) as v, max((seq, command_id)) as s
       from c where tool = 'set_item_stock' and item_name in (select name from menu_stock)
         and stock_value is not null group by 1, 2)
select cells.thread_id, cells.name,
       case when ls.s is not null and (lr.r is null or ls.s > lr.r) then ls.v else cells.stock end as stock, cells.price
from cells left join lr using (thread_id) left join ls on ls.thread_id = cells.thread_id and ls.item_name = cells.name"""

ORDER_STORE_UPSERT_SQL = "with last as (" + STATUS_REPLAY_SQL.replace(
    "select request_id, order_id, seq, from_status, to_status, accepted, status_after from walk",
    "select w.order_id, arg_max(w.status_after, (w.seq, w.request_id)) as st, "
    "arg_max(r.requested_at, (w.seq, w.request_id)) as at from walk w "
    "join (select distinct on (request_id) request_id, requested_at from status_requests) r using (request_id) "
    "where w.accepted group by w.order_id") + """)
select o.id, o.thread_id, o.customer, coalesce(l.st, o.status) as status, o.total, o.created_at,
       case when l.order_id is null then o.last_modified else greatest(l.at, o.last_modified) end as last_modified
from shop_orders o left join last l on l.order_id = o.id"""

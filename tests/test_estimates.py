"""Quantiles, approximate counts and rejection rates against exact figures."""

from collections import Counter, defaultdict

import pytest

from compare import duck_for
from tracemill.plans import eventlog_plans, orders_plans


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_latency_quantiles_lie_near_their_ranks(spark, folder):
    calls = defaultdict(list)
    for agent, model, duration in duck_for(folder).sql(
            "select org_resource, model, duration from (select distinct on (identity_id) * from agent_event_log) "
            "where concept_name = 'call_llm' and duration is not null").fetchall():
        calls[agent, model].append(duration / 1e6)
    got = {(r.org_resource, r.model): r for r in eventlog_plans.run_llm_latency_quantiles(spark, folder).collect()}
    assert got.keys() == calls.keys()
    for key, times in calls.items():
        row, times = got[key], sorted(times)
        assert row.calls == len(times)
        for share, found in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            ranks = [k + 1 for k, t in enumerate(times) if abs(t - found) < 1e-6]
            assert ranks and min(abs(k - share * len(times)) for k in ranks) <= max(1, 0.01 * len(times))


def test_daily_cases_are_close(spark, folder):
    exact = dict(duck_for(folder).sql("select cast(time_timestamp[1:10] as date), count(distinct case_id) "
                                      "from agent_event_log group by 1").fetchall())
    got = {r.day: r.cases for r in eventlog_plans.run_daily_active_cases_approx(spark, folder).collect()}
    assert got.keys() == exact.keys() and all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_tool_rejections_add_up(spark, folder):
    con = duck_for(folder)
    tools = dict(con.sql("select command_id, any_value(tool) from order_commands group by 1").fetchall())
    refs = dict(con.sql("select command_id, any_value(order_ref) from order_commands where order_ref is not null group by 1").fetchall())
    ids = {r[0] for r in con.sql("select id from shop_orders").fetchall()}

    def known(ref):
        text = ref.upper().replace("ORD", "").strip()
        return text.lstrip("+-").isdigit() and int(text) in ids
    applied = Counter(tools[r.command_id] for r in orders_plans.run_order_command_replay(spark, folder).collect() if r.applied)
    unresolved = Counter(tools[c] for c, ref in refs.items() if not known(ref))
    want = {(t, n, applied[t], n - applied[t], unresolved[t], (n - applied[t]) / n) for t, n in Counter(tools.values()).items()}
    assert {tuple(r) for r in orders_plans.run_tool_rejection_rates(spark, folder).collect()} == want

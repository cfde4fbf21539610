"""Every job that has reference SQL must return exactly what the SQL returns.

The SQL runs in DuckDB over the same parquet tables; it states the rules with
plain window functions over whole cases and recursive queries, independent of
the Spark plans (bucketed windows, folds, partial aggregation).
"""

import pytest

from compare import assert_same, duck_for
from tracemill.plans import (eventlog_plans, eventlog_sql, message_plans, message_sql, orders_plans, orders_sql,
                             stream_plans, stream_sql)

PAIRS = []
for plans, sqls in [(eventlog_plans, eventlog_sql), (orders_plans, orders_sql), (message_plans, message_sql),
                    (stream_plans, stream_sql)]:
    for attr in dir(sqls):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            if hasattr(plans, "run_" + name):
                PAIRS.append((name, getattr(plans, "run_" + name), getattr(sqls, attr)))


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("name,run,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_sf001(spark, sf001, duck_sf, name, run, sql):
    assert_same(run(spark, sf001), duck_sf, sql, name)


@pytest.mark.parametrize("name,run,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_sql_odd(spark, odd, duck_odd, name, run, sql):
    assert_same(run(spark, odd), duck_odd, sql, name)

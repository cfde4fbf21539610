"""Variants of conversations whose events lie hours apart, tie or repeat."""

import random
from collections import Counter

import pytest

from tracemill.operators import discovery as disc


@pytest.mark.parametrize("part", [1 << 16, 2])
def test_variants_equal_plain_lists(spark, monkeypatch, part):
    monkeypatch.setattr(disc, "_LIST_PART", part)
    rng = random.Random(3)
    rows = []
    for case in range(200):
        for i in range(rng.randint(1, 6)):
            hour = f"2026-0{rng.randint(3, 4)}-0{rng.randint(1, 2)}T1{rng.randint(0, 2)}:00:00.000"
            rows.append((f"c{case}", f"{case}-{i}", hour, hour, rng.choice("abA")))
    log = spark.createDataFrame(rows + rows[:50], "case_id string, identity_id string, time_timestamp string, "
                                                  "time_finished string, concept_instance string")
    cases = {}
    for row in sorted(rows, key=lambda r: (r[2], r[3], r[1])):
        cases.setdefault(row[0], []).append(row)
    plain = Counter(tuple(r[4] for r in events) for events in cases.values())
    found = disc.trace_variants(log).collect()
    assert len(found) == len(plain) and {tuple(r.variant): r.cases for r in found} == plain
    assert sum(r.share for r in found) == pytest.approx(1)
    monthly = Counter((events[0][2][:7], tuple(r[4] for r in events)) for events in cases.values())
    found = disc.variants_over_time(log).collect()
    assert len(found) == len(monthly)
    assert {(r.month_start.isoformat()[:7], tuple(r.variant)): r.cases for r in found} == monthly


def test_empty_log_has_no_variants(spark):
    log = spark.createDataFrame([], "case_id string, identity_id string, time_timestamp string, time_finished string, "
                                    "concept_instance string")
    assert disc.trace_variants(log).count() == 0 and disc.variants_over_time(log).count() == 0

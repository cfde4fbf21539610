"""Column helpers against plain Python on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tracemill.functions.columns import display_order_id, ms_text_from_ns, parse_order_ref, py_strip

WS = " \t\n\r\x0b\x0c\xa0 　"
text = st.text(alphabet=st.sampled_from(list("ab ORDord0123456789+-#") + list(WS)), max_size=12)


def python_ref(ref: str):
    rest = ref.upper().replace("ORD", "").strip()
    return int(rest) if re.fullmatch(r"[+-]?[0-9]+", rest) else None


@settings(max_examples=30, deadline=None)
@given(st.lists(text, min_size=1, max_size=40))
def test_strip_and_order_refs_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", py_strip(F.col("v")).alias("s"), parse_order_ref(F.col("v")).alias("r")).collect()
    for row in got:
        assert row.s == row.v.strip()
        want = python_ref(row.v)
        assert row.r == (want if want is not None and -2 ** 63 <= want < 2 ** 63 else None)


def test_display_ids_and_millisecond_text(spark):
    df = spark.createDataFrame([(42, 1700000000123999999), (12345, 0), (None, None)], "id long, ns long")
    got = df.select(display_order_id(F.col("id")).alias("d"), ms_text_from_ns(F.col("ns")).alias("t")).collect()
    assert [(r.d, r.t) for r in got] == [("ORD0042", "2023-11-14T22:13:20.123"),
                                         ("ORD12345", "1970-01-01T00:00:00.000"), (None, None)]

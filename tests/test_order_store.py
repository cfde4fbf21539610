"""Loading requests into a store that already holds orders."""
from tracemill.operators.sequence import with_number


def test_numbers_have_no_gaps(spark):
    rows = [r.n for r in with_number(spark.range(1000).repartition(7), ["id"], "n", 40).orderBy("id").collect()]
    assert rows == list(range(41, 1041))

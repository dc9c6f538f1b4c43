"""Tests that a lookup join never broadcasts its large side, even if Spark underestimates it."""

from tests.support import physical_plan, collect_sorted
from townvoice.operators.distribution import lookup_join


def test_exploded_rows_are_not_broadcast_when_lookup_size_is_overestimated(spark):
    exploded = spark.range(100).selectExpr("id", "explode(sequence(0L, id)) AS key")
    lookup = spark.range(5_000_000).filter("id = 98").toDF("key")
    joined = lookup_join(exploded, lookup, ["key"], "id", "inner")
    assert "BroadcastExchange" not in physical_plan(joined)
    assert collect_sorted(joined, "id") == [(98,), (99,)]

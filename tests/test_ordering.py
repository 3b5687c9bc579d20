"""Consecutive numbers over range partitions."""

from pyspark.sql import functions as F

from fundbars.functions.ordering import with_positions


def test_positions_follow_the_order_over_all_partitions(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.hash("id") % 50).alias("a"), "id")
    found = [(r.position, r.a, r.id) for r in with_positions(rows, ["a", F.desc("id")]).collect()]
    expected = sorted(((r.a, -r.id) for r in rows.collect()))
    assert sorted(found) == [(i, a, -b) for i, (a, b) in enumerate(expected)]


def test_positions_of_one_value_and_of_no_rows(spark):
    same = with_positions(spark.range(0, 300, 1, 5).select(F.lit(1).alias("x")), ["x"])
    assert sorted(r.position for r in same.collect()) == list(range(300))
    assert with_positions(spark.range(0), ["id"]).count() == 0

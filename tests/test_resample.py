"""Resampling draws every row with the same chance, repeated rows separately."""

from __future__ import annotations

from pyspark.sql import functions as F

from rowfuse.operators.sampling import resample_to_size


def test_draws_follow_the_uniform_law(spark):
    rows = spark.range(100).selectExpr("id % 99 as x", "'wide' as y")
    drawn = resample_to_size(rows, 40_000, seed=3)
    assert drawn.columns == ["draw", "x", "y"]
    counts = {r.x: r["count"] for r in drawn.groupBy("x").count().collect()}
    assert drawn.agg(F.min("draw"), F.max("draw"), F.count_distinct("draw")).first() == (0, 39_999, 40_000)
    expected = {x: 800 if x == 0 else 400 for x in range(99)}
    # The chi-square statistic of 98 degrees of freedom is below 160 but for one case in ten thousand.
    assert sum((counts[x] - n) ** 2 / n for x, n in expected.items()) < 160
    assert sorted(map(tuple, resample_to_size(rows, 40_000, seed=3).collect())) == sorted(map(tuple, drawn.collect()))

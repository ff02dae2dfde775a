"""Collapsing a panel: exact means, and picks that follow how often a value occurs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rowfuse.operators.aggregates import collapse_panel

INF, NAN = float("inf"), float("nan")


def test_means_skip_null_and_nan_but_not_infinity(spark):
    rows = [(1, 1.0, 2, "x"), (1, NAN, 5, "x"), (1, 4.0, None, None), (1, 4.0, None, None), (2, INF, None, None), (2, 1.0, None, None),
            (None, None, 1, "y")]
    df = spark.createDataFrame(rows, "k int, `a.b` double, n long, c string")
    out = {r[0]: tuple(r)[1:] for r in collapse_panel(df, "k", ["c"]).collect()}
    assert out == {1: (3.0, 3.5, "x"), 2: (INF, None, None), None: (None, 1.0, "y")}


def test_picks_are_weighted_by_rows_and_independent(spark):
    # Six rows a person: 4 of (a, 1), 1 of (b, 1), 1 of (b, 2).
    rows = spark.range(6000).selectExpr(
        "id as k", "explode(array(0, 0, 0, 0, 1, 2)) as kind").selectExpr(
        "k", "if(kind = 0, 'a', 'b') as c", "if(kind = 2, 2, 1) as d", "rand(3) as x")
    picks = collapse_panel(rows, "k", ["c", "d"]).groupBy("c", "d").count().collect()
    share = {(r.c, r.d): r["count"] / 6000 for r in picks}
    for pair, wanted in {("a", 1): 4 / 6 * 5 / 6, ("a", 2): 4 / 6 / 6, ("b", 1): 2 / 6 * 5 / 6, ("b", 2): 2 / 6 / 6}.items():
        assert share[pair] == pytest.approx(wanted, abs=4 * math.sqrt(wanted / 6000))

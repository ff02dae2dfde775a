"""Reports and codebooks of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rowfuse.operators.features import level_report


def test_a_column_of_very_many_levels_has_a_report(spark):
    rows = spark.range(120_000).selectExpr(
        "concat('v', id % 100000) as many", "cast(id % 12 as int) as few", "cast(null as string) as none", "'é' as one")
    report = level_report(rows, ["many", "none", "few", "one"]).cache()
    assert report.count() == 100_000 + 12 + 1
    last = report.where("column_name = 'few'").orderBy("position").collect()
    assert [(r.level, r.rows) for r in last] == [(str(i), 10_000) for i in range(12)]
    assert [r.out_index for r in last] == [None, *range(99_999, 100_010)]
    first = report.where("column_name = 'many'").orderBy("position").limit(2).collect()
    assert [(r.level, r.is_baseline, r.dummy_name, r.out_index, r.rows) for r in first] == [
        ("v0", True, None, None, 2), ("v1", False, "many_v1", 0, 2)]

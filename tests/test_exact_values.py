"""Values that must survive exactly: copies, microseconds, ids and whole strings."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from rowfuse.functions.scalar import parse_top_coded, split_pair
from rowfuse.operators.aggregates import collapse_panel
from rowfuse.operators.stats import probit
from rowfuse.sources.schemas import LOSS_TRACE
from rowfuse.streaming.ingest import content_key
from rowfuse.streaming.loss_monitor import monitor_stream


def test_copies_count_in_random_picks(spark):
    rows = spark.range(4000).selectExpr("id as person", "explode(array('a', 'a', 'a', 'b')) as site", "1.0D as x")
    picks = collapse_panel(rows, "person", ["site"])
    assert picks.where("site = 'a'").count() / 4000 == pytest.approx(0.75, abs=0.03)


def test_rows_a_microsecond_apart_differ(spark):
    at = datetime.datetime(2024, 1, 1)
    rows = [(at, 0.0), (at, -0.0), (at + datetime.timedelta(microseconds=1), 0.0)]
    keyed = content_key(spark.createDataFrame(rows, "at timestamp, x double"))
    assert keyed.select("_row_key").distinct().count() == 2


def test_readings_hold_nothing_else(spark):
    # Made up: one reading ends in a line feed, one is too large for an int.
    rows = spark.createDataFrame([("120/80",), ("120/80\n",), ("99999999999/1",)], "r string")
    assert [x[0] for x in rows.select(split_pair("r")["malformed"]).collect()] == [False, True, True]
    for bad in ("12\n", "99999999999"):
        with pytest.raises(Exception, match="unparseable"):
            spark.createDataFrame([(bad,)], "r string").select(parse_top_coded("r", "top", 17, 17)["years"]).collect()


def test_perfect_separation_is_an_error(spark):
    rows = spark.range(200).select((F.col("id") / 100 - 1).alias("x"), (F.col("id") >= 100).cast("int").alias("y"))
    with pytest.raises(ValueError):
        probit(rows, ["x"], "y")


def test_run_ids_stay_strings(spark, tmp_path):
    at = datetime.datetime(2024, 1, 1)
    rows = [(run, "left", i, float(i), at) for run in ("007", "", "a/b=c", " x") for i in range(200)]
    spark.createDataFrame(rows, "run_id string, side string, step long, loss double, logged_at timestamp").select(
        *LOSS_TRACE.names).write.parquet(str(tmp_path / "in"))
    assert {r.run_id for r in monitor_stream(spark, str(tmp_path / "in"), LOSS_TRACE).read(spark).collect()} == {
        "007", "", "a/b=c", " x"}

"""Jobs over encoder training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import preview_rows as preview
from ..operators.series import (
    SmoothResult,
    latest_points,
    number_points,
    polynomial_smooth as smooth,
    trailing_block_mean,
)
from ..sources.tables import read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loss_trace")


def training_points(log: DataFrame) -> DataFrame:
    """Distinct (run_id, step) points; the latest logged non-null loss wins."""
    return latest_points(log, "run_id", "step", "loss", "logged_at")


def block_means(log: DataFrame, window: int = 100) -> DataFrame:
    """Every ``window``-th point of each run with the mean loss of the last ``window``."""
    numbered = number_points(training_points(log), "run_id", "step")
    return trailing_block_mean(numbered, "run_id", "step", "loss", window)


def trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At every 100th point of each run, the mean loss of the last 100 points."""
    return block_means(_log(spark, tables_dir)).select("run_id", "point", "step", "mean_loss")


TRAILING_MEAN_SQL = """
WITH pts AS (
  SELECT run_id, step,
    arg_max(loss, logged_at) FILTER (WHERE loss IS NOT NULL) AS loss
  FROM loss_trace GROUP BY run_id, step
), num AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step) AS point FROM pts
), blk AS (
  SELECT run_id, (point - 1) // 100 AS b, count(*) AS n, max(point) AS point,
    arg_max(step, point) AS step, avg(CASE WHEN isnan(loss) THEN NULL ELSE loss END) AS mean_loss
  FROM num GROUP BY run_id, (point - 1) // 100
)
SELECT run_id, CAST(point AS BIGINT) AS point, CAST(step AS BIGINT) AS step, mean_loss
FROM blk WHERE n = 100
"""


def smoothing(spark: SparkSession, tables_dir: str) -> SmoothResult:
    """Savitzky-Golay smoothing (201, 7) of each run, with too-short runs apart."""
    return smooth(training_points(_log(spark, tables_dir)), "run_id", "step", "loss", 201, 7)


def polynomial_smooth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed loss curve of every run with at least 201 usable points."""
    return smoothing(spark, tables_dir).smoothed.select("run_id", "point", "step", "loss", "smoothed")


def runs_too_short(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs with fewer than 201 usable points, reported apart from the smoothing."""
    return smoothing(spark, tables_dir).too_short


RUNS_TOO_SHORT_SQL = """
WITH pts AS (
  SELECT run_id, step, arg_max(loss, logged_at) FILTER (WHERE loss IS NOT NULL) AS loss
  FROM loss_trace GROUP BY run_id, step
)
SELECT run_id, count(*) FILTER (WHERE loss IS NOT NULL AND NOT isnan(loss)) AS points FROM pts
GROUP BY run_id HAVING points < 201
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five log rows in key order with the table's row and column counts."""
    order = [F.col("run_id").asc_nulls_last(), F.col("step").asc_nulls_last(),
             F.col("logged_at").asc_nulls_last()]
    return preview(_log(spark, tables_dir), order, 5)


PREVIEW_ROWS_SQL = """
SELECT *, (SELECT count(*) FROM loss_trace) AS total_rows, 5 AS total_columns FROM (
  SELECT run_id, side, step, loss, logged_at FROM loss_trace
  ORDER BY run_id NULLS LAST, step NULLS LAST, logged_at NULLS LAST LIMIT 5
)
"""

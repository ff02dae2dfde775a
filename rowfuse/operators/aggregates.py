"""Grouped and whole-table summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import all_finite, qcol, seeded_uniform
from .moments import moments_of

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def collapse_panel(
    df: DataFrame,
    key: str,
    categorical: list[str],
    drop: list[str] | None = None,
    seed: int = 42,
) -> DataFrame:
    """One row per ``key``: means of numeric columns, one random pick per categorical.

    Means skip null and NaN (infinities propagate; an empty group gives null).
    Each categorical column takes one of the group's non-null values, repeated
    rows counting, independently of the other columns. Rows are first summed up
    by key and combination of categorical values; each column's draw is then an
    exponential race among a key's combinations, which one of c rows wins c times
    as often. Both steps are partial aggregates, so a key that holds a large share
    of the rows is reduced map-side, and the shuffle carries one row per key and
    combination. Output order: key, numeric means in table order, then the picks
    in ``categorical`` order.
    """
    skip = set(drop or []) | {key} | set(categorical)
    numeric = [
        f.name for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, _NUMERIC)
    ]
    group = [qcol(key).alias("_key"), *[qcol(c).alias(f"_c{i}") for i, c in enumerate(categorical)]]
    sums: list[Column] = []
    for i, c in enumerate(numeric):
        x = qcol(c).cast("double")
        valid = F.when(~F.isnan(x), x)
        sums += [F.sum(valid).alias(f"_s{i}"), F.count(valid).alias(f"_n{i}")]
    combined = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), *sums)
    values = ["_key", *[f"_c{i}" for i in range(len(categorical))]]
    means = [(F.sum(f"_s{i}") / F.sum(f"_n{i}")).alias(c) for i, c in enumerate(numeric)]
    picks = []
    for i, c in enumerate(categorical):
        draw = -F.log(seeded_uniform(seed, f"pick:{c}", *values)) / F.col("_rows")
        picks.append(F.min_by(f"_c{i}", F.when(F.col(f"_c{i}").isNotNull(), draw)).alias(c))
    return combined.groupBy("_key").agg(*means, *picks).select(
        F.col("_key").alias(key), *[qcol(c) for c in [*numeric, *categorical]])


def check_unique_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """rows, distinct_keys, repeated_keys and has_repeats for a declared key.

    Grouping treats nulls as equal values, as the key check requires.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.sum("c").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.count_if(F.col("c") > 1).cast("long").alias("repeated_keys"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "distinct_keys",
        "repeated_keys",
        (F.col("repeated_keys") > 0).alias("has_repeats"),
    )


def preview_rows(df: DataFrame, order: list[Column], n: int = 5) -> DataFrame:
    """First ``n`` rows in ``order`` plus the table's row and column counts.

    The sort-and-limit runs as a distributed top-n; the row count is one
    aggregate.
    """
    total = df.count()
    return df.orderBy(*order).limit(n).select(
        *df.columns,
        F.lit(total).cast("long").alias("total_rows"),
        F.lit(len(df.columns)).cast("int").alias("total_columns"),
    )


def covariance_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered column pair, long form."""
    rows = df.filter(all_finite(columns))
    mom = moments_of(rows, columns)
    if mom is None or mom.n < 2:
        raise ValueError("covariance needs at least two complete rows")
    cov = mom.covariance(ddof=1)
    out = [
        (a, b, float(cov[i, j]), int(mom.n))
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, covariance double, n bigint")


def pooled_variance(df: DataFrame, columns: list[str]) -> DataFrame:
    """Population variance of all cells of ``columns`` pooled into one list.

    One partial aggregate over the cells of complete rows; its code stays small
    however many columns there are.
    """
    cells = df.filter(all_finite(columns)).select(
        F.explode(F.array(*[qcol(c).cast("double") for c in columns])).alias("x"))
    return cells.agg(F.count("x").alias("cells"), F.avg("x").alias("mean"), F.var_pop("x").alias("pooled_variance"))

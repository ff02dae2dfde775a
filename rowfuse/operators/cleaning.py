"""Row filters and column roles.

All of them are single projections or filters, so Catalyst pushes the
predicates into the Parquet scan where the columns allow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import qcol

_FLOATS = (T.DoubleType, T.FloatType)


def complete_and_finite(df: DataFrame) -> Column:
    """Every column non-null and every floating column neither NaN nor infinite."""
    cond = F.lit(True)
    for f in df.schema.fields:
        c = qcol(f.name)
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, _FLOATS):
            cond = cond & (c > F.lit(float("-inf"))) & (c < F.lit(float("inf")))
    return cond


def drop_nonfinite_rows(df: DataFrame) -> DataFrame:
    """Keep rows where no column is null, NaN or +/-infinity (all columns count)."""
    return df.filter(complete_and_finite(df))


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Treat exactly '' as missing and drop rows with any missing value.

    Null anywhere, '' in a string column or NaN in a floating column drops the
    row; a string of spaces and infinities survive.
    """
    cond = F.lit(True)
    for f in df.schema.fields:
        c = qcol(f.name)
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, T.StringType):
            cond = cond & (c != F.lit(""))
        elif isinstance(f.dataType, _FLOATS):
            cond = cond & ~F.isnan(c)
    return df.filter(cond)


def drop_columns(df: DataFrame, names: list[str], strict: bool = True) -> DataFrame:
    """Drop ``names``; in strict mode a name missing from ``df`` is an error."""
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise ValueError(f"cannot drop missing columns: {missing}")
    return df.drop(*names)


def select_roles(
    df: DataFrame, drop: list[str], label: str, label_name: str = "label", strict: bool = True
) -> DataFrame:
    """Drop id-like columns and move the renamed label column last."""
    kept = drop_columns(df, drop, strict)
    if label not in kept.columns:
        raise ValueError(f"label column {label!r} is missing")
    features = [qcol(c) for c in kept.columns if c != label]
    return kept.select(*features, F.col(label).alias(label_name))


def feature_columns(df: DataFrame, label_name: str = "label") -> list[str]:
    return [c for c in df.columns if c != label_name]


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows with ``col > 0``; null and NaN are not positive, +inf is.

    ``col > 0`` reaches the Parquet scan as a pushed filter; NaN (which Spark
    orders above every number) is removed by the second condition.
    """
    c = qcol(col)
    return df.filter((c > F.lit(0)) & ~F.isnan(c))


def cleaning_losses(df: DataFrame, blank_is_missing: bool = False) -> DataFrame:
    """Per column: how many rows it makes incomplete, and how many it alone does.

    Null and NaN are missing; so are infinities or, with ``blank_is_missing``, exactly
    empty texts instead. Returns ``column_name, total_rows, bad_rows, only_cause,
    kept_rows`` from one pass over the table; repeated rows count every time.
    """
    bad = []
    for f in df.schema.fields:
        c = qcol(f.name)
        test = c.isNull()
        if isinstance(f.dataType, _FLOATS):
            test = test | F.isnan(c)
            if not blank_is_missing:
                test = test | (F.abs(c) == F.lit(float("inf")))
        elif blank_is_missing and isinstance(f.dataType, T.StringType):
            test = test | (c == F.lit(""))
        bad.append(F.coalesce(test, F.lit(True)))
    marked = df.select(F.array(*bad).alias("bad")).withColumn("n", F.size(F.filter("bad", lambda b: b)))
    at = range(len(bad))
    sums = marked.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("n") == 0).alias("kept_rows"),
        *[F.count_if(F.col("bad")[i]).alias(f"b{i}") for i in at],
        *[F.count_if(F.col("bad")[i] & (F.col("n") == 1)).alias(f"o{i}") for i in at],
    )
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(f"b{i}").alias("bad_rows"),
                                 F.col(f"o{i}").alias("only_cause")) for i, name in enumerate(df.columns)])
    return sums.select("total_rows", "kept_rows", F.explode(columns).alias("c")).select(
        "c.column_name", "total_rows", "c.bad_rows", "c.only_cause", "kept_rows")

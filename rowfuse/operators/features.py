"""Feature transforms split into a fit (one aggregation) and a transform
(one lazy projection with a schema known from the fitted state).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import all_finite, checkpoint, qcol, seeded_hash, with_ordinal
from ..functions.vectors import pack_floats

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


@dataclass(frozen=True)
class Standardizer:
    """Fitted z-score state: per column mean and population deviation."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    constant: tuple[bool, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Scaled columns first (in fitted order), then every other column."""
        scaled = []
        for c, m, s, const in zip(self.columns, self.means, self.stds, self.constant):
            if const or s is None or s == 0.0:
                expr = F.when(qcol(c).isNotNull(), F.lit(0.0))
            else:
                expr = (qcol(c).cast("double") - F.lit(m)) / F.lit(s)
            scaled.append(expr.alias(c))
        rest = [qcol(c) for c in df.columns if c not in self.columns]
        return df.select(*scaled, *rest)


def fit_standardizer(df: DataFrame, columns: list[str], exclude: list[str] | None = None) -> Standardizer:
    """One aggregation: mean, population deviation and the constant test per column."""
    cols = [c for c in columns if c not in set(exclude or [])]
    aggs = []
    for i, c in enumerate(cols):
        x = qcol(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0] if cols else None
    means = tuple(row[f"m{i}"] for i in range(len(cols))) if cols else ()
    stds = tuple(row[f"s{i}"] for i in range(len(cols))) if cols else ()
    const = tuple(row[f"lo{i}"] == row[f"hi{i}"] for i in range(len(cols))) if cols else ()
    return Standardizer(tuple(cols), means, stds, const)


def standardize(df: DataFrame, columns: list[str], exclude: list[str] | None = None) -> DataFrame:
    """Z-score ``columns`` minus ``exclude`` with the population deviation.

    A constant column becomes 0. Scaled columns move to the front.
    """
    return fit_standardizer(df, columns, exclude).transform(df)


@dataclass(frozen=True)
class DummyEncoding:
    """Fitted dummy encoding: sorted levels per column; the first gets no dummy."""

    columns: tuple[str, ...]
    levels: tuple[tuple[str, ...], ...]
    numeric: tuple[bool, ...]
    blank_is_missing: bool = False

    def dummy_names(self) -> list[str]:
        return [f"{c}_{lv}" for c, lvs in zip(self.columns, self.levels) for lv in lvs[1:]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the encoded columns and append 0.0/1.0 dummies; null gives all zeros."""
        dummies = []
        for c, lvs, num in zip(self.columns, self.levels, self.numeric):
            src = qcol(c).cast("string") if num else qcol(c)
            for lv in lvs[1:]:
                dummies.append(
                    F.coalesce((src == F.lit(lv)).cast("double"), F.lit(0.0)).alias(f"{c}_{lv}")
                )
        rest = [qcol(c) for c in df.columns if c not in self.columns]
        return df.select(*rest, *dummies)


def count_levels(df: DataFrame, columns: list[str], blank_is_missing: bool = False) -> DataFrame:
    """``(k, level, num, n)``: distinct non-null levels of each column with their row counts, in one pass.

    ``k`` is the column's place in ``columns``; ``num`` holds the value of numeric levels.
    """
    entries = []
    for idx, c in enumerate(columns):
        num = isinstance(df.schema[c].dataType, _NUMERIC)
        entries.append(F.struct(
            F.lit(idx).alias("k"), qcol(c).cast("string").alias("level"),
            (qcol(c).cast("double") if num else F.lit(None).cast("double")).alias("num")))
    exploded = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    keep = F.col("level").isNotNull()
    if blank_is_missing:
        keep = keep & (F.col("level") != F.lit(""))
    return exploded.filter(keep).groupBy("k", "level", "num").agg(F.count(F.lit(1)).alias("n"))


def level_report(df: DataFrame, columns: list[str], blank_is_missing: bool = False) -> DataFrame:
    """Every level of every column: column_name, level, position, is_baseline, dummy_name, out_index, rows.

    The first level of a column is the baseline and gets no dummy; ``out_index`` is the
    dummy's place among those of all columns.
    Levels are ranked as a distributed table, so a column may have any number of them.
    """
    counts = count_levels(df, columns, blank_is_missing)
    # UTF-8 sorts like code points.
    ranked = checkpoint(with_ordinal(counts, ["k", "num", "level"], "_at"))
    first = ranked.groupBy("k").agg(F.min("_at").alias("_first"))
    names = F.array(*[F.lit(c) for c in columns])
    # Each column before, and this one, has one level without a dummy.
    earlier = F.row_number().over(Window.orderBy("k"))
    starts = first.select("k", "_first", earlier.alias("_columns"))
    position, base = F.col("_at") - F.col("_first"), F.col("_at") == F.col("_first")
    name = names[F.col("k")]
    return ranked.join(F.broadcast(starts), "k").select(
        name.alias("column_name"), "level", position.cast("int").alias("position"), base.alias("is_baseline"),
        F.when(~base, F.concat(name, F.lit("_"), "level")).alias("dummy_name"),
        F.when(~base, F.col("_at") - F.col("_columns")).cast("int").alias("out_index"), F.col("n").alias("rows"))


def fit_dummy_encoding(
    df: DataFrame,
    columns: list[str],
    blank_is_missing: bool = False,
    max_levels: int = 10_000,
) -> DummyEncoding:
    """The sorted levels of each column, to make dummy columns from.

    Integer columns sort numerically and strings by Unicode code point. A
    table can't have a column for each of very many levels, so more than
    ``max_levels`` in one column are an error; ``level_report`` has no such limit.
    """
    numeric = [isinstance(df.schema[c].dataType, _NUMERIC) for c in columns]
    counts = checkpoint(count_levels(df, columns, blank_is_missing))
    guard = counts.groupBy("k").count().filter(F.col("count") > max_levels).limit(1).collect()
    if guard:
        raise ValueError(f"column {columns[guard[0]['k']]!r} has more than {max_levels} levels")
    found: dict[int, list] = {}
    for r in counts.collect():
        found.setdefault(r["k"], []).append((r["num"], r["level"]))
    levels = [tuple(level for _, level in sorted(found.get(idx, []), key=lambda t: t[0] if num else t[1]))
              for idx, num in enumerate(numeric)]
    return DummyEncoding(tuple(columns), tuple(levels), tuple(numeric), blank_is_missing)


def string_columns(df: DataFrame, exclude: list[str] | None = None) -> list[str]:
    skip = set(exclude or [])
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in skip]


def fit_auto_dummy_encoding(df: DataFrame, exclude: list[str] | None = None,
                            blank_is_missing: bool = True) -> DummyEncoding:
    """Dummy-encode every string column except ``exclude``."""
    return fit_dummy_encoding(df, string_columns(df, exclude), blank_is_missing=blank_is_missing)


def split_columns(spark: SparkSession, columns: list[str], seed: int = 42) -> DataFrame:
    """Seeded shuffle of column names into two halves (first ``p // 2``, then the rest).

    The permutation orders names by a seeded hash, so it is the same on every
    run. Returns ``column_name, half, place``.
    """
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    ordered = sorted(
        names.select("column_name", seeded_hash(seed, "column-split", "column_name").alias("h"))
        .collect(),
        key=lambda r: (r["h"], r["column_name"]),
    )
    half = len(columns) // 2
    rows = []
    for pos, r in enumerate(ordered):
        if pos < half:
            rows.append((r["column_name"], 1, pos))
        else:
            rows.append((r["column_name"], 2, pos - half))
    return spark.createDataFrame(rows, "column_name string, half int, place int")


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def assemble_vectors(df: DataFrame, columns: list[str], out: str = "features",
                     keep: list[str] | None = None) -> DataFrame:
    """Pack ordered columns into ``array<float>`` for rows where all are finite."""
    return df.filter(all_finite(columns)).select(*(keep or []), pack_floats(columns).alias(out))

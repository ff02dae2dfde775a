"""Seeded sampling and splitting.

Every draw comes from ``seeded_hash`` over the seed, a purpose label and row
content or a dense position, so results do not depend on partitioning or
task order, unlike ``rand(seed)`` or ``df.sample``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core import ceil_div, join_small, qcol, seeded_hash, seeded_uniform, with_ordinal


def resample_to_size(
    right: DataFrame, n: int, seed: int = 42, order_cols: list[str] | None = None, always: bool = False
) -> DataFrame:
    """Draw exactly ``n`` rows of ``right`` uniformly with replacement.

    Every row (repeated rows separately) is a candidate. If ``right`` already
    has ``n`` rows it is returned unchanged, numbered ``draw = 0..n-1``, unless
    ``always`` asks for a draw.
    Draw ``d`` picks the row at position ``hash(seed, d) mod m``; positions
    come from ``with_ordinal`` and the draws are ``spark.range(n)``, so both
    sides stay distributed and the result is one equi-join.
    """
    spark = right.sparkSession
    order_cols = order_cols or right.columns
    ranked = with_ordinal(right, order_cols, name="_pos")
    m = ranked.count()
    if m == n and not always:
        return ranked.withColumnRenamed("_pos", "draw").select("draw", *right.columns)
    if m == 0:
        raise ValueError("cannot resample an empty table")
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.pmod(seeded_hash(seed, "resample", F.col("id")), F.lit(m)).alias("_pos"),
    )
    # The draws hold two numbers a row, so it is they that may be broadcast, never whole rows.
    return join_small(ranked, draws, "_pos").select("draw", *right.columns)


def sample_one_per_group(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """One whole row per ``key`` value, uniformly among the group's rows.

    Repeated rows count separately: identical rows are first counted, and a
    row with multiplicity c wins the group's exponential race
    ``-ln(u) / c`` with probability proportional to c. Both steps are
    partial aggregations, so a very large group is reduced map-side and
    never collected into one task. Null keys are dropped; output is sorted
    by ``key``.
    """
    cols = df.columns
    counted = df.filter(qcol(key).isNotNull()).groupBy(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
    u = seeded_uniform(seed, "one-per-group", *[qcol(c) for c in cols])
    race = -F.log(u) / F.col("_c")
    picked = counted.groupBy(qcol(key)).agg(
        F.min_by(F.struct(*[qcol(c) for c in cols]), race).alias("_row")
    )
    return picked.select("_row.*").orderBy(qcol(key))


def holdout_split(units: DataFrame, unit: str, valid_share: float = 0.25, seed: int = 42) -> DataFrame:
    """Split distinct units into 'train' and exactly ``ceil(share * n)`` 'valid'."""
    distinct = units.select(unit).distinct()
    ranked = with_ordinal(
        distinct.withColumn("_h", seeded_hash(seed, "holdout", F.col(unit))), ["_h", unit], "_pos"
    )
    n = ranked.count()
    cut = ceil_div(int(round(valid_share * 1_000_000)) * n, 1_000_000)
    return ranked.select(
        unit, F.when(F.col("_pos") < F.lit(cut), F.lit("valid")).otherwise(F.lit("train")).alias("role")
    )


def kfold_assign(units: DataFrame, unit: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Random partition of distinct units into ``k`` folds of sizes differing by at most one.

    Units are put in seeded-hash order and fold = position mod k, so folds
    0..n%k-1 get one extra unit.
    """
    distinct = units.select(unit).distinct()
    ranked = with_ordinal(
        distinct.withColumn("_h", seeded_hash(seed, "kfold", F.col(unit))), ["_h", unit], "_pos"
    )
    return ranked.select(unit, (F.col("_pos") % F.lit(k)).cast("int").alias("fold"))


def stack_folds(assign: DataFrame, unit: str, fold: str = "fold") -> DataFrame:
    """For every fold f: its own pairs as 'test' and all other pairs as 'train'.

    ``assign`` holds (unit, fold) pairs; distinct pairs with non-null fold are
    used. Each pair is expanded once per fold value (a generator, not a join).
    """
    pairs = assign.select(unit, F.col(fold).alias("from_fold")).filter(
        F.col("from_fold").isNotNull()
    ).distinct()
    folds = sorted(r[0] for r in pairs.select("from_fold").distinct().collect())
    fold_values = F.array(*[F.lit(int(f)) for f in folds]) if folds else F.array().cast("array<int>")
    return pairs.select(
        F.explode(fold_values).alias("fold"), unit, "from_fold"
    ).select(
        "fold",
        F.when(F.col("fold") == F.col("from_fold"), F.lit("test")).otherwise(F.lit("train")).alias("role"),
        unit,
        "from_fold",
    )

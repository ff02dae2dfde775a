"""Per-series window statistics over (series key, order, value) tables.

A series can be very long (one run may hold a large share of all rows), so
neither operator puts a whole series in one task: point numbers come from
a distributed running count, block means are a grouped aggregate, and the
smoothing filter runs on fixed-size chunks of a series with a halo of
neighbouring points.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import join_small, ship_package, with_ordinal


def latest_points(df: DataFrame, key: str, order: str, value: str, stamp: str) -> DataFrame:
    """One point per (key, order): repeated rows count once; among differing
    rows the non-null value with the latest ``stamp`` wins (ties: larger value).
    """
    v = F.col(value)
    return df.groupBy(key, order).agg(
        F.max_by(v, F.when(v.isNotNull(), F.struct(F.col(stamp), v))).alias(value)
    )


def number_points(points: DataFrame, key: str, order: str, name: str = "point") -> DataFrame:
    """Number each series' points 1, 2, ... by ascending ``order``."""
    ranked = with_ordinal(points, [key, order], "_g")
    starts = ranked.groupBy(key).agg(F.min("_g").alias("_g0"))
    return join_small(ranked, starts, key).withColumn(
        name, F.col("_g") - F.col("_g0") + F.lit(1)
    ).drop("_g", "_g0")


def trailing_block_mean(numbered: DataFrame, key: str, order: str, value: str,
                        window: int = 100) -> DataFrame:
    """At every point k that is a multiple of ``window``, the mean of points
    k-window+1..k (null and NaN skipped; null if none).

    Consecutive blocks of ``window`` points are disjoint, so this is one
    grouped aggregate on (key, block) rather than a sliding window.
    """
    x = F.col(value)
    blocks = numbered.withColumn("_b", F.floor((F.col("point") - 1) / F.lit(window)))
    agg = blocks.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("point").alias("point"),
        F.max_by(F.col(order), F.col("point")).alias(order),
        F.avg(F.when(~F.isnan(x), x)).alias("mean_" + value),
    )
    return agg.filter(F.col("_n") == window).select(
        key, F.col("point").cast("long").alias("point"), F.col(order).cast("long").alias(order),
        F.col("mean_" + value),
    )


@lru_cache(maxsize=8)
def savgol_weights(window: int, degree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Least-squares polynomial smoothing weights.

    Returns (centre weights, head matrix, tail matrix): the centre weights
    give the fitted value at the middle of a full window; row r of the head
    matrix gives the value at place r of the first window and row r of the
    tail matrix the value at place half + 1 + r of the last window.
    Offsets are scaled to [-1, 1] for conditioning; fitted values do not
    depend on the scale.
    """
    half = window // 2
    x = np.arange(-half, half + 1, dtype=np.float64) / half
    vand = np.vander(x, degree + 1, increasing=True)
    hat = vand @ np.linalg.pinv(vand)
    return hat[half], hat[:half], hat[half + 1 :]


@dataclass
class SmoothResult:
    smoothed: DataFrame
    too_short: DataFrame


_SMOOTH_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("idx", T.LongType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("smoothed", T.DoubleType()),
    ]
)


def _smooth_chunk(window: int, degree: int, chunk: int):
    centre, head, tail = savgol_weights(window, degree)
    half = window // 2

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx")
        c = int(pdf["_c"].iloc[0])
        length = int(pdf["_len"].iloc[0])
        idx = pdf["idx"].to_numpy()
        y = pdf["value"].to_numpy(dtype=np.float64)
        first = int(idx[0])
        own_lo, own_hi = c * chunk, min((c + 1) * chunk, length)
        out = np.empty(own_hi - own_lo)
        inner_lo, inner_hi = max(own_lo, half), min(own_hi, length - half)
        if own_lo < half:
            upto = min(own_hi, half)
            out[: upto - own_lo] = head[own_lo:upto] @ y[:window]
        if inner_lo < inner_hi:
            span = y[inner_lo - half - first : inner_hi + half - first]
            windows = np.lib.stride_tricks.sliding_window_view(span, window)
            out[inner_lo - own_lo : inner_hi - own_lo] = windows @ centre
        if own_hi > length - half:
            start = max(own_lo, length - half)
            ends = tail[start - (length - half) : own_hi - (length - half)]
            out[start - own_lo :] = ends @ y[length - window - first : length - first]
        own = (idx >= own_lo) & (idx < own_hi)
        return pd.DataFrame({"key": pdf["key"].iloc[0], "idx": idx[own], "step": pdf["step"].to_numpy()[own],
                             "value": y[own], "smoothed": out})

    return run


def polynomial_smooth(
    points: DataFrame, key: str, order: str, value: str,
    window: int = 201, degree: int = 7, chunk: int = 20_000,
) -> SmoothResult:
    """Savitzky-Golay smoothing per series (window ``window``, degree ``degree``).

    Points with null or NaN value are removed first and the rest numbered
    0.. by ``order``. Interior points take the fitted polynomial of their
    centred window; the first and last ``window // 2`` points take the
    polynomial of the first or last full window. Series with fewer than
    ``window`` usable points, or none, are returned apart in ``too_short``. Each series is cut into
    chunks of ``chunk`` points and every chunk carries ``window - 1`` extra
    neighbours on each side, so one group holds at most
    ``chunk + 2 * (window - 1)`` points.
    """
    ship_package(points.sparkSession)
    x = F.col(value)
    kept = points.filter(x.isNotNull() & ~F.isnan(x))
    numbered = number_points(kept, key, order, "_p").withColumn("idx", F.col("_p") - 1).drop("_p")
    lengths = points.groupBy(key).agg(F.count_if(x.isNotNull() & ~F.isnan(x)).alias("_len"))
    too_short = lengths.filter(F.col("_len") < window).select(
        key, F.col("_len").alias("points")
    )
    long_enough = lengths.filter(F.col("_len") >= window)
    data = join_small(numbered, long_enough, key)
    halo = window - 1
    lo_chunk = F.floor((F.col("idx") - F.lit(halo)) / F.lit(chunk))
    hi_chunk = F.floor((F.col("idx") + F.lit(halo)) / F.lit(chunk))
    n_chunks = F.floor((F.col("_len") - 1) / F.lit(chunk))
    spread = data.withColumn(
        "_c",
        F.explode(F.sequence(F.greatest(lo_chunk, F.lit(0)).cast("long"),
                             F.least(hi_chunk, n_chunks).cast("long"))),
    )
    grouped = spread.select(
        F.col(key).cast("string").alias("key"), "idx", F.col(order).cast("long").alias("step"),
        F.col(value).alias("value"), "_c", "_len"
    )
    smoothed = grouped.groupBy("key", "_c").applyInPandas(
        _smooth_chunk(window, degree, chunk), _SMOOTH_SCHEMA
    )
    result = smoothed.select(F.col("key").alias(key), F.col("idx").alias("point"), F.col("step").alias(order),
                             F.col("value").alias(value), "smoothed")
    return SmoothResult(result, too_short)

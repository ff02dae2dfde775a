"""The moments pass: counts, means and centred cross-products of many columns.

One Arrow batch pass sums the cross-products of the values, per partition and
optional group, and notes the smallest and largest value of each column. It emits
one small row per cell of these arrays, and a grouped aggregate merges the
partitions. Values are taken relative to a typical row, so that little precision
is lost; which row that is doesn't matter otherwise.
The result is p x p per group whatever the row count, and it feeds
covariances, correlations, least squares and the elastic-net path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import qcol, ship_package


@dataclass
class Moments:
    """Centred statistics of ``columns`` over ``n`` rows."""

    columns: list[str]
    n: int
    mean: np.ndarray
    cross: np.ndarray  # sum over rows of (x - mean)(x - mean)^T
    low: np.ndarray
    high: np.ndarray

    def covariance(self, ddof: int = 1) -> np.ndarray:
        return self.cross / max(self.n - ddof, 1)

    def constant(self) -> np.ndarray:
        return self.low == self.high

    def correlation(self) -> np.ndarray:
        """Pearson correlation; 0 where a column is constant or n < 2."""
        p = len(self.columns)
        if self.n < 2:
            return np.zeros((p, p))
        d = np.sqrt(np.clip(np.diag(self.cross), 0.0, None))
        denom = np.outer(d, d)
        with np.errstate(divide="ignore", invalid="ignore"):
            r = np.where(denom > 0, self.cross / denom, 0.0)
        const = self.constant()
        r[const, :] = 0.0
        r[:, const] = 0.0
        return np.clip(r, -1.0, 1.0)


def merge_moments(parts: list[Moments]) -> Moments:
    """The moments of all parts' rows together."""
    n = sum(m.n for m in parts)
    mean = sum(m.n * m.mean for m in parts) / n
    cross = sum(m.cross + m.n * np.outer(m.mean - mean, m.mean - mean) for m in parts)
    return Moments(parts[0].columns, n, mean, cross, np.min([m.low for m in parts], axis=0),
                   np.max([m.high for m in parts], axis=0))


# So many rows, any ones, tell what values are typical.
TYPICAL_ROWS = 100

_CELL_SCHEMA = T.StructType(
    [
        T.StructField("g", T.StringType()),
        T.StructField("cell", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _cross_kernel(shift: np.ndarray, cols: list[str], group: str | None):
    p = len(cols)

    def run(batches):
        acc: dict[str, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack(
                [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in cols]
            ) - shift
            if group is None:
                keys = {"": slice(None)}
            else:
                g = np.asarray(batch.column(group).to_pylist(), dtype=object).astype(str)
                keys = {k: g == k for k in np.unique(g)}
            for k, sel in keys.items():
                xs = x[sel]
                if not len(xs):
                    continue
                part = np.concatenate([[xs.shape[0]], xs.sum(axis=0), (xs.T @ xs).ravel(), xs.min(axis=0), xs.max(axis=0)])
                if k in acc:
                    old, part[:-2 * p] = acc[k], acc[k][:-2 * p] + part[:-2 * p]
                    part[-2 * p : -p] = np.minimum(old[-2 * p : -p], part[-2 * p : -p])
                    part[-p:] = np.maximum(old[-p:], part[-p:])
                acc[k] = part
        for k, vals in acc.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k] * len(vals), pa.string()),
                    pa.array(np.arange(len(vals), dtype=np.int32)),
                    pa.array(vals),
                ],
                names=["g", "cell", "value"],
            )

    return run


def moments(df: DataFrame, columns: list[str], group: str | None = None) -> dict[str, Moments]:
    """Per group (``''`` without a group) the ``Moments`` of ``columns``.

    Rows must be complete in ``columns`` (filter them first). Group values are
    compared as strings.
    """
    ship_package(df.sparkSession)
    p = len(columns)
    data = df.select(*[qcol(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)],
                     *([F.col(group).cast("string").alias("_g")] if group else []))
    typical = np.array(data.limit(TYPICAL_ROWS).select(*[f"c{i}" for i in range(p)]).collect(), dtype=np.float64)
    if not len(typical):
        return {}
    shift = np.median(typical, axis=0)
    cells = data.mapInArrow(
        _cross_kernel(shift, [f"c{i}" for i in range(p)], "_g" if group else None), _CELL_SCHEMA
    )
    sums = 1 + p + p * p
    merged = F.when(F.col("cell") < sums, F.sum("value")).when(F.col("cell") < sums + p, F.min("value"))
    vec: dict[str, np.ndarray] = {}
    for r in cells.groupBy("g", "cell").agg(merged.otherwise(F.max("value")).alias("value")).collect():
        vec.setdefault(r["g"], np.zeros(sums + 2 * p))[r["cell"]] = r["value"]
    out: dict[str, Moments] = {}
    for g, v in sorted(vec.items()):
        n = int(round(v[0]))
        s1 = v[1 : 1 + p]
        mean = shift + s1 / n
        cross = v[1 + p : sums].reshape(p, p) - np.outer(s1, s1) / n
        out[g] = Moments(list(columns), n, mean, (cross + cross.T) / 2.0, shift + v[sums : sums + p], shift + v[sums + p :])
    return out


def moments_of(df: DataFrame, columns: list[str]) -> Moments | None:
    return moments(df, columns).get("")

"""Models recover planted signal; the encoder's held-out loss falls."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rowfuse.operators.sampling import kfold_assign
from rowfuse.operators.stats import probit


class Identity:
    """Preparation that passes the features through (the data is already scaled)."""

    features = ["a", "b", "c"]

    def transform(self, df):
        return df


def planted(spark, n=400, seed=0, nonlinear=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    if nonlinear:
        y = (x[:, 0] ** 2 + x[:, 1] ** 2 < 1.2).astype(int)
    else:
        y = (rng.random(n) < 1 / (1 + np.exp(-(2.0 * x[:, 0] - 1.5 * x[:, 1])))).astype(int)
    rows = [(f"r{i}", *map(float, x[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "rid string, a double, b double, c double, label int")


def test_probit_recovers_coefficients(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 2))
    z = 0.3 + 0.8 * x[:, 0] - 0.5 * x[:, 1]
    from math import erf
    p = 0.5 * (1 + np.vectorize(erf)(z / np.sqrt(2)))
    y = (rng.random(3000) < p).astype(int)
    df = spark.createDataFrame([(*map(float, x[i]), int(y[i])) for i in range(3000)], "a double, b double, y int")
    est = {r["term"]: r["estimate"] for r in probit(df, ["a", "b"], "y").collect()}
    assert est["const"] == pytest.approx(0.3, abs=0.1)
    assert est["a"] == pytest.approx(0.8, abs=0.1)
    assert est["b"] == pytest.approx(-0.5, abs=0.1)

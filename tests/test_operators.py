"""Small worked cases and properties of the row, feature, sampling and statistics operators."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowfuse.functions.scalar import guarded_log, parse_top_coded, spend_flags, split_pair
from rowfuse.operators.aggregates import pooled_variance
from rowfuse.operators.cleaning import drop_nonfinite_rows
from rowfuse.operators.features import fit_dummy_encoding, standardize
from rowfuse.operators.metrics import auc_by_group
from rowfuse.operators.moments import moments_of
from rowfuse.operators.sampling import holdout_split, kfold_assign, sample_one_per_group
from rowfuse.operators.series import polynomial_smooth, savgol_weights
from rowfuse.operators.stats import l1_logistic, ols_from_moments


def test_drop_nonfinite(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("inf"),), (None,)], "x double")
    assert [r.x for r in drop_nonfinite_rows(df).collect()] == [1.0]


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = standardize(df, ["a", "b"]).orderBy("a").collect()
    assert [r.a for r in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r.b for r in out] == [0.0, 0.0, 0.0]


def test_dummy_levels_sort_numerically(spark):
    df = spark.createDataFrame([(2,), (10,), (3,), (None,)], "site int")
    enc = fit_dummy_encoding(df, ["site"])
    assert enc.dummy_names() == ["site_3", "site_10"]
    rows = enc.transform(df).collect()
    assert [tuple(r) for r in rows][-1] == (0.0, 0.0)


def test_spend_flags_and_logs(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 0.0), (10.0, 4.0), (float("nan"), 1.0)], "t double, p double")
    flags = spend_flags("t", "p")
    out = df.select(*[e.alias(n) for n, e in flags.items()]).collect()
    assert [tuple(r) for r in out] == [(0, 0, 0), (1, 0, 1), (1, 1, 0), (0, 0, 0)]
    logs = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "x double").select(guarded_log("x").alias("y"))
    assert [r.y for r in logs.collect()] == pytest.approx([0.0, math.log(0.5), 0.0])


def test_split_pair_flags_malformed(spark):
    # Made-up readings, some deliberately malformed.
    df = spark.createDataFrame([("120/80",), (" 128/ 84 ",), ("130-85",), (None,)], "bp string")
    parts = split_pair("bp")
    out = [tuple(r) for r in df.select(parts["first"], parts["second"], parts["malformed"]).collect()]
    assert out == [(120, 80, False), (None, None, True), (None, None, True), (None, None, False)]


def test_top_coded_label_and_error(spark):
    df = spark.createDataFrame([("12",), ("17.17+ yrs",), ("",)], "e string")
    p = parse_top_coded("e", "17.17+ yrs", 17, 17)
    assert [tuple(r) for r in df.select(p["years"], p["top_coded"]).collect()] == [
        (12, False), (17, True), (None, None)]
    bad = spark.createDataFrame([("twelve",)], "e string")
    with pytest.raises(Exception):
        bad.select(parse_top_coded("e", "17.17+ yrs", 17, 17)["years"]).collect()


def test_fold_and_holdout_sizes(spark):
    units = spark.createDataFrame([(f"p{i}",) for i in range(12)] + [("p0",)], "u string")
    folds = kfold_assign(units, "u", 5, 42).groupBy("fold").count().collect()
    assert sorted(r["count"] for r in folds) == [2, 2, 2, 3, 3]
    assert sorted(r["fold"] for r in folds if r["count"] == 3) == [0, 1]
    ten = spark.createDataFrame([(i,) for i in range(10)], "u long")
    roles = holdout_split(ten, "u", 0.25, 42).groupBy("role").count().collect()
    assert {r["role"]: r["count"] for r in roles} == {"train": 7, "valid": 3}


def test_seeded_draws_survive_repartitioning(spark):
    units = spark.createDataFrame([(i,) for i in range(200)], "u long")
    a = {r["u"]: r["fold"] for r in kfold_assign(units, "u").collect()}
    b = {r["u"]: r["fold"] for r in kfold_assign(units.repartition(7), "u").collect()}
    assert a == b
    rows = spark.createDataFrame([(i % 20, i) for i in range(200)], "k long, v long")
    p1 = [tuple(r) for r in sample_one_per_group(rows, "k").collect()]
    p2 = [tuple(r) for r in sample_one_per_group(rows.repartition(5), "k").collect()]
    assert p1 == p2 and len(p1) == 20 and all(v % 20 == k for k, v in p1)


def test_moments_and_pooled_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, y double")
    mom = moments_of(df, ["x", "y"])
    cov = mom.covariance()
    assert cov[0, 0] == pytest.approx(1.0) and cov[1, 1] == pytest.approx(6.333333, abs=1e-6)
    assert cov[0, 1] == pytest.approx(2.5)
    pv = pooled_variance(df, ["x", "y"]).first()
    assert pv["pooled_variance"] == pytest.approx(3.805556, abs=1e-6)


def test_ols_worked_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, y double")
    fit = ols_from_moments(moments_of(df, ["x", "y"]), ["x"], "y")
    assert fit.estimate == pytest.approx([-0.666667, 2.5], abs=1e-6)
    assert fit.std_error[1] == pytest.approx(0.288675, abs=1e-6)
    assert 1 - fit.sse / fit.sst == pytest.approx(0.986842, abs=1e-6)


def test_ols_matches_lstsq_and_minimum_norm(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1]])          # collinear column
    y = 1.0 + x @ np.array([0.5, -1.0, 2.0, 0.0]) + rng.normal(size=60)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    fit = ols_from_moments(moments_of(df, list("abcd") + ["y"]), list("abcd"), "y")
    design = np.column_stack([np.ones(60), x])
    want = np.linalg.pinv(design) @ y
    assert fit.rank == 4
    assert fit.estimate == pytest.approx(want, abs=1e-6)


def test_l1_logistic_optimality(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.5 + x @ np.array([1.5, 0.0, -1.0]))))).astype(float)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(v),) for r, v in zip(x, y)],
                               "a double, b double, c double, y double")
    w, _, _, _ = l1_logistic(df, ["a", "b", "c"], "y", c=1.0)
    design = np.column_stack([np.ones(300), x])
    p = 1 / (1 + np.exp(-(design @ np.array(w))))
    grad = design.T @ (p - y)
    for g, wv in zip(grad, w):
        if abs(wv) > 1e-8:
            assert g == pytest.approx(-np.sign(wv), abs=1e-4)   # stationarity with |w| penalty
        else:
            assert abs(g) <= 1 + 1e-4


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    auc = auc_by_group(df.withColumn("g", F.lit(1)), ["g"]).first()["auc"]
    assert auc == pytest.approx(0.875)


def test_savgol_weights_and_edges(spark):
    centre, head, tail = savgol_weights(5, 2)
    assert centre == pytest.approx(np.array([-3, 12, 17, 12, -3]) / 35)
    rng = np.random.default_rng(1)
    y = np.cumsum(rng.normal(size=30))
    df = spark.createDataFrame([("r", i, float(v)) for i, v in enumerate(y)], "run string, step long, v double")
    res = polynomial_smooth(df, "run", "step", "v", window=7, degree=2, chunk=8)
    got = {r["point"]: r["smoothed"] for r in res.smoothed.collect()}
    for i in range(30):
        lo = min(max(i - 3, 0), 30 - 7)
        coef = np.polyfit(np.arange(lo, lo + 7), y[lo : lo + 7], 2)
        assert got[i] == pytest.approx(np.polyval(coef, i), abs=1e-8)
    short = spark.createDataFrame([("s", i, 1.0) for i in range(5)], "run string, step long, v double")
    assert polynomial_smooth(short, "run", "step", "v", 7, 2).too_short.count() == 1


def test_ordinal_survives_coalesce(spark):
    # Positions must not depend on how later steps group partitions into tasks.
    from rowfuse.core import with_ordinal

    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("k"))
    ranked = with_ordinal(df, ["k"], name="pos", partitions=8)
    for frame in (ranked, ranked.coalesce(1), ranked.coalesce(3)):
        rows = frame.collect()
        assert all(r["pos"] == r["k"] for r in rows)
        assert len(rows) == 2000

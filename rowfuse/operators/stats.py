"""Regression with inference: least squares, probit and L1 logistic.

Least squares is solved from the moments pass (one scan, p x p result), so
any number of rows costs one job and many targets can share the scan. The
probit uses MLlib's generalised linear regression (IRLS over the rows); the
L1 logistic model runs proximal Newton steps whose gradient and Hessian
are one Spark pass each.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..core import qcol, ship_package
from .distributions import f_sf, t_quantile, t_two_sided_p
from .moments import Moments, moments_of

OLS_SCHEMA = (
    "term string, estimate double, std_error double, t double, p_value double, ci_low double, "
    "ci_high double, half_width double, n bigint, df_resid bigint, r2 double, f_stat double, "
    "f_p_value double"
)


@dataclass
class OlsFit:
    terms: list[str]
    estimate: np.ndarray
    std_error: np.ndarray
    n: int
    rank: int
    sse: float
    sst: float

    @property
    def df_resid(self) -> int:
        return self.n - self.rank


def ols_from_moments(mom: Moments, features: list[str], target: str, rcond: float = 1e-12) -> OlsFit | None:
    """Least squares with an intercept from precomputed moments.

    The minimum-norm solution of the design [1, X] comes from the
    pseudo-inverse of its Gram matrix, with the rank taken from the
    eigenvalues above ``rcond`` times the largest; standard errors are
    classical with ``n - rank`` residual degrees of freedom.
    """
    if mom is None or mom.n == 0:
        return None
    idx = {c: i for i, c in enumerate(mom.columns)}
    fx = [idx[c] for c in features]
    iy = idx[target]
    n = mom.n
    mu_x = mom.mean[fx]
    mu_y = mom.mean[iy]
    cxx = mom.cross[np.ix_(fx, fx)]
    cxy = mom.cross[fx, iy]
    cyy = mom.cross[iy, iy]
    p = len(features)
    gram = np.empty((p + 1, p + 1))
    gram[0, 0] = n
    gram[0, 1:] = gram[1:, 0] = n * mu_x
    gram[1:, 1:] = cxx + n * np.outer(mu_x, mu_x)
    xty = np.concatenate([[n * mu_y], cxy + n * mu_x * mu_y])
    # The rank comes from the column-scaled Gram matrix (well conditioned);
    # the pseudo-inverse itself is taken in the original units, so the
    # solution is the minimum-norm one of the design as given.
    scale = np.sqrt(np.clip(np.diag(gram), 1e-300, None))
    ws = np.linalg.eigvalsh(gram / np.outer(scale, scale))
    rank = int((ws > rcond * ws.max()).sum())
    w, v = np.linalg.eigh(gram)
    top = np.argsort(w)[::-1][:rank]
    pinv = (v[:, top] / w[top]) @ v[:, top].T
    beta = pinv @ xty
    slopes = beta[1:]
    sse = float(cyy - 2.0 * slopes @ cxy + slopes @ cxx @ slopes)
    sse = max(sse, 0.0)
    df_resid = n - rank
    sigma2 = sse / df_resid if df_resid > 0 else float("nan")
    se = np.sqrt(np.clip(np.diag(pinv), 0.0, None) * sigma2)
    return OlsFit(["const"] + list(features), beta, se, n, rank, sse, float(cyy))


def ols_table(spark: SparkSession, fit: OlsFit | None, terms: list[str]) -> DataFrame:
    """One row per term with full classical inference (nulls when there is no fit)."""
    rows = []
    if fit is None:
        for t in terms:
            rows.append((t, None, None, None, None, None, None, None, 0, None, None, None, None))
        return spark.createDataFrame(rows, OLS_SCHEMA)
    df_r = fit.df_resid
    q = t_quantile(0.975, df_r) if df_r > 0 else float("nan")
    r2 = 1.0 - fit.sse / fit.sst if fit.sst > 0 else float("nan")
    df_m = fit.rank - 1
    if df_m > 0 and df_r > 0 and fit.sse > 0:
        f_stat = ((fit.sst - fit.sse) / df_m) / (fit.sse / df_r)
        f_p = f_sf(f_stat, df_m, df_r)
    else:
        f_stat, f_p = float("nan"), float("nan")
    for t, b, s in zip(fit.terms, fit.estimate, fit.std_error):
        tv = b / s if s > 0 else float("nan")
        pv = t_two_sided_p(tv, df_r) if df_r > 0 else float("nan")
        hw = q * s
        rows.append((t, float(b), float(s), float(tv), float(pv), float(b - hw), float(b + hw),
                     float(hw), int(fit.n), int(df_r), float(r2), float(f_stat), float(f_p)))
    return spark.createDataFrame(rows, OLS_SCHEMA)


def ols(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Least squares of ``target`` on ``features`` with an intercept, full inference.

    ``df`` must hold complete rows (filter non-finite values first).
    """
    mom = moments_of(df.select(*features, target), features + [target])
    fit = ols_from_moments(mom, features, target)
    return ols_table(df.sparkSession, fit, ["const"] + list(features))


def _assembled(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def design_rank(df: DataFrame, features: list[str], rcond: float = 1e-12) -> tuple[int, int]:
    """(rank of the design [1, X], rows) from the moments pass."""
    mom = moments_of(df.select(*features), features)
    if mom is None:
        return 0, 0
    n, mu = mom.n, mom.mean
    gram = np.empty((len(features) + 1, len(features) + 1))
    gram[0, 0] = n
    gram[0, 1:] = gram[1:, 0] = n * mu
    gram[1:, 1:] = mom.cross + n * np.outer(mu, mu)
    scale = np.sqrt(np.clip(np.diag(gram), 1e-300, None))
    w = np.linalg.eigvalsh(gram / np.outer(scale, scale))
    return int((w > rcond * w.max()).sum()), n


PROBIT_SCHEMA = "term string, estimate double, std_error double, n bigint"


def probit(df: DataFrame, features: list[str], label: str, max_iter: int = 100) -> DataFrame:
    """Maximum-likelihood probit with an intercept (IRLS in MLlib).

    Standard errors come from the inverse expected information at the
    estimate. A singular design or a perfectly separated label fails.
    """
    n = df.count()
    rank, _ = design_rank(df, features)
    if n == 0 or rank < len(features) + 1:
        raise ValueError("probit design is empty or singular")
    pos = df.filter(F.col(label) == 1).count()
    if pos in (0, n):
        raise ValueError("probit label has a single class")
    glr = GeneralizedLinearRegression(
        family="binomial", link="probit", fitIntercept=True, maxIter=max_iter, tol=1e-10,
        featuresCol="features", labelCol="_y",
    )
    model = glr.fit(_assembled(df.withColumn("_y", F.col(label).cast("double")), features))
    coefs = list(model.coefficients) + [model.intercept]
    # With perfect separation every fitted probability goes to 0 or 1, and the deviance to 0.
    if any(abs(c) > 1e6 or math.isnan(c) for c in coefs) or model.summary.deviance < 1e-4 * n:
        raise ValueError("probit did not converge (perfect separation?)")
    se = model.summary.coefficientStandardErrors  # slopes then intercept
    terms = list(features) + ["const"]
    rows = [(t, float(c), float(s), int(n)) for t, c, s in zip(terms, coefs, se)]
    rows = [rows[-1]] + rows[:-1]
    return df.sparkSession.createDataFrame(rows, PROBIT_SCHEMA)


_GLM_SCHEMA = T.StructType(
    [T.StructField("cell", T.IntegerType()), T.StructField("value", T.DoubleType())]
)


def _logistic_kernel(w: np.ndarray, features: list[str], label: str, with_const: bool):
    def run(batches):
        acc = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            cols = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in features]
            x = np.column_stack(([np.ones(batch.num_rows)] if with_const else []) + cols)
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.float64)
            z = x @ w
            p = 1.0 / (1.0 + np.exp(-z))
            loss = np.sum(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z))))
            g = x.T @ (p - y)
            h = (x * (p * (1 - p))[:, None]).T @ x
            part = np.concatenate([[loss], g, h.ravel()])
            acc = part if acc is None else acc + part
        if acc is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(acc), dtype=np.int32)), pa.array(acc)], names=["cell", "value"]
            )

    return run


def _logistic_pass(data: DataFrame, w: np.ndarray, features: list[str], label: str, with_const: bool):
    k = len(w)
    cells = data.mapInArrow(_logistic_kernel(w, features, label, with_const), _GLM_SCHEMA)
    vec = np.zeros(1 + k + k * k)
    for r in cells.groupBy("cell").agg(F.sum("value").alias("v")).collect():
        vec[r["cell"]] = r["v"]
    return vec[0], vec[1 : 1 + k], vec[1 + k :].reshape(k, k)


def _l1_quadratic(g, h, w, lam, penalized, sweeps=500, tol=1e-12):
    """min_d g.d + d'Hd/2 + lam * sum_{penalized} |w + d| by coordinate descent."""
    k = len(w)
    d = np.zeros(k)
    hd = np.zeros(k)
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(k):
            if h[j, j] <= 0:
                continue
            grad_j = g[j] + hd[j] - h[j, j] * d[j]
            if penalized[j]:
                # minimise over u = w_j + d_j:  h_jj/2 (u - w_j)^2 + grad_j (u - w_j) + lam |u|
                z = w[j] - grad_j / h[j, j]
                u = np.sign(z) * max(abs(z) - lam / h[j, j], 0.0)
            else:
                u = w[j] - grad_j / h[j, j]
            new_d = u - w[j]
            delta = new_d - d[j]
            if delta != 0.0:
                hd += h[:, j] * delta
                d[j] = new_d
                biggest = max(biggest, abs(delta))
        if biggest < tol:
            break
    return d


def l1_logistic(
    df: DataFrame, features: list[str], label: str, c: float = 1.0,
    penalize_intercept: bool = True, max_iter: int = 100, tol: float = 1e-9,
):
    """L1 logistic regression minimising ``sum |w| + C * sum log loss``.

    Proximal Newton iterations: each one is a single Spark pass that sums
    the log loss, gradient and Hessian over the rows (an Arrow batch kernel
    and a grouped sum), then the L1-penalised quadratic model is minimised
    on the small (p+1) x (p+1) system by coordinate descent, with a
    backtracking line search on the exact objective. With
    ``penalize_intercept`` the intercept carries the same penalty as the
    slopes. Returns (coefficients, terms, fitted DataFrame with ``score``, n).
    """
    ship_package(df.sparkSession)
    names = [f"_x{i}" for i in range(len(features))]
    data = df.select(*[qcol(c).cast("double").alias(nm) for c, nm in zip(features, names)],
                     qcol(label).cast("double").alias("_y")).persist()
    n = data.count()
    k = len(features) + 1
    lam = 1.0 / c
    penalized = np.array([penalize_intercept] + [True] * len(features))
    w = np.zeros(k)

    def objective(loss, w_):
        return loss + lam * np.sum(np.abs(w_[penalized]))

    loss, g, h = _logistic_pass(data, w, names, "_y", True)
    current = objective(loss, w)
    for _ in range(max_iter):
        d = _l1_quadratic(g, h, w, lam, penalized)
        if np.max(np.abs(d)) < tol:
            break
        step = 1.0
        while True:
            cand = w + step * d
            loss_c, g_c, h_c = _logistic_pass(data, cand, names, "_y", True)
            value = objective(loss_c, cand)
            if value <= current + 1e-12 * abs(current) or step < 1e-6:
                break
            step *= 0.5
        improvement = current - value
        w, current, g, h = cand, value, g_c, h_c
        if np.max(np.abs(step * d)) < tol or improvement < tol * max(1.0, abs(current)):
            break
    data.unpersist()
    z = F.lit(float(w[0]))
    for col, wv in zip(features, w[1:]):
        z = z + qcol(col).cast("double") * F.lit(float(wv))
    scored = df.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
    return [float(v) for v in w], ["const"] + list(features), scored, n

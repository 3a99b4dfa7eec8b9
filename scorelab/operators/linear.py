"""Ordinary least squares from distributed cross-products.

Two aggregation passes over the rows build the centred cross-product
matrix (p x p, p = number of features); only that small matrix reaches the
driver, where NumPy solves it.  Rank deficiency is handled exactly: the
rank and null space come from an eigen-decomposition of the
correlation-scaled matrix, and the solution is projected onto the
minimum-norm point of all least-squares solutions of the full design
``[1, X]`` -- the same answer as the pseudo-inverse of the design.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.operators.cleaning import q
from scorelab.session import ship_package

INTERCEPT = "const"


@dataclass
class OlsFit:
    """A fitted linear model: coefficients by term, with the data summary."""

    features: list[str]
    target: str
    coef: dict[str, float]
    intercept: float
    n: int
    rank: int
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    standardized: bool = False

    def design_column(self, name: str) -> Column:
        """The feature as the model sees it (standardised when fitted so)."""
        x = q(name).cast("double")
        if not self.standardized:
            return x
        s = self.scales[name]
        if s == 0.0:
            return F.lit(0.0)
        return (x - F.lit(self.means[name])) / F.lit(s)

    def prediction(self) -> Column:
        """Intercept plus the sum of coefficient times feature."""
        expr = F.lit(self.intercept)
        for f in self.features:
            expr = expr + F.lit(self.coef[f]) * self.design_column(f)
        return expr


def standardized_column(name: str, mean: float, scale: float) -> Column:
    """(x - mean) / population deviation; a constant feature becomes 0."""
    if scale == 0.0:
        return F.lit(0.0)
    return (q(name).cast("double") - F.lit(mean)) / F.lit(scale)


def complete_rows(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    cols = list(features) + [target]
    return df.select(*[q(c).cast("double").alias(c) for c in cols]).na.drop()


def ols_fit(df: DataFrame, features: Sequence[str], target: str, standardize: bool = False,
            tol: float = 1e-10) -> OlsFit:
    """Least squares of ``target`` on ``features`` with an intercept.

    Rows with a NULL in any used column are left out.  A first aggregation
    gives the means, a second the sums of centred cross-products (plain sums,
    which Spark compiles into one tight loop).  With ``standardize`` each
    feature is scaled to (x - mean) / population deviation, which only
    rescales the cross-products.
    """
    features = list(features)
    p = len(features)
    cols = features + [target]
    rows = complete_rows(df, features, target)
    first = rows.agg(F.count(F.lit(1)).alias("n"),
                     *[F.avg(q(c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = int(first["n"])
    if n == 0:
        raise ValueError("no complete rows to fit")
    mall = [float(first[f"m{i}"]) for i in range(p + 1)]
    centred = [q(c) - F.lit(mall[i]) for i, c in enumerate(cols)]
    second = rows.agg(*[F.sum(centred[i] * centred[j]).alias(f"c_{i}_{j}")
                        for i in range(p + 1) for j in range(i, p + 1)]).first()
    full = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            full[i, j] = full[j, i] = float(second[f"c_{i}_{j}"])
    return solve(features, target, n, np.array(mall), full, standardize, tol)


def solve(features: list[str], target: str, n: int, mall: np.ndarray, full: np.ndarray,
          standardize: bool = False, tol: float = 1e-10) -> OlsFit:
    """The least-squares fit from the means and centred cross-products of the
    features and, last, the target."""
    p = len(features)
    means = np.array(mall[:p], dtype=float)
    ybar = mall[p]
    cxx, cxy = full[:p, :p], full[:p, p]
    scales = np.sqrt(np.maximum(np.diag(cxx), 0.0) / n)
    if standardize:
        inv = np.where(scales > 0, 1.0 / np.where(scales > 0, scales, 1.0), 0.0)
        cxx = cxx * np.outer(inv, inv)
        cxy = cxy * inv

    beta, null_basis = _min_norm_solve(cxx, cxy, tol)
    mvec = np.zeros(p) if standardize else means
    intercept = ybar - float(mvec @ beta)
    nullity = null_basis.shape[1]
    if nullity:
        # Null directions of the full design [1, X]: (-m'v, v).
        full_null = np.vstack([-(mvec @ null_basis)[None, :], null_basis])
        qmat, _ = np.linalg.qr(full_null)
        w = np.concatenate([[intercept], beta])
        w = w - qmat @ (qmat.T @ w)
        intercept, beta = float(w[0]), w[1:]
    return OlsFit(features=features, target=target,
                  coef={f: float(beta[i]) for i, f in enumerate(features)},
                  intercept=float(intercept), n=n, rank=1 + p - nullity,
                  means={f: float(means[i]) for i, f in enumerate(features)},
                  scales={f: float(scales[i]) for i, f in enumerate(features)},
                  standardized=standardize)


def cross_products(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """What least squares need to know of each group: n, means and products.

    ``products`` holds the sums of centred cross-products of the columns, row by row
    from the diagonal on.  Rows with a null in any column are left out.  There are few
    groups, such as months.  Each task adds up its own rows, and a second step the
    sums of all tasks; merged_products adds groups up.
    """
    ship_package(df.sparkSession)
    rows = df.select(by, *[q(c).cast("double").alias(c) for c in columns]).na.drop()
    schema = f"`{by}` {dict(rows.dtypes)[by]}, n long, means array<double>, products array<double>"
    upper = np.triu_indices(len(columns))

    def table(groups: dict) -> pa.Table:
        found = [(key, n, means.tolist(), full[upper].tolist()) for key, (n, means, full) in groups.items()]
        return pa.table(dict(zip([by, "n", "means", "products"], map(list, zip(*found)), strict=True)))

    def sums_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = {}
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]])
            keys = batch.column(0).dictionary_encode()
            codes = keys.indices.to_numpy()
            for code, key in enumerate(keys.dictionary.to_pylist()):
                own = values[codes == code]
                means = own.mean(axis=0)
                new = len(own), means, (own - means).T @ (own - means)
                groups[key] = merged_products([groups[key], new]) if key in groups else new
        if groups:
            yield from table(groups).to_batches()

    def sums_of_group(tasks: pa.Table) -> pa.Table:
        groups = []
        for r in tasks.to_pylist():
            full = np.zeros((len(columns), len(columns)))
            full[upper] = r["products"]
            groups.append((r["n"], np.array(r["means"]), full))
        return table({tasks[by][0].as_py(): merged_products(groups)})

    return rows.mapInArrow(sums_of_task, schema).groupBy(by).applyInArrow(sums_of_group, schema)


def merged_products(groups: Sequence[tuple[int, np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray, np.ndarray]:
    """n, means and centred cross-products (as a matrix) of all rows of several groups."""
    n = sum(g[0] for g in groups)
    means = sum(g[0] * g[1] for g in groups) / n
    return n, means, sum(c + k * np.outer(m - means, m - means) for k, m, c in groups)


def r2_from_products(fit: OlsFit, means: np.ndarray, full: np.ndarray) -> float | None:
    """R squared of a fit that isn't standardised, on the rows behind the cross-products."""
    weights = np.array([*(-fit.coef[f] for f in fit.features), 1.0])  # residual = target - features * coef
    off = float(means @ weights) - fit.intercept
    total = float(full[-1, -1])
    return 1.0 - (float(weights @ full @ weights) + fit.n * off * off) / total if total > 0 else None


def _min_norm_solve(cxx: np.ndarray, cxy: np.ndarray, tol: float):
    """A least-squares solution of cxx b = cxy and an orthonormal null basis.

    The matrix is scaled to unit diagonal first, so the rank decision does
    not depend on the units of the features.
    """
    p = cxx.shape[0]
    if p == 0:
        return np.zeros(0), np.zeros((0, 0))
    diag = np.diag(cxx).copy()
    d = np.where(diag > 0, np.sqrt(np.where(diag > 0, diag, 1.0)), 1.0)
    scaled = cxx / np.outer(d, d)
    vals, vecs = np.linalg.eigh(scaled)
    top = max(float(vals.max()), 0.0)
    keep = vals > tol * max(top, 1e-300) if top > 0 else np.zeros_like(vals, dtype=bool)
    inv = np.zeros_like(vals)
    inv[keep] = 1.0 / vals[keep]
    pinv_scaled = (vecs * inv) @ vecs.T
    beta = (pinv_scaled @ (cxy / d)) / d
    null_scaled = vecs[:, ~keep]
    null_orig = null_scaled / d[:, None]
    if null_orig.shape[1]:
        null_orig, _ = np.linalg.qr(null_orig)
    # Project beta onto the minimum-norm point in original units.
    if null_orig.shape[1]:
        beta = beta - null_orig @ (null_orig.T @ beta)
    return beta, null_orig


def coefficient_table(df: DataFrame, fit: OlsFit, include_intercept: bool = True) -> DataFrame:
    """One row per term: term and coef (the intercept is named ``const``)."""
    rows = ([(INTERCEPT, fit.intercept)] if include_intercept else []) + \
        [(f, fit.coef[f]) for f in fit.features]
    return df.sparkSession.createDataFrame(rows, "term string, coef double")


def ols_predict(df: DataFrame, fit: OlsFit, fitted: str = "fitted",
                residual: str | None = "residual") -> DataFrame:
    """Fitted value (and residual = target - fitted) for every row."""
    out = df.withColumn(fitted, fit.prediction())
    if residual:
        out = out.withColumn(residual, q(fit.target).cast("double") - F.col(fitted))
    return out


def ols_diagnostics(df: DataFrame, fit: OlsFit, rank_name: str = "n_params") -> DataFrame:
    """In-sample n, rank, R squared, adjusted R squared, MAE and RMSE."""
    rows = complete_rows(df, fit.features, fit.target)
    pred = ols_predict(rows, fit, "_fit", "_res")
    y = q(fit.target)
    agg = pred.agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.col("_res") * F.col("_res")).alias("_sse"),
                   F.var_pop(y).alias("_vy"),
                   F.avg(F.abs(F.col("_res"))).alias("mae"),
                   F.sqrt(F.avg(F.col("_res") * F.col("_res"))).alias("rmse"))
    sst = F.col("_vy") * F.col("n")
    r2 = F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(sst > 0, sst))
    rank = F.lit(fit.rank)
    adj = F.when(F.col("n") != rank,
                 F.lit(1.0) - (F.lit(1.0) - r2) * (F.col("n") - 1) / (F.col("n") - rank))
    return agg.select(F.col("n").cast("long").alias("n"), rank.cast("int").alias(rank_name),
                      r2.alias("r2"), adj.alias("adj_r2"), "mae", "rmse")


def ranked_coefficients(df: DataFrame, fit: OlsFit) -> DataFrame:
    """Every term with its direction and its rank by absolute size among the
    non-intercept terms (ties by term name; NULL for the intercept)."""
    from pyspark.sql import Window

    coefs = coefficient_table(df, fit)
    direction = (F.when(F.col("coef") > 0, "increase").when(F.col("coef") < 0, "decrease")
                 .otherwise("none"))
    # One row per term: a tiny table.
    rank = F.row_number().over(Window.partitionBy(F.col("term") == INTERCEPT)
                               .orderBy(F.abs("coef").desc(), F.col("term")))
    return coefs.select("term", "coef", direction.alias("direction"),
                        F.when(F.col("term") != INTERCEPT, rank).cast("int").alias("abs_rank"))


def top_coefficients(df: DataFrame, fit: OlsFit, k: int = 15) -> DataFrame:
    """The ``k`` largest coefficients by absolute size, intercept excluded."""
    return ranked_coefficients(df, fit).where(F.col("abs_rank") <= k).select(
        F.col("abs_rank").alias("rank"), "term", "coef", "direction")


def signed_coefficients(df: DataFrame, fit: OlsFit, high: int = 6, low: int = 5) -> DataFrame:
    """The ``high`` largest and ``low`` smallest signed coefficients, the
    intercept included in both lists (ties by term name)."""
    from pyspark.sql import Window

    coefs = coefficient_table(df, fit)
    hi = coefs.select(F.lit("high").alias("list"), F.row_number().over(
        Window.orderBy(F.col("coef").desc(), F.col("term"))).cast("int").alias("position"),
        "term", "coef").where(F.col("position") <= high)
    lo = coefs.select(F.lit("low").alias("list"), F.row_number().over(
        Window.orderBy(F.col("coef").asc(), F.col("term"))).cast("int").alias("position"),
        "term", "coef").where(F.col("position") <= low)
    return hi.unionByName(lo)

"""Jobs without a SQL form, checked against brute-force NumPy/pandas versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from scorelab.operators.distributions import density_grid, kde_grid_1d, point_density
from scorelab.operators.linear import ols_fit
from scorelab.plans import flight, smoker, wind


def _pinv_fit(x: np.ndarray, y: np.ndarray, rcond: float = 1e-10) -> np.ndarray:
    """Minimum-norm least squares; singular values below rcond times the
    largest count as zero (exactly collinear columns leave only rounding noise)."""
    design = np.column_stack([np.ones(len(y)), x])
    return np.linalg.pinv(design, rcond=rcond) @ y


def test_flight_ols_matches_pseudo_inverse(spark, sf0001):
    design = flight.flight_design_matrix(spark, sf0001).toPandas()
    feats = [c for c in design.columns if c not in ("flight_id", "arr_delay")]
    expect = _pinv_fit(design[feats].to_numpy(float), design.arr_delay.to_numpy(float))
    got = {r["term"]: r["coef"] for r in flight.flight_delay_drivers(spark, sf0001).collect()}
    assert np.allclose([got["const"]] + [got[f] for f in feats], expect, rtol=1e-6, atol=1e-8)
    diag = flight.flight_ols_diagnostics(spark, sf0001).first()
    fitted = np.column_stack([np.ones(len(design)), design[feats].to_numpy(float)]) @ expect
    res = design.arr_delay.to_numpy(float) - fitted
    r2 = 1 - (res ** 2).sum() / ((design.arr_delay - design.arr_delay.mean()) ** 2).sum()
    assert np.isclose(diag["r2"], r2) and np.isclose(diag["mae"], np.abs(res).mean())


def test_singular_design_gives_minimum_norm_solution(spark):
    # Made-up design for the test.
    rng = np.random.default_rng(3)
    x1, x2 = rng.normal(size=200), rng.normal(size=200)
    # x3 repeats x1 + x2 and x4 is constant: both make the design singular.
    x3, x4 = x1 + x2, np.full(200, 3.0)
    y = 2 * x1 - x2 + rng.normal(size=200) + 5
    pdf = pd.DataFrame({"x1": x1, "x2": x2, "x3": x3, "x4": x4, "y": y})
    fit = ols_fit(spark.createDataFrame(pdf), ["x1", "x2", "x3", "x4"], "y")
    expect = _pinv_fit(pdf[["x1", "x2", "x3", "x4"]].to_numpy(), y)
    got = [fit.intercept] + [fit.coef[c] for c in ["x1", "x2", "x3", "x4"]]
    assert np.allclose(got, expect, atol=1e-8)
    assert fit.rank == 3


def test_wind_standardized_ols_matches_numpy(spark, sf001):
    prep = wind.prepared_weather(spark, sf001).where(F.col("speed").isNotNull()) \
               .select(*wind.WIND_FEATURES, "speed").toPandas().dropna()
    x = prep[wind.WIND_FEATURES].to_numpy(float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    expect = _pinv_fit(z, prep.speed.to_numpy(float))[1:]
    got = {r["feature"]: r["coef"] for r in wind.wind_standardized_ols(spark, sf001).collect()}
    assert np.allclose([got[f] for f in wind.WIND_FEATURES], expect, atol=1e-7)


def test_class_density_is_exact(spark, sf0001):
    c = smoker.customers(spark, sf0001).where(F.col("smoker")).select("scored_probability")
    x = c.toPandas().scored_probability.to_numpy()
    d = kde_grid_1d(c, "scored_probability", [], points=50, cut=3.0).orderBy("point").toPandas()
    h = x.std(ddof=1) * len(x) ** (-0.2)
    t = d.x.to_numpy()[:, None]
    brute = np.exp(-0.5 * ((t - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert np.allclose(d.density, brute, rtol=1e-9)
    step = d.x[1] - d.x[0]
    assert abs(d.density.sum() * step - 1) < 0.02


def _kde2(points: np.ndarray, at: np.ndarray) -> np.ndarray:
    n = len(points)
    h = np.cov(points.T) * n ** (-1 / 3)
    hinv = np.linalg.inv(h)
    d = at[:, None, :] - points[None, :, :]
    q = np.einsum("abi,ij,abj->ab", d, hinv, d)
    return np.exp(-0.5 * q).sum(axis=1) / (n * 2 * np.pi * np.sqrt(np.linalg.det(h)))


def test_point_density_within_tolerance(spark):
    # Made-up (actual, predicted) pairs: skewed and strongly correlated, like delays.
    rng = np.random.default_rng(11)
    a = rng.gamma(2.0, 10.0, size=1500) - 10
    p = 0.9 * a + rng.normal(0, 5, size=1500)
    pdf = pd.DataFrame({"k": np.arange(1500), "a": a, "p": p})
    got = point_density(spark.createDataFrame(pdf), "a", "p", keep=["k", "a", "p"]) \
        .toPandas().sort_values("k")
    brute = _kde2(pdf[["a", "p"]].to_numpy(), pdf[["a", "p"]].to_numpy())
    allowed = np.maximum(0.02 * brute, 0.001 * brute.max())
    assert (np.abs(got.density.to_numpy() - brute) <= allowed).all()


def test_density_grid_within_tolerance(spark, sf001):
    rows = wind.wind_rows(spark, sf001).where(F.col("wind_direction_deg").isNotNull()) \
        .select(F.col("wind_direction_deg").alias("direction"), "speed")
    pts = rows.toPandas().to_numpy(float)
    grid = density_grid(rows, "direction", "speed", points=40).toPandas()
    brute = _kde2(pts, grid[["direction", "speed"]].to_numpy())
    assert np.abs(grid.density.to_numpy() - brute).max() <= 0.01 * brute.max()


def test_autocorrelation_matches_pandas(spark, sf001):
    res = wind.wind_residuals(spark, sf001).toPandas().sort_values(["station_id", "obs_time",
                                                                    "obs_id"])
    got = wind.wind_residual_autocorrelation(spark, sf001).toPandas()
    for sid, g in res.groupby("station_id"):
        d = g.residual.to_numpy() - g.residual.mean()
        for k in (0, 1, 5, 20):
            expect = (d[:-k or None] * d[k:]).sum() / (d * d).sum() if k else 1.0
            for lag in (k, -k):
                row = got[(got.station_id == sid) & (got.lag == lag)]
                assert np.isclose(row.acf.iloc[0], expect) and row.n.iloc[0] == len(d)


def test_ecdf_positions_and_normal_cdf(spark, sf001):
    got = wind.wind_residual_ecdf_vs_normal(spark, sf001).toPandas().sort_values("position")
    res = np.sort(wind.wind_residuals(spark, sf001).toPandas().residual.to_numpy())
    assert (got.position.to_numpy() == np.arange(1, len(res) + 1)).all()
    assert np.allclose(got.x.to_numpy(), res)
    from math import erf, sqrt
    mu, sd = res.mean(), res.std()
    expect = np.array([0.5 * (1 + erf((v - mu) / (sd * sqrt(2)))) for v in res])
    assert np.abs(got.normal_cdf.to_numpy() - expect).max() < 1e-7


def test_ks_statistic_matches_brute_force(spark, sf001):
    c = smoker.customers(spark, sf001).toPandas()
    pos = np.sort(c[c.smoker].scored_probability.to_numpy())
    neg = np.sort(c[~c.smoker].scored_probability.to_numpy())
    vs = np.sort(c.scored_probability.unique())
    gap = np.abs(np.searchsorted(pos, vs, "right") / len(pos)
                 - np.searchsorted(neg, vs, "right") / len(neg))
    row = smoker.smoker_ks_statistic(spark, sf001).first()
    assert np.isclose(row["ks"], gap.max()) and row["at_prob"] == vs[np.argmax(gap)]


def test_density_levels_match_numpy(spark, sf0001):
    from scorelab.operators.distributions import density_levels

    grid = wind.wind_density_grid(spark, sf0001, points=60)
    g = grid.toPandas().sort_values(["density", "gx", "gy"])
    share = g.density.cumsum().to_numpy() / g.density.sum()
    d = g.density.to_numpy()
    got = {r["level"]: r["density"] for r in density_levels(grid).collect()}
    for i, p in enumerate((0.1, 0.325, 0.55, 0.775, 1.0)):
        assert np.isclose(got[i + 1], d[np.argmax(share >= p - 1e-12)])

"""Models judged on later rows, trends kept up to date and intervals of means."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorelab.operators.linear import ols_diagnostics, ols_fit
from scorelab.operators.sampling import bootstrap_mean_ci
from scorelab.plans import flight
from scorelab.sources.tables import read_table


def test_interval_of_a_mean_agrees_with_resampling(spark):
    rng = np.random.default_rng(3)
    x = {"a": rng.exponential(10, 400), "b": rng.integers(0, 2, 300).astype(float)}
    rows = spark.createDataFrame([(k, float(v)) for k in x for v in x[k]] + [("a", None), (None, 1.0)], "g string, x double")
    got = {r.level: r for r in bootstrap_mean_ci(rows, "x", "g", n_boot=2000).collect()}
    assert set(got) == {"a", "b"}
    for level, values in x.items():
        r = got[level]
        means = rng.choice(values, (4000, len(values))).mean(axis=1)
        width = values.std() / np.sqrt(len(values))
        assert r.n == len(values) and r.n_boot == 2000 and abs(r["mean"] - values.mean()) < 1e-9
        assert abs(r.ci_lo - np.quantile(means, .025)) < 0.25 * width and abs(r.ci_hi - np.quantile(means, .975)) < 0.25 * width


def test_delay_model_learns_from_earlier_flights(spark, sf0001, tmp_path):
    row = flight.flight_delay_training(spark, sf0001, out_dir=str(tmp_path)).first()
    rows = flight.design_base(flight.current_flights(spark, sf0001), "flight_date", "scored_label").toPandas().sort_values(
        ["flight_date", "flight_id"])
    cut = len(rows) * 4 // 5
    test = rows[cut:]
    assert (row.n_train, row.n_test, row.test_from) == (cut, len(rows) - cut, test.flight_date.iloc[0])
    e = test.scored_label - test.arr_delay
    assert np.allclose([row.delivered_mae, row.delivered_rmse, row.delivered_within_15],
                       [e.abs().mean(), np.sqrt((e ** 2).mean()), 100 * (e.abs() <= 15).mean()])
    assert row.new_mae < (test.arr_delay - rows[:cut].arr_delay.mean()).abs().mean()
    assert spark.read.parquet(str(tmp_path / "test_predictions")).count() == row.n_test


def test_weather_effects(spark, sf001):
    got = flight.flight_weather_effects(spark, sf001).toPandas().set_index(["target", "feature"])
    rows = flight.flight_departure_weather(spark, sf001).toPandas()
    rows = rows[rows.age_minutes <= 180].dropna(subset=["arr_delay", *flight.WEATHER_FEATURES])
    x = rows[flight.WEATHER_FEATURES].astype(float)
    x = np.column_stack([np.ones(len(x)), (x - x.mean()) / x.std(ddof=0)])
    for target, y in (("arr_delay", rows.arr_delay), ("model_error", rows.scored_label - rows.arr_delay)):
        coef, sse, *_ = np.linalg.lstsq(x, y, rcond=None)
        assert np.allclose(got.loc[target].loc[flight.WEATHER_FEATURES].coef, coef[1:])
        assert np.allclose(got.loc[target].r2, 1 - sse[0] / ((y - y.mean()) ** 2).sum()) and (got.loc[target].n == len(y)).all()


def test_trend_equals_full_fits_whatever_the_deliveries(spark, sf0001, tmp_path):
    whole = {(r.month_start, r.term): r for r in flight.flight_driver_trend(spark, sf0001).collect()}
    scores = read_table(spark, sf0001, "flight_scores")
    for lo, hi in (("2000-01-01", "2024-10-02"), ("2024-10-02", "2100-01-01")):
        pieces = flight.update_driver_trend(spark, scores.where(f"scored_at >= '{lo}' and scored_at < '{hi}'"), str(tmp_path))
    pieces = {(r.month_start, r.term): r for r in pieces.collect()}
    assert pieces.keys() == whole.keys() and len({m for m, _ in whole}) == 13
    assert np.allclose([pieces[k].coef for k in whole], [whole[k].coef for k in whole], rtol=1e-6, atol=1e-8)
    design = flight.flight_design_matrix(spark, sf0001).join(flight.current_flights(spark, sf0001).select("flight_id", "flight_date"), "flight_id")
    last = max(m for m, _ in whole)
    rows = design.where(F.col("flight_date") >= F.add_months(F.lit(last), -11)).drop("flight_date")
    fit = ols_fit(rows, flight.design_features(rows), "arr_delay")
    for term, coef in {**fit.coef, "const": fit.intercept}.items():
        assert np.isclose(whole[last, term].coef, coef, rtol=1e-5, atol=1e-6)
    assert whole[last, "const"].n == fit.n and np.isclose(whole[last, "const"].r2, ols_diagnostics(rows, fit).first().r2)

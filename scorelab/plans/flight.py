"""Flight delay model: accuracy, error distribution and delay drivers.

The delay model predicts arrival delay in minutes (``scored_label``).  Error
is ``scored_label - arr_delay`` (positive when the model predicts too much
delay).  Unless a job says otherwise it uses the current score of each flight
with a known arrival delay.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.functions.encoding import half_even
from scorelab.functions.text import extract_code
from scorelab.operators.asof import last_before
from scorelab.operators.cleaning import distinct_rows
from scorelab.operators.distributions import histogram, normal_curve
from scorelab.operators.features import one_hot
from scorelab.operators.linear import (INTERCEPT, OlsFit, cross_products, merged_products, ols_diagnostics, ols_fit,
                                       ols_predict, r2_from_products, ranked_coefficients, signed_coefficients, solve,
                                       top_coefficients)
from scorelab.operators.metrics import (calibration_aggregates, error_aggregates, joint_range,
                                        regression_summary)
from scorelab.operators.ordered import positions
from scorelab.operators.profile import moments, preview_rows
from scorelab.operators.quantiles import quantiles
from scorelab.operators.sampling import bootstrap_mean_ci
from scorelab.operators.sizing import bounded_levels
from scorelab.plans import upsert
from scorelab.plans.inputs import current_flights, flight_scores, latest_weather, observed_flights
from scorelab.session import job_dir, materialize
from scorelab.sources import fs
from scorelab.sources.tables import read_table



def _error():
    """Prediction error: scored_label - arr_delay."""
    return F.col("scored_label") - F.col("arr_delay")

FLIGHT_COLUMNS = ["flight_id", "flight_date", "month", "day_of_month_norm", "day_of_week",
                  "carrier", "origin_airport_id", "dest_airport_id", "crs_dep_time_norm",
                  "dep_delay", "dep_del15", "crs_arr_time_norm", "arr_delay", "arr_del15",
                  "scored_label", "model_version", "scored_at"]


def flight_scores_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the score log in delivery order (scored_at, flight_id)."""
    return preview_rows(flight_scores(spark, data_dir), ["scored_at", "flight_id"], n)


def flight_carrier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, bias, MAE, RMSE, r squared and share within 15 minutes per
    carrier, plus an all-carrier row with carrier NULL."""
    summary = regression_summary(observed_flights(spark, data_dir), "arr_delay", "scored_label",
                                 by=["carrier"], with_total=True)
    return summary.select("carrier", F.col("n").cast("long").alias("n"), "bias", "mae", "rmse",
                          "r2", "pct_within_15")


ERROR_QUANTILES = {"q025": 0.025, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q975": 0.975}


def flight_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact error quantiles per carrier and overall (carrier NULL).

    Each row also feeds an all-carrier group, so one distributed quantile
    pass serves both levels."""
    errs = observed_flights(spark, data_dir).select("carrier", _error().alias("e"))
    both = errs.select(F.explode(F.array(
        F.struct(F.col("carrier").alias("carrier"), F.lit(False).alias("_total")),
        F.struct(F.lit(None).cast("string").alias("carrier"), F.lit(True).alias("_total")),
    )).alias("_g"), "e").select("_g.carrier", "_g._total", "e")
    res = quantiles(both, "e", ERROR_QUANTILES, by=["carrier", "_total"], count="n")
    return res.select("carrier", F.col("n").cast("long").alias("n"), *ERROR_QUANTILES)


def flight_residual_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample variance and deviation, g1, g2 and the 2.5 / 97.5
    percentiles of the error (the spread of errors, not an interval of the mean)."""
    errs = observed_flights(spark, data_dir).select(_error().alias("r"))
    m = errs.agg(*moments(F.col("r")))
    pct = quantiles(errs, "r", {"p025": 0.025, "p975": 0.975})
    return m.crossJoin(pct).select(
        F.col("n").cast("long").alias("n"), F.col("mean").alias("mean_residual"), "var_samp",
        "std_samp", F.col("g1").alias("skewness"), F.col("g2").alias("excess_kurtosis"),
        "p025", "p975")


def flight_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty equal-width bins of the error with counts and density n / (N w)."""
    errs = observed_flights(spark, data_dir).select(_error().alias("r"))
    h = histogram(errs, "r", bins)
    return h.select("bin", "lo", "hi", "n",
                    (F.col("n") / (F.col("group_n") * F.col("width"))).alias("density"))


def flight_residual_normal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal density with the error's mean and sample deviation on 200
    points from min - 5 to max + 5."""
    errs = observed_flights(spark, data_dir).select(_error().alias("r"))
    return normal_curve(errs, "r", points=200, pad=5.0, ddof=1)


def flight_calibration_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line of predicted on actual delay, r squared and the shared axis range
    padded by 5% of its span."""
    obs = observed_flights(spark, data_dir)
    a, p = F.col("arr_delay"), F.col("scored_label")
    return obs.agg(F.count(F.lit(1)).alias("n"), *calibration_aggregates(a, p),
                   *joint_range(a, p, pad=0.05))


def flight_airport_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per origin airport, ranked by MAE (1 = weakest)."""
    obs = observed_flights(spark, data_dir)
    late = F.when(F.col("arr_del15").isNotNull(), (F.col("arr_del15") == 1).cast("double"))
    per = obs.groupBy("origin_airport_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(_error()).alias("bias"), F.avg(F.abs(_error())).alias("mae"),
        F.sqrt(F.avg(_error() * _error())).alias("rmse"), F.avg(late).alias("share_late"))
    airports = read_table(spark, data_dir, "airports").select(
        F.col("airport_id").alias("origin_airport_id"), "airport_code")
    joined = per.join(airports, on="origin_airport_id", how="left")
    # One row per airport: ranking the aggregated rows, not the flights.
    rank = F.row_number().over(Window.orderBy(F.col("mae").desc(), F.col("origin_airport_id")))
    return joined.select("origin_airport_id", "airport_code", F.col("n").cast("long").alias("n"),
                         "bias", "mae", "rmse", "share_late", rank.cast("int").alias("mae_rank"))


def flight_accuracy_by_month_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly accuracy per model version over the whole delivered log
    (exact repeats once, re-scores included)."""
    rows = distinct_rows(flight_scores(spark, data_dir)).where(F.col("arr_delay").isNotNull())
    agg = rows.groupBy(F.trunc("flight_date", "month").alias("month_start"), "model_version") \
              .agg(*error_aggregates(_error()))
    return agg.select("month_start", "model_version", F.col("n").cast("long").alias("n"), "mae",
                      "rmse", "bias", "pct_within_15")


def flight_error_joint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion table of actual versus predicted 15-minute delay."""
    obs = observed_flights(spark, data_dir)
    counts = obs.groupBy((F.col("arr_delay") >= 15).alias("actual_late"),
                         (F.col("scored_label") >= 15).alias("predicted_late")) \
                .agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, p) for a in (False, True) for p in (False, True)],
                                 "actual_late boolean, predicted_late boolean")
    total = counts.agg(F.sum("n").alias("_total"))
    out = grid.join(counts, on=["actual_late", "predicted_late"], how="left") \
              .crossJoin(F.broadcast(total))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return out.select("actual_late", "predicted_late", n.alias("n"),
                      F.try_divide(n.cast("double"), F.col("_total").cast("double")).alias("share"))


def flight_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay statistics per scheduled departure hour."""
    obs = observed_flights(spark, data_dir)
    hour = F.floor(F.col("crs_dep_time_norm") * 24).cast("int")
    return obs.groupBy(hour.alias("dep_hour")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("arr_delay").alias("mean_arr_delay"),
        F.stddev_samp("arr_delay").alias("std_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"), F.avg(_error()).alias("mean_error"))


# Bands of actual arrival delay in minutes: name, lower bound (inclusive), upper bound (exclusive).
DELAY_BANDS = (("early", None, 0.0), ("on_time", 0.0, 15.0), ("late_15_60", 15.0, 60.0),
               ("late_60_plus", 60.0, None))


def flight_error_by_delay_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the current predictions per band of actual delay (early,
    on time, 15 to 60 minutes late, over an hour late): where along the
    delay range the model is weak.  Bands without flights are absent."""
    obs = observed_flights(spark, data_dir)
    a = F.col("arr_delay")
    band = position = None
    for i, (name, lo, hi) in enumerate(DELAY_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (a >= lo)
        if hi is not None:
            cond = cond & (a < hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
        position = (F.when(cond, F.lit(i + 1)) if position is None
                    else position.when(cond, F.lit(i + 1)))
    e = _error()
    per = obs.groupBy(position.alias("position"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("bias"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"))
    total = per.agg(F.sum("n").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        F.col("position").cast("int").alias("position"), "band",
        F.col("n").cast("long").alias("n"), (F.col("n") / F.col("_total")).alias("share"),
        "bias", "mae", "rmse")


# Share of the sky that each code stands for, in steps.
CLOUD_COVER = {"CLR": 0, "FEW": 1, "SCT": 2, "BKN": 3, "OVC": 4}


def flight_departure_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last weather observed at the origin before each flight's scheduled departure.

    Departures are local times in fractions of a day; the airport's time zone turns them
    into UTC.  Flights from unknown airports have no departure, and flights without an
    earlier observation no weather."""
    zones = read_table(spark, data_dir, "airports").select(F.col("airport_id").alias("origin_airport_id"), "time_zone")
    minutes = F.round(F.col("crs_dep_time_norm") * 1440) - F.col("time_zone") * 60
    departure = F.timestamp_seconds(F.unix_date("flight_date") * 86400 + (minutes * 60).cast("long"))
    flights = (current_flights(spark, data_dir).join(zones, "origin_airport_id", "left")
               .select("flight_id", "arr_delay", "scored_label", F.col("origin_airport_id").alias("airport_id"), departure.alias("at")))
    cover = F.create_map(*(F.lit(x) for pair in CLOUD_COVER.items() for x in pair))
    weather = latest_weather(spark, data_dir).select(
        "airport_id", F.col("obs_time").alias("at"), "obs_id", F.col("speed").alias("wind_speed_kn"), "visibility",
        F.try_element_at(cover, extract_code("sky_condition")).alias("cloud_cover"))
    return last_before(flights, weather, "airport_id", "at", "obs_id", "weather").select(
        "flight_id", F.col("airport_id").alias("origin_airport_id"), F.col("at").alias("departure_utc"), "arr_delay", "scored_label",
        "weather.obs_id", ((F.unix_seconds("at") - F.unix_seconds("weather.at")) / 60).alias("age_minutes"),
        "weather.wind_speed_kn", "weather.visibility", "weather.cloud_cover")


# --- the delay-driver study: design matrix, least squares, reports ---

DESIGN_BASE = ["flight_id", "arr_delay", "month", "day_of_week", "day_of_month", "crs_dep_hour",
               "dep_delay", "dep_del15", "origin_airport_id", "dest_airport_id",
               "dep_delay_x_dep_del15"]


def flight_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design matrix of the delay model from current scores.

    Day of month and hour are decoded from their normalised forms (day
    rounded half to even), flags become integers, a delay interaction is
    added and carriers get 0/1 indicators with the smallest code dropped as
    the baseline.  Airport ids stay plain numbers.
    """
    return one_hot(design_base(current_flights(spark, data_dir)), "carrier", drop_first=True, keep_source=False)


def design_base(current: DataFrame, *others: str) -> DataFrame:
    """The design matrix with the carrier still in one column, and ``others`` beside it."""
    cur = current.where(
        F.col("arr_delay").isNotNull() & F.col("dep_delay").isNotNull()
        & F.col("dep_del15").isNotNull())
    return cur.select(
        *others, "flight_id", "arr_delay", "month", "day_of_week",
        half_even(F.col("day_of_month_norm") * 30 + 1).cast("int").alias("day_of_month"),
        (F.col("crs_dep_time_norm") * 24).alias("crs_dep_hour"), "dep_delay",
        F.col("dep_del15").cast("int").alias("dep_del15"),
        F.col("origin_airport_id").cast("double").alias("origin_airport_id"),
        F.col("dest_airport_id").cast("double").alias("dest_airport_id"),
        (F.col("dep_delay") * F.col("dep_del15").cast("int")).alias("dep_delay_x_dep_del15"),
        "carrier")


def design_features(design: DataFrame) -> list[str]:
    return [c for c in design.columns if c not in ("flight_id", "arr_delay")]


def fit_delay_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, OlsFit]:
    """The design matrix and the least-squares fit of arrival delay on it."""
    # Written once: the fit and its reports make several passes over it.
    design = materialize(flight_design_matrix(spark, data_dir), "flight_design_matrix")
    return design, ols_fit(design, design_features(design), "arr_delay")


def flight_delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every least-squares coefficient with its direction and rank by size,
    with the fit's n and in-sample R squared.

    The coefficient table and the diagnostics of the fit are written under
    the shared folder; the result is read from them.
    """
    design, fit = fit_delay_model(spark, data_dir)
    coefficients = materialize(ranked_coefficients(design, fit), "flight_delay_coefficients", spread=False)
    diagnostics = materialize(ols_diagnostics(design, fit), "flight_delay_diagnostics", spread=False)
    return coefficients.crossJoin(F.broadcast(diagnostics.select("n", "r2")))  # one row


def flight_top_coefficients(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` largest coefficients by absolute size, intercept excluded."""
    design, fit = fit_delay_model(spark, data_dir)
    return top_coefficients(design, fit, k)


def flight_signed_coefficients(spark: SparkSession, data_dir: str, high: int = 6,
                               low: int = 5) -> DataFrame:
    """The ``high`` largest and ``low`` smallest signed coefficients,
    intercept included in both lists."""
    design, fit = fit_delay_model(spark, data_dir)
    return signed_coefficients(design, fit, high, low)


def flight_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample R squared, adjusted R squared, MAE and RMSE of the fit."""
    design, fit = fit_delay_model(spark, data_dir)
    return ols_diagnostics(design, fit, rank_name="n_params")


def flight_ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted delay and residual for every flight of the design matrix."""
    design, fit = fit_delay_model(spark, data_dir)
    return ols_predict(design, fit).select("flight_id", "arr_delay", "fitted", "residual")


def flight_ols_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty-bin frequency histogram of the least-squares residuals."""
    design, fit = fit_delay_model(spark, data_dir)
    res = ols_predict(design, fit).select("residual")
    return histogram(res, "residual", bins).select("bin", "lo", "hi", "n")




def flight_delay_training(spark: SparkSession, data_dir: str, fraction: float = 0.8, out_dir: str | None = None) -> DataFrame:
    """Retrain the arrival delay model on earlier flights and test it on later ones.

    A linear model learns from the first ``fraction`` of all flights by date.  Its errors on
    the rest stand beside those of the delivered predictions.  The model, both
    predictions of every test flight and the row of metrics are written to ``out_dir``."""
    from scorelab.operators.models import PREDICTION, linear_fit

    base = out_dir or job_dir(spark, "flight_delay_training")
    rows = design_base(current_flights(spark, data_dir), "flight_date", "scored_label")
    rows = one_hot(rows, "carrier", drop_first=True, keep_source=False)
    features = [c for c in design_features(rows) if c not in ("flight_date", "scored_label")]
    rows = positions(rows, ["flight_date", "flight_id"], position="_pos", size="_n")
    rows = materialize(rows.withColumn("train", F.col("_pos") <= F.floor(F.col("_n") * fraction)), "flight_training_rows")
    train, test = rows.where("train"), rows.where("not train")
    n_train = train.count()
    if n_train:
        model = linear_fit(train, features, "arr_delay")
        model.write().overwrite().save(f"{base}/model")
        test = model.transform(test)
    else:
        test = test.withColumn(PREDICTION, F.lit(None).cast("double"))
    (test.select("flight_id", "flight_date", "arr_delay", F.col("scored_label").alias("delivered"), F.col(PREDICTION).alias("new"))
     .write.mode("overwrite").parquet(f"{base}/test_predictions"))
    test = spark.read.parquet(f"{base}/test_predictions")
    errors = {f"{name}_{kind}": value for name in ("delivered", "new") for e in [F.col(name) - F.col("arr_delay")] for kind, value in (
        ("mae", F.avg(F.abs(e))), ("rmse", F.sqrt(F.avg(e * e))), ("within_15", 100 * F.avg((F.abs(e) <= 15).cast("int"))))}
    (test.agg(F.lit(n_train).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
              F.min("flight_date").alias("test_from"), *(v.alias(k) for k, v in errors.items()))
     .write.mode("overwrite").parquet(f"{base}/metrics"))
    return spark.read.parquet(f"{base}/metrics")


WEATHER_FEATURES = ["wind_speed_kn", "visibility", "cloud_cover"]


def flight_weather_effects(spark: SparkSession, data_dir: str, max_age: int = 180) -> DataFrame:
    """How weather at departure drives arrival delays, and whether the delay model misses it.

    Least squares of the delay, and of the model's error, on wind, visibility and cloud
    together; a coefficient is the change in minutes for a rise of one deviation.  Weather
    older than ``max_age`` minutes doesn't count."""
    rows = flight_departure_weather(spark, data_dir).where(F.col("age_minutes") <= max_age).select(
        "arr_delay", (F.col("scored_label") - F.col("arr_delay")).alias("model_error"), *WEATHER_FEATURES).na.drop()
    rows = materialize(rows, "flight_weather_rows")
    out = []
    for target in ("arr_delay", "model_error"):
        fit = ols_fit(rows, WEATHER_FEATURES, target, standardize=True) if rows.take(1) else None
        r2 = ols_diagnostics(rows, fit).first()["r2"] if fit else None
        out += [(target, f, fit.coef[f] if fit else None, fit.n if fit else 0, r2) for f in WEATHER_FEATURES]
    effects = spark.createDataFrame(out, "target string, feature string, coef double, n long, r2 double")
    return materialize(effects, "flight_weather_effects", spread=False)


def flight_driver_trend(spark: SparkSession, data_dir: str, window: int = 12, target: str | None = None) -> DataFrame:
    """Every month's delay drivers, fitted to the flights of the latest ``window`` months."""
    return update_driver_trend(spark, read_table(spark, data_dir, "flight_scores"),
                               target or job_dir(spark, "flight_driver_trend"), window)


def update_driver_trend(spark: SparkSession, scores: DataFrame, target: str, window: int = 12) -> DataFrame:
    """Merge newly delivered scores into the trend kept at ``target`` and return all of it.

    The current scores are kept per month of flight, and beside each version of a month
    the cross-products of its design matrix.  Only months that the new scores touch are
    read again; all fits come from the stored products.  Columns: month_start, term,
    coef, n (flights fitted) and r2.
    """
    upsert.upsert_batches(spark, [scores], f"{target}/scores")
    versions = {month[-7:]: path for month, path in upsert.current_months(spark, f"{target}/scores").items()}
    store = f"{target}/products"
    known = {(r["month"], r["version"]): r for r in spark.read.parquet(store).collect()} if fs.exists(spark, store) else {}
    if changed := {m: path for m, path in versions.items() if (m, path) not in known}:
        state = spark.read.parquet(*changed.values()).select("row.*")
        month = F.date_format("flight_date", "yyyy-MM")
        rows = materialize(design_base(state, month.alias("month_start")), "flight_driver_trend", spread=False)
        carriers = bounded_levels(rows, "carrier")
        rows = materialize(one_hot(rows, "carrier", keep_source=False, levels=carriers), "flight_driver_trend", spread=False)
        columns = [*DESIGN_BASE[2:], *(f"carrier_{c}" for c in carriers), "arr_delay"]
        version = F.create_map(*(F.lit(x) for pair in changed.items() for x in pair))
        (cross_products(rows, columns, "month_start").withColumnRenamed("month_start", "month")
         .withColumns({"version": version[F.col("month")], "columns": F.array(*map(F.lit, columns))})
         .write.mode("append").parquet(store))
        known = {(r["month"], r["version"]): r for r in spark.read.parquet(store).collect()}
    # a few hundred numbers for each month
    groups = [(month, known[month, path]) for month, path in sorted(versions.items()) if (month, path) in known]
    carriers = sorted({c for _, r in groups for c in r["columns"] if c.startswith("carrier_")})
    columns = [*DESIGN_BASE[2:], *carriers[1:], "arr_delay"]
    products, out = [_aligned(r, columns) for _, r in groups], []
    for last in range(window - 1, len(groups)):
        n, means, full = merged_products(products[last - window + 1:last + 1])
        fit = solve(columns[:-1], "arr_delay", n, means, full)
        r2 = r2_from_products(fit, means, full)
        start = dt.date.fromisoformat(f"{groups[last][0]}-01")
        out += [(start, term, coef, n, r2) for term, coef in {INTERCEPT: fit.intercept, **fit.coef}.items()]
    trend = spark.createDataFrame(out, "month_start date, term string, coef double, n long, r2 double")
    return materialize(trend, "flight_driver_trend", spread=False)


def _aligned(row, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Stored products in the order of ``columns``; a column that was not there is all zeros."""
    own = row["columns"]
    full = np.zeros((len(own), len(own)))
    full[np.triu_indices(len(own))] = row["products"]
    full = full + np.triu(full, 1).T
    to = [columns.index(c) for c in own if c in columns]
    at = [i for i, c in enumerate(own) if c in columns]
    means, products = np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    means[to] = np.array(row["means"])[at]
    products[np.ix_(to, to)] = full[np.ix_(at, at)]
    return row["n"], means, products


def flight_carrier_delay_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay of each carrier with a 95 percent bootstrap interval."""
    return bootstrap_mean_ci(observed_flights(spark, data_dir), "arr_delay", "carrier").withColumnRenamed("level", "carrier")


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs ---

_CURRENT_SQL = """
with cur as (
  select * from flight_scores
  qualify row_number() over (partition by flight_id order by scored_at desc) = 1
), obs as (select *, scored_label - arr_delay as e from cur where arr_delay is not null)
"""

CARRIER_ACCURACY_SQL = _CURRENT_SQL + """
select carrier, count(*) as n, avg(e) as bias, avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse,
       case when count(*) >= 2 and var_pop(arr_delay) > 0 and var_pop(scored_label) > 0
            then power(corr(arr_delay, scored_label), 2) end as r2,
       100 * avg(case when abs(e) <= 15 then 1.0 else 0.0 end) as pct_within_15
from obs group by rollup(carrier)
"""

ERROR_QUANTILES_SQL = _CURRENT_SQL + """
select carrier, count(*) as n, quantile_cont(e, 0.025) as q025, quantile_cont(e, 0.25) as q25,
       quantile_cont(e, 0.5) as q50, quantile_cont(e, 0.75) as q75,
       quantile_cont(e, 0.975) as q975
from obs group by rollup(carrier)
"""

RESIDUAL_MOMENTS_SQL = _CURRENT_SQL + """
, m as (select avg(e) as mu from obs)
select count(*) as n, avg(e) as mean_residual, var_samp(e) as var_samp, stddev_samp(e) as std_samp,
       case when avg((e - mu) ^ 2) > 0 then avg((e - mu) ^ 3) / avg((e - mu) ^ 2) ^ 1.5 end
         as skewness,
       case when avg((e - mu) ^ 2) > 0 then avg((e - mu) ^ 4) / avg((e - mu) ^ 2) ^ 2 - 3 end
         as excess_kurtosis,
       quantile_cont(e, 0.025) as p025, quantile_cont(e, 0.975) as p975
from obs, m
"""

RESIDUAL_HISTOGRAM_SQL = _CURRENT_SQL + """
, r as (select min(e) as mn, max(e) as mx, count(*) as n_all from obs)
, rng as (select case when mn = mx then mn - 0.5 else mn end as lo,
                 (case when mn = mx then mx + 0.5 else mx end
                  - case when mn = mx then mn - 0.5 else mn end) / 30 as w, n_all from r)
, g as (select least(greatest(floor((e - lo) / w), 0), 29) as g0, e, lo, w from obs, rng)
, b as (select case when g0 > 0 and e < lo + g0 * w then g0 - 1 else g0 end as g1, e, lo, w from g)
, c as (select case when g1 < 29 and e >= lo + (g1 + 1) * w then g1 + 1 else g1 end as bin,
               count(*) as n from b group by 1)
select s.bin::int as bin, lo + s.bin * w as lo, lo + s.bin * w + w as hi,
       coalesce(c.n, 0) as n, coalesce(c.n, 0) / (n_all * w) as density
from generate_series(0, 29) s(bin) cross join rng left join c on c.bin = s.bin
"""

CALIBRATION_LINE_SQL = _CURRENT_SQL + """
select count(*) as n,
       case when var_pop(arr_delay) > 0 then regr_slope(scored_label, arr_delay) end as slope,
       case when var_pop(arr_delay) > 0 then regr_intercept(scored_label, arr_delay) end
         as intercept,
       case when count(*) >= 2 and var_pop(arr_delay) > 0 and var_pop(scored_label) > 0
            then power(corr(arr_delay, scored_label), 2) end as r2,
       least(min(arr_delay), min(scored_label))
         - 0.05 * (greatest(max(arr_delay), max(scored_label))
                   - least(min(arr_delay), min(scored_label))) as range_lo,
       greatest(max(arr_delay), max(scored_label))
         + 0.05 * (greatest(max(arr_delay), max(scored_label))
                   - least(min(arr_delay), min(scored_label))) as range_hi
from obs
"""

AIRPORT_ACCURACY_SQL = _CURRENT_SQL + """
, per as (
  select origin_airport_id, count(*) as n, avg(e) as bias, avg(abs(e)) as mae,
         sqrt(avg(e * e)) as rmse,
         avg(case when arr_del15 is null then null when arr_del15 = 1 then 1.0 else 0.0 end)
           as share_late
  from obs group by origin_airport_id)
select per.origin_airport_id, a.airport_code, n, bias, mae, rmse, share_late,
       row_number() over (order by mae desc, per.origin_airport_id)::int as mae_rank
from per left join airports a on a.airport_id = per.origin_airport_id
"""

ACCURACY_BY_MONTH_VERSION_SQL = """
with d as (select distinct * from flight_scores),
     o as (select *, scored_label - arr_delay as e from d where arr_delay is not null)
select date_trunc('month', flight_date)::date as month_start, model_version, count(*) as n,
       avg(abs(e)) as mae, sqrt(avg(e * e)) as rmse, avg(e) as bias,
       100 * avg(case when abs(e) <= 15 then 1.0 else 0.0 end) as pct_within_15
from o group by 1, 2
"""

ERROR_JOINT_COUNTS_SQL = _CURRENT_SQL + """
, c as (select arr_delay >= 15 as actual_late, scored_label >= 15 as predicted_late,
               count(*) as n from obs group by 1, 2)
, g as (select * from (values (false), (true)) a(actual_late),
                      (values (false), (true)) p(predicted_late))
select g.actual_late, g.predicted_late, coalesce(c.n, 0) as n,
       coalesce(c.n, 0) / (select count(*) from obs) as share
from g left join c using (actual_late, predicted_late)
"""

DELAY_BY_HOUR_SQL = _CURRENT_SQL + """
select floor(crs_dep_time_norm * 24)::int as dep_hour, count(*) as n,
       avg(arr_delay) as mean_arr_delay, stddev_samp(arr_delay) as std_arr_delay,
       max(arr_delay) as max_arr_delay, avg(e) as mean_error
from obs group by 1
"""

RESIDUAL_NORMAL_CURVE_SQL = _CURRENT_SQL + """
, s as (select avg(e) as mu, stddev_samp(e) as sd, min(e) - 5 as lo, max(e) + 5 as hi from obs)
select p.point::int as point,
       case when p.point = 199 then hi else lo + p.point * (hi - lo) / 199 end as x,
       case when sd > 0 then exp(-0.5 * ((case when p.point = 199 then hi
                                             else lo + p.point * (hi - lo) / 199 end - mu) / sd)
                                 ^ 2) / (sd * sqrt(2 * pi())) end as pdf,
       mu, mu - sd as lower, mu + sd as upper
from generate_series(0, 199) p(point), s
"""

SCORES_PREVIEW_SQL = """
select row_number() over (order by scored_at, flight_id)::int as row_no, *
from (select * from flight_scores order by scored_at, flight_id limit 5)
"""

ERROR_BY_DELAY_BAND_SQL = _CURRENT_SQL + """
, b as (select case when arr_delay < 0 then 1 when arr_delay < 15 then 2
                    when arr_delay < 60 then 3 else 4 end as position, e from obs)
select position::int as position,
       ['early', 'on_time', 'late_15_60', 'late_60_plus'][position] as band, count(*) as n,
       count(*) / sum(count(*)) over () as share, avg(e) as bias, avg(abs(e)) as mae,
       sqrt(avg(e * e)) as rmse
from b group by position
"""

DEPARTURE_WEATHER_SQL = """
with f as (select * from flight_scores qualify row_number() over (partition by flight_id order by scored_at desc) = 1),
d as (select flight_id, origin_airport_id, arr_delay, scored_label,
             flight_date::timestamp + to_minutes(round(crs_dep_time_norm * 1440)::bigint - 60 * time_zone) as departure_utc
      from f left join airports on airport_id = origin_airport_id),
o as (select * from weather_obs qualify row_number() over (partition by obs_id order by loaded_at desc) = 1),
w as (select airport_id, obs_time::timestamp as obs_time, obs_id, visibility,
             case when regexp_full_match(trim(wind_speed), '[0-9]+\\.?[0-9]*|\\.[0-9]+') then trim(wind_speed)::double end as kn,
             list_position(['CLR', 'FEW', 'SCT', 'BKN', 'OVC'], regexp_extract(sky_condition, '[A-Za-z]{3}')) - 1 as cover
      from o qualify row_number() over (partition by airport_id, obs_time order by obs_id desc) = 1)
select d.flight_id, d.origin_airport_id, d.departure_utc, d.arr_delay, d.scored_label, w.obs_id,
       epoch(d.departure_utc - w.obs_time) / 60 as age_minutes, w.kn as wind_speed_kn, w.visibility, w.cover as cloud_cover
from d asof left join w on d.origin_airport_id = w.airport_id and d.departure_utc >= w.obs_time
"""

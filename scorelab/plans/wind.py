"""Wind speed model: residual analysis, cleaned profiles and drivers.

Observations are corrected by re-sending; each job uses the latest version
of every observation.  The actual speed is the raw text read as a number
(digits with at most one decimal point), the prediction is ``scored_label``
and the residual is actual - predicted.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.functions.encoding import (COMPASS_ORDER, SKY_CODES, month_label, position_in,
                                         utc_date)
from scorelab.functions.stats import normal_pdf
from scorelab.functions.text import extract_code, strip_space, text_kind
from scorelab.operators.cleaning import extreme_rows
from scorelab.operators.distributions import (density_grid, density_levels, histogram,
                                              violin_profile)
from scorelab.operators.features import category_codes, cyclical_encode, value_flags
from scorelab.operators.linear import ols_diagnostics, ols_fit
from scorelab.operators.metrics import calibration_aggregates, joint_range
from scorelab.operators.ordered import autocorrelation, ecdf_vs_normal
from scorelab.operators.profile import (box_clamped, box_trimmed, corrected_kurtosis,
                                        corrected_skewness, correlation_matrix, moments,
                                        top_combinations)
from scorelab.plans.inputs import latest_weather, wind_rows, with_filled_direction


def _residual_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = wind_rows(spark, data_dir)
    res = F.col("speed") - F.col("scored_label")
    return rows.select("obs_id", "station_id", "obs_time", F.col("speed").alias("actual"),
                       F.col("scored_label").alias("predicted"), res.alias("residual"))


def wind_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed, absolute and squared error of each prediction beside it."""
    r = _residual_rows(spark, data_dir)
    return r.withColumn("abs_error", F.abs("residual")) \
            .withColumn("sq_error", F.col("residual") * F.col("residual"))


def wind_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and overall (station NULL): errors, bias, calibration line,
    r squared and the unpadded shared axis range."""
    r = _residual_rows(spark, data_dir)
    e, a, p = F.col("residual"), F.col("actual"), F.col("predicted")
    out = r.rollup("station_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(e).alias("bias"),
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        *calibration_aggregates(a, p), *joint_range(a, p, pad=0.0))
    return out.select("station_id", "n", "bias", "mae", "rmse", "slope", "intercept", "r2",
                      "range_lo", "range_hi")


def wind_residual_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moments with both skewness and kurtosis conventions."""
    r = _residual_rows(spark, data_dir)
    m = r.agg(*moments(F.col("residual")))
    n = F.col("n").cast("double")
    return m.select(F.col("n").cast("long").alias("n"), F.col("mean").alias("mean_residual"),
                    "std_samp", "std_pop", F.col("g1").alias("skew_g1"),
                    F.col("g2").alias("kurt_g2"),
                    corrected_skewness(F.col("g1"), n).alias("skew_adj"),
                    corrected_kurtosis(F.col("g2"), n).alias("kurt_adj"))


def wind_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Thirty-bin density histogram with the normal density (population
    deviation) at each of the 31 edges."""
    r = _residual_rows(spark, data_dir).select("residual")
    h = histogram(r, "residual", bins)
    stats = r.agg(F.avg("residual").alias("_mu"), F.stddev_pop("residual").alias("_sd"))
    bins_part = h.select(F.col("bin").alias("edge_index"), F.col("lo").alias("edge"), "n",
                         (F.col("n") / (F.col("group_n") * F.col("width"))).alias("density"))
    last = h.where(F.col("bin") == bins - 1).select(
        F.lit(bins).alias("edge_index"), F.col("hi").alias("edge"),
        F.lit(None).cast("long").alias("n"), F.lit(None).cast("double").alias("density"))
    edges = bins_part.unionByName(last).crossJoin(F.broadcast(stats))
    return edges.select(F.col("edge_index").cast("int").alias("edge_index"), "edge", "n",
                        "density",
                        normal_pdf(F.col("edge"), F.col("_mu"), F.col("_sd")).alias("normal_pdf"))


def wind_residual_ecdf_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted residuals with ECDF height i / N beside the fitted normal
    distribution function (population deviation)."""
    r = _residual_rows(spark, data_dir).select("obs_id", "residual")
    return ecdf_vs_normal(r, "residual", tiebreak=["obs_id"])

def wind_residual_autocorrelation(spark: SparkSession, data_dir: str,
                                  max_lag: int = 20) -> DataFrame:
    """Per station, autocorrelation of residuals at lags -max_lag..max_lag in
    (obs_time, obs_id) order."""
    r = _residual_rows(spark, data_dir).select("station_id", "obs_time", "obs_id", "residual")
    return autocorrelation(r, "residual", ["obs_time", "obs_id"], ["station_id"], max_lag)

def _extreme(spark: SparkSession, data_dir: str, p: float = 0.95) -> DataFrame:
    return extreme_rows(wind_rows(spark, data_dir), "speed", p)

def wind_extreme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with speed strictly above the 95th percentile."""
    return _extreme(spark, data_dir).select(
        "obs_id", "station_id", "obs_time", "speed", "sky_condition", "wind_direction_deg",
        "threshold", "n_extreme")

def wind_extreme_conditions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most common (sky condition, compass sector) pairs among
    extreme-wind observations."""
    filled = with_filled_direction(latest_weather(spark, data_dir))
    ext = _extreme(spark, data_dir).select("obs_id")
    rows = filled.join(ext, on="obs_id", how="left_semi")
    return top_combinations(rows, ["sky_condition", "sector"], k)

WIND_FEATURES = ["month", "day", "hhmm", "time_zone", "sky_code_encoded", "visibility",
                 "dry_bulb_f", "wet_bulb_f", "dew_point_f", "month_sin", "month_cos",
                 "hour_sin", "hour_cos", "is_western", "is_eastern"]


def prepared_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observations with the model features: sky category code,
    hour of HHMM, cyclical month and hour, time-zone flags."""
    latest = latest_weather(spark, data_dir)
    coded = category_codes(latest, "sky_condition", "sky_code_encoded")
    coded = coded.withColumn("hour", F.floor(F.col("hhmm") / 100).cast("int"))
    coded = cyclical_encode(coded, "month", 12)
    coded = cyclical_encode(coded, "hour", 24)
    return value_flags(coded, "time_zone", {"is_western": -8, "is_eastern": -5})


def wind_feature_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features per observation."""
    return prepared_weather(spark, data_dir).select(
        "obs_id", F.col("sky_code_encoded").cast("int").alias("sky_code_encoded"), "hour",
        "month_sin", "month_cos", "hour_sin", "hour_cos", "is_western", "is_eastern")


def _wind_ols(spark: SparkSession, data_dir: str):
    from scorelab.session import materialize

    prep = prepared_weather(spark, data_dir).where(F.col("speed").isNotNull()) \
        .select("obs_id", "speed", *WIND_FEATURES)
    prep = materialize(prep, "wind_ols_rows")
    fit = ols_fit(prep, WIND_FEATURES, "speed", standardize=True)
    return prep, fit


def wind_standardized_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of one deviation of each feature on wind speed (least squares
    on standardised features, minimum-norm when collinear), ranked by size."""
    _, fit = _wind_ols(spark, data_dir)
    rows = [(f, fit.coef[f], i) for i, f in enumerate(WIND_FEATURES)]
    coefs = spark.createDataFrame(rows, "feature string, coef double, _order int")
    rank = F.row_number().over(Window.orderBy(F.abs("coef").desc(), F.col("_order")))
    return coefs.select("feature", "coef", rank.cast("int").alias("abs_rank"),
                        F.lit(fit.n).cast("long").alias("n"))


def wind_ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample quality of the standardised fit; rank counts collinear
    columns once."""
    prep, fit = _wind_ols(spark, data_dir)
    return ols_diagnostics(prep, fit, rank_name="rank")


def wind_station_error_trend(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Daily error per station with a trailing ``days``-day mean absolute error."""
    r = _residual_rows(spark, data_dir)
    daily = r.groupBy("station_id", utc_date("obs_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("residual")).alias("mae"),
        F.avg("residual").alias("bias"), F.sum(F.abs("residual")).alias("_sabs"))
    # One row per station-day: the window spans days, not observations.
    w = Window.partitionBy("station_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select("station_id", "day", F.col("n").cast("long").alias("n"), "mae", "bias",
                        (F.sum("_sabs").over(w) / F.sum("n").over(w)).alias("mae_7d"))


def wind_speed_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much raw speed text fails to read as a number, per station and kind."""
    latest = latest_weather(spark, data_dir)
    kind = text_kind(F.col("wind_speed"))
    counts = latest.groupBy("station_id", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n"), F.min(strip_space(F.col("wind_speed"))).alias("_ex"))
    per_station = Window.partitionBy("station_id")
    return counts.select("station_id", "kind", F.col("n").cast("long").alias("n"),
                         (F.col("n") / F.sum("n").over(per_station)).alias("share"),
                         F.when(F.col("kind").isin("numeric", "other"), F.col("_ex"))
                         .alias("example"))


def wind_direction_clean(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Filled direction fields and compass sector per observation, written as
    the cleaned observation table (``out_dir``, or a stable folder under the
    shared folder) and read back."""
    from scorelab.plans.ingest import table_dir

    filled = with_filled_direction(latest_weather(spark, data_dir))
    out = filled.select("obs_id", "direction", "wind_sin", "wind_cos", "was_filled", "sector")
    path = out_dir or table_dir(spark, "wind_direction_clean", data_dir)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _sectored_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_filled_direction(latest_weather(spark, data_dir)).where(
        F.col("speed").isNotNull())


def wind_sector_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed statistics per compass sector and over all rows (sector NULL)."""
    rows = _sectored_speed(spark, data_dir)
    keyed = rows.select(F.explode(F.array(
        F.struct(F.col("sector").alias("sector"), F.lit(False).alias("_total")),
        F.struct(F.lit(None).cast("string").alias("sector"), F.lit(True).alias("_total")),
    )).alias("_g"), "speed").select("_g.sector", "_g._total", "speed") \
        .where(F.col("_total") | F.col("sector").isNotNull())
    agg = keyed.groupBy("sector", "_total").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("speed").alias("mean_speed"),
        F.stddev_samp("speed").alias("std_speed"), F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"))
    return agg.drop("_total")


def wind_box_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics per sector, whiskers at 1.5 IQR clamped to the data range."""
    rows = _sectored_speed(spark, data_dir).where(F.col("sector").isNotNull())
    box = box_clamped(rows, "speed", ["sector"])
    return box.select("sector", position_in(F.col("sector"), COMPASS_ORDER).cast("int")
                      .alias("position"), "n", "q1", "median", "q3", "iqr", "lower", "upper")

def wind_box_by_month_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of speed per month after one three-sigma trim."""
    box = box_trimmed(wind_rows(spark, data_dir), "speed", ["month"], 3.0)
    return box.select("month", month_label(F.col("month")).alias("month_label"), "n_before",
                      "n_after", "q1", "median", "q3")

def _sky_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_weather(spark, data_dir).withColumn(
        "sky_code", extract_code(F.col("sky_condition")))


def wind_violin_by_sky(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Per standard sky code, after one three-sigma trim: kernel density of
    speed on ``points`` points from min to max, scaled so the peak is 0.4,
    with the median."""
    rows = _sky_coded(spark, data_dir).where(F.col("sky_code").isin(*SKY_CODES))
    prof = violin_profile(rows, "speed", ["sky_code"], points=points, trim=3.0)
    return prof.select("sky_code", position_in(F.col("sky_code"), SKY_CODES, base=0).cast("int")
                       .alias("position"), "point", "speed", "width", "median")

def wind_polar_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation as a polar point (north 0, clockwise) with plane
    coordinates; rows without speed or bearing are left out."""
    rows = wind_rows(spark, data_dir).where(F.col("wind_direction_deg").isNotNull())
    theta = F.radians("wind_direction_deg")
    return rows.select("obs_id", theta.alias("theta"), F.col("speed").alias("radius"),
                       (F.col("speed") * F.sin(theta)).alias("x"),
                       (F.col("speed") * F.cos(theta)).alias("y"))


CORRELATION_VARS = ["speed", "dry_bulb_f", "relative_humidity", "station_pressure",
                    "sea_level_pressure"]


def wind_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r over pairwise-complete rows, half-even to two decimals, for
    the strict lower triangle."""
    return correlation_matrix(latest_weather(spark, data_dir), CORRELATION_VARS, decimals=2)

def wind_density_grid(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of (direction, speed) on a ``points`` x ``points`` grid."""
    rows = wind_rows(spark, data_dir).where(F.col("wind_direction_deg").isNotNull()) \
        .select(F.col("wind_direction_deg").alias("direction"), "speed")
    return density_grid(rows, "direction", "speed", points=points, cut=3.0)


DENSITY_SHARES = (0.1, 0.325, 0.55, 0.775, 1.0)


def wind_density_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densities below which 10, 32.5, 55, 77.5 and 100% of the grid mass lies."""
    from scorelab.session import materialize

    # The grid (points x points cells) is read three times: write it once.
    grid = materialize(wind_density_grid(spark, data_dir), "wind_density_grid", spread=False)
    return density_levels(grid, DENSITY_SHARES)

def wind_sky_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard sky codes that occur, in fixed order, with speed statistics."""
    rows = _sky_coded(spark, data_dir).where(F.col("sky_code").isin(*SKY_CODES))
    agg = rows.groupBy("sky_code").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("speed").cast("long").alias("n_speed"), F.avg("speed").alias("mean_speed"),
        F.stddev_samp("speed").alias("std_speed"), F.max("speed").alias("max_speed"))
    return agg.select("sky_code", position_in(F.col("sky_code"), SKY_CODES).cast("int")
                      .alias("position"), "n_rows", "n_speed", "mean_speed", "std_speed",
                      "max_speed")




# --- tree models ---------------------------------------------------------

FOREST_FEATURES = ["direction", "month_code", "sky_code_encoded", "dry_bulb_f",
                   "relative_humidity", "station_pressure", "sea_level_pressure"]


def forest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows: latest observations with a speed, the filled direction,
    the month's code among its sorted values and the sky category code;
    rows with a missing feature are left out."""
    latest = with_filled_direction(latest_weather(spark, data_dir))
    coded = category_codes(latest, "sky_condition", "sky_code_encoded")
    coded = category_codes(coded, "month", "month_code")
    cols = ["obs_id", "obs_time", "speed"] + FOREST_FEATURES
    rows = coded.select(*[F.col(c) if c in ("obs_id", "obs_time") else F.col(c).cast("double")
                          for c in cols])
    return rows.na.drop(subset=["speed"] + FOREST_FEATURES)


def wind_forest_importance(spark: SparkSession, data_dir: str, trees: int = 200,
                           repeats: int = 10, seed: int = 42,
                           model_dir: str | None = None) -> DataFrame:
    """Fit a random forest for wind speed, save it, and rank its features by
    permutation importance (fall in R squared, ``repeats`` shuffles each)."""
    from scorelab.operators.models import forest_fit, permutation_importance
    from scorelab.session import job_dir, materialize

    rows = materialize(forest_rows(spark, data_dir), "wind_forest_rows")
    model = forest_fit(rows, FOREST_FEATURES, "speed", trees=trees, seed=seed)
    model.write().overwrite().save(model_dir or job_dir(spark, "wind_forest_model"))
    return permutation_importance(model, rows, FOREST_FEATURES, "speed", "obs_id",
                                  repeats=repeats, seed=seed).select(
        "feature", "importance_mean", "importance_std", "rank")


def wind_cross_validation(spark: SparkSession, data_dir: str, trees: int = 200, k: int = 5,
                          seed: int = 42) -> DataFrame:
    """Five-fold MAE of the wind forest with contiguous folds in
    (obs_time, obs_id) order."""
    from scorelab.operators.binned_trees import binned_forest_fit
    from scorelab.operators.models import cross_validate
    from scorelab.session import materialize

    rows = materialize(forest_rows(spark, data_dir), "wind_cv_rows")
    return cross_validate(lambda train: binned_forest_fit(train, FOREST_FEATURES, "speed", trees=trees, seed=seed),
                          rows, "speed", ["obs_time", "obs_id"], k=k)


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs ---

_LATEST_SQL = r"""
with latest as (
  select * from weather_obs
  qualify row_number() over (partition by obs_id order by loaded_at desc) = 1
), lw as (
  select *, case when regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'),
                                     '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
                 then cast(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') as double) end
              as speed
  from latest
), w as (select *, speed - scored_label as residual from lw where speed is not null)
"""

_SECTOR_SQL = """
, med as (select quantile_cont(wind_direction_deg, 0.5) as m from lw)
, filled as (
  select lw.*, coalesce(wind_direction_deg, m) as direction,
         case when coalesce(wind_direction_deg, m) > 0 and coalesce(wind_direction_deg, m) <= 45
                then 'N'
              when coalesce(wind_direction_deg, m) > 45 and coalesce(wind_direction_deg, m) <= 135
                then 'E'
              when coalesce(wind_direction_deg, m) > 135 and coalesce(wind_direction_deg, m) <= 225
                then 'S'
              when coalesce(wind_direction_deg, m) > 225 and coalesce(wind_direction_deg, m) <= 315
                then 'W'
              when coalesce(wind_direction_deg, m) > 315 and coalesce(wind_direction_deg, m) <= 360
                then 'N' end as sector
  from lw, med)
"""

RESIDUALS_SQL = _LATEST_SQL + """
select obs_id, station_id, obs_time, speed as actual, scored_label as predicted, residual,
       abs(residual) as abs_error, residual * residual as sq_error
from w
"""

MODEL_EVALUATION_SQL = _LATEST_SQL + """
select station_id, count(*) as n, avg(residual) as bias, avg(abs(residual)) as mae,
       sqrt(avg(residual * residual)) as rmse,
       case when var_pop(speed) > 0 then regr_slope(scored_label, speed) end as slope,
       case when var_pop(speed) > 0 then regr_intercept(scored_label, speed) end as intercept,
       case when count(*) >= 2 and var_pop(speed) > 0 and var_pop(scored_label) > 0
            then power(corr(speed, scored_label), 2) end as r2,
       least(min(speed), min(scored_label)) as range_lo,
       greatest(max(speed), max(scored_label)) as range_hi
from w group by rollup(station_id)
"""

RESIDUAL_MOMENTS_SQL = _LATEST_SQL + """
, m as (select avg(residual) as mu, count(*) as n from w)
, k as (select count(*) as n, avg(residual) as mean_residual, stddev_samp(residual) as std_samp,
               stddev_pop(residual) as std_pop,
               case when avg((residual - mu) ^ 2) > 0
                    then avg((residual - mu) ^ 3) / avg((residual - mu) ^ 2) ^ 1.5 end as g1,
               case when avg((residual - mu) ^ 2) > 0
                    then avg((residual - mu) ^ 4) / avg((residual - mu) ^ 2) ^ 2 - 3 end as g2
        from w, m)
select n, mean_residual, std_samp, std_pop, g1 as skew_g1, g2 as kurt_g2,
       case when n >= 3 then g1 * sqrt(n * (n - 1)) / (n - 2) end as skew_adj,
       case when n >= 4 then ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)) end as kurt_adj
from k
"""

EXTREME_ROWS_SQL = _LATEST_SQL + """
, t as (select quantile_cont(speed, 0.95) as threshold from w)
, x as (select w.*, threshold from w, t where speed > threshold)
select obs_id, station_id, obs_time, speed, sky_condition, wind_direction_deg, threshold,
       (select count(*) from x) as n_extreme
from x
"""

EXTREME_CONDITIONS_SQL = _LATEST_SQL + _SECTOR_SQL + """
, t as (select quantile_cont(speed, 0.95) as threshold from w)
, x as (select f.* from filled f, t where f.speed > threshold)
, c as (select sky_condition, sector, count(*) as n from x
        where sky_condition is not null and sector is not null group by 1, 2)
select row_number() over (order by n desc, sky_condition, sector)::int as rank,
       sky_condition, sector, n
from c order by n desc, sky_condition, sector limit 5
"""

DIRECTION_CLEAN_SQL = _LATEST_SQL + _SECTOR_SQL + """
select obs_id, direction, coalesce(wind_sin, 0.0) as wind_sin, coalesce(wind_cos, 1.0) as wind_cos,
       wind_direction_deg is null as was_filled, sector
from filled
"""

SECTOR_SUMMARY_SQL = _LATEST_SQL + _SECTOR_SQL + """
select sector, count(*) as n, avg(speed) as mean_speed, stddev_samp(speed) as std_speed,
       min(speed) as min_speed, max(speed) as max_speed
from filled where speed is not null and sector is not null group by sector
union all
select null, count(*), avg(speed), stddev_samp(speed), min(speed), max(speed)
from filled where speed is not null
"""

BOX_BY_SECTOR_SQL = _LATEST_SQL + _SECTOR_SQL + """
, b as (select sector, count(*) as n, quantile_cont(speed, 0.25) as q1,
               quantile_cont(speed, 0.5) as median, quantile_cont(speed, 0.75) as q3,
               min(speed) as mn, max(speed) as mx
        from filled where speed is not null and sector is not null group by sector)
select sector, case sector when 'N' then 1 when 'E' then 2 when 'S' then 3 else 4 end as position,
       n, q1, median, q3, q3 - q1 as iqr, greatest(q1 - 1.5 * (q3 - q1), mn) as lower,
       least(q3 + 1.5 * (q3 - q1), mx) as upper
from b
"""

BOX_BY_MONTH_TRIMMED_SQL = _LATEST_SQL + """
, s as (select month, avg(speed) as mu, stddev_samp(speed) as sd, count(*) as n_before
        from w group by month)
, k as (select w.month, speed from w join s using (month)
        where sd is not null and speed between mu - 3 * sd and mu + 3 * sd)
select k.month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][k.month]
         as month_label,
       any_value(n_before) as n_before, count(*) as n_after, quantile_cont(speed, 0.25) as q1,
       quantile_cont(speed, 0.5) as median, quantile_cont(speed, 0.75) as q3
from k join s using (month) group by k.month
"""

POLAR_POINTS_SQL = _LATEST_SQL + """
select obs_id, radians(wind_direction_deg) as theta, speed as radius,
       speed * sin(radians(wind_direction_deg)) as x, speed * cos(radians(wind_direction_deg)) as y
from w where wind_direction_deg is not null
"""

SKY_CODE_SUMMARY_SQL = _LATEST_SQL + """
, c as (select *, regexp_extract(sky_condition, '[A-Za-z]{3}') as code from lw)
select code as sky_code,
       case code when 'CLR' then 1 when 'FEW' then 2 when 'SCT' then 3 when 'BKN' then 4
                 else 5 end as position,
       count(*) as n_rows, count(speed) as n_speed, avg(speed) as mean_speed,
       stddev_samp(speed) as std_speed, max(speed) as max_speed
from c where code in ('CLR', 'FEW', 'SCT', 'BKN', 'OVC') group by code
"""

SPEED_COERCION_REPORT_SQL = r"""
with latest as (
  select *, regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') as t from weather_obs
  qualify row_number() over (partition by obs_id order by loaded_at desc) = 1
), k as (
  select station_id, t,
         case when wind_speed is null then 'null' when t = '' then 'empty'
              when regexp_matches(t, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') then 'numeric'
              else 'other' end as kind
  from latest)
select station_id, kind, count(*) as n,
       count(*) / sum(count(*)) over (partition by station_id) as share,
       case when kind in ('numeric', 'other') then min(t) end as example
from k group by station_id, kind
"""

STATION_ERROR_TREND_SQL = _LATEST_SQL + """
, d as (select station_id, cast(obs_time as date) as day, count(*) as n,
               avg(abs(residual)) as mae, avg(residual) as bias, sum(abs(residual)) as sabs
        from w group by 1, 2)
select a.station_id, a.day, a.n, a.mae, a.bias,
       (select sum(b.sabs) / sum(b.n) from d b
        where b.station_id = a.station_id and b.day between a.day - 6 and a.day) as mae_7d
from d a
"""

CORRELATION_MATRIX_SQL = _LATEST_SQL + """
, v as (select speed, dry_bulb_f, relative_humidity, station_pressure, sea_level_pressure from lw)
, p as (
  select 'dry_bulb_f' as row_var, 'speed' as col_var, dry_bulb_f as a, speed as b from v
  union all select 'relative_humidity', 'speed', relative_humidity, speed from v
  union all select 'relative_humidity', 'dry_bulb_f', relative_humidity, dry_bulb_f from v
  union all select 'station_pressure', 'speed', station_pressure, speed from v
  union all select 'station_pressure', 'dry_bulb_f', station_pressure, dry_bulb_f from v
  union all select 'station_pressure', 'relative_humidity', station_pressure, relative_humidity
    from v
  union all select 'sea_level_pressure', 'speed', sea_level_pressure, speed from v
  union all select 'sea_level_pressure', 'dry_bulb_f', sea_level_pressure, dry_bulb_f from v
  union all select 'sea_level_pressure', 'relative_humidity', sea_level_pressure,
                   relative_humidity from v
  union all select 'sea_level_pressure', 'station_pressure', sea_level_pressure,
                   station_pressure from v)
select row_var, col_var, count(*) filter (where a is not null and b is not null) as n,
       round_even(case when var_pop(a) filter (where a is not null and b is not null) > 0
                        and var_pop(b) filter (where a is not null and b is not null) > 0
                       then corr(a, b) end, 2) as r
from p group by row_var, col_var
"""

FEATURE_PREP_SQL = _LATEST_SQL + """
, lv as (select sky_condition, (row_number() over (order by sky_condition) - 1)::int as code
         from (select distinct sky_condition from lw where sky_condition is not null))
select obs_id, coalesce(lv.code, -1) as sky_code_encoded, floor(hhmm / 100)::int as hour,
       sin(2 * pi() * month / 12) as month_sin, cos(2 * pi() * month / 12) as month_cos,
       sin(2 * pi() * floor(hhmm / 100) / 24) as hour_sin,
       cos(2 * pi() * floor(hhmm / 100) / 24) as hour_cos,
       (time_zone = -8)::int as is_western, (time_zone = -5)::int as is_eastern
from lw left join lv using (sky_condition)
"""

RESIDUAL_HISTOGRAM_SQL = _LATEST_SQL + """
, r as (select min(residual) as mn, max(residual) as mx, count(*) as n_all,
               avg(residual) as mu, stddev_pop(residual) as sd from w)
, rng as (select case when mn = mx then mn - 0.5 else mn end as lo,
                 (case when mn = mx then mx + 0.5 else mx end
                  - case when mn = mx then mn - 0.5 else mn end) / 30 as wd, n_all, mu, sd
          from r)
, g as (select residual as v, lo, wd, least(greatest(floor((residual - lo) / wd), 0), 29) as g0
        from w, rng)
, b as (select v, lo, wd, case when g0 > 0 and v < lo + g0 * wd then g0 - 1 else g0 end as g1
        from g)
, k as (select case when g1 < 29 and v >= lo + (g1 + 1) * wd then g1 + 1 else g1 end as bin,
               count(*) as n from b group by 1)
select s.i::int as edge_index,
       case when s.i = 30 then lo + 29 * wd + wd else lo + s.i * wd end as edge,
       case when s.i < 30 then coalesce(k.n, 0) end as n,
       case when s.i < 30 then coalesce(k.n, 0) / (n_all * wd) end as density,
       case when sd > 0 then exp(-0.5 * (((case when s.i = 30 then lo + 29 * wd + wd
                                                else lo + s.i * wd end) - mu) / sd) ^ 2)
                             / (sd * sqrt(2 * pi())) end as normal_pdf
from generate_series(0, 30) s(i) cross join rng left join k on k.bin = s.i
"""

RESIDUAL_AUTOCORRELATION_SQL = _LATEST_SQL + """
, s as (select station_id, obs_time, obs_id, residual - avg(residual) over (partition by station_id)
               as d, count(*) over (partition by station_id) as n,
               row_number() over (partition by station_id order by obs_time, obs_id) as pos
        from w)
, sq as (select station_id, any_value(n) as n, sum(d * d) as s0 from s group by station_id)
, lags as (select station_id, n, s0, k from sq, generate_series(0, 20) g(k))
, prods as (select a.station_id, l.k, sum(a.d * b.d) as sp
            from lags l join s a on a.station_id = l.station_id
                 join s b on b.station_id = a.station_id and b.pos = a.pos + l.k
            group by a.station_id, l.k)
, acf as (select l.station_id, l.k, l.n,
                 case when s0 > 0 then coalesce(sp, 0) / s0 end as acf
          from lags l left join prods p on p.station_id = l.station_id and p.k = l.k)
select station_id, k::int as lag, n, acf from acf
union all
select station_id, (-k)::int, n, acf from acf where k > 0
"""

VIOLIN_BY_SKY_SQL = _LATEST_SQL + """
, c as (select regexp_extract(sky_condition, '[A-Za-z]{3}') as code, speed from w)
, c5 as (select * from c where code in ('CLR', 'FEW', 'SCT', 'BKN', 'OVC'))
, ms as (select code, avg(speed) as mu, stddev_samp(speed) as sd from c5 group by code)
, kept as (select c5.code, speed from c5 join ms using (code)
           where sd is not null and speed between mu - 3 * sd and mu + 3 * sd)
, st as (select code, count(*) as n, stddev_samp(speed) as s, min(speed) as lo,
                max(speed) as hi, quantile_cont(speed, 0.5) as median
         from kept group by code having count(*) >= 2 and stddev_samp(speed) > 0)
, grid as (select code, n, s * pow(n, -0.2) as h, median, p.point,
                  case when p.point = 99 then hi else lo + p.point * (hi - lo) / 99 end as t
           from st, generate_series(0, 99) p(point))
, dens as (select g.code, g.point, g.t, g.median,
                  sum(exp(-0.5 * ((g.t - k.speed) / g.h) ^ 2)) / (g.n * g.h) as d
           from grid g join kept k on k.code = g.code
           group by g.code, g.point, g.t, g.median, g.n, g.h)
select code as sky_code,
       case code when 'CLR' then 0 when 'FEW' then 1 when 'SCT' then 2 when 'BKN' then 3
                 else 4 end as position,
       point::int as point, t as speed, d / max(d) over (partition by code) * 0.4 as width,
       median
from dens
"""

"""Reports across the scored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.operators.distributions import point_density
from scorelab.operators.drift import yearly_drift
from scorelab.operators.metrics import relative_errors
from scorelab.operators.profile import null_profile
from scorelab.plans.inputs import current_flights, latest_weather, observed_flights, wind_rows
from scorelab.sources.tables import SCORED_TABLES, read_table


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing values per column of each scored table,
    ranked within the table by missing count (NaN counts as missing)."""
    out = None
    for name in SCORED_TABLES:
        prof = null_profile(read_table(spark, data_dir, name), table_name=name)
        out = prof if out is None else out.unionByName(prof)
    return out


def scored_relative_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSE, RAE and R squared (1 - RSE) of the delivered flight and wind
    predictions, with n, MAE and RMSE; e = actual - predicted."""
    flights = observed_flights(spark, data_dir).select(
        F.lit("flight").alias("domain"), F.col("arr_delay").alias("y"),
        F.col("scored_label").alias("p"))
    winds = wind_rows(spark, data_dir).select(
        F.lit("wind").alias("domain"), F.col("speed").alias("y"), F.col("scored_label").alias("p"))
    res = relative_errors(flights.unionByName(winds), "y", "p", by=["domain"])
    return res.select("domain", F.col("n").cast("long").alias("n"), "mae", "rmse", "rse", "rae",
                      "r2")


def flight_point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of (actual, predicted) delay at every current flight."""
    obs = observed_flights(spark, data_dir).select("flight_id", "arr_delay", "scored_label")
    return point_density(obs, "arr_delay", "scored_label",
                         keep=["flight_id", "arr_delay", "scored_label"])


def scored_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the flight and wind models' inputs, outcomes and predictions: each
    month against the same month a year before, so that seasons don't count as drift."""
    def long(rows: DataFrame, domain: str, day: str, features: dict[str, str]) -> DataFrame:
        each = F.array(*(F.struct(F.lit(name).alias("feature"), F.col(c).cast("double").alias("value"))
                         for name, c in features.items()))
        return rows.select(F.lit(domain).alias("domain"), F.trunc(F.col(day).cast("date"), "month").alias("month_start"),
                           F.inline(each))

    same = ("crs_dep_time_norm", "dep_delay", "arr_delay", "scored_label")
    flights = long(current_flights(spark, data_dir), "flight", "flight_date", dict(zip(same, same)))
    same = ("dry_bulb_f", "relative_humidity", "station_pressure", "scored_label")
    winds = long(latest_weather(spark, data_dir), "wind", "obs_time", dict(zip(same, same)) | {"wind_speed": "speed"})
    return yearly_drift(flights.unionByName(winds), ["domain", "feature"])


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs ---

FEATURE_DRIFT_SQL = r"""
with cur as (
  select * from flight_scores
  qualify row_number() over (partition by flight_id order by scored_at desc) = 1
), latest as (
  select *, regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') as speed from weather_obs
  qualify row_number() over (partition by obs_id order by loaded_at desc) = 1
), v as (
  select 'flight' as domain, date_trunc('month', flight_date)::date as m,
         unnest(['crs_dep_time_norm', 'dep_delay', 'arr_delay', 'scored_label']) as feature,
         unnest([crs_dep_time_norm, dep_delay, arr_delay, scored_label]) as x from cur
  union all
  select 'wind', date_trunc('month', obs_time)::date,
         unnest(['dry_bulb_f', 'relative_humidity', 'station_pressure', 'scored_label', 'wind_speed']),
         unnest([dry_bulb_f, relative_humidity, station_pressure, scored_label,
                 case when regexp_matches(speed, '^([0-9]+\.?[0-9]*|\.[0-9]+)$') then speed::double end])
  from latest
), months as (
  select domain, feature, m, count(x) as n, avg(x) as mu from v where m is not null group by all
), pairs as (
  select a.domain, a.feature, a.m, b.n as n_before, a.n, a.mu - b.mu as mean_change
  from months a join months b
    on a.domain = b.domain and a.feature = b.feature and b.m = a.m - interval 12 month
), steps as (
  select p.domain, p.feature, p.m, x,
         sum(case when v.m = p.m then 1.0::double / n else -1.0::double / n_before end) as step
  from pairs p join v on v.domain = p.domain and v.feature = p.feature
                     and v.m in (p.m, (p.m - interval 12 month)::date)
  where x is not null and n > 0 and n_before > 0 group by all
), heights as (
  select *, sum(step) over (partition by domain, feature, m order by x) as height from steps
), gaps as (select domain, feature, m, max(abs(height)) as ks from heights group by all)
select domain, feature, m as month_start, n_before, n, mean_change, ks
from pairs left join gaps using (domain, feature, m)
"""

RELATIVE_ERRORS_SQL = r"""
with cur as (
  select * from flight_scores
  qualify row_number() over (partition by flight_id order by scored_at desc) = 1
), latest as (
  select * from weather_obs
  qualify row_number() over (partition by obs_id order by loaded_at desc) = 1
), rows as (
  select 'flight' as domain, arr_delay as y, scored_label as p from cur where arr_delay is not null
  union all
  select 'wind', cast(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g') as double), scored_label
  from latest where regexp_matches(regexp_replace(wind_speed, '^\s+|\s+$', '', 'g'),
                                   '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
), m as (select domain, avg(y) as ybar from rows group by domain)
select domain, count(*) as n, avg(abs(y - p)) as mae, sqrt(avg((y - p) ^ 2)) as rmse,
       case when sum((y - ybar) ^ 2) > 0 then sum((y - p) ^ 2) / sum((y - ybar) ^ 2) end as rse,
       case when sum(abs(y - ybar)) > 0 then sum(abs(y - p)) / sum(abs(y - ybar)) end as rae,
       case when sum((y - ybar) ^ 2) > 0 then 1 - sum((y - p) ^ 2) / sum((y - ybar) ^ 2) end as r2
from rows join m using (domain) group by domain
"""


def _table_profile_sql() -> str:
    from pyspark.sql import types as T

    from scorelab.sources.tables import SCHEMAS

    parts = []
    for name in SCORED_TABLES:
        fields = SCHEMAS[name].fields
        for f in fields:
            cond = f'"{f.name}" is null'
            if isinstance(f.dataType, T.DoubleType):
                cond += f' or isnan("{f.name}")'
            parts.append(f"select '{name}' as table_name, '{f.name}' as column_name, "
                         f"(select count(*) from {name}) as n_rows, {len(fields)} as n_columns, "
                         f"count(*) filter (where {cond}) as n_missing from {name}")
    body = "\nunion all\n".join(parts)
    return ("select table_name, column_name, n_rows, n_columns, n_missing,\n"
            "       row_number() over (partition by table_name order by n_missing desc, "
            "column_name)::int as missing_rank\n"
            f"from (\n{body}\n)")


# Missing values per column of the four scored tables, one branch per column.
TABLE_PROFILE_SQL = _table_profile_sql()

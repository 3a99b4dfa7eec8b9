"""Declared schemas of the scored tables and a reader that applies them.

Reading with a declared schema means a producer that changes a column type
fails loudly at the scan instead of silently changing results downstream.
Only the columns a job needs are selected afterwards, so Spark prunes the
Parquet scan to those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS, _B = T.DateType(), T.TimestampType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLIGHT_SCORES = _schema(
    ("flight_id", _L), ("flight_date", _DATE), ("month", _I), ("day_of_month_norm", _D),
    ("day_of_week", _I), ("carrier", _S), ("origin_airport_id", _L), ("dest_airport_id", _L),
    ("crs_dep_time_norm", _D), ("dep_delay", _D), ("dep_del15", _D), ("crs_arr_time_norm", _D),
    ("arr_delay", _D), ("arr_del15", _D), ("scored_label", _D), ("model_version", _S),
    ("scored_at", _TS),
)

WEATHER_OBS = _schema(
    ("obs_id", _L), ("station_id", _L), ("airport_id", _L), ("obs_time", _TS), ("month", _I),
    ("day", _I), ("hhmm", _I), ("time_zone", _I), ("sky_condition", _S), ("visibility", _D),
    ("dry_bulb_f", _D), ("wet_bulb_f", _D), ("dew_point_f", _D), ("relative_humidity", _D),
    ("wind_speed", _S), ("wind_direction_deg", _D), ("wind_sin", _D), ("wind_cos", _D),
    ("station_pressure", _D), ("sea_level_pressure", _D), ("scored_label", _D),
    ("remarks", _S), ("loaded_at", _TS),
)

CUSTOMER_SCORES = _schema(
    ("customer_id", _L), ("smoker", _B), ("marital_status", _S), ("age", _D), ("bmi", _D),
    ("budget_encoded", _D), ("drink_level_abstemious", _D), ("drink_level_casual_drinker", _D),
    ("drink_level_social_drinker", _D), ("interest_eco_friendly", _D), ("interest_none", _D),
    ("interest_retro", _D), ("interest_technology", _D), ("interest_variety", _D),
    ("religion_catholic", _D), ("religion_christian", _D), ("religion_jewish", _D),
    ("religion_mormon", _D), ("religion_none", _D), ("scored_label", _B),
    ("scored_probability", _D),
)

BIKE_DAYS = _schema(
    ("instant", _L), ("dteday", _DATE), ("station_id", _L), ("season", _I), ("yr", _I),
    ("mnth", _I), ("holiday", _I), ("weekday", _I), ("workingday", _I), ("weathersit", _I),
    ("temp", _D), ("atemp", _D), ("hum", _D), ("windspeed", _D), ("casual", _I),
    ("registered", _I), ("cnt", _I),
)

AIRPORTS = _schema(
    ("airport_id", _L), ("airport_code", _S), ("city_name", _S), ("time_zone", _I),
    ("elevation_ft", _I),
)

CARRIERS = _schema(("carrier_code", _S), ("carrier_name", _S), ("carrier_kind", _S))

SCHEMAS: dict[str, T.StructType] = {
    "flight_scores": FLIGHT_SCORES,
    "weather_obs": WEATHER_OBS,
    "customer_scores": CUSTOMER_SCORES,
    "bike_days": BIKE_DAYS,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
}

# The four scored tables, in the order reports list them.
SCORED_TABLES = ("flight_scores", "weather_obs", "customer_scores", "bike_days")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               declared: bool = True) -> DataFrame:
    """Scan one table, with its declared schema when one is known."""
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

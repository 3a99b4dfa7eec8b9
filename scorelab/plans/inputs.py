"""The cleaned inputs that several jobs share.

* Flight scores: the log holds re-scores and exact re-deliveries.  The
  *current* score of a flight is its row with the greatest ``scored_at``.
* Weather observations: corrections are re-sent later; the *latest* version
  of an observation is its row with the greatest ``loaded_at``.  The raw wind
  speed is text; the cleaned speed is that text read as a number when it is
  digits with at most one decimal point, else NULL.
* Customers and bike days: repeats are exact copies and collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.functions.encoding import compass_sector
from scorelab.functions.text import number_or_null
from scorelab.operators.cleaning import distinct_rows, latest_per_key
from scorelab.operators.quantiles import quantiles
from scorelab.sources.tables import read_table


def flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_scores")


def current_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight: its latest score."""
    return latest_per_key(flight_scores(spark, data_dir), ["flight_id"], "scored_at")


def observed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current scores of flights with a known arrival delay."""
    return current_flights(spark, data_dir).where(F.col("arr_delay").isNotNull())


def weather_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_obs")


def latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation, its latest version, with the numeric ``speed``."""
    latest = latest_per_key(weather_obs(spark, data_dir), ["obs_id"], "loaded_at")
    return latest.withColumn("speed", number_or_null(F.col("wind_speed")))


def wind_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observations with a numeric speed."""
    return latest_weather(spark, data_dir).where(F.col("speed").isNotNull())


def with_filled_direction(latest: DataFrame) -> DataFrame:
    """Fill a missing bearing with the median of all known bearings (a one-row
    broadcast), a missing sine with 0 and cosine with 1, and add the compass
    sector of the filled bearing."""
    med = quantiles(latest, "wind_direction_deg", {"_med": 0.5})
    out = (latest.crossJoin(F.broadcast(med))
           .withColumn("was_filled", F.col("wind_direction_deg").isNull())
           .withColumn("direction", F.coalesce(F.col("wind_direction_deg"), F.col("_med")))
           .withColumn("wind_sin", F.coalesce(F.col("wind_sin"), F.lit(0.0)))
           .withColumn("wind_cos", F.coalesce(F.col("wind_cos"), F.lit(1.0)))
           .withColumn("sector", compass_sector(F.col("direction")))
           .drop("_med"))
    return out


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer (repeats are exact copies)."""
    return distinct_rows(read_table(spark, data_dir, "customer_scores"))


def bike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station-day record (repeats are exact copies)."""
    return distinct_rows(read_table(spark, data_dir, "bike_days"))

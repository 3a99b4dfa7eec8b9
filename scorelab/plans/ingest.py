"""Loading jobs: validate delivered rows, quarantine failures, write clean tables.

Each job reads with the declared schema, drops exact repeats, sends failing
rows with a reason to a quarantine table and writes the passing rows as a
partitioned Parquet table.  Writes overwrite the whole target, so running a
job again over the same input leaves the same tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.functions.text import extract_code, number_or_null
from scorelab.operators.cleaning import distinct_rows, latest_per_key
from scorelab.session import shared_dir
from scorelab.sources.csv import csv_scan
from scorelab.sources.tables import BIKE_DAYS, CUSTOMER_SCORES, FLIGHT_SCORES, read_table


def table_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable location, for each input folder, of a written table under the shared folder."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/scorelab/tables/{source}/{name}"


def _reasons(checks: Sequence[tuple[str, Column]]) -> Column:
    """Names of the failing checks, in order (an empty array when all pass)."""
    return F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                              for name, cond in checks]), lambda x: x.isNotNull())


def _write_partitioned(df: DataFrame, path: str, by: str, salt: Column,
                       expected_values: int, salt_buckets: int | None = None) -> None:
    """Overwrite ``path`` with ``df`` partitioned by ``by``.

    Rows are shuffled on (partition value, salt bucket), so each bucket of a
    value is written by one task into one file.  By default the number of
    buckets per value grows with the session's shuffle parallelism divided
    by the expected number of partition values: one bucket on a laptop,
    many on a large cluster, so no single task writes a whole date.
    """
    if salt_buckets is None:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        salt_buckets = max(1, parts // max(1, expected_values))
    if salt_buckets > 1:
        df = df.repartition(F.col(by), F.pmod(salt, F.lit(salt_buckets)))
    else:
        df = df.repartition(F.col(by))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(by).parquet(path))


def flight_checks() -> list[tuple[str, Column]]:
    c = F.col
    dep_expected = F.when(c("dep_delay") >= 15, 1.0).otherwise(0.0)
    arr_expected = F.when(c("arr_delay") >= 15, 1.0).otherwise(0.0)
    return [
        ("missing_key", c("flight_id").isNull() | c("flight_date").isNull()
         | c("carrier").isNull() | c("scored_at").isNull()),
        ("same_airport", c("origin_airport_id") == c("dest_airport_id")),
        ("month_mismatch", c("month") != F.month("flight_date")),
        ("weekday_mismatch", c("day_of_week") != F.weekday("flight_date") + 1),
        ("dep_flag_mismatch", c("dep_del15").isNotNull() & (c("dep_del15") != dep_expected)),
        ("arr_flag_mismatch", c("arr_del15").isNotNull() & (c("arr_del15") != arr_expected)),
    ]


def flight_scores_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         salt_buckets: int | None = None) -> DataFrame:
    """Validate the score log, quarantine failing rows with their reasons,
    collapse exact repeats and write the clean table partitioned by
    flight_date.  Re-scores (another scored_at) stay separate rows."""
    out = out_dir or table_dir(spark, "flight_scores_clean", data_dir)
    raw = read_table(spark, data_dir, "flight_scores")
    tagged = distinct_rows(raw).withColumn("_why", _reasons(flight_checks()))
    good = tagged.where(F.size("_why") == 0).drop("_why")
    bad = tagged.where(F.size("_why") > 0).withColumn("reason", F.array_join("_why", ";")) \
                .drop("_why")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    # About two years of flight dates.
    _write_partitioned(good, f"{out}/clean", "flight_date", F.xxhash64("flight_id"), 731,
                       salt_buckets)
    back = spark.read.schema(FLIGHT_SCORES).parquet(f"{out}/clean")
    return back.select(*FLIGHT_SCORES.fieldNames())


WEATHER_CLEAN_COLUMNS = ["obs_id", "station_id", "airport_id", "obs_time", "month", "day",
                         "hhmm", "time_zone", "sky_code", "visibility", "dry_bulb_f",
                         "relative_humidity", "wind_speed_kn", "wind_direction_deg", "wind_sin",
                         "wind_cos", "station_pressure", "sea_level_pressure", "scored_label",
                         "loaded_at"]


def clean_weather(rows: DataFrame) -> DataFrame:
    """Numeric wind speed and primary sky code beside the copied fields."""
    return rows.withColumn("wind_speed_kn", number_or_null(F.col("wind_speed"))) \
               .withColumn("sky_code", extract_code(F.col("sky_condition")))


def weather_obs_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest version of each observation, read the wind speed text
    as a number and extract the primary sky code; write the table partitioned
    by month and a one-row report of how many speeds became NULL."""
    out = out_dir or table_dir(spark, "weather_obs_clean", data_dir)
    latest = latest_per_key(read_table(spark, data_dir, "weather_obs"), ["obs_id"], "loaded_at")
    cleaned = clean_weather(latest).withColumn(
        "_coerced", F.col("wind_speed").isNotNull() & F.col("wind_speed_kn").isNull())
    _write_partitioned(cleaned.select(*WEATHER_CLEAN_COLUMNS, "_coerced"), f"{out}/clean", "month",
                       F.xxhash64("obs_id"), 12)
    back = spark.read.parquet(f"{out}/clean")
    report = back.agg(F.count_if("_coerced").cast("long").alias("speeds_coerced_to_null"),
                      F.count(F.lit(1)).cast("long").alias("rows"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return back.select(*WEATHER_CLEAN_COLUMNS)


def bike_checks() -> list[tuple[str, Column]]:
    c = F.col
    working = F.when(c("weekday").between(1, 5) & (c("holiday") == 0), 1).otherwise(0)
    out_of_unit = F.lit(False)
    for x in ("temp", "atemp", "hum", "windspeed"):
        out_of_unit = out_of_unit | (c(x).isNotNull() & ((c(x) < 0) | (c(x) > 1)))
    return [
        ("count_identity", c("cnt") != c("casual") + c("registered")),
        ("weekday_mismatch", c("weekday") != F.dayofweek("dteday") - 1),
        ("month_mismatch", c("mnth") != F.month("dteday")),
        ("year_mismatch", c("yr") != F.year("dteday") - 2023),
        ("workingday_mismatch", c("workingday") != working),
        ("out_of_unit_range", out_of_unit),
    ]


def bike_days_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapse exact repeats, quarantine rows breaking the count identity or
    calendar rules (with the first failing rule) and write the clean table
    partitioned by the month of dteday."""
    out = out_dir or table_dir(spark, "bike_days_clean", data_dir)
    rows = distinct_rows(read_table(spark, data_dir, "bike_days")) \
        .withColumn("_why", _reasons(bike_checks()))
    bad = rows.where(F.size("_why") > 0).withColumn("rule", F.col("_why")[0]).drop("_why")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    good = rows.where(F.size("_why") == 0).drop("_why") \
               .withColumn("dteday_month", F.date_format("dteday", "yyyy-MM"))
    _write_partitioned(good, f"{out}/clean", "dteday_month", F.xxhash64("instant"), 24)
    back = spark.read.parquet(f"{out}/clean")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in BIKE_DAYS.fields])


FAMILY_PREFIXES = ("drink_level_", "interest_", "religion_")
RULES = ("repeat_row", "probability_range", "label_threshold", "fractional_value", "family_sum",
         "null_feature")


def customer_scores_validation(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Count, per rule, the customer rows that break it, and write the
    breaking rows with the rule name to a quarantine table.

    Rules: repeat_row (copies beyond the first), probability_range,
    label_threshold (label differs from probability > 0.5), fractional_value
    (an indicator not 0/1 or budget not 0/1/2), family_sum (a family's
    indicators do not sum to 1 within 1e-9), null_feature (marital status or
    BMI missing).
    """
    out = out_dir or table_dir(spark, "customer_scores_quarantine", data_dir)
    raw = read_table(spark, data_dir, "customer_scores")
    cols = raw.columns
    fams = {p: [c for c in cols if c.startswith(p)] for p in FAMILY_PREFIXES}
    ind = [c for p in FAMILY_PREFIXES for c in fams[p]]
    c = F.col
    fractional = ~c("budget_encoded").isin(0, 1, 2)
    for x in ind:
        fractional = fractional | ~c(x).isin(0, 1)
    family_bad = F.lit(False)
    for p, members in fams.items():
        total = None
        for x in members:
            total = c(x) if total is None else total + c(x)
        family_bad = family_bad | (F.abs(total - F.lit(1.0)) > F.lit(1e-9))
    row_checks = [
        ("probability_range", (c("scored_probability") < 0) | (c("scored_probability") > 1)),
        ("label_threshold", ~c("scored_label").eqNullSafe(c("scored_probability") > 0.5)),
        ("fractional_value", fractional),
        ("family_sum", family_bad),
        ("null_feature", c("marital_status").isNull() | c("bmi").isNull()),
    ]
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    repeats = copies.where(F.col("_copies") > 1)
    tagged = copies.withColumn("_why", _reasons(row_checks))
    broken = tagged.select(*cols, "_copies", F.explode("_why").alias("rule"))
    quarantine = broken.unionByName(repeats.withColumn("rule", F.lit("repeat_row")))
    quarantine.write.mode("overwrite").parquet(out)
    q = spark.read.parquet(out)
    counts = q.groupBy("rule").agg(F.sum(F.when(F.col("rule") == "repeat_row", F.col("_copies") - 1)
                                         .otherwise(F.col("_copies"))).alias("n_rows"))
    total = raw.agg(F.count(F.lit(1)).alias("_n"))
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "rule string, _o int")
    res = rules.join(counts, on="rule", how="left").crossJoin(F.broadcast(total))
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    return res.select("rule", n.alias("n_rows"),
                      F.try_divide(n.cast("double"), F.col("_n").cast("double")).alias("share"))


# Headers of the scored customers' CSV files and the columns of the table.
CUSTOMER_HEADERS = {
    "customer_id": "customer_id", "smoker": "smoker", "marital_status": "marital_status", "Age": "age", "BMI": "bmi",
    "budget_encoded": "budget_encoded", "drink_level-abstemious": "drink_level_abstemious",
    "drink_level-casual drinker": "drink_level_casual_drinker", "drink_level-social drinker": "drink_level_social_drinker",
    "interest-eco-friendly": "interest_eco_friendly", "interest-none": "interest_none", "interest-retro": "interest_retro",
    "interest-technology": "interest_technology", "interest-variety": "interest_variety",
    "religion-Catholic": "religion_catholic", "religion-Christian": "religion_christian",
    "religion-Jewish": "religion_jewish", "religion-Mormon": "religion_mormon", "religion-none": "religion_none",
    "Scored Labels": "scored_label", "Scored Probabilities": "scored_probability",
}


def import_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scored customers from headered CSV files, with the names and types of the table.

    Every record is one row.  A number cell that isn't a number becomes null."""
    types = {f.name: f.dataType for f in CUSTOMER_SCORES.fields}
    schema = T.StructType([T.StructField(header, types[name]) for header, name in CUSTOMER_HEADERS.items()])
    return csv_scan(spark, path, schema).toDF(*CUSTOMER_HEADERS.values())

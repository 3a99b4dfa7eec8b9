"""Keep one current score per flight by merging delivered batches.

The table is kept per flight month and versioned: a batch reads the newest
version of the months it touches and writes them all as the next version, in
one job.  Spark's ``_SUCCESS`` marker tells a finished version from an
interrupted one.  Each row keeps the set of scored_at values seen for its
flight, which makes a merge idempotent (a replayed or repeated batch changes
nothing) and gives ``n_scores`` without double counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.operators.blocks import cut_points, order_key, with_block
from scorelab.session import job_dir
from scorelab.sources import fs
from scorelab.sources.tables import FLIGHT_SCORES, read_table

COLUMNS = FLIGHT_SCORES.fieldNames()


def _batch_state(batch: DataFrame) -> DataFrame:
    """Per flight: the row with the greatest scored_at and all scored_at seen."""
    rows = batch.select(*COLUMNS)
    return rows.groupBy("flight_id").agg(
        F.max_by(F.struct(*COLUMNS), F.col("scored_at")).alias("row"),
        F.array_sort(F.collect_set("scored_at")).alias("seen"))


def merge_batch(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the state: newer scored_at wins, seen sets unite."""
    new = _batch_state(batch)
    if state is None:
        return new
    s, b = state.alias("s"), new.alias("b")
    joined = s.join(b, on="flight_id", how="full_outer")
    take_new = F.col("s.row").isNull() | (
        F.col("b.row").isNotNull() & (F.col("b.row.scored_at") > F.col("s.row.scored_at")))
    return joined.select(
        "flight_id", F.when(take_new, F.col("b.row")).otherwise(F.col("s.row")).alias("row"),
        F.array_sort(F.array_union(F.coalesce(F.col("s.seen"), F.array()),
                                   F.coalesce(F.col("b.seen"), F.array()))).alias("seen"))


def _versions(spark: SparkSession, target: str) -> tuple[dict[str, str], set[str], int]:
    """The folder of each month's newest finished version, the batches that are
    merged, and the number of the next version."""
    months, merged, following = {}, set(), 1
    for version in fs.list_dirs(spark, target):  # in the order of their numbers
        number, _, batch = version.partition("-")
        following = int(number) + 1
        if fs.exists(spark, f"{target}/{version}/_SUCCESS"):
            merged.add(batch)
            months.update({m: f"{target}/{version}/{m}" for m in fs.list_dirs(spark, f"{target}/{version}")})
    return months, merged, following


def _summary(batch: DataFrame) -> tuple[str, list[str]]:
    """A name for the batch by its rows, whatever their order, and the months that it touches."""
    rows = (batch.groupBy(_month(F.col("flight_date")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("flight_id", "scored_at").cast("decimal(38,0)")).alias("total"))
            .collect())
    name = f"{sum(r['n'] for r in rows)}_{sum(int(r['total']) for r in rows)}".replace("-", "m")
    return name, [f"month={r['month']}" for r in rows]


def _month(date: Column) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("none"))


def upsert_batches(spark: SparkSession, batches: list[DataFrame], target: str) -> DataFrame:
    """Merge ``batches`` in order into the table at ``target``.

    A flight's scores all share its flight date, so a batch rewrites only the
    months that it touches.  Versions are numbered on from the newest one, over
    any number of calls.  A version's name holds a fingerprint of its batch: one
    that is delivered again, or was finished before a restart, is skipped.  An
    interrupted version is never read, and merging a batch twice changes
    nothing, so a stop at any point loses and doubles nothing.
    """
    for batch in batches:
        current, merged, number = _versions(spark, target)
        name, touched = _summary(batch)
        if name in merged:
            continue
        old = [current[m] for m in touched if m in current]
        state = spark.read.parquet(*old) if old else None
        (merge_batch(state, batch).withColumn("month", _month(F.col("row.flight_date")))
         .write.partitionBy("month").parquet(f"{target}/{number:09d}-{name}"))
    state = read_state(spark, target)
    return current_table(merge_batch(None, batches[0]) if state is None else state)


def current_months(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder of each month's newest finished version, by month."""
    return _versions(spark, target)[0]


def read_state(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest finished version of every month, as one table."""
    paths = sorted(_versions(spark, target)[0].values())
    return spark.read.parquet(*paths) if paths else None


def current_table(state: DataFrame) -> DataFrame:
    return state.select("row.*", F.size("seen").cast("long").alias("n_scores"))


def flight_scores_latest_upsert(spark: SparkSession, data_dir: str, batches: int = 4,
                                target: str | None = None) -> DataFrame:
    """Deliver the score log as ``batches`` consecutive scored_at ranges and
    merge them one by one; the result equals a single merge of all rows."""
    log = read_table(spark, data_dir, "flight_scores")
    key = order_key(log, "scored_at")
    splits = cut_points(log.select(key.alias("_k")), F.col("_k"), batches)
    tagged = with_block(log, key, splits, out="_batch")
    parts = [tagged.where(F.col("_batch") == i).drop("_batch") for i in range(len(splits) + 1)]
    return upsert_batches(spark, parts, target or job_dir(spark, "flight_scores_latest_upsert"))

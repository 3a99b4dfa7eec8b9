"""Hourly monitor of delivered flight scores, as a stateful stream.

Exact repeats are dropped across micro-batches by a streaming deduplication
on (flight_id, scored_at) -- rows equal in those are copies.  No watermark
is set, so no row is ever dropped for arriving late: the deduplication keys
and the hourly aggregates stay in the state store (a RocksDB store keeps
large state on local disk and in the checkpoint).  In update mode each
micro-batch emits the windows it changed; they are written as that batch's
folder, and readers take each window's latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.functions.encoding import utc_midnight
from scorelab.session import job_dir
from scorelab.sources.tables import FLIGHT_SCORES, table_path
from scorelab.streaming.common import read_stream, write_batch

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MONITOR_COLUMNS = ["window_start", "carrier", "n_scores", "n_actual", "mae", "n_late"]


def hourly_monitor(scores: DataFrame) -> DataFrame:
    """Per UTC hour of scored_at and carrier: scores, scores with an actual
    delay, their MAE, and late scores (at or after 00:00 UTC two days after
    the flight date).

    Repeats are removed against every key ever seen, however late they come;
    the state grows with the keys.
    """
    err = F.abs(F.col("scored_label") - F.col("arr_delay"))
    late = F.col("scored_at") >= utc_midnight("flight_date", 2)
    deduped = scores.dropDuplicates(["flight_id", "scored_at"])
    agg = deduped.groupBy(F.window("scored_at", "1 hour").alias("w"), "carrier").agg(
        F.count(F.lit(1)).alias("n_scores"), F.count("arr_delay").alias("n_actual"),
        F.sum(err).alias("_sum_abs"), F.count_if(late).alias("n_late"))
    return agg.select(F.col("w.start").alias("window_start"), "carrier",
                      F.col("n_scores").cast("long").alias("n_scores"),
                      F.col("n_actual").cast("long").alias("n_actual"),
                      (F.col("_sum_abs") / F.col("n_actual")).alias("mae"),
                      F.col("n_late").cast("long").alias("n_late"))


def run_flight_monitor(spark: SparkSession, source: str, target: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the monitor from ``source`` into ``target``.

    Its state is kept by RocksDB, on the executors' disks and in the
    checkpoint, so it isn't bounded by their memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    updates = f"{target}/updates"
    stream = hourly_monitor(read_stream(spark, source, FLIGHT_SCORES, max_files_per_trigger))

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, updates)

    query = (stream.writeStream.queryName("flight_score_stream_monitor").outputMode("update")
             .foreachBatch(emit).option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def monitor_table(spark: SparkSession, target: str) -> DataFrame:
    """Current window results: each window's row from the latest batch."""
    updates = spark.read.parquet(f"{target}/updates")
    w = Window.partitionBy("window_start", "carrier").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select(*MONITOR_COLUMNS))


def flight_score_stream_monitor(spark: SparkSession, data_dir: str,
                                target: str | None = None) -> DataFrame:
    """Run the monitor over the delivered score log and return its table."""
    target = target or job_dir(spark, "flight_score_stream_monitor")
    run_flight_monitor(spark, table_path(data_dir, "flight_scores"), target)
    return monitor_table(spark, target)

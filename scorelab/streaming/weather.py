"""Stream weather observations into the cleaned, latest-version table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.operators.cleaning import latest_per_key
from scorelab.plans.ingest import WEATHER_CLEAN_COLUMNS, clean_weather
from scorelab.session import job_dir
from scorelab.sources import fs
from scorelab.sources.tables import WEATHER_OBS, table_path
from scorelab.streaming.common import read_stream, run_available, write_batch


def ingest_weather_stream(spark: SparkSession, source: str, target: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Run (or resume) the stream from ``source`` into ``target``.

    Every micro-batch is cleaned, reduced to its latest version per obs_id
    and upserted as its own batch folder under ``target/updates``; the
    checkpoint lives in ``target/_checkpoint``.  Stopping and restarting at
    any point neither loses nor doubles rows.
    """
    updates = f"{target}/updates"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(clean_weather(batch), ["obs_id"], "loaded_at")
        write_batch(latest.select(*WEATHER_CLEAN_COLUMNS), batch_id, updates)

    stream = read_stream(spark, source, WEATHER_OBS, max_files_per_trigger)
    run_available(stream, upsert, f"{target}/_checkpoint", "weather_stream_ingest")


def current_weather_table(spark: SparkSession, target: str) -> DataFrame:
    """The upserted table: per obs_id the version with the greatest loaded_at
    across the newest compacted table and the batches after it (a late, older
    version never wins)."""
    base, after = _newest_compaction(spark, target)
    updates = spark.read.parquet(f"{target}/updates")
    if base is not None:
        updates = updates.where(F.col("batch_id") > after).drop("batch_id") \
            .unionByName(spark.read.parquet(base))
    return latest_per_key(updates, ["obs_id"], "loaded_at").select(*WEATHER_CLEAN_COLUMNS)


def _newest_compaction(spark: SparkSession, target: str):
    """Folder and last batch id of the newest finished compaction, if any."""
    done = [d for d in fs.list_dirs(spark, f"{target}/compacted")
            if d.startswith("upto=") and fs.exists(spark, f"{target}/compacted/{d}/_SUCCESS")]
    if not done:
        return None, -1
    last = max(int(d.split("=", 1)[1]) for d in done)
    return f"{target}/compacted/upto={last}", last


def compact_weather_table(spark: SparkSession, target: str) -> str:
    """Write the current table as one compacted version covering every batch
    folder present, so later readers skip the old batch folders.  Safe at
    any time: readers only use a compaction once its ``_SUCCESS`` exists."""
    batches = [int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, f"{target}/updates")
               if d.startswith("batch_id=")]
    if not batches:
        raise ValueError("nothing to compact")
    upto = max(batches)
    updates = spark.read.parquet(f"{target}/updates").where(F.col("batch_id") <= upto)
    # Only versions up to ``upto`` go into this compaction.
    base, after = _newest_compaction(spark, target)
    rows = updates.drop("batch_id")
    if base is not None:
        rows = updates.where(F.col("batch_id") > after).drop("batch_id") \
            .unionByName(spark.read.parquet(base))
    path = f"{target}/compacted/upto={upto}"
    latest_per_key(rows, ["obs_id"], "loaded_at").select(*WEATHER_CLEAN_COLUMNS) \
        .write.mode("overwrite").parquet(path)
    return path


def weather_stream_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the delivered observations into the cleaned table and return it."""
    target = target or job_dir(spark, "weather_stream_ingest")
    ingest_weather_stream(spark, table_path(data_dir, "weather_obs"), target)
    return current_weather_table(spark, target)

"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scorelab.sources import fs


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file as a one-file glob (the source needs a folder or a pattern)."""
    if not path.endswith("]") and fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, path))


def write_batch(df: DataFrame, batch_id: int, updates_dir: str) -> None:
    """Write one micro-batch's rows as ``batch_id=<id>``; a replay of the same
    batch overwrites only its own folder."""
    (df.write.mode("overwrite").parquet(f"{updates_dir}/batch_id={batch_id}"))


def run_available(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Process everything available now, then stop (restartable via the checkpoint)."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()

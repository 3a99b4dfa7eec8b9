"""The last row of another table at or before a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 7 * 86400


def last_before(df: DataFrame, other: DataFrame, by: str, time: str, tie: str, out: str,
                block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Add to each row the last row of ``other`` with the same ``by``, at or before its ``time``.

    Both tables have the columns ``by`` and ``time`` (a timestamp); ``other`` also has ``tie``:
    of rows at the same time, the one with the greatest ``tie`` counts.  The row found
    is the struct ``out``, null if there is none, or if ``by`` or ``time`` is null.

    Both tables are sorted together by time, one block of ``block_seconds`` after
    another, and each row takes the last one of ``other`` so far.  Blocks of a busy ``by`` go to
    different tasks.  What a block hands on to the next is one row.
    """
    block = F.floor(F.unix_seconds(time) / block_seconds)
    found = other.where(F.col(by).isNotNull() & F.col(time).isNotNull()).select(
        F.col(by).alias("_by"), block.alias("_block"), F.col(time).alias("_time"), F.col(tie).alias("_tie"),
        F.struct(*other.columns).alias("_found"))
    asked = df.select(F.col(by).alias("_by"), block.alias("_block"), F.col(time).alias("_time"), F.struct(*df.columns).alias("_row"))
    together = found.unionByName(asked, allowMissingColumns=True)
    # rows that ask come after all that they may find at the same time
    order = [F.col("_time"), F.col("_row").isNotNull(), F.col("_tie")]
    so_far = Window.partitionBy("_by", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    matched = together.withColumn("_last", F.last("_found", ignorenulls=True).over(so_far)).where("_row is not null")
    earlier = Window.partitionBy("_by").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    handed = (together.groupBy("_by", "_block").agg(F.max_by("_found", F.when(F.col("_found").isNotNull(), F.struct("_time", "_tie"))).alias("_end"))
              .withColumn("_start", F.last("_end", ignorenulls=True).over(earlier)).where("_start is not null"))
    return (matched.join(handed.select("_by", "_block", "_start"), ["_by", "_block"], "left")
            .select("_row.*", F.coalesce("_last", "_start").alias(out)))

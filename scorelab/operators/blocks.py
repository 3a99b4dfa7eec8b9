"""Range blocks: the shared device that keeps ordered work off one task.

Exact quantiles, row positions and running sums need a global order.  A
window without a partition key would put every row into one task.  Instead,
approximate quantiles of the leading order key (one aggregation job, result
bounded by the number of blocks) cut the key range into blocks.  Each block
is worked on by its own task, and a tiny table of per-block counts and sums
carries the offsets between blocks.  The cut points only affect balance;
every result stays exact, because the block number is a non-decreasing
function of the order key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BLOCKS = 65536


def default_blocks(df: DataFrame) -> int:
    """Blocks scale with the session's shuffle parallelism (4 per partition)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, min(MAX_BLOCKS, 4 * parts))


def order_key(df: DataFrame, col: str) -> Column:
    """A double that never decreases as ``col`` increases.

    Numbers, booleans, dates and timestamps are supported; text is not (a
    leading text key needs a numeric key, such as a hash rank, in front).
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        raise TypeError(f"{col}: a leading order key must be numeric, a date or a timestamp")
    c = F.col(f"`{col}`")
    if isinstance(dtype, T.TimestampType) or isinstance(dtype, T.TimestampNTZType):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.BooleanType):
        return c.cast("int").cast("double")
    return c.cast("double")


def cut_points(df: DataFrame, key: Column, blocks: int) -> list[float]:
    """Approximate quantiles of ``key``: at most ``blocks - 1`` distinct cut points."""
    if blocks <= 1:
        return []
    probs = [i / blocks for i in range(1, blocks)]
    accuracy = max(10000, 8 * blocks)
    row = df.agg(F.percentile_approx(key, probs, accuracy).alias("p")).first()
    if row is None or row["p"] is None:
        return []
    return sorted({float(x) for x in row["p"] if x is not None})


def with_block(df: DataFrame, key: Column, splits: Sequence[float],
               out: str = "_blk") -> DataFrame:
    """Add the block number of ``key`` (binary search over the cut points)."""
    if not splits:
        return df.withColumn(out, F.lit(0))
    tmp = "_blk_key"
    bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")],
                            inputCol=tmp, outputCol=out + "_d", handleInvalid="keep")
    keyed = df.withColumn(tmp, key)
    return (bucketizer.transform(keyed)
            .withColumn(out, F.col(out + "_d").cast("int"))
            .drop(tmp, out + "_d"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
                   extra: Column | None = None, suffix: str = "_r") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal; keeps the left key columns.

    ``extra`` may refer to right-hand key copies as ``<key><suffix>``.
    """
    r = right.select(*[F.col(f"`{c}`").alias(c + suffix) if c in keys else F.col(f"`{c}`")
                       for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(f"`{k}`").eqNullSafe(F.col(f"`{k}{suffix}`"))
        cond = c if cond is None else cond & c
    if extra is not None:
        cond = extra if cond is None else cond & extra
    joined = left.join(r, on=cond, how=how) if cond is not None else left.crossJoin(r)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[k + suffix for k in keys])

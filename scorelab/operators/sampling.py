"""Reproducible splits and bootstrap intervals.

Random draws come from hashes of (seed, key), not from task-local random
generators, so a result does not depend on partitioning, ordering or
re-execution after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.operators.cleaning import q
from scorelab.operators.neighbours import nearest_rows
from scorelab.operators.ordered import positions
from scorelab.operators.quantiles import quantiles
from scorelab.session import materialize


def seeded_uniform(seed: int, *keys: Column) -> Column:
    """A uniform number in [0, 1) from the first eight hex digits of
    md5('seed:key...')."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(16 ** 8))


def train_test_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42,
                     out: str = "split") -> DataFrame:
    """Exactly floor(fraction N) rows labelled 'train', the rest 'test'.

    Rows are ranked by a hash of (seed, key) with the key breaking ties,
    using distributed positions, so membership depends only on the seed and
    the key.
    """
    keyed = df.withColumn("_h", seeded_uniform(seed, q(key)))
    ranked = positions(keyed, ["_h", key], position="_pos", size="_n")
    cut = F.floor(F.col("_n") * F.lit(fraction))
    return ranked.withColumn(out, F.when(F.col("_pos") <= cut, "train").otherwise("test")) \
                 .drop("_h", "_pos", "_n")


_BOOT_SCHEMA = T.StructType([T.StructField("_rate", T.DoubleType())])


@F.pandas_udf(T.DoubleType())
def _binomial_rate(n: pd.Series, k: pd.Series, seed: pd.Series) -> pd.Series:
    out = np.empty(len(n))
    for i, (nn, kk, ss) in enumerate(zip(n, k, seed)):
        rng = np.random.default_rng(int(ss))
        out[i] = rng.binomial(int(nn), float(kk) / float(nn)) / float(nn) if nn > 0 else np.nan
    return pd.Series(out)


def bootstrap_rate_ci(df: DataFrame, label: str, by: str, n_boot: int = 1000, seed: int = 42,
                      level: float = 0.95) -> DataFrame:
    """Rate of ``label`` per level of ``by`` with a percentile-bootstrap interval.

    Resampling the n rows of a level with replacement makes the number of
    positives Binomial(n, rate), so each replicate is one binomial draw per
    level instead of a pass over the rows: the rows are aggregated once and
    only the (levels x replicates) table is simulated.  Draws are seeded by
    (seed, level, replicate).
    """
    counts = df.where(q(by).isNotNull() & q(label).isNotNull()).groupBy(q(by).alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(q(label).cast("long")).alias("k"))
    reps = counts.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(n_boot))))
    rep_seed = F.conv(F.substring(F.md5(F.concat_ws(
        ":", F.lit(str(seed)), F.col("level").cast("string"), F.col("replicate").cast("string"))),
        1, 8), 16, 10).cast("long")
    draws = reps.withColumn("_rate", _binomial_rate(F.col("n"), F.col("k"), rep_seed))
    alpha = (1.0 - level) / 2.0
    ci = quantiles(draws, "_rate", {"ci_lo": alpha, "ci_hi": 1.0 - alpha}, by=["level"])
    return counts.join(ci, on="level").select(
        F.lit(by).alias("feature"), F.col("level").cast("double").alias("level"),
        F.col("n").cast("long").alias("n"), (F.col("k") / F.col("n")).alias("rate"), "ci_lo",
        "ci_hi", F.lit(n_boot).alias("n_boot"))


def bootstrap_mean_ci(df: DataFrame, value: str, by: str, n_boot: int = 1000, seed: int = 42,
                      level: float = 0.95) -> DataFrame:
    """Mean of a numeric column per level of ``by`` with a percentile-bootstrap interval.

    In every replicate each row counts as often as a Poisson draw of mean 1 says, so
    all replicates come from one pass and rows need not meet.  Equal values of a
    level share one draw.  Tasks add up the replicates of a level as arrays.
    Rows with a null in either column are left out.

    Columns: level, n, mean, ci_lo, ci_hi, n_boot.
    """
    kind = df.schema[by].dataType
    counts = df.where(q(by).isNotNull() & q(value).isNotNull()).groupBy(q(by).alias("level"), q(value).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("draw", F.xxhash64(F.lit(seed), "level", "x"))

    def replicate(batches):
        for batch in batches:
            levels = batch.column("level").dictionary_encode()
            sums = np.zeros((2, len(levels.dictionary), n_boot))
            for at, x, n, draw in zip(levels.indices.to_pylist(), *(batch.column(c).to_pylist() for c in ("x", "n", "draw"))):
                weight = np.random.default_rng(draw % (1 << 64)).poisson(n, n_boot)
                sums[0, at] += weight
                sums[1, at] += weight * x
            yield pa.RecordBatch.from_arrays([levels.dictionary, pa.array(list(sums[0])), pa.array(list(sums[1]))],
                                             ["level", "weight", "total"])

    schema = T.StructType([T.StructField("level", kind), *(T.StructField(c, T.ArrayType(T.DoubleType())) for c in ("weight", "total"))])
    means = (counts.mapInArrow(replicate, schema)
             .select("level", F.posexplode(F.arrays_zip("weight", "total")).alias("replicate", "sum"))
             .groupBy("level", "replicate").agg((F.sum("sum.total") / F.nullif(F.sum("sum.weight"), F.lit(0.0))).alias("_mean")))
    tail = (1.0 - level) / 2.0
    ci = quantiles(means, "_mean", {"ci_lo": tail, "ci_hi": 1.0 - tail}, by=["level"])
    whole = counts.groupBy("level").agg(F.sum("n").alias("n"), (F.sum(F.col("x") * F.col("n")) / F.sum("n")).alias("mean"))
    return whole.join(ci, "level").select("level", "n", "mean", "ci_lo", "ci_hi", F.lit(n_boot).alias("n_boot"))


def oversample_minority(df: DataFrame, label: str, key: str, features: Sequence[str], k: int = 5,
                        seed: int = 42) -> DataFrame:
    """Synthetic rows that bring the rarer class of a boolean label up to the other.

    Each one lies between a row of that class and one of its ``k`` nearest
    neighbours in the class, at a random share of the way.  All rows of the class
    take part equally often, or once more or less.  Features may not be null and ``key`` is a
    unique whole number.  A class of fewer than two rows has no neighbours and gets none.

    Returns ``key`` (of the row it starts from), neighbour, copy (from 1), ``label`` and the features.
    """
    sizes = {r[0]: r[1] for r in df.where(q(label).isNotNull()).groupBy(q(label)).count().collect()}
    rare = sizes.get(True, 0) < sizes.get(False, 0)
    have, missing = sizes.get(rare, 0), abs(sizes.get(True, 0) - sizes.get(False, 0))
    rows = materialize(df.where(q(label) == F.lit(rare)).select(key, label, *features), "oversampling")
    near = nearest_rows(rows, key, features, k)
    near = near.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("place", "neighbour"))).alias("near"))
    turn = positions(rows.withColumn("_h", seeded_uniform(seed, q(key))), ["_h", key], position="_turn")
    copies = F.lit(missing // max(have, 1)) + (F.col("_turn") <= missing % max(have, 1)).cast("int")
    starts = (turn.join(near, key).where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
              .withColumn("_place", F.floor(seeded_uniform(seed, q(key), F.col("copy"), F.lit("place")) * F.size("near")))
              .withColumn("neighbour", F.col("near")[F.col("_place").cast("int")]["neighbour"])
              .withColumn("_way", seeded_uniform(seed, q(key), F.col("copy"), F.lit("way"))))
    ends = rows.select(q(key).alias("neighbour"), F.struct(*features).alias("_end"))
    between = [(q(f) + F.col("_way") * (F.col("_end")[f] - q(f))).alias(f) for f in features]
    return starts.join(ends, "neighbour").select(key, "neighbour", "copy", label, *between)

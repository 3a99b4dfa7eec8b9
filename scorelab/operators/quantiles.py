"""Exact, linearly interpolated quantiles computed without one task per group.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory, which fails when one group holds a third of a very large table.  This
operator instead

1. cuts the value range into blocks (see :mod:`scorelab.operators.blocks`),
2. counts rows per (group, block) -- a small aggregate with a map-side step,
3. turns counts into rank ranges and finds the blocks holding the wanted
   ranks ``floor(p (n - 1))`` and the next one,
4. counts distinct values only inside those blocks and reads off the values.

Only the blocks that contain a wanted rank are ever sorted, and within them
ties collapse into one counted value, so a heavily repeated value costs no
more than a distinct one.  The quantile at p is ``v[lo] + f (v[lo+1] - v[lo])``
with zero-based ``lo = floor(p (n - 1))`` and ``f`` the fractional part.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelab.operators.blocks import cut_points, default_blocks, null_safe_join, with_block


def _prob_items(probs: Mapping[str, float] | Sequence[float]) -> list[tuple[str, float]]:
    if isinstance(probs, Mapping):
        return [(str(k), float(v)) for k, v in probs.items()]
    return [(f"q{p}", float(p)) for p in probs]


def quantiles(df: DataFrame, value: str, probs: Mapping[str, float] | Sequence[float],
              by: Sequence[str] = (), count: str | None = None,
              blocks: int | None = None) -> DataFrame:
    """One row per group of ``by``: the exact quantiles of ``value``.

    NULL (and NaN) values are left out.  ``probs`` maps output column names to
    probabilities.  With ``count`` the group's number of values is added.
    Groups without values are absent.
    """
    by = list(by)
    items = _prob_items(probs)
    base = (df.select(*[F.col(f"`{b}`").alias(b) for b in by],
                      F.col(f"`{value}`").cast("double").alias("_v"))
              .where(F.col("_v").isNotNull() & ~F.isnan("_v")))
    nblocks = blocks or default_blocks(df)
    splits = cut_points(base, F.col("_v"), nblocks)
    keyed = with_block(base, F.col("_v"), splits)

    # Rank range of every (group, block).
    per_block = keyed.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_c"))
    run = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    per_block = (per_block.withColumn("_end", F.sum("_c").over(run))
                 .withColumn("_start", F.col("_end") - F.col("_c")))
    sizes = per_block.groupBy(*by).agg(F.sum("_c").alias("_n"))

    # Wanted ranks: lower and upper neighbour of p (n - 1) per group and prob.
    prob_arr = F.array(*[F.struct(F.lit(n).alias("_pname"), F.lit(p).alias("_p"))
                         for n, p in items])
    wanted = (sizes.select(*by, "_n", F.explode(prob_arr).alias("_pp"))
              .select(*by, "_n", F.col("_pp._pname").alias("_pname"),
                      F.col("_pp._p").alias("_p"))
              .withColumn("_h", F.col("_p") * (F.col("_n") - 1))
              .withColumn("_rlo", F.floor("_h").cast("long"))
              .withColumn("_rhi", F.least(F.col("_rlo") + 1, F.col("_n") - 1))
              .withColumn("_frac", F.col("_h") - F.col("_rlo")))
    ranks = wanted.select(*by, "_pname",
                          F.explode(F.array(
                              F.struct(F.lit("lo").alias("_which"), F.col("_rlo").alias("_r")),
                              F.struct(F.lit("hi").alias("_which"), F.col("_rhi").alias("_r"))
                          )).alias("_rk")).select(*by, "_pname", "_rk._which", "_rk._r")
    located = null_safe_join(
        ranks, per_block.select(*by, "_blk", "_start", "_end"), by,
        extra=(F.col("_r") >= F.col("_start")) & (F.col("_r") < F.col("_end")))
    needed = located.select(*by, "_blk", "_start").distinct()

    # Distinct values with their rank ranges, only inside the needed blocks.
    values = (null_safe_join(keyed, needed, by + ["_blk"])
              .groupBy(*by, "_blk", "_start", "_v").agg(F.count(F.lit(1)).alias("_vc")))
    vrun = Window.partitionBy(*by, "_blk").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, 0)
    values = (values.withColumn("_vend", F.col("_start") + F.sum("_vc").over(vrun))
              .withColumn("_vstart", F.col("_vend") - F.col("_vc"))
              .select(*by, "_blk", "_vstart", "_vend", "_v"))
    picked = null_safe_join(
        located.select(*by, "_blk", "_pname", "_which", "_r"), values, by + ["_blk"],
        extra=(F.col("_r") >= F.col("_vstart")) & (F.col("_r") < F.col("_vend")))
    pairs = (picked.groupBy(*by, "_pname")
             .agg(F.max(F.when(F.col("_which") == "lo", F.col("_v"))).alias("_vlo"),
                  F.max(F.when(F.col("_which") == "hi", F.col("_v"))).alias("_vhi")))
    result = (null_safe_join(wanted.select(*by, "_pname", "_frac", "_n"), pairs, by + ["_pname"])
              .withColumn("_q", F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))))
    wide = result.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        *[F.max(F.when(F.col("_pname") == n, F.col("_q"))).alias(n) for n, _ in items])
    cols = [*by] + (["_n"] if count else []) + [n for n, _ in items]
    out = wide.select(*[F.col(f"`{c}`") for c in cols])
    if not by:
        # Exactly one row, even without values (then the quantiles are NULL).
        out = out.agg(*[(F.coalesce(F.max("_n"), F.lit(0)) if c == "_n" else F.max(F.col(f"`{c}`")))
                        .alias(c) for c in cols])
    if count:
        out = out.withColumnRenamed("_n", count)
    return out

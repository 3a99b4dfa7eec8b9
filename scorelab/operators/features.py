"""Feature engineering: encodings, scaling and derived columns."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.functions.encoding import cyclical, half_even, hhmm_hour, value_flag
from scorelab.operators.cleaning import q
from scorelab.operators.sizing import bounded_levels
from scorelab.session import materialize


def denormalize(df: DataFrame, specs: Mapping[str, tuple[str, float, float, bool]]) -> DataFrame:
    """Undo a [0, 1] scaling: ``out = x * scale + offset``, rounded half to
    even when asked.  ``specs`` maps output to (source, scale, offset, round);
    absent source columns are skipped."""
    cols = {}
    for out, (src, scale, offset, rnd) in specs.items():
        if src not in df.columns:
            continue
        v = q(src) * F.lit(scale) + F.lit(offset)
        cols[out] = half_even(v).cast("int") if rnd else v
    return df.withColumns(cols)


def interaction(df: DataFrame, a: str, b: str, name: str | None = None) -> DataFrame:
    """Product column named ``a_x_b``."""
    return df.withColumn(name or f"{a}_x_{b}", q(a) * q(b))


def cyclical_encode(df: DataFrame, col: str, period: float, prefix: str | None = None) -> DataFrame:
    """Sine and cosine of 2 pi x / period (12 for months, 24 for hours)."""
    s, c = cyclical(q(col), period)
    p = prefix or col
    return df.withColumns({f"{p}_sin": s, f"{p}_cos": c})


def value_flags(df: DataFrame, col: str, mapping: Mapping[str, object]) -> DataFrame:
    """A 0/1 flag per named value, e.g. ``{'is_western': -8, 'is_eastern': -5}``."""
    return df.withColumns({name: value_flag(q(col), v) for name, v in mapping.items()})


def hour_of_hhmm(df: DataFrame, col: str, out: str = "hour") -> DataFrame:
    return df.withColumn(out, hhmm_hour(q(col)))


def polar_points(df: DataFrame, degrees: str, radius: str) -> DataFrame:
    """Bearing in radians (north 0, clockwise), radius and plane coordinates
    x = r sin(theta), y = r cos(theta): north along +y, east along +x."""
    theta = F.radians(q(degrees))
    return df.withColumns({"theta": theta, "radius": q(radius).cast("double")}).withColumns(
        {"x": F.col("radius") * F.sin("theta"), "y": F.col("radius") * F.cos("theta")})


def row_mean(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Mean of several columns in the same row."""
    total = None
    for c in cols:
        total = q(c) if total is None else total + q(c)
    return df.withColumn(out, total / F.lit(len(cols)))


def weekend_flag(df: DataFrame, weekday: str, out: str = "is_weekend") -> DataFrame:
    """1 on Saturday (6) or Sunday (0) of a 0 = Sunday weekday number, else 0."""
    return df.withColumn(out, q(weekday).isin(0, 6).cast("int"))


def mark_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Declare numeric codes to be categories (column metadata, values kept)."""
    return df.withColumns({c: q(c).alias(c, metadata={"categorical": True}) for c in cols})


def category_codes(df: DataFrame, col: str, out: str) -> DataFrame:
    """Zero-based code of each value in the sorted order of its own type;
    NULL becomes -1.

    There may be any number of levels: they are sorted in ranges, numbered
    inside each range, and each range adds the size of those before it.  The
    written ranges also keep the codes the same if a task runs again.
    """
    levels = (df.select(q(col).alias("_lvl")).where(F.col("_lvl").isNotNull()).distinct()
                .repartitionByRange("_lvl").withColumn("_range", F.spark_partition_id()))
    levels = materialize(levels, "category_codes", spread=False)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (levels.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
                    .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")))
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_lvl")) - 1
    lookup = (levels.withColumn(out, place).join(ranges, "_range")
                    .select("_lvl", (F.col(out) + F.col("_first")).cast("int").alias(out)))
    joined = df.join(lookup, q(col) == F.col("_lvl"), "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(-1))).drop("_lvl")


def _level_name(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def one_hot(df: DataFrame, col: str, drop_first: bool = False, keep_source: bool = True,
            prefix: str | None = None, levels: Sequence | None = None,
            max_levels: int = 10000) -> DataFrame:
    """A 0/1 column ``PREFIX_LEVEL`` per level in sorted order.

    ``drop_first`` drops the smallest level as the baseline.  A missing
    value gives all zeros.  Levels come from the data (``max_levels`` at most) unless
    given.
    """
    lv = list(levels) if levels is not None else bounded_levels(df, col, max_levels)
    if drop_first:
        lv = lv[1:]
    p = prefix or col
    cols = {f"{p}_{_level_name(v)}": F.when(q(col) == F.lit(v), 1).otherwise(0) for v in lv}
    out = df.withColumns(cols)
    return out if keep_source else out.drop(col)


def standardize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(x - mean) / population deviation; a constant column becomes 0.  The
    statistics are one aggregate row, broadcast to every task."""
    stats = df.agg(*[F.avg(q(c)).alias(f"_m_{c}") for c in cols],
                   *[F.stddev_pop(q(c)).alias(f"_s_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    out = joined.withColumns({c: F.when(F.col(f"_s_{c}") > 0,
                                        (q(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
                              .otherwise(F.when(q(c).isNotNull(), F.lit(0.0))) for c in cols})
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def minmax_scale(df: DataFrame, cols: Mapping[str, str]) -> DataFrame:
    """Scale to [0, 1] by the observed minimum and maximum; ``cols`` maps
    source to output.  NULL stays NULL; a constant column gives NULL."""
    stats = df.agg(*[F.min(q(c)).alias(f"_lo_{i}") for i, c in enumerate(cols)],
                   *[F.max(q(c)).alias(f"_hi_{i}") for i, c in enumerate(cols)])
    joined = df.crossJoin(F.broadcast(stats))
    new = {}
    for i, (c, out) in enumerate(cols.items()):
        lo, hi = F.col(f"_lo_{i}"), F.col(f"_hi_{i}")
        new[out] = F.when(hi > lo, (q(c) - lo) / (hi - lo))
    return joined.withColumns(new).drop(*[f"_lo_{i}" for i in range(len(cols))],
                                        *[f"_hi_{i}" for i in range(len(cols))])


def ordinal_encode(df: DataFrame, col: str, levels: Sequence[str], out: str) -> DataFrame:
    """Codes 0, 1, 2, ... in a caller-given level order; other values NULL."""
    expr = None
    for i, lv in enumerate(levels):
        cond = q(col) == F.lit(lv)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return df.withColumn(out, expr)


def threshold_labels(df: DataFrame, score: str, t: float = 0.5, out: str = "predicted") -> DataFrame:
    """Predicted label: score strictly above ``t``."""
    return df.withColumn(out, q(score) > F.lit(t))


def circular(angle_deg: Column) -> tuple[Column, Column]:
    """Sine and cosine of a bearing in degrees."""
    rad = angle_deg * F.lit(math.pi / 180.0)
    return F.sin(rad), F.cos(rad)

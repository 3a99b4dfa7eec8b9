"""Row selection, deduplication, filling and trimming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelab.functions.text import number_or_null


def q(name: str) -> Column:
    """A column by name, quoted so that spaces and hyphens are allowed."""
    return F.col(f"`{name}`")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Per key, the row with the greatest ``order_by``.

    Rows equal in the key and ``order_by`` must be identical, so the tie
    break is irrelevant.  ``row_number() = 1`` lets Spark insert a partial
    per-key limit before the shuffle, which works like a map-side combine.
    """
    w = Window.partitionBy(*[q(k) for k in keys]).orderBy(q(order_by).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeat rows collapse to one (hash aggregate with a partial step)."""
    return df.distinct()


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*[q(c) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def select_family(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns whose names start with ``prefix`` (plus ``keep``)."""
    fam = [c for c in df.columns if c.startswith(prefix)]
    return df.select(*[q(c) for c in list(keep) + fam])


def family_columns(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(prefix)]


def cast_flags(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Boolean or fractional flags to integers, truncating."""
    return df.withColumns({c: q(c).cast("int") for c in cols})


def coerce_numeric(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Text to number: bad text becomes NULL and the row stays."""
    return df.withColumn(out or col, number_or_null(q(col)))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.where(q(col) == F.lit(value))


def filter_cohort(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Conjunction of equalities; a fractional indicator is not equal to 1."""
    cond = F.lit(True)
    for c, v in conditions.items():
        cond = cond & (q(c) == F.lit(v))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.na.drop(subset=list(cols))


def fill_constants(df: DataFrame, mapping: Mapping[str, float]) -> DataFrame:
    """Per-column defaults, such as sine 0 and cosine 1 for a missing bearing."""
    return df.withColumns({c: F.coalesce(q(c), F.lit(v)) for c, v in mapping.items()})


def fill_median(df: DataFrame, cols: Sequence[str], suffix_flag: str | None = None) -> DataFrame:
    """Fill NULLs with the exact, linearly interpolated median of each column.

    The medians come from the distributed quantile operator and are attached
    to every row as a one-row broadcast (its size is fixed: one row).
    """
    from scorelab.operators.quantiles import quantiles

    out = df
    for c in cols:
        med = quantiles(df, c, {"_med": 0.5}).select(F.col("_med").alias(f"_med_{c}"))
        out = out.crossJoin(F.broadcast(med))
        if suffix_flag:
            out = out.withColumn(f"{c}{suffix_flag}", q(c).isNull())
        out = out.withColumn(c, F.coalesce(q(c), F.col(f"_med_{c}"))).drop(f"_med_{c}")
    return out


def sigma_trim(df: DataFrame, value: str, by: Sequence[str], k: float = 3.0) -> DataFrame:
    """Keep rows within mean +- k sample deviations of their group (inclusive).

    Applied once.  A one-row group has no sample deviation and is dropped.
    ``by`` names categories with few values: their statistics are sent to
    every task.
    """
    stats = (df.where(q(value).isNotNull()).groupBy(*[q(b) for b in by])
               .agg(F.avg(q(value)).alias("_mu"), F.stddev_samp(q(value)).alias("_sd")))
    joined = df.join(F.broadcast(stats), on=list(by), how="inner")
    kept = joined.where(F.col("_sd").isNotNull()
                        & (q(value) >= F.col("_mu") - F.lit(k) * F.col("_sd"))
                        & (q(value) <= F.col("_mu") + F.lit(k) * F.col("_sd")))
    return kept.drop("_mu", "_sd")


def present_levels(df: DataFrame, col: str, levels: Sequence[str], out: str = "level",
                   position: str = "position") -> DataFrame:
    """Listed levels that occur in the data, with their 1-based list position."""
    spark = df.sparkSession
    lv = spark.createDataFrame([(lv, i + 1) for i, lv in enumerate(levels)],
                               f"{out} string, {position} int")
    seen = df.select(q(col).alias(out)).where(F.col(out).isNotNull()).distinct()
    return lv.join(seen, on=out, how="left_semi")


def extreme_rows(df: DataFrame, value: str, p: float = 0.95) -> DataFrame:
    """Rows whose ``value`` is strictly above its exact p-quantile, with the
    threshold and the number of such rows on every row (both one-row
    aggregates, broadcast)."""
    from scorelab.operators.quantiles import quantiles

    rows = df.where(q(value).isNotNull())
    thr = quantiles(rows, value, {"threshold": p})
    ext = rows.crossJoin(F.broadcast(thr)).where(q(value) > F.col("threshold"))
    count = ext.agg(F.count(F.lit(1)).cast("long").alias("n_extreme"))
    return ext.crossJoin(F.broadcast(count))

"""Aggregations that describe columns and groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.operators.cleaning import q


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and column names."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns]).alias("columns"))


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Rows, columns and missing values per column in one pass, ranked by
    missing count (ties by column name).  A floating NaN counts as missing;
    empty text does not."""
    def missing(f: T.StructField) -> Column:
        c = q(f.name)
        cond = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond).alias(f"_m_{f.name}")

    counts = df.agg(F.count(F.lit(1)).alias("n_rows"), *[missing(f) for f in df.schema.fields])
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.col(f"`_m_{f.name}`").alias("n_missing"))
                      for f in df.schema.fields])
    long = counts.select("n_rows", F.explode(pairs).alias("_p")).select(
        "n_rows", "_p.column_name", "_p.n_missing")
    # Ranking over one row per column: a bounded table, not the data.
    rank = F.row_number().over(Window.orderBy(F.col("n_missing").desc(), F.col("column_name")))
    out = long.select(
        *([F.lit(table_name).alias("table_name")] if table_name is not None else []),
        "column_name", F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.col("n_missing").cast("long").alias("n_missing"),
        rank.cast("int").alias("missing_rank"))
    return out


def preview_rows(df: DataFrame, order_by: Sequence[str], n: int = 5,
                 row_no: str = "row_no") -> DataFrame:
    """First ``n`` rows in ``order_by`` order, numbered from 1.

    ``orderBy().limit()`` becomes a distributed top-k (each task keeps n rows).
    """
    top = df.orderBy(*[q(c) for c in order_by]).limit(n)
    w = Window.orderBy(*[q(c) for c in order_by])
    return top.select(F.row_number().over(w).cast("int").alias(row_no), *[q(c) for c in df.columns])


def column_summary(value: Column, prefix: str = "") -> list[Column]:
    """n, mean, sample deviation, minimum and maximum of one column."""
    return [F.count(value).alias(f"{prefix}n"), F.avg(value).alias(f"{prefix}mean"),
            F.stddev_samp(value).alias(f"{prefix}std"), F.min(value).alias(f"{prefix}min"),
            F.max(value).alias(f"{prefix}max")]


def moments(value: Column) -> list[Column]:
    """n, mean, sample variance and deviation, uncorrected skewness g1 and
    excess kurtosis g2 (central moments with divisor n; NULL when m2 = 0)."""
    m2 = F.var_pop(value)
    return [F.count(value).alias("n"), F.avg(value).alias("mean"),
            F.var_samp(value).alias("var_samp"), F.stddev_samp(value).alias("std_samp"),
            F.stddev_pop(value).alias("std_pop"),
            F.when(m2 > 0, F.skewness(value)).alias("g1"),
            F.when(m2 > 0, F.kurtosis(value)).alias("g2")]


def corrected_skewness(g1: Column, n: Column) -> Column:
    """G1 = g1 sqrt(n (n - 1)) / (n - 2); NULL for n < 3."""
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """G2 = ((n + 1) g2 + 6)(n - 1) / ((n - 2)(n - 3)); NULL for n < 4."""
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def crosstab(df: DataFrame, a: str, b: str, b_levels: Sequence, count: str = "n") -> DataFrame:
    """Contingency counts of ``a`` by ``b`` including zero cells.

    Missing keys are left out.  Every level of ``a`` present is paired with
    every listed level of ``b`` by exploding the (short) level list, and the
    counts are left-joined onto that grid, so empty combinations show as 0.
    """
    base = df.where(q(a).isNotNull() & q(b).isNotNull()).select(q(a).alias(a), q(b).alias(b))
    counts = base.groupBy(a, b).agg(F.count(F.lit(1)).alias(count))
    grid = (base.select(a).distinct()
                .select(a, F.explode(F.array(*[F.lit(v) for v in b_levels])).alias(b)))
    return (grid.join(counts, on=[a, b], how="left")
                .withColumn(count, F.coalesce(F.col(count), F.lit(0)).cast("long")))


# --- grouped summaries ----------------------------------------------------

def _cols(names: Sequence[str]) -> list[Column]:
    return [q(c) for c in names]


def group_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """n, mean, sample deviation (NULL for one row), minimum and maximum of
    ``value`` per group; rows with a NULL value are left out."""
    v = q(value)
    return df.where(v.isNotNull()).groupBy(*_cols(by)).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))


def group_rate(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Rows and share of true ``label`` per profile of ``by``; rows with a
    missing key are left out."""
    keep = F.lit(True)
    for b in by:
        keep = keep & q(b).isNotNull()
    return df.where(keep).groupBy(*_cols(by)).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(q(label).cast("double")).alias("rate"))


def group_counts(df: DataFrame, col: str, label: str) -> DataFrame:
    """Rows per category and class (missing keys left out)."""
    return df.where(q(col).isNotNull() & q(label).isNotNull()).groupBy(q(col), q(label)).agg(
        F.count(F.lit(1)).cast("long").alias("n"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed top-k), numbered 1..k.

    ``order`` should end with tie-breaking keys so the ranks are stable.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), "*")


def top_combinations(df: DataFrame, cols: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent value combinations of ``cols`` (missing values
    left out), ties broken by the values ascending."""
    keep = F.lit(True)
    for c in cols:
        keep = keep & q(c).isNotNull()
    counts = df.where(keep).groupBy(*_cols(cols)).agg(F.count(F.lit(1)).cast("long").alias("n"))
    return top_k(counts, [F.col("n").desc(), *_cols(cols)], k)


def class_feature_means(df: DataFrame, cols: Sequence[str], label: str,
                        families: Sequence[str] = ()) -> DataFrame:
    """Mean of each column within each class of a boolean ``label`` in one
    aggregation: P(feature | class) for indicator columns.  With
    ``families`` (column-name prefixes) each row names its family and gets
    its rank within the family by the positive-class mean."""
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(F.when(~q(label), q(c))).alias(f"n{i}"),
                 F.avg(F.when(q(label), q(c))).alias(f"s{i}")]
    one = df.agg(*aggs)

    def family(c: str) -> str | None:
        return next((f.rstrip("_") for f in families if c.startswith(f)), None)

    arr = F.array(*[F.struct(F.lit(family(c)).cast("string").alias("family"),
                             F.lit(c).alias("feature"), F.col(f"n{i}").alias("mean_negative"),
                             F.col(f"s{i}").alias("mean_positive"))
                    for i, c in enumerate(cols)])
    long = one.select(F.explode(arr).alias("_r")).select("_r.*")
    w = Window.partitionBy("family").orderBy(F.col("mean_positive").desc_nulls_last(),
                                             F.col("feature"))
    return long.withColumn("rank_in_family", F.row_number().over(w).cast("int"))


def feature_kinds(df: DataFrame, cols: Sequence[str], cutoff: int = 5) -> DataFrame:
    """Distinct non-missing values per column; more than ``cutoff`` is
    'continuous', else 'discrete'.  One aggregation for all columns."""
    one = df.agg(*[F.count_distinct(q(x)).alias(f"d{i}") for i, x in enumerate(cols)])
    arr = F.array(*[F.struct(F.lit(x).alias("feature"), F.col(f"d{i}").cast("long")
                             .alias("n_distinct")) for i, x in enumerate(cols)])
    long = one.select(F.explode(arr).alias("_r")).select("_r.*")
    return long.withColumn("kind", F.when(F.col("n_distinct") > cutoff, "continuous")
                           .otherwise("discrete"))


def describe(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of
    one column (one row; all but n NULL when empty)."""
    from scorelab.operators.quantiles import quantiles

    v = q(value)
    stats = df.agg(F.count(v).cast("long").alias("n"), F.avg(v).alias("mean"),
                   F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    qs = quantiles(df, value, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return stats.crossJoin(qs).select("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str], decimals: int | None = 2) -> DataFrame:
    """Pearson r over pairwise-complete rows for the strict lower triangle
    (row variable after column variable), all pairs in one aggregation;
    NULL when a side is constant.  Rounded half to even when ``decimals``."""
    from scorelab.operators.metrics import correlation

    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    aggs = []
    for k, (r, c) in enumerate(pairs):
        both = q(r).isNotNull() & q(c).isNotNull()
        aggs += [F.count_if(both).alias(f"n{k}"), correlation(q(c), q(r)).alias(f"r{k}")]
    one = df.agg(*aggs)

    def rnd(x: Column) -> Column:
        return F.bround(x, decimals) if decimals is not None else x

    arr = F.array(*[F.struct(F.lit(r).alias("row_var"), F.lit(c).alias("col_var"),
                             F.col(f"n{k}").cast("long").alias("n"), rnd(F.col(f"r{k}")).alias("r"))
                    for k, (r, c) in enumerate(pairs)])
    return one.select(F.explode(arr).alias("_p")).select("_p.*")


def adjusted_moments(df: DataFrame, value: str) -> DataFrame:
    """n, mean, sample and population deviation, uncorrected g1 and g2 and
    bias-corrected G1 and G2 of one column (one row)."""
    m = df.agg(*moments(q(value)))
    n = F.col("n").cast("double")
    return m.select(F.col("n").cast("long").alias("n"), "mean", "std_samp", "std_pop", "g1", "g2",
                    corrected_skewness(F.col("g1"), n).alias("g1_adj"),
                    corrected_kurtosis(F.col("g2"), n).alias("g2_adj"))


# --- box statistics -------------------------------------------------------

BOX_PROBS = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def box_clamped(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, IQR and whiskers at q1 - 1.5 IQR and q3 + 1.5 IQR clamped to
    the group's data range (a whisker need not be an observation)."""
    from scorelab.operators.quantiles import quantiles

    rows = df.where(q(value).isNotNull())
    qs = quantiles(rows, value, BOX_PROBS, by=by, count="n")
    rng = rows.groupBy(*_cols(by)).agg(F.min(q(value)).alias("_min"), F.max(q(value)).alias("_max"))
    j = qs.join(rng, on=list(by))
    iqr = F.col("q3") - F.col("q1")
    return j.select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
                    iqr.alias("iqr"), F.greatest(F.col("q1") - 1.5 * iqr, F.col("_min")).alias("lower"),
                    F.least(F.col("q3") + 1.5 * iqr, F.col("_max")).alias("upper"))


def box_trimmed(df: DataFrame, value: str, by: Sequence[str], k: float = 3.0) -> DataFrame:
    """Quartiles per group after one k-sigma trim, with the row counts before
    and after; groups with one row have no deviation and are dropped."""
    from scorelab.operators.cleaning import sigma_trim
    from scorelab.operators.quantiles import quantiles

    rows = df.where(q(value).isNotNull()).select(*_cols(by), q(value))
    before = rows.groupBy(*_cols(by)).agg(F.count(F.lit(1)).cast("long").alias("n_before"))
    kept = sigma_trim(rows, value, by, k)
    qs = quantiles(kept, value, BOX_PROBS, by=by, count="n_after")
    return qs.join(before, on=list(by)).select(*by, "n_before",
                                                F.col("n_after").cast("long").alias("n_after"),
                                                "q1", "median", "q3")


def box_tukey(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Tukey boxes for several columns at once: quartiles, whiskers on the
    last observations inside the 1.5 IQR fences and the outlier count, per
    column and group (long form, one quantile pass)."""
    from scorelab.operators.quantiles import quantiles

    arr = F.array(*[F.struct(F.lit(x).alias("feature"), q(x).cast("double").alias("value"))
                    for x in cols])
    long = df.select(*_cols(by), F.explode(arr).alias("_r")) \
             .select(*by, "_r.feature", "_r.value").where(F.col("value").isNotNull())
    keys = ["feature", *by]
    qs = quantiles(long, "value", BOX_PROBS, by=keys, count="n")
    iqr = F.col("q3") - F.col("q1")
    fences = qs.select(*keys, "n", "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"),
                       (F.col("q3") + 1.5 * iqr).alias("_uf"))
    joined = long.join(F.broadcast(fences), on=keys)  # a row for each column and group
    v = F.col("value")
    agg = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("whisker_lo"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("whisker_hi"),
        F.count_if((v < F.col("_lf")) | (v > F.col("_uf"))).cast("long").alias("n_outliers"))
    return fences.join(agg, on=keys).select(*keys, F.col("n").cast("long").alias("n"), "q1",
                                            "median", "q3", "whisker_lo", "whisker_hi",
                                            "n_outliers")

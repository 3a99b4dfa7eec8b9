"""Significance tests computed from distributed aggregates.

Each test aggregates the rows once (many features in one job via a long
``(feature, value)`` form); only one row per test reaches the tail
probability step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.functions.stats import chi_square_p, log_factorial, t_two_sided
from scorelab.operators.cleaning import q
from scorelab.session import ship_package


def long_form(df: DataFrame, cols: Sequence[str], label: str, as_text: bool = False) -> DataFrame:
    """(label, feature, value) rows for the given feature columns."""
    vt = "string" if as_text else "double"
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), q(c).cast(vt).alias("value"))
                      for c in cols])
    return df.select(q(label).alias("_label"), F.explode(pairs).alias("_p")).select(
        "_label", "_p.feature", "_p.value")


def t_test(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Two-sample Student t-test with pooled variance per feature, positives
    (label true) minus negatives; NULL values are left out per feature."""
    ship_package(df.sparkSession)  # for the tail probabilities
    long = long_form(df, cols, label).where(F.col("value").isNotNull())
    one, zero = F.col("_label"), ~F.col("_label")
    agg = long.groupBy("feature").agg(
        F.count_if(one).alias("n1"), F.count_if(zero).alias("n0"),
        F.avg(F.when(one, F.col("value"))).alias("mean1"),
        F.avg(F.when(zero, F.col("value"))).alias("mean0"),
        F.var_samp(F.when(one, F.col("value"))).alias("_v1"),
        F.var_samp(F.when(zero, F.col("value"))).alias("_v0"))
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    df_ = F.col("n1") + F.col("n0") - 2
    sp2 = ((n1 - 1) * F.coalesce(F.col("_v1"), F.lit(0.0))
           + (n0 - 1) * F.coalesce(F.col("_v0"), F.lit(0.0))) / df_
    valid = (df_ >= 1) & (n1 >= 1) & (n0 >= 1)
    t = F.when(valid & (sp2 > 0), (F.col("mean1") - F.col("mean0"))
               / F.sqrt(sp2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0)))
    out = agg.select("feature", F.col("n1").cast("long").alias("n1"),
                     F.col("n0").cast("long").alias("n0"), "mean1", "mean0", t.alias("t"),
                     df_.cast("long").alias("df"))
    return out.withColumn("p", t_two_sided(F.col("t"), F.col("df")))


def chi_square(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Pearson independence test of ``label`` against each feature.

    Every distinct value of a feature is a level (fractions included); rows
    with a NULL feature are left out.  Yates' correction applies at one
    degree of freedom; with zero degrees of freedom the statistic is 0 and
    p is 1.
    """
    ship_package(df.sparkSession)  # for the tail probabilities
    long = long_form(df, cols, label, as_text=True).where(F.col("value").isNotNull())
    cells = long.groupBy("feature", "value", "_label").agg(F.count("_label").cast("double").alias("o"))
    # A fractional feature may have nearly as many levels as rows, so only its sums are gathered.
    classes = cells.groupBy("feature", "_label").agg(F.sum("o").alias("_row"))
    levels = cells.groupBy("feature", "value").agg(F.sum("o").alias("_col"))
    sizes = (classes.groupBy("feature").agg(F.sum("_row").alias("_n"), F.count("_label").alias("_nc"))
             .join(levels.groupBy("feature").agg(F.count("value").alias("_nl")), "feature"))
    margins = F.broadcast(classes.join(sizes, "feature"))  # features x classes
    full = (levels.join(margins, "feature").join(cells, ["feature", "value", "_label"], "left")
            .withColumn("o", F.coalesce("o", F.lit(0.0))))
    e = F.col("_row") * F.col("_col") / F.col("_n")
    dof = (F.col("_nc") - 1) * (F.col("_nl") - 1)
    diff = F.abs(F.col("o") - e)
    diff = F.when(dof == 1, diff - F.least(F.lit(0.5), diff)).otherwise(diff)
    terms = full.withColumn("_t", F.when(e > 0, diff * diff / e).otherwise(F.lit(0.0))) \
                .withColumn("_df", dof)
    agg = terms.groupBy("feature").agg(F.first("_nl").cast("int").alias("n_levels"),
                                       F.first("_df").cast("int").alias("df"),
                                       F.sum("_t").alias("_stat"))
    stat = F.when(F.col("df") > 0, F.col("_stat")).otherwise(F.lit(0.0))
    return agg.select("feature", "n_levels", "df", stat.alias("statistic")).withColumn(
        "p", F.when(F.col("df") > 0, chi_square_p(F.col("statistic"), F.col("df")))
        .otherwise(F.lit(1.0)))


def two_by_two(df: DataFrame, exposure: str, label: str) -> DataFrame:
    """Cells a (unexposed, negative), b (unexposed, positive), c (exposed,
    negative), d (exposed, positive) of rows whose exposure is exactly 0 or 1,
    and the number of rows dropped for another exposure value."""
    x, y = q(exposure), q(label)
    return df.agg(F.count_if((x == 0) & ~y).cast("long").alias("a"),
                  F.count_if((x == 0) & y).cast("long").alias("b"),
                  F.count_if((x == 1) & ~y).cast("long").alias("c"),
                  F.count_if((x == 1) & y).cast("long").alias("d"),
                  F.count_if(~x.isin(0, 1) & x.isNotNull()).cast("long").alias("n_dropped"))


def odds_ratio(cells: DataFrame) -> DataFrame:
    """Sample odds ratio ad / bc; NULL when bc = 0."""
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    return cells.withColumn("odds_ratio", F.when(b * c != 0, a * d / (b * c)))


def fisher_exact(spark: SparkSession, a: int, b: int, c: int, d: int,
                 rel_tol: float = 1e-7) -> float | None:
    """Two-sided Fisher exact p: the total hypergeometric probability of all
    tables with the observed margins that are no likelier than the observed.

    The support (every feasible top-left cell) is a distributed range, and
    each table's log probability uses a log-gamma column expression, so a
    table of any size is summed in parallel.
    """
    r1, c1, n = a + b, a + c, a + b + c + d
    lo, hi = max(0, r1 + c1 - n), min(r1, c1)
    if n == 0:
        return None
    k = F.col("id")

    def logp(x):
        return (log_factorial(F.lit(r1)) + log_factorial(F.lit(n - r1)) + log_factorial(F.lit(c1))
                + log_factorial(F.lit(n - c1)) - log_factorial(F.lit(n)) - log_factorial(x)
                - log_factorial(F.lit(r1) - x) - log_factorial(F.lit(c1) - x)
                - log_factorial(F.lit(n - r1 - c1) + x))

    support = spark.range(lo, hi + 1)
    observed = logp(F.lit(a))
    lp = logp(k)
    row = support.agg(F.sum(F.when(lp <= observed + F.lit(rel_tol), F.exp(lp))).alias("p")).first()
    p = row["p"]
    return None if p is None else min(1.0, float(p))

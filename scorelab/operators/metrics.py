"""Model evaluation: regression errors, calibration line, relative errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelab.operators.cleaning import q


def residuals(df: DataFrame, actual: str, predicted: str, sign: str = "actual_minus_predicted",
              residual: str = "residual", abs_error: str = "abs_error",
              sq_error: str = "sq_error") -> DataFrame:
    """Signed, absolute and squared error beside the prediction.

    ``sign`` chooses actual - predicted (default) or predicted - actual.
    """
    e = q(actual) - q(predicted) if sign == "actual_minus_predicted" else q(predicted) - q(actual)
    return (df.withColumn(residual, e)
              .withColumn(abs_error, F.abs(F.col(residual)))
              .withColumn(sq_error, F.col(residual) * F.col(residual)))


def squared_correlation(x: Column, y: Column) -> Column:
    """Pearson r squared over complete pairs; NULL when either side is constant
    or fewer than two pairs (Spark's ``corr`` would divide by zero)."""
    return F.try_divide(F.regr_sxy(y, x) * F.regr_sxy(y, x), F.regr_sxx(y, x) * F.regr_syy(y, x))


def correlation(x: Column, y: Column) -> Column:
    """Pearson r over complete pairs; NULL when either side is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def error_aggregates(error: Column, tol: float | None = 15.0) -> list[Column]:
    """n, bias, MAE, RMSE and (optionally) the percentage with |e| <= tol."""
    aggs = [F.count(error).alias("n"), F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")]
    if tol is not None:
        aggs.append((F.lit(100.0) * F.avg((F.abs(error) <= F.lit(tol)).cast("double")))
                    .alias("pct_within_15"))
    return aggs


def regression_summary(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = (),
                       with_total: bool = False, tol: float | None = 15.0,
                       sign: str = "predicted_minus_actual") -> DataFrame:
    """Count, bias, MAE, RMSE, squared correlation and share within ``tol``
    per group, plus a total row (group keys NULL) when ``with_total``."""
    e = q(predicted) - q(actual) if sign == "predicted_minus_actual" else q(actual) - q(predicted)
    aggs = error_aggregates(e, tol) + [squared_correlation(q(actual), q(predicted)).alias("r2")]
    if by and with_total:
        return df.rollup(*[q(b) for b in by]).agg(*aggs)
    if by:
        return df.groupBy(*[q(b) for b in by]).agg(*aggs)
    return df.agg(*aggs)


def calibration_aggregates(actual: Column, predicted: Column) -> list[Column]:
    """Slope and intercept of predicted regressed on actual and r squared."""
    slope = F.try_divide(F.regr_sxy(predicted, actual), F.regr_sxx(predicted, actual))
    return [slope.alias("slope"),
            (F.regr_avgy(predicted, actual) - slope * F.regr_avgx(predicted, actual))
            .alias("intercept"),
            squared_correlation(actual, predicted).alias("r2")]


def joint_range(actual: Column, predicted: Column, pad: float = 0.0) -> list[Column]:
    """Range covering both columns, moved outward by ``pad`` of its span."""
    lo = F.least(F.min(actual), F.min(predicted))
    hi = F.greatest(F.max(actual), F.max(predicted))
    span = hi - lo
    return [(lo - F.lit(pad) * span).alias("range_lo"), (hi + F.lit(pad) * span).alias("range_hi")]


def relative_errors(df: DataFrame, actual: str, predicted: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """n, MAE, RMSE, RSE, RAE and R squared (1 - RSE) per group.

    RSE = sum e^2 / sum (y - ybar)^2 and RAE = sum |e| / sum |y - ybar|.
    ``by`` names categories with few values: the group means are sent to every
    task.  RSE and RAE are NULL when y is constant.
    """
    by = list(by)
    y, p = q(actual), q(predicted)
    base = df.select(*[q(b) for b in by], y.alias("_y"), p.alias("_p"))
    # The mean of equal values is that value, so constant y leaves no rounding error.
    means = base.groupBy(*by).agg(F.when(F.min("_y") == F.max("_y"), F.min("_y"))
                                  .otherwise(F.avg("_y")).alias("_ybar"))
    joined = base.join(F.broadcast(means), on=by, how="inner") if by else base.crossJoin(F.broadcast(means))
    e = F.col("_y") - F.col("_p")
    d = F.col("_y") - F.col("_ybar")
    agg = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("_sse"), F.sum(d * d).alias("_sst"),
        F.sum(F.abs(e)).alias("_sae"), F.sum(F.abs(d)).alias("_sad"))
    rse = F.try_divide(F.col("_sse"), F.when(F.col("_sst") > 0, F.col("_sst")))
    rae = F.try_divide(F.col("_sae"), F.when(F.col("_sad") > 0, F.col("_sad")))
    return agg.select(*by, "n", "mae", "rmse", rse.alias("rse"), rae.alias("rae"),
                      (F.lit(1.0) - rse).alias("r2"))


def class_score_summary(df: DataFrame, score: str, label: str, t: float = 0.5) -> DataFrame:
    """Per class of a boolean label: n, mean and median score and the share on
    the wrong side of ``t`` (negatives above, positives below; a score equal
    to t counts in neither); plus a row with the label NULL holding only the
    positive minus negative mean."""
    from scorelab.operators.quantiles import quantiles

    s = q(score)
    rows = df.where(q(label).isNotNull())
    wrong = F.when(q(label), (s < t).cast("double")).otherwise((s > t).cast("double"))
    per = rows.groupBy(q(label).alias(label)).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(s).alias("mean_prob"),
        F.avg(wrong).alias("wrong_side"))
    med = quantiles(rows, score, {"median_prob": 0.5}, by=[label])
    class_rows = per.join(med, on=label).select(
        label, "n", "mean_prob", "median_prob", "wrong_side",
        F.lit(None).cast("double").alias("mean_gap"))
    gap = per.agg((F.max(F.when(F.col(label), F.col("mean_prob")))
                   - F.max(F.when(~F.col(label), F.col("mean_prob")))).alias("mean_gap"))
    gap_row = gap.select(F.lit(None).cast("boolean").alias(label), F.lit(None).cast("long").alias("n"),
                         F.lit(None).cast("double").alias("mean_prob"),
                         F.lit(None).cast("double").alias("median_prob"),
                         F.lit(None).cast("double").alias("wrong_side"), "mean_gap")
    return class_rows.unionByName(gap_row)


def confusion_counts(df: DataFrame, label: str, score: str, t: float = 0.5,
                     delivered: str | None = None) -> DataFrame:
    """Counts of (label, score > t) for all four cells, zero cells included,
    with each cell's share; with ``delivered`` also the rows whose delivered
    label disagrees with the threshold."""
    spark = df.sparkSession
    pred = q(score) > F.lit(t)
    extra = [F.count_if(~q(delivered).eqNullSafe(pred)).alias("label_mismatch")] if delivered else []
    cells = df.groupBy(q(label).alias(label), pred.alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"), *extra)
    grid = spark.createDataFrame([(a, b) for a in (False, True) for b in (False, True)],
                                 f"`{label}` boolean, predicted boolean")
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    out = grid.join(cells, on=[label, "predicted"], how="left").crossJoin(F.broadcast(total))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    cols = [label, "predicted", n.alias("n"),
            F.try_divide(n.cast("double"), F.col("_total").cast("double")).alias("share")]
    if delivered:
        cols.append(F.coalesce(F.col("label_mismatch"), F.lit(0)).cast("long").alias("label_mismatch"))
    return out.select(*cols)


def regression_errors(df: DataFrame, actual: str, predicted: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """MAE and RMSE (with n) per group; rows missing either side are left out."""
    rows = df.where(q(actual).isNotNull() & q(predicted).isNotNull())
    e = q(actual) - q(predicted)
    return rows.groupBy(*[q(b) for b in by]).agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"))


def within_tolerance(df: DataFrame, actual: str, predicted: str, tol: float = 15.0,
                     by: Sequence[str] = ()) -> DataFrame:
    """Percentage of rows whose absolute error is at most ``tol``."""
    rows = df.where(q(actual).isNotNull() & q(predicted).isNotNull())
    ok = (F.abs(q(actual) - q(predicted)) <= F.lit(tol)).cast("double")
    return rows.groupBy(*[q(b) for b in by]).agg((F.lit(100.0) * F.avg(ok)).alias("pct_within"))


def error_interval(df: DataFrame, actual: str, predicted: str, level: float = 0.95,
                   by: Sequence[str] = ()) -> DataFrame:
    """The central ``level`` spread of the errors (predicted - actual): exact
    percentiles at (1 - level) / 2 and (1 + level) / 2.  It describes the
    errors, not the uncertainty of their mean."""
    from scorelab.operators.quantiles import quantiles

    rows = df.where(q(actual).isNotNull() & q(predicted).isNotNull()) \
             .select(*[q(b) for b in by], (q(predicted) - q(actual)).alias("_e"))
    lo, hi = (1.0 - level) / 2.0, (1.0 + level) / 2.0
    return quantiles(rows, "_e", {"lower": lo, "upper": hi}, by=by, count="n")


def threshold_overlap(df: DataFrame, score: str, label: str, t: float = 0.5) -> DataFrame:
    """Share of negatives scored above ``t`` and of positives scored below it
    (a score equal to t counts in neither)."""
    s = q(score)
    return df.agg(F.avg(F.when(~q(label), (s > t).cast("double"))).alias("negatives_above"),
                  F.avg(F.when(q(label), (s < t).cast("double"))).alias("positives_below"))


def calibration_bins(df: DataFrame, score: str, label: str, bins: int = 10) -> DataFrame:
    """Reliability table of a probability score: ``bins`` equal bins of
    [0, 1] (the last closed), each with its row count, mean score and
    observed rate of the label, and the bin's weighted gap |mean - rate|
    times its share of rows.  The gaps sum to the expected calibration error.
    Empty bins are listed with n = 0."""
    rows = df.where(q(score).isNotNull() & q(label).isNotNull())
    b = F.least(F.floor(q(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per = rows.where(q(score).between(0, 1)).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(q(score)).alias("mean_score"),
        F.avg(q(label).cast("double")).alias("observed_rate"))
    total = rows.where(q(score).between(0, 1)).agg(F.count(F.lit(1)).alias("_total"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(per, on="bin", how="left").crossJoin(F.broadcast(total))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    gap = F.abs(F.col("mean_score") - F.col("observed_rate")) * n / F.col("_total")
    return out.select("bin", (F.col("bin") / F.lit(bins)).alias("lo"),
                      ((F.col("bin") + 1) / F.lit(bins)).alias("hi"), n.alias("n"), "mean_score",
                      "observed_rate", F.coalesce(gap, F.lit(0.0)).alias("weighted_gap"))

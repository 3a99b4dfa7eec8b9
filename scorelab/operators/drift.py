"""How far a value's distribution moves between a month and the same month a year before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.operators.ordered import positions
from scorelab.session import materialize


def yearly_drift(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare each month's values with those of the same month a year before.

    ``values`` has the columns ``by`` (not null), month_start (date) and value (double).
    A month takes part if it has rows, with a value or without; rows without a month don't
    count.  Returns a row for each pair of months: ``by``, month_start (the later month),
    n_before and n (values that aren't null), mean_change, and ks, the largest gap between the
    two months' distribution functions.  The last two are null if a month has no value.

    Rows collapse to a count for each distinct value, and running sums go by blocks of
    values, so neither a large month nor a frequent value ends up in one task.
    """
    by = list(by)
    counts = materialize(values.where("month_start is not null").groupBy(*by, "month_start", "value")
                         .agg(F.count(F.lit(1)).alias("rows")), "yearly_drift")
    months = counts.groupBy(*by, "month_start").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)).alias("n"),
        F.sum(F.col("value") * F.col("rows")).alias("total"))
    months = months.select(*by, "month_start", "n", F.try_divide("total", "n").alias("mean"))
    earlier = months.select(*by, F.add_months("month_start", 12).alias("month_start"),
                            F.col("n").alias("n_before"), F.col("mean").alias("mean_before"))
    pairs = materialize(months.join(earlier, [*by, "month_start"]), "yearly_drift", spread=False)

    none = F.lit(0).cast("long")
    sides = F.array(F.struct("month_start", none.alias("before"), F.col("rows").alias("after")),
                    F.struct(F.add_months("month_start", 12).alias("month_start"),
                             F.col("rows").alias("before"), none.alias("after")))
    steps = (counts.where("value is not null").select(*by, "value", F.inline(sides))
             .join(pairs.where("n > 0 and n_before > 0").select(*by, "month_start"), [*by, "month_start"], "left_semi")
             .groupBy(*by, "month_start", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    heights = positions(materialize(steps, "yearly_drift", spread=False), ["value"], [*by, "month_start"],
                        running={"upto_before": F.col("before"), "upto": F.col("after")})
    gap = F.abs(F.col("upto") / F.col("n") - F.col("upto_before") / F.col("n_before"))
    gaps = heights.join(pairs, [*by, "month_start"]).groupBy(*by, "month_start").agg(F.max(gap).alias("ks"))
    return pairs.join(gaps, [*by, "month_start"], "left").select(
        *by, "month_start", "n_before", "n", (F.col("mean") - F.col("mean_before")).alias("mean_change"), "ks")

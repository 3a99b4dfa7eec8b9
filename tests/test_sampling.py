"""Bootstrap intervals of rates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from scorelab.operators.sampling import bootstrap_rate_ci


def test_bootstrap_interval_of_a_rate(spark):
    df = spark.range(4000).select((F.col("id") % 2).alias("level"), (F.col("id") % 8 < 2).alias("smoker"))
    df = df.unionByName(spark.createDataFrame([(None, True), (1, None), (2, True)], "level long, smoker boolean"))
    got = {r.level: r for r in bootstrap_rate_ci(df, "smoker", "level").collect()}
    assert set(got) == {0.0, 1.0, 2.0}
    assert (got[2.0].rate, got[2.0].ci_lo, got[2.0].ci_hi) == (1.0, 1.0, 1.0)
    half = 1.96 * math.sqrt(0.25 * 0.75 / 2000)  # of the normal approximation
    for level in (0.0, 1.0):
        row = got[level]
        assert (row.n, row.rate, row.n_boot) == (2000, 0.25, 1000)
        assert abs(row.ci_lo - (0.25 - half)) < 0.2 * half and abs(row.ci_hi - (0.25 + half)) < 0.2 * half
    again = {r.level: r for r in bootstrap_rate_ci(df.repartition(3), "smoker", "level").collect()}
    assert again == got

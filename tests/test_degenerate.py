"""Degenerate inputs: empty tables, one row, constant values, one class."""

from __future__ import annotations

import math

from scorelab.operators.distributions import histogram
from scorelab.operators.profile import  null_profile
from scorelab.operators.quantiles import quantiles


def test_all_missing_values(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, x double")
    row = quantiles(df, "x", {"m": 0.5}, count="n").first()
    assert row["n"] == 0 and row["m"] is None
    assert histogram(df, "x", 3).count() == 0
    nan = spark.createDataFrame([(1, float("nan")), (2, 1.0)], "k long, x double")
    prof = {r["column_name"]: r["n_missing"] for r in null_profile(nan).collect()}
    assert prof["x"] == 1
    assert math.isclose(quantiles(nan, "x", {"m": 0.5}).first()["m"], 1.0)

"""CSV scans and the small metric operators."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import types as T

from scorelab.operators.metrics import (error_interval, regression_errors, threshold_overlap,
                                        within_tolerance)
from scorelab.operators.profile import null_profile, table_shape
from scorelab.sources.csv import csv_scan


def test_csv_scan_with_schema_turns_bad_text_into_null(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "scores.csv")
    # A made-up scored table with awkward names, missing tokens and bad text.
    with open(path, "w") as f:
        f.write("Scored Labels,drink_level-social drinker,smoker,Age\n")
        f.write("12.5,1,True,0.25\nNA,0.5,False,\nabc,,True,1.0\n")
    schema = T.StructType([T.StructField("Scored Labels", T.DoubleType()),
                           T.StructField("drink_level-social drinker", T.DoubleType()),
                           T.StructField("smoker", T.BooleanType()),
                           T.StructField("Age", T.DoubleType())])
    rows = [tuple(r) for r in csv_scan(spark, path, schema).collect()]
    assert rows == [(12.5, 1.0, True, 0.25), (None, 0.5, False, None), (None, None, True, 1.0)]
    prof = {r["column_name"]: r["n_missing"] for r in null_profile(csv_scan(spark, path, schema))
            .collect()}
    assert prof == {"Scored Labels": 2, "drink_level-social drinker": 1, "smoker": 0, "Age": 1}
    shape = table_shape(csv_scan(spark, path)).first()
    assert shape["n_rows"] == 3 and shape["n_columns"] == 4


def test_small_metrics(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.7, False), (2.0, 1.0, 0.2, True),
                                (4.0, 5.0, 0.5, True), (8.0, 7.0, 0.9, True),
                                (20.0, 25.0, 0.1, False)], "a double, p double, s double, y boolean")
    r = regression_errors(df, "a", "p").first()
    assert math.isclose(r["mae"], 9 / 5) and math.isclose(r["rmse"], math.sqrt(29 / 5))
    assert math.isclose(within_tolerance(df, "a", "p", 1.0).first()["pct_within"], 80.0)
    iv = error_interval(df, "a", "p", 0.5).first()
    assert iv["n"] == 5 and iv["lower"] == -1.0 and iv["upper"] == 1.0
    ov = threshold_overlap(df, "s", "y").first()
    assert math.isclose(ov["negatives_above"], 0.5) and math.isclose(ov["positives_below"], 1 / 3)

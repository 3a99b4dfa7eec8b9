"""Drift between a month and the same month a year before."""

from __future__ import annotations

import datetime as dt

from scorelab.operators.drift import yearly_drift
from scorelab.plans import reports
from tests.compare import same_rows
from tests.conftest import duck


def test_feature_drift_matches_sql(spark, sf001):
    found = reports.scored_feature_drift(spark, sf001)
    rows = duck(sf001).execute(reports.FEATURE_DRIFT_SQL).fetchall()
    assert len(rows) > 100
    same_rows(found, rows, found.columns, key=[0, 1, 2])


def test_months_without_values_or_partner(spark):
    # made-up rows
    a, b, c = dt.date(2023, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    rows = [("x", a, 1.0), ("x", a, 1.0), ("x", a, None), ("x", b, 1.0), ("x", b, 2.0), ("x", c, 9.0), ("x", None, 5.0),
            ("y", a, None), ("y", b, 3.0)]
    values = spark.createDataFrame(rows, "feature string, month_start date, value double")
    found = sorted(map(tuple, yearly_drift(values, ["feature"]).collect()))
    assert found == [("x", b, 2, 2, 0.5, 0.5), ("y", b, 0, 1, None, None)]
    assert yearly_drift(values.limit(0), ["feature"]).count() == 0

"""Flight jobs against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from scorelab.plans import flight
from tests.compare import same_rows
from tests.conftest import duck

CASES = [
    (flight.flight_carrier_accuracy, flight.CARRIER_ACCURACY_SQL, [0]),
    (flight.flight_error_quantiles, flight.ERROR_QUANTILES_SQL, [0]),
    (flight.flight_residual_moments, flight.RESIDUAL_MOMENTS_SQL, None),
    (flight.flight_residual_histogram, flight.RESIDUAL_HISTOGRAM_SQL, [0]),
    (flight.flight_residual_normal_curve, flight.RESIDUAL_NORMAL_CURVE_SQL, [0]),
    (flight.flight_calibration_line, flight.CALIBRATION_LINE_SQL, None),
    (flight.flight_airport_accuracy, flight.AIRPORT_ACCURACY_SQL, [0]),
    (flight.flight_accuracy_by_month_version, flight.ACCURACY_BY_MONTH_VERSION_SQL, [0, 1]),
    (flight.flight_error_joint_counts, flight.ERROR_JOINT_COUNTS_SQL, [0, 1]),
    (flight.flight_delay_by_hour, flight.DELAY_BY_HOUR_SQL, [0]),
    (flight.flight_scores_preview, flight.SCORES_PREVIEW_SQL, [0]),
    (flight.flight_error_by_delay_band, flight.ERROR_BY_DELAY_BAND_SQL, [0]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_flight_job_matches_sql(spark, sf001, job, sql, key):
    res = job(spark, sf001)
    rows = duck(sf001).execute(sql).fetchall()
    same_rows(res, rows, res.columns, key=key)

"""Wind jobs against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from scorelab.plans import wind
from tests.compare import same_rows
from tests.conftest import duck

CASES = [
    (wind.wind_residuals, wind.RESIDUALS_SQL, [0]),
    (wind.wind_model_evaluation, wind.MODEL_EVALUATION_SQL, [0]),
    (wind.wind_residual_moments, wind.RESIDUAL_MOMENTS_SQL, None),
    (wind.wind_extreme_rows, wind.EXTREME_ROWS_SQL, [0]),
    (wind.wind_extreme_conditions, wind.EXTREME_CONDITIONS_SQL, [0]),
    (wind.wind_direction_clean, wind.DIRECTION_CLEAN_SQL, [0]),
    (wind.wind_sector_summary, wind.SECTOR_SUMMARY_SQL, [0]),
    (wind.wind_box_by_sector, wind.BOX_BY_SECTOR_SQL, [0]),
    (wind.wind_box_by_month_trimmed, wind.BOX_BY_MONTH_TRIMMED_SQL, [0]),
    (wind.wind_polar_points, wind.POLAR_POINTS_SQL, [0]),
    (wind.wind_sky_code_summary, wind.SKY_CODE_SUMMARY_SQL, [0]),
    (wind.wind_speed_coercion_report, wind.SPEED_COERCION_REPORT_SQL, [0, 1]),
    (wind.wind_station_error_trend, wind.STATION_ERROR_TREND_SQL, [0, 1]),
    (wind.wind_correlation_matrix, wind.CORRELATION_MATRIX_SQL, [0, 1]),
    (wind.wind_feature_prep, wind.FEATURE_PREP_SQL, [0]),
    (wind.wind_residual_histogram, wind.RESIDUAL_HISTOGRAM_SQL, [0]),
    (wind.wind_residual_autocorrelation, wind.RESIDUAL_AUTOCORRELATION_SQL, [0, 1]),
    (wind.wind_violin_by_sky, wind.VIOLIN_BY_SKY_SQL, [0, 2]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_wind_job_matches_sql(spark, sf001, job, sql, key):
    res = job(spark, sf001)
    rows = duck(sf001).execute(sql).fetchall()
    same_rows(res, rows, res.columns, key=key)

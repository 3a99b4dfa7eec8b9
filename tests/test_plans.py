"""Plan checks: no raw rows funnelled into one partition, no row-at-a-time
Python UDFs and no Cartesian products, in the jobs with ordered or grouped
work."""

from __future__ import annotations

import pytest

from scorelab.plans import flight, reports, smoker, wind

JOBS = [flight.flight_error_quantiles, flight.flight_airport_accuracy,
        flight.flight_residual_moments, reports.flight_point_density,
        wind.wind_residual_ecdf_vs_normal, wind.wind_residual_autocorrelation,
        wind.wind_box_by_sector, wind.wind_density_levels, wind.wind_violin_by_sky,
        smoker.smoker_running_score, smoker.smoker_ks_statistic, smoker.smoker_box_tukey,
        smoker.smoker_chi_square_tests]


def _physical(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_single_partition_only_above_aggregates(spark, sf0001, job):
    lines = _physical(job(spark, sf0001))
    text = "\n".join(lines)
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        below = lines[i + 1:]
        first = next(x for x in below if "Aggregate" in x or "Scan " in x)
        assert "Aggregate" in first, (job.__name__, line, first)

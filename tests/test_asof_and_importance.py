"""Weather at departure, and shuffles behind permutation importance."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest
from tests.compare import same_rows
from tests.conftest import data_root, duck
from scorelab.operators.asof import last_before
from scorelab.plans import flight


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_departure_weather(spark, folder):
    data = os.path.join(data_root(), folder)
    if not os.path.isdir(data):
        pytest.skip(f"{folder} is not there")
    got = flight.flight_departure_weather(spark, data)
    same_rows(got, duck(data).execute(flight.DEPARTURE_WEATHER_SQL).fetchall(), got.columns, key=[0])


def test_last_before_equals_a_search(spark):
    rng = random.Random(9)
    start = dt.datetime(2023, 1, 1)
    def rows(n):
        return [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None] + [start + dt.timedelta(hours=rng.randint(0, 900))] * 9), "x")
                for i in range(n)]
    asked, known = rows(400), rows(120) + [(500, 2, start, "y")] * 2
    schema = "id long, by long, at timestamp, found string"
    got = last_before(spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema), "by", "at", "id", "last",
                      block_seconds=86400)
    for r in got.collect():
        before = [(k[2], k[0]) for k in known if r.at and k[2] and k[1] is not None and k[1] == r.by and k[2] <= r.at]
        assert (max(before)[1] if before else None) == (r.last.id if r.last else None)
    assert got.count() == len(asked)
    assert got.where("last is null and by = 1 and at is not null").count() < 20


def test_a_busy_airport_is_spread_over_tasks(spark, sf001):
    plan = flight.flight_departure_weather(spark, sf001)._jdf.queryExecution().toString()
    assert "hashpartitioning(_by" in plan and "_block" in plan

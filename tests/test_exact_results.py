"""Results that must stay exact: many levels, constant columns, large counts, repeated deliveries."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.functions.stats import student_t_two_sided
from scorelab.operators.features import category_codes
from scorelab.operators.significance import odds_ratio
from scorelab.plans import flight, upsert
from scorelab.sources import fs
from scorelab.sources.csv import csv_scan
from scorelab.sources.tables import FLIGHT_SCORES, read_table


def test_codes_of_more_than_ten_thousand_levels(spark):
    df = spark.range(25_000).select(F.concat(F.lit("v"), F.col("id") % 12_500).alias("v"))
    df = df.unionByName(spark.createDataFrame([(None,)], "v string"))
    got = {(r.v, r.code) for r in category_codes(df, "v", "code").collect()}
    assert got == {(v, i) for i, v in enumerate(sorted(f"v{i}" for i in range(12_500)))} | {(None, -1)}


def test_large_counts_and_degrees_of_freedom(spark):
    cells = spark.createDataFrame([(4 * 10**9,) * 4], "a long, b long, c long, d long")
    assert odds_ratio(cells).first().odds_ratio == 1.0
    for df in (999_999, 1_000_001, 10**12):
        assert student_t_two_sided(1.96, df) == pytest.approx(math.erfc(1.96 / math.sqrt(2)), rel=1e-5)


def test_csv_text_stays_as_stored(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "made_up.csv")
    with open(path, "w") as f:
        f.write('name,x\n" a ",5d\nb,-1.5e3\nc, 7 \n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("x", T.DoubleType())])
    assert [tuple(r) for r in csv_scan(spark, path, schema).collect()] == [(" a ", None), ("b", -1500.0), ("c", 7.0)]


def test_deliveries_in_separate_calls_and_after_a_stop(spark, sf0001):
    log = read_table(spark, sf0001, "flight_scores")
    parts = [log.where(F.pmod(F.xxhash64("flight_id", "scored_at"), F.lit(3)) == i) for i in range(3)]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = sorted(map(str, upsert.upsert_batches(spark, [log], f"{folder}/one").collect()))
    for part in (parts[2], parts[0]):
        upsert.upsert_batches(spark, [part], f"{folder}/many")
    # a version that was cut off while it was written: rows, but no marker
    upsert.merge_batch(None, parts[0].limit(5)).write.parquet(f"{folder}/many/000000003-cut/month=2023-01")
    got = upsert.upsert_batches(spark, [parts[1], parts[0]], f"{folder}/many")
    assert sorted(map(str, got.collect())) == want


def test_a_delivery_is_read_twice_and_keeps_its_name(spark):
    # made-up scores: one flight is scored twice, one row is repeated, others lack a date, a time or an id
    rows = [(1, dt.date(2023, 1, 5), 1), (1, dt.date(2023, 1, 5), 2), (2, dt.date(2023, 2, 7), 1), (2, dt.date(2023, 2, 7), 1),
            (3, None, 1), (4, dt.date(2023, 2, 7), None), (None, dt.date(2023, 1, 5), 3)]
    rows = [(flight, date, at and dt.datetime(2023, 3, at)) for flight, date, at in rows]
    given = spark.createDataFrame(rows, "flight_id long, flight_date date, scored_at timestamp")
    scores = given.select(*(F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType).alias(f.name)
                            for f in FLIGHT_SCORES))
    read = spark.sparkContext.accumulator(0)

    def count(_):
        read.add(1)
        return True

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = scores.where(F.udf(count, "boolean")(F.col("flight_id")))
    got = upsert.upsert_batches(spark, [batch], folder)
    assert read.value == 2 * len(rows)
    assert {(r.flight_id, r.flight_date, r.scored_at and r.scored_at.day, r.n_scores) for r in got.collect()} == {
        (1, dt.date(2023, 1, 5), 2, 2), (2, dt.date(2023, 2, 7), 1, 1), (3, None, 1, 1), (None, dt.date(2023, 1, 5), 3, 1),
        (None, None, None, 0)}
    assert set(upsert.current_months(spark, folder)) == {"month=2023-01", "month=2023-02", "month=none"}
    # tables written earlier hold this name: the number of rows and the sum of their hashes
    total = given.agg(F.sum(F.xxhash64("flight_id", "scored_at").cast("decimal(38,0)"))).first()[0]
    assert [x.partition("-")[2] for x in fs.list_dirs(spark, folder)] == [f"{len(rows)}_{total}".replace("-", "m")]
    upsert.upsert_batches(spark, [batch, scores.limit(0), scores.limit(0)], folder)
    assert [x.partition("-")[2] for x in fs.list_dirs(spark, folder)][1:] == ["0_0"]


def test_driver_fit_writes_its_tables(spark, sf0001):
    rows = flight.flight_delay_drivers(spark, sf0001).collect()
    assert rows and len({r.n for r in rows}) == 1

"""Streaming, upsert, split, ingest and model jobs: exact round trips and
properties on small inputs built from the tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from scorelab.operators.cleaning import latest_per_key
from scorelab.plans import ingest, smoker, upsert
from scorelab.sources.tables import read_table, table_path
from scorelab.streaming import flight_monitor, weather


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_file(src: str, parts: int) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files of consecutive rows, in a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return folder, files


def test_weather_stream_survives_restart(spark, sf0001):
    src_dir, files = _split_file(table_path(sf0001, "weather_obs"), 4)
    first = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Deliver only the first two files, stop, then deliver the rest and restart.
    hidden = [f + ".later" for f in files[2:]]
    for f, h in zip(files[2:], hidden):
        os.rename(f, h)
    target = os.path.join(first, "weather")
    weather.ingest_weather_stream(spark, src_dir, target, max_files_per_trigger=1)
    for f, h in zip(files[2:], hidden):
        os.rename(h, f)
    weather.ingest_weather_stream(spark, src_dir, target, max_files_per_trigger=1)
    weather.ingest_weather_stream(spark, src_dir, target, max_files_per_trigger=1)
    streamed = weather.current_weather_table(spark, target)
    batch = ingest.clean_weather(latest_per_key(read_table(spark, sf0001, "weather_obs"),
                                                ["obs_id"], "loaded_at"))
    assert _rows(streamed) == _rows(batch.select(*ingest.WEATHER_CLEAN_COLUMNS))


def test_flight_monitor_stream_equals_batch_aggregate(spark, sf0001):
    src_dir, files = _split_file(table_path(sf0001, "flight_scores"), 3)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "monitor")
    later = files[2] + ".later"
    os.rename(files[2], later)
    flight_monitor.run_flight_monitor(spark, src_dir, target, max_files_per_trigger=1)
    os.rename(later, files[2])
    flight_monitor.run_flight_monitor(spark, src_dir, target, max_files_per_trigger=1)
    streamed = flight_monitor.monitor_table(spark, target)
    pdf = read_table(spark, sf0001, "flight_scores").toPandas().drop_duplicates(
        ["flight_id", "scored_at"])
    pdf["window_start"] = pdf.scored_at.dt.floor("h")
    pdf["err"] = (pdf.scored_label - pdf.arr_delay).abs()
    late_at = pd.to_datetime(pdf.flight_date) + pd.Timedelta(days=2)
    pdf["late"] = (pdf.scored_at.dt.tz_localize(None) >= late_at).astype(int)
    exp = pdf.groupby(["window_start", "carrier"]).agg(
        n_scores=("flight_id", "size"), n_actual=("arr_delay", "count"),
        s=("err", "sum"), n_late=("late", "sum")).reset_index()
    got = streamed.toPandas().merge(exp, on=["window_start", "carrier"], how="outer")
    assert len(got) == len(exp) == streamed.count()
    assert (got.n_scores_x == got.n_scores_y).all() and (got.n_late_x == got.n_late_y).all()
    assert (got.n_actual_x == got.n_actual_y).all()
    mae = got.s / got.n_actual_y
    assert np.allclose(got.mae.fillna(-1), mae.fillna(-1))


def test_upsert_is_independent_of_batching_and_resumes(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "one")
    one = upsert.flight_scores_latest_upsert(spark, sf0001, batches=1, target=target)
    many_target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "many")
    many = upsert.flight_scores_latest_upsert(spark, sf0001, batches=6, target=many_target)
    assert _rows(one) == _rows(many)
    again = upsert.flight_scores_latest_upsert(spark, sf0001, batches=6, target=many_target)
    assert _rows(again) == _rows(many)
    log = read_table(spark, sf0001, "flight_scores")
    counts = log.select("flight_id", "scored_at").distinct().groupBy("flight_id").count()
    joined = many.join(counts, "flight_id")
    assert joined.where(F.col("n_scores") != F.col("count")).count() == 0
    assert joined.count() == counts.count()


def test_flight_ingest_rules_and_rerun(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = _rows(ingest.flight_scores_ingest(spark, sf0001, out_dir=out))
    second = _rows(ingest.flight_scores_ingest(spark, sf0001, out_dir=out))
    assert first == second
    raw = read_table(spark, sf0001, "flight_scores").toPandas().drop_duplicates()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert len(first) + quarantined == len(raw)


def test_customer_validation_counts(spark, sf001):
    got = {r["rule"]: r["n_rows"] for r in
           ingest.customer_scores_validation(
               spark, sf001, out_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    pdf = read_table(spark, sf001, "customer_scores").toPandas()
    assert got["repeat_row"] == len(pdf) - len(pdf.drop_duplicates())
    assert got["null_feature"] == int((pdf.marital_status.isna() | pdf.bmi.isna()).sum())
    label = pdf.scored_probability > 0.5
    assert got["label_threshold"] == int((pdf.scored_label != label).sum())
    assert list(got) == list(ingest.RULES)


def test_classifier_quality_bar(spark, sf001):
    scored = smoker.smoker_classifier_score(spark, sf001).toPandas()
    pos = scored[scored.smoker].probability.to_numpy()
    neg = scored[~scored.smoker].probability.to_numpy()
    auc = (pos[:, None] > neg[None, :]).mean() + 0.5 * (pos[:, None] == neg[None, :]).mean()
    assert auc > 0.6 and pos.mean() > neg.mean()
    assert scored.probability.between(0, 1).all()


def test_weather_compaction_keeps_the_table(spark, sf0001):
    src_dir, files = _split_file(table_path(sf0001, "weather_obs"), 3)
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "weather")
    later = [f + ".later" for f in files[1:]]
    for f, h in zip(files[1:], later):
        os.rename(f, h)
    weather.ingest_weather_stream(spark, src_dir, target, max_files_per_trigger=1)
    weather.compact_weather_table(spark, target)
    for f, h in zip(files[1:], later):
        os.rename(h, f)
    weather.ingest_weather_stream(spark, src_dir, target, max_files_per_trigger=1)
    after_second = _rows(weather.current_weather_table(spark, target))
    weather.compact_weather_table(spark, target)
    batch = ingest.clean_weather(latest_per_key(read_table(spark, sf0001, "weather_obs"),
                                                ["obs_id"], "loaded_at"))
    expect = _rows(batch.select(*ingest.WEATHER_CLEAN_COLUMNS))
    assert after_second == expect
    assert _rows(weather.current_weather_table(spark, target)) == expect

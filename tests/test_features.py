"""Encodings and derived columns on small tables with missing values."""

from __future__ import annotations

from scorelab.operators import features


def rows(df, *cols):
    return [tuple(r) for r in df.orderBy("id").select(*cols).collect()]


def test_one_hot_drops_the_smallest_level_as_baseline(spark):
    df = spark.createDataFrame([(1, 3), (2, 1), (3, None), (4, 2)], "id int, season int")
    got = features.one_hot(df, "season", drop_first=True, keep_source=False)
    assert got.columns == ["id", "season_2", "season_3"]
    assert rows(got, "season_2", "season_3") == [(0, 1), (0, 0), (0, 0), (1, 0)]


def test_ordinal_codes_follow_the_given_order(spark):
    df = spark.createDataFrame([(1, "high"), (2, "low"), (3, None), (4, "other")], "id int, budget string")
    got = features.ordinal_encode(df, "budget", ["low", "medium", "high"], "code")
    assert rows(got, "code") == [(2,), (0,), (None,), (None,)]


def test_row_mean_and_weekend(spark):
    df = spark.createDataFrame([(1, 0.2, 0.4, 0), (2, 1.0, None, 5), (3, 0.5, 0.5, 6)],
                               "id int, temp double, atemp double, weekday int")
    got = features.weekend_flag(features.row_mean(df, ["temp", "atemp"], "mean"), "weekday")
    means, flags = zip(*rows(got, "mean", "is_weekend"))
    assert abs(means[0] - 0.3) < 1e-12 and means[1:] == (None, 0.5)
    assert flags == (1, 0, 1)


def test_categorical_mark_keeps_values(spark):
    df = spark.createDataFrame([(1, 4), (2, None)], "id int, season int")
    got = features.mark_categorical(df, ["season"])
    assert got.schema["season"].metadata == {"categorical": True}
    assert rows(got, "season") == [(4,), (None,)]

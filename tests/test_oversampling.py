"""Nearest neighbours, synthetic minority rows and the smoker study."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.compare import same_rows
from tests.conftest import data_root, duck

from scorelab.operators.neighbours import BoxTree, nearest_rows
from scorelab.operators.sampling import oversample_minority
from scorelab.plans import smoker


def brute(ids, x, k):
    """The k nearest of every row among all rows, smaller ids first."""
    out = {}
    for i in range(len(x)):
        d = np.zeros(len(x))
        for j in range(x.shape[1]):
            d += (x[i, j] - x[:, j]) ** 2
        d[i] = np.inf
        out[int(ids[i])] = ids[np.lexsort((ids, d))[:min(k, len(x) - 1)]].tolist()
    return out


def found(df):
    rows = df.orderBy(df.columns[0], "place").toPandas()
    return rows.groupby(df.columns[0]).neighbour.apply(list).to_dict()


def test_neighbours_of_smokers_equal_comparing_all(spark, sf001):
    rows = smoker.customers(spark, sf001).where("smoker and bmi is not null")
    feats = smoker.classifier_features(rows)
    local = rows.toPandas()
    assert found(nearest_rows(rows, "customer_id", feats)) == brute(
        local.customer_id.to_numpy(), local[feats].to_numpy(), 5)


def test_neighbours_among_copies_and_few_rows(spark):
    rng = np.random.default_rng(5)
    x = np.concatenate([np.zeros((300, 2)), rng.integers(0, 4, (200, 2)), rng.random((400, 2))])
    ids = rng.permutation(len(x))
    rows = spark.createDataFrame([(int(i), float(a), float(b)) for i, (a, b) in zip(ids, x)], "id long, a double, b double")
    assert found(nearest_rows(rows, "id", ["a", "b"])) == brute(ids, x, 5)
    assert found(nearest_rows(rows.where("id < 3"), "id", ["a", "b"])).keys() == {0, 1, 2}
    assert nearest_rows(rows.where("id < 1"), "id", ["a", "b"]).count() == 0
    assert nearest_rows(rows.limit(0), "id", ["a", "b"]).count() == 0


def test_rows_look_at_few_boxes():
    rng = np.random.default_rng(1)
    looked = []
    for n in (2_000, 20_000):
        x = rng.random((n, 2))
        tree = BoxTree(x, n // 64)
        box = tree.box_of(x)
        nodes = np.unique(box)
        tree.measure(nodes, *(np.array([f(x[box == b], axis=0) for b in nodes]) for f in (np.min, np.max)))
        looked.append(len(tree.within(x, np.full(n, 6 / (np.pi * n)))[0]) / n)
    assert looked[1] < 1.2 * looked[0] < 4


def test_synthetic_rows_balance_and_lie_between(spark, sf001):
    out = smoker.smoker_oversample_minority(spark, sf001).toPandas()
    assert (out.smoker.sum() * 2 == len(out)) and out.duplicated(["customer_id", "copy"]).sum() == 0
    feats = smoker.classifier_features(smoker.customers(spark, sf001))
    real, made = out[out["copy"] == 0].set_index("customer_id"), out[out["copy"] > 0]
    start, end = real.loc[made.customer_id, feats].to_numpy(), real.loc[made.neighbour, feats].to_numpy()
    way = (made[feats].to_numpy() - start) / np.where(end == start, np.nan, end - start)
    assert np.nanmin(way) >= 0 and np.nanmax(way) < 1
    assert np.nanmax(np.nanmax(way, axis=1) - np.nanmin(way, axis=1)) < 1e-6
    near = nearest_rows(smoker.fill_median(smoker.customers(spark, sf001), ["bmi"]).where("smoker"), "customer_id", feats)
    pairs = {(r.customer_id, r.neighbour) for r in near.collect()}
    assert {(a, b) for a, b in zip(made.customer_id, made.neighbour)} <= pairs
    assert made.customer_id.value_counts().agg(["max", "min"]).diff().abs().max() <= 1


def test_no_synthetic_rows_without_neighbours(spark):
    rows = spark.createDataFrame([(i, i == 0, float(i)) for i in range(5)], "id long, label boolean, x double")
    assert oversample_minority(rows, "label", "id", ["x"]).count() == 0
    assert oversample_minority(rows.limit(0), "label", "id", ["x"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roc_curve(spark, folder):
    data = os.path.join(data_root(), folder)
    if not os.path.isdir(data):
        pytest.skip(f"{folder} is not there")
    same_rows(smoker.smoker_roc_curve(spark, data), duck(data).execute(smoker.ROC_CURVE_SQL).fetchall(),
              ["threshold", "tp", "fp", "tpr", "fpr", "auc"])


def test_training_sees_no_test_rows(spark, sf001, tmp_path):
    """Other values in the test rows change neither the model nor what was added."""
    row = smoker.smoker_model_training(spark, sf001, out_dir=str(tmp_path / "a")).first()
    assert row.n_train == (row.n_train + row.n_test) * 4 // 5
    assert row.n_added == row.n_train - 2 * row.n_train_smokers
    assert row.auc > 0.6 and 0 < row.precision <= 1 and 0 < row.recall <= 1
    test = spark.read.parquet(str(tmp_path / "a" / "test_predictions")).select("customer_id", F.lit(True).alias("held"))
    raw = smoker.customers(spark, sf001).join(test, "customer_id", "left")
    changed = raw.withColumns({"bmi": F.expr("if(held, 0.99, bmi)"), "smoker": F.expr("if(held, not smoker, smoker)")})
    changed.drop("held").write.parquet(str(tmp_path / "customer_scores.parquet"))
    other = smoker.smoker_model_training(spark, str(tmp_path), out_dir=str(tmp_path / "b")).first()
    assert other[:3] == row[:3]
    from pyspark.ml import PipelineModel
    weights = [PipelineModel.load(str(tmp_path / x / "model")).stages[-1].coefficients.toArray() for x in "ab"]
    assert np.allclose(*weights, atol=1e-6)

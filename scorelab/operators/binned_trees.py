"""Random forests on binned rows, grown one level of all trees at a time.

The features of a row become bin numbers of one byte each, and many rows are packed
into one.  Every task takes some trees and one pack, sends the rows down the trees as
far as they have grown, and adds up weights and targets by node, feature and bin.
Spark brings the sums of a tree together, and the best cut of each of its nodes is
found there.  Only these cuts pass through the driver, never rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelab.operators.cleaning import q
from scorelab.session import materialize, ship_package, shuffle_cleanup

PACK_CELLS = 8 << 20  # values in one pack of rows
BLOCK = 1 << 17  # rows sent down a tree at once, few enough for a core's cache
#: How often a row is drawn for a tree (Poisson with mean 1), by a random 16-bit number.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(8)]),
                        np.arange(1 << 16) / (1 << 16), "right").astype(np.uint8)


def bin_edges(df: DataFrame, features: Sequence[str], bins: int) -> list[np.ndarray]:
    """Upper edges of up to ``bins`` bins for each feature, at its quantiles over all rows."""
    found = df.approxQuantile(list(features), [i / bins for i in range(bins)], 0.1 / bins)
    return [np.unique(edges)[:bins - 1] for edges in found]


def bin_numbers(edges: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> np.ndarray:
    """Bin numbers by feature and row."""
    return np.stack([np.searchsorted(e, v).astype(np.uint8) for e, v in zip(edges, values)])


def leaves(feature: np.ndarray, cut: np.ndarray, codes: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches in a tree at the given depth, counted from the left.

    A node that isn't split sends all rows to its left child.
    """
    flat, rows = codes.ravel(), np.arange(codes.shape[1])
    start, node = feature.astype(np.int64) * codes.shape[1], np.zeros(codes.shape[1], np.int64)
    for level in range(depth):
        at = node + ((1 << level) - 1)
        node = 2 * node + (flat.take(start.take(at) + rows) > cut.take(at))
    return node


def node_sums(feature: np.ndarray, cut: np.ndarray, codes: np.ndarray, y: np.ndarray, drawn: np.ndarray,
              depth: int, bins: int) -> np.ndarray:
    """Weights and weighted targets of the drawn rows, by feature, node and bin."""
    size = bins << depth
    sums = np.zeros((2, len(codes), size))
    for at in range(0, len(y), BLOCK):
        rows = np.flatnonzero(drawn[at:at + BLOCK])
        own = codes[:, at:at + BLOCK].take(rows, axis=1)
        weight = drawn[at:at + BLOCK].take(rows).astype(float)
        target = weight * y[at:at + BLOCK].take(rows)
        base = leaves(feature, cut, own, depth) * bins
        for f, code in enumerate(own):
            place = base + code
            sums[0, f] += np.bincount(place, weight, size)
            sums[1, f] += np.bincount(place, target, size)
    return sums.reshape(2, len(codes), 1 << depth, bins)


def best_cuts(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and last left bin of each node's best cut, and the mean targets left and right of it."""
    (n, total), nodes = np.cumsum(sums, axis=3), np.arange(sums.shape[2])
    all_n, all_total = n[0, :, -1], total[0, :, -1]
    right_n, right = all_n[:, None] - n, all_total[:, None] - total
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((n > 0) & (right_n > 0), total ** 2 / n + right ** 2 / right_n, -np.inf)
        gain = gain.transpose(1, 0, 2).reshape(len(nodes), -1)
        best = gain.argmax(axis=1)
        whole = all_total ** 2 / all_n
        split = gain[nodes, best] > whole * (1 + 1e-12)
        feature, cut = np.divmod(best, sums.shape[3])
        means = np.stack([total[feature, nodes, cut] / n[feature, nodes, cut],
                          right[feature, nodes, cut] / right_n[feature, nodes, cut]], axis=1)
        means = np.where(split[:, None], means, (all_total / all_n)[:, None])
    return np.where(split, feature, 0).astype(np.uint8), np.where(split, cut, 255).astype(np.uint8), means


class BinnedForest:
    """A fitted forest: bin edges of the features, cuts of all trees level by level, and leaf means."""

    def __init__(self, features: Sequence[str], edges: list[np.ndarray], feature: np.ndarray, cut: np.ndarray,
                 value: np.ndarray, prediction: str):
        self.features, self.edges, self.prediction = list(features), edges, prediction
        self.feature, self.cut, self.value = feature, cut, value

    def scores(self, values: Sequence[np.ndarray]) -> np.ndarray:
        """The mean over all trees, for values by feature and row."""
        codes, depth = bin_numbers(self.edges, values), int(self.value.shape[1]).bit_length() - 1
        return sum(value.take(leaves(feature, cut, codes, depth))
                   for feature, cut, value in zip(self.feature, self.cut, self.value)) / len(self.value)

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the forest's predictions."""
        ship_package(df.sparkSession)
        sent = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def score(*values: pd.Series) -> pd.Series:
            return pd.Series(sent.value.scores([v.to_numpy() for v in values]))
        return df.withColumn(self.prediction, score(*[q(f).cast("double") for f in self.features]))


def _packs(df: DataFrame, features: Sequence[str], target: str, edges: list[np.ndarray], rows: int) -> DataFrame:
    """Bin numbers and targets of up to ``rows`` rows in each row, written in files of one pack or so."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, ys, held = [], [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"codes": [np.concatenate(codes, axis=1).tobytes()],
                                               "y": [np.concatenate(ys).tobytes()]})
        for batch in batches:
            *values, y = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            if held and held + len(y) > rows:
                yield packed()
                codes, ys, held = [], [], 0
            codes.append(bin_numbers(edges, values))
            ys.append(y)
            held += len(y)
        if held:
            yield packed()
    return df.select(*[q(c).cast("double") for c in [*features, target]]).mapInArrow(pack, "codes binary, y binary")


def binned_forest_fit(df: DataFrame, features: Sequence[str], target: str, trees: int = 200, seed: int = 42,
                      max_depth: int = 10, max_bins: int = 32, prediction: str = "prediction") -> BinnedForest:
    """Random-forest regression where every split may consider all features.

    Each tree learns from rows drawn with replacement.  The work of a level is dealt over the
    cluster by packs of rows and by trees, so all cores take part however few packs there are.
    """
    spark, features = df.sparkSession, list(features)
    ship_package(spark)
    edges = bin_edges(df, features, max_bins)
    n, mean = df.agg(F.count(F.lit(1)), F.avg(q(target))).first()
    rows = PACK_CELLS // len(features)
    files = math.ceil(n / rows)
    centred = df.withColumn(target, q(target) - F.lit(mean))
    packs = materialize(_packs(centred.repartition(files), features, target, edges, rows)
                        .withColumn("pack", F.monotonically_increasing_id()), "forest_packs", spread=False)
    shares = min(trees, math.ceil(spark.sparkContext.defaultParallelism / files))
    feature, cut = np.zeros((2, trees, (1 << max_depth) - 1), np.uint8)
    value = np.zeros((trees, 1 << max_depth))
    for depth in range(max_depth):
        grown = spark.sparkContext.broadcast((feature, cut))
        sums = reduce(DataFrame.union, [
            packs.mapInArrow(_sums_of_trees(grown, range(share, trees, shares), len(features), depth, max_bins, seed),
                             "tree int, sums binary") for share in range(shares)])
        cuts = sums.groupBy("tree").applyInArrow(_cuts_of_tree(len(features), depth, max_bins),
                                                 "tree int, feature binary, cut binary, means binary")
        with shuffle_cleanup(spark):
            found = cuts.collect()
        level = slice((1 << depth) - 1, (2 << depth) - 1)
        for r in found:
            feature[r.tree, level], cut[r.tree, level] = np.frombuffer(r.feature, np.uint8), np.frombuffer(r.cut, np.uint8)
            if depth == max_depth - 1:
                value[r.tree] = np.frombuffer(r.means) + mean
        grown.unpersist()
    return BinnedForest(features, edges, feature, cut, value, prediction)


def _sums_of_trees(grown, trees: range, k: int, depth: int, bins: int, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature, cut = grown.value
        for batch in batches:
            for r in batch.to_pylist():
                codes, y = np.frombuffer(r["codes"], np.uint8).reshape(k, -1), np.frombuffer(r["y"])
                for tree in trees:
                    random = np.random.default_rng([seed, tree, r["pack"]])
                    drawn = DRAWS.take(random.integers(0, 1 << 16, len(y), np.uint16))
                    sums = node_sums(feature[tree], cut[tree], codes, y, drawn, depth, bins)
                    yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([sums.tobytes()])],
                                                     ["tree", "sums"])
    return run


def _cuts_of_tree(k: int, depth: int, bins: int) -> Callable:
    def run(parts: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s.as_buffer()) for s in parts.column("sums"))
        feature, cut, means = best_cuts(sums.reshape(2, k, 1 << depth, bins))
        return pa.table({"tree": parts.column("tree")[:1], "feature": [feature.tobytes()], "cut": [cut.tobytes()],
                         "means": [means.tobytes()]})
    return run

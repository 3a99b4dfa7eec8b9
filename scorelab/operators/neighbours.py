"""Exact nearest neighbours among the rows of a table.

A tree of cuts, fitted to a bounded sample, deals the rows out to small boxes.
Each row first looks in its own box, then in every other box that lies within
the distance found there.  The sample only affects how even the boxes are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelab.operators.cleaning import q
from scorelab.session import materialize, ship_package

ROWS_IN_BOX = 64
MOST_BOXES = 1 << 15
NO_ID = np.iinfo(np.int64).max
_FOUND = "v long, near array<struct<d: double, id: long>>"


class BoxTree:
    """Cuts of space at medians, alternating between its widest sides."""

    def __init__(self, sample: np.ndarray, boxes: int):
        self.dim, self.cut, self.children = [], [], []
        self._grow(sample, max(1, len(sample) // boxes))
        self.dim, self.cut = np.array(self.dim), np.array(self.cut)
        self.children = np.array(self.children)

    def _grow(self, rows: np.ndarray, size: int) -> int:
        node = len(self.dim)
        self.dim.append(-1)
        self.cut.append(0.0)
        self.children.append((node, node))
        sides = rows.max(axis=0) - rows.min(axis=0) if len(rows) > size else np.zeros(1)
        if sides.max() > 0:
            dim = int(sides.argmax())
            values = np.unique(rows[:, dim])
            cut = min(np.median(rows[:, dim]), values[-2])  # something is left on both sides
            low = rows[:, dim] <= cut
            self.dim[node], self.cut[node] = dim, cut
            self.children[node] = (self._grow(rows[low], size), self._grow(rows[~low], size))
        return node

    def box_of(self, rows: np.ndarray) -> np.ndarray:
        """The node of the box that holds each row."""
        node, inner = np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(inner := inner[self.dim[node[inner]] >= 0]):
            at = node[inner]
            node[inner] = self.children[at, (rows[inner, self.dim[at]] > self.cut[at]).astype(int)]
        return node

    def measure(self, boxes: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Tell the tree the true extent of the rows in each box."""
        self.low, self.high = (np.full((len(self.dim), low.shape[1]), x) for x in (np.inf, -np.inf))
        self.low[boxes], self.high[boxes] = low, high
        for node in reversed(range(len(self.dim))):
            if self.dim[node] >= 0:
                self.low[node] = self.low[self.children[node]].min(axis=0)
                self.high[node] = self.high[self.children[node]].max(axis=0)

    def within(self, rows: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (row, box) where the box lies within reach, the row's own box too."""
        pairs, todo = [], [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            x = rows[at]
            gap = np.maximum(np.maximum(self.low[node] - x, x - self.high[node]), 0)
            at = at[(gap ** 2).sum(axis=1) <= reach[at] * (1 + 1e-9)]
            if len(at) and self.dim[node] >= 0:
                todo += [(int(child), at) for child in self.children[node]]
            elif len(at):
                pairs.append((at, np.full(len(at), node)))
        pairs.append((np.zeros(0, np.int64), np.zeros(0, np.int64)))
        return tuple(map(np.concatenate, zip(*pairs)))


def _matrix(column, dtype, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype).reshape(-1, width)


def _nearest(x: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and ids of the ``k`` nearest to each of ``x``; ``rows`` come by smallest id."""
    out = []
    for i in range(0, len(x), 1024):
        part = x[i:i + 1024]
        d = np.zeros((len(part), len(rows)))
        for j in range(x.shape[1]):
            d += (part[:, j, None] - rows[None, :, j]) ** 2
        at = np.argsort(d, axis=1, kind="stable")[:, :k]
        found = ids[at].reshape(len(part), -1)
        d = np.where(found == NO_ID, np.inf, np.repeat(np.take_along_axis(d, at, 1), ids.shape[1], axis=1))
        best = np.lexsort((found, d), axis=1)[:, :k]
        out.append((np.take_along_axis(d, best, 1), np.take_along_axis(found, best, 1)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _lists(d: np.ndarray, ids: np.ndarray) -> pa.Array:
    known = ids < NO_ID
    ends = np.concatenate([[0], np.cumsum(known.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(d[known]), pa.array(ids[known])], ["d", "id"]))


def nearest_rows(df: DataFrame, key: str, features: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` nearest other rows of every row, by Euclidean distance.

    ``key`` is a unique whole number and no feature is null.  Of equally near rows, those of smaller key
    come first.  Returns key, neighbour, place (1 to k) and distance; fewer
    neighbours if the table has fewer rows.

    Rows with equal features are searched once.  Boxes hold about 64 different rows
    each in a table of up to two million; beyond that they grow.
    """
    spark, width, most = df.sparkSession, len(features), k + 1
    ship_package(spark)
    rows = df.select(q(key).cast("long").alias("id"), F.array(*(q(c).cast("double") + 0.0 for c in features)).alias("x"))
    rows = materialize(rows.withColumn("v", F.min("id").over(Window.partitionBy("x"))), "neighbours")
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    points = rows.withColumn("n", first).where(F.col("n") <= most).groupBy("v").agg(
        F.first("x").alias("x"), F.sort_array(F.collect_list("id")).alias("ids"))
    total = rows.where("id = v").count()
    boxes = min(MOST_BOXES, max(1, total // ROWS_IN_BOX))
    share = min(1.0, 8 * boxes / max(total, 1))
    sample = rows.where("id = v").where(F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < int(share * (1 << 20))).select("x").toArrow()
    tree = BoxTree(_matrix(sample.column("x"), float, width) if sample.num_rows else np.zeros((1, width)), boxes)

    def settle(batches):
        for batch in batches:
            box = tree.box_of(_matrix(batch.column("x"), float, width))
            yield batch.append_column("box", pa.array(box))

    points = materialize(points.mapInArrow(settle, "v long, x array<double>, ids array<long>, box long"), "neighbours", spread=False)
    sides = points.groupBy("box").agg(*(f(F.col("x")[i]).alias(f"{n}{i}") for n, f in (("low", F.min), ("high", F.max))
                                        for i in range(width))).toArrow()  # one row for each box
    tree.measure(sides.column("box").to_numpy(), *(np.column_stack([sides.column(f"{n}{i}") for i in range(width)])
                                                   for n in ("low", "high")))

    def search(visitors: pa.Table, points: pa.Table) -> pa.Table:
        points = points.sort_by("v")
        lists = points.column("ids").combine_chunks()
        ids = np.full((len(lists), most), NO_ID)
        length = np.diff(lists.offsets.to_numpy())
        ids[np.arange(most) < length[:, None]] = lists.flatten().to_numpy()
        d, found = _nearest(_matrix(visitors.column("x"), float, width), _matrix(points.column("x"), float, width), ids, most)
        return pa.table({"v": visitors.column("v"), "near": _lists(d, found)})

    def visits(batches):
        for batch in batches:
            x, near = _matrix(batch.column("x"), float, width), batch.column("near")
            ends, d = near.offsets.to_numpy(), near.values.field("d").to_numpy()
            reach = np.where(np.diff(ends) == most, d[ends[1:] - 1], np.inf)
            at, box = tree.within(x, reach)
            other = box != batch.column("box").to_numpy()[at]
            take = pa.array(at[other])
            yield pa.RecordBatch.from_arrays([batch.column("v").take(take), batch.column("x").take(take), pa.array(box[other])],
                                             ["v", "x", "box"])

    home = materialize(points.groupBy("box").applyInArrow(lambda t: search(t, t), _FOUND), "neighbours", spread=False)
    away = (home.join(points, "v").select("v", "x", "near", "box").mapInArrow(visits, "v long, x array<double>, box long")
            .groupBy("box").cogroup(points.groupBy("box"))
            .applyInArrow(lambda a, b: search(a, b) if a.num_rows else pa.table({"v": pa.array([], pa.int64()), "near": _lists(
                np.zeros((0, 1)), np.zeros((0, 1), np.int64))}), _FOUND))
    near = home.unionByName(away).groupBy("v").agg(F.expr(f"slice(array_sort(flatten(collect_list(near))), 1, {most})").alias("near"))
    return (rows.join(near, "v")
            .select("id", F.posexplode(F.expr(f"slice(filter(near, n -> n.id != id), 1, {k})")).alias("at", "n"))
            .select(F.col("id").alias(key), F.col("n.id").alias("neighbour"), (F.col("at") + 1).alias("place"),
                    F.sqrt("n.d").alias("distance")))

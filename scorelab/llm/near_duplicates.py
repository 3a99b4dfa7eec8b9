"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document is the set of its word shingles.  Its signature has 64 one-byte
MinHash symbols; two documents of similarity s differ in about 64 (1 - s) of
them.  Pairs of signatures within that distance, and four deviations more, are
all found without comparing all pairs: with more than half as many chunks as
errors, one chunk of such a pair has at most one error, and listing each chunk
once with each of its symbols left out makes the two documents meet under an
equal key.  Documents that meet are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.llm import kept, textarrays
from scorelab.llm.components import connected_components
from scorelab.session import filtered_joins, materialize, ship_package
from scorelab.sources.tables import read_table

SYMBOLS = 64

_U = np.uint64
_SEEDS = np.random.RandomState(11).randint(1, 1 << 62, SYMBOLS).astype(_U) * _U(2) + _U(1)
_PLACES = np.random.RandomState(13).randint(1, 1 << 62, 64).astype(_U) * _U(2) + _U(1)
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, or of the one shorter run."""
    if not len(words):
        return words
    k = min(length, len(words))
    total = np.full(len(words) - k + 1, k, _U)
    for i in range(k):
        total += words[i:len(words) - k + 1 + i] * _PLACES[i]
    total = np.sort(textarrays.mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(SYMBOLS, np.iinfo(_U).max, _U)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[i:i + 4096] * _SEEDS[:, None]).min(1), out=least)
    return (textarrays.mix(least) & _U(255)).astype(np.uint8)


def _shingles(batches: Iterator[pa.RecordBatch], length: int):
    """For each slice of rows: their ids and their shingle sets."""
    kept.clear()
    for batch in batches:
        data, offsets = textarrays.utf8_column(batch.column("text"))
        for i, j in textarrays.row_groups(offsets, textarrays.PIECE * 4):
            words, first = textarrays.word_hashes(data[offsets[i]:offsets[j]],
                                                  offsets[i:j + 1] - offsets[i], _WORD)
            yield (batch.column("doc_id").slice(i, j - i),
                   [shingle_set(words[a:b], length) for a, b in zip(first[:-1], first[1:])])


def signatures(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, set_a, set_b (together a 128-bit hash of the set) and sig."""
    def run(batches):
        for ids, sets in _shingles(batches, length):
            full = [_signature(s).tobytes() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=_U) for s in sets], _U).view(np.int64)),
                pa.array(np.array([textarrays.mix(s + _U(1)).sum(dtype=_U) for s in sets],
                                  _U).view(np.int64)),
                pa.array(full, pa.binary())], ["doc_id", "n_shingles", "set_a", "set_b", "sig"])
    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, sig binary")


def _chunk_keys(chunks: int):
    """A function for mapInArrow: each signature under each chunk with each symbol left out."""
    parts = np.array_split(np.arange(SYMBOLS), chunks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sig = np.frombuffer(b"".join(batch.column("sig").to_pylist()), np.uint8)
            sig = sig.reshape(batch.num_rows, SYMBOLS)
            ids = batch.column("doc_id").to_numpy()
            for at in range(0, len(ids), 1024):
                here = sig[at:at + 1024].astype(_U)
                keys = []
                for part in parts:
                    for left_out in part:
                        key = np.full(len(here), left_out, _U)
                        for i in part[part != left_out]:
                            key = key * _PLACES[0] + here[:, i]
                        keys.append(key)
                keys = np.stack(keys, 1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(ids[at:at + 1024], keys.shape[1]))],
                    ["key", "doc_id"])
    return run


def _chunks_for(similarity: float) -> int:
    """Chunks that leave one error in one of them, for all but about 1 in 10,000 pairs."""
    differ = SYMBOLS * (1 - similarity)
    errors = int(differ + 4 * (differ * similarity) ** 0.5)
    return min(SYMBOLS // 2, errors // 2 + 1)


def _candidates(classes: DataFrame, chunks: int) -> DataFrame:
    """doc_id and leaders: of every key that it shares with others, the smallest document.

    Two documents that meet under a key have that key's leader in common.  A
    document has as many leaders as keys at most, however common its text is.
    """
    keys = classes.select("doc_id", "sig").mapInArrow(_chunk_keys(chunks), "key long, doc_id long")
    same = Window.partitionBy("key")
    return (keys.select("doc_id", F.min("doc_id").over(same).alias("leader"), F.max("doc_id").over(same).alias("last"))
            .where("leader < last").groupBy("doc_id").agg(F.collect_set("leader").alias("leaders")))


def _similar_sets(sets: list[np.ndarray], other: list[np.ndarray] | None,
                  percent: int) -> np.ndarray:
    """Which sets (rows) share ``percent`` of their union with which others (columns).

    Counts shared members by matrix products over 4,096 members at a time;
    members of one set only can't be shared and are left out.
    """
    both = sets if other is None else sets + other
    sizes = np.array([len(s) for s in both])
    members, inverse, often = np.unique(np.concatenate(both), return_inverse=True,
                                        return_counts=True)
    place = np.cumsum(often > 1) - 1
    keep = often[inverse] > 1
    row, column = np.repeat(np.arange(len(both)), sizes)[keep], place[inverse[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    n = len(sets)
    common = np.zeros((n, len(both) - (0 if other is None else n)), np.float32)
    for at in range(0, int(place[-1]) + 1, 4096):
        i, j = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(both), 4096), np.float32)
        part[row[i:j], column[i:j] - at] = 1
        common += part[:n] @ (part if other is None else part[n:]).T
    union = sizes[:n, None] + sizes[None, -common.shape[1]:] - common
    return 100 * common >= percent * union


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple]:
    """Few of the links of a block that connect all that the block's links connect."""
    links: list[tuple] = []
    row_left = np.ones(len(rows), bool)
    column_left = np.ones(len(columns), bool)
    for start in range(len(rows)):
        todo = [start] if row_left[start] else []
        row_left[start] = False
        while todo:
            i = todo.pop()
            for j in np.flatnonzero(linked[i] & column_left):
                column_left[j] = False
                links.append((rows[i], columns[j]))
                new = np.flatnonzero(linked[:, j] & row_left)
                row_left[new] = False
                links.extend((rows[k], columns[j]) for k in new)
                todo.extend(new)
    return links


def _confirm(docs: DataFrame, candidates: DataFrame, length: int, percent: int,
             block: int) -> DataFrame:
    """Links between documents that share a leader, confirmed on their full shingle sets.

    The documents of a leader are compared in blocks of about ``block`` rows,
    so a large group of near copies is spread over many tasks, and each pair of
    blocks returns no more links than it has documents.  Texts without a leader
    are dropped before the shuffle.
    """
    def sets(batches):
        for batch in batches:
            leaders = batch.column("leaders")
            at = 0
            for ids, full in _shingles([batch], length):
                yield pa.RecordBatch.from_arrays(
                    [ids, leaders.slice(at, len(ids)),
                     pa.array([s.view(np.int64) for s in full], pa.list_(pa.int64()))],
                    ["doc_id", "leaders", "shingles"])
                at += len(ids)

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        mine = group.column("block").to_numpy()
        full = [np.asarray(s.values) for s in group.column("shingles").combine_chunks()]
        if group.column("i")[0].as_py() == group.column("j")[0].as_py():
            found = spanning_links(_similar_sets(full, None, percent), ids, ids)
        else:
            left = mine == group.column("i")[0].as_py()
            found = spanning_links(
                _similar_sets([s for s, x in zip(full, left) if x],
                              [s for s, x in zip(full, left) if not x], percent),
                ids[left], ids[~left]) if left.any() and not left.all() else []
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = materialize(candidates.select(F.explode("leaders").alias("leader"))
                         .groupBy("leader").count()
                         .select("leader", F.ceil(F.col("count") / block).cast("int").alias("blocks")),
                         "near_duplicates", spread=False)
    full = (docs.join(candidates.where("size(leaders) > 0"), "doc_id")
            .mapInArrow(sets, "doc_id long, leaders array<long>, shingles array<long>")
            .select("doc_id", "shingles", F.explode("leaders").alias("leader"))
            .join(blocks, "leader")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("leader", "doc_id", "shingles", "block", F.least("block", "other").alias("i"),
                    F.greatest("block", "other").alias("j")))
    with filtered_joins(docs.sparkSession, candidates.count()):
        return materialize(full.groupBy("leader", "i", "j").applyInArrow(compare, "a long, b long"),
                           "near_duplicates", spread=False)


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80,
                    block: int = 2000) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` has doc_id and text; other columns are ignored.  Two documents are
    linked when their sets of distinct ``length``-word shingles share at least
    ``percent`` per cent of their union; words are runs without ASCII white
    space, A-Z count as a-z.  A text of fewer words is one shingle.  Null and
    empty texts have no shingles and are linked with nothing.  Rows that repeat
    a doc_id count as one document with the links of all of them.  Rows without
    a doc_id are linked with nothing; they are kept, with a null component.

    Returns for each row doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether that is the document itself).

    Texts with the same set are collapsed first, so thousands of exact copies
    cost one comparison.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(signatures(docs, length), "near_duplicates", spread=False)
    same = ["set_a", "set_b", "n_shingles"]
    classes = materialize(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                          .agg(F.min("doc_id").alias("doc_id"), F.first("sig").alias("sig")),
                          "near_duplicates", spread=False)
    candidates = materialize(_candidates(classes, _chunks_for(percent / 100)),
                             "near_duplicates", spread=False)
    links = _confirm(docs, candidates, length, percent, block)
    copies = (signed.join(classes.select(*same, F.col("doc_id").alias("b")), same)
              .select(F.col("doc_id").alias("a"), "b"))
    found = connected_components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: 3-word shingles, 85 per cent in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), length=3, percent=85)

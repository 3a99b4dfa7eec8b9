"""Removal of passages that were copied from earlier documents.

Seeds are word sequences picked from every window by winnowing, so two equal
windows always share one.  Documents meet on their seeds; each seed is extended
both ways as far as any window reaches that picked it, and what is equal to
earlier text over a whole window goes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import textarrays
from scorelab.llm.repeated_text import sliding_minimum
from scorelab.session import materialize, ship_package
from scorelab.sources.tables import read_table

_U = np.uint64
_HIGH = _U(0xFFFFFFFF00000000)
_LOW = _U(0xFFFFFFFF)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False

KEY = ["doc_id", "version"]


def _words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of rows: the first row, hashes of all words, and each row's first word."""
    data, offsets = textarrays.utf8_column(batch.column("text"))
    for i, j in textarrays.row_groups(offsets, 1 << 22):
        part = data[offsets[i]:offsets[j]]
        starts, ends, first = textarrays.word_spans(part, offsets[i:j + 1] - offsets[i], _IS_WORD)
        yield i, textarrays.hash_spans(part, starts, ends), first


def _seeds(width: int, seed: int):
    """A function for mapInArrow: every seed with the windows that picked it.

    A window picks its ``seed`` consecutive words of smallest hash.  Neighbouring
    windows that pick the same ones are one row; ``content`` is a hash of all
    words that they cover.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for base, words, first in _words(batch):
                n = len(words) - width + 1
                if n < 1:
                    continue
                sums = textarrays.sequence_hash(words)
                at = np.arange(len(words) - seed + 1)
                grams = textarrays.span_hashes(sums, at, at + seed)
                picked = (sliding_minimum((grams & _HIGH) | at.astype(_U), width - seed + 1) & _LOW).astype(np.int64)
                row = np.repeat(np.arange(len(first) - 1), np.diff(first))
                inside = row[:n] == row[width - 1:]
                new = np.ones(n + 1, bool)
                new[1:-1] = (picked[1:] != picked[:-1]) | (row[1:n] != row[:n - 1]) | (inside[1:] != inside[:-1])
                cuts = np.flatnonzero(new)
                start, end = cuts[:-1], cuts[1:]
                start, end = start[inside[start]], end[inside[start]]
                owner = pa.array(row[start] + base)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[picked[start]].view(np.int64)),
                     pa.array(textarrays.span_hashes(sums, start, end + width - 1).view(np.int64)),
                     *(batch.column(c).take(owner) for c in KEY),
                     pa.array((start - first[row[start]]).astype(np.int32)),
                     pa.array((end - start).astype(np.int32))],
                    ["seed", "content", *KEY, "start", "windows"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is repeated as a whole, and what has to be compared window by window.

    Rows come sorted by seed, content and place.  A row that follows its equal from
    another place is a repeat.  The first of several contents of one seed may be equal in part.  At
    the edges of a batch the neighbours are unknown; comparing these rows too is
    always right.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {c: batch.column(c).to_numpy() for c in ("seed", "content", *KEY, "start")}
        twice = np.zeros(batch.num_rows, bool)  # rows of documents that the table holds twice
        twice[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns.values()])
        batch = batch.filter(pa.array(~twice))
        seed, content = columns["seed"][~twice], columns["content"][~twice]
        first = np.ones(len(seed), bool)
        first[1:] = (seed[1:] != seed[:-1]) | (content[1:] != content[:-1])
        at = np.flatnonzero(first)
        shared = np.ones(len(at) + 1, bool)
        shared[1:-1] = seed[at[1:]] == seed[at[:-1]]
        keep = ~first
        keep[at] = shared[1:] | shared[:-1]
        yield batch.select([*KEY, "start", "windows"]).append_column("whole", pa.array(~first)).filter(pa.array(keep))


def _single_windows(width: int):
    """A function for mapInArrow: hash and place of every window in the listed spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans")
            lists, inner = spans.offsets.to_numpy(), spans.values
            begin, count = inner.field("start").to_numpy(), inner.field("windows").to_numpy()
            for base, words, first in _words(batch):
                sums = textarrays.sequence_hash(words)
                lo, hi = lists[base], lists[base + len(first) - 1]
                row = np.repeat(np.arange(len(first) - 1), np.diff(lists[base:base + len(first)]))
                n = count[lo:hi].astype(np.int64)
                row, place = np.repeat(row, n), np.repeat(begin[lo:hi], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = first[row] + place
                owner = pa.array(row + base)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(textarrays.span_hashes(sums, at, at + width).view(np.int64)),
                     *(batch.column(c).take(owner) for c in KEY), pa.array(place.astype(np.int32))],
                    ["content", *KEY, "start"])
    return run


def _cut(width: int):
    """A function for mapInArrow: each text without the words of its repeated windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans")):
                words = (text.as_py() or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if spans.is_valid:
                    again = np.zeros(len(words), bool)
                    start, windows, kind = (spans.values.field(c).to_numpy(zero_copy_only=False)
                                            for c in ("start", "windows", "first"))
                    for a, n in zip(start[~kind].tolist(), windows[~kind].tolist()):
                        again[a:a + n] = True
                    again[start[kind]] = False
                    at = np.flatnonzero(again)
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + width, -1)
                keep = np.cumsum(gone)[:-1] == 0
                sizes.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join(compress(words, keep.tolist()) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])
    return run


def without_copied_passages(docs: DataFrame, width: int = 20, seed: int = 6) -> DataFrame:
    """Texts without the passages that occur earlier in the corpus.

    ``docs`` has doc_id and text; other columns are ignored.  Words are what stands
    between ASCII white space.  Every word goes that is inside ``width`` consecutive
    words which also start earlier: in a document of smaller doc_id, or further
    ahead in the same one.  Passages are judged on the texts as given.  Null is an
    empty text.  Documents without an id come last; those that share an id are
    ordered by a hash of their text, and rows that repeat id and text are one
    document, each with the same result.

    Returns for each row doc_id, text (the words that are left, with one space
    between them), n_words (before) and n_removed.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    docs = docs.select("id", F.coalesce("id", F.lit((1 << 63) - 1)).alias("doc_id"),
                       F.xxhash64("text").alias("version"), "text")
    place = "doc_id long, version long, start int"
    order = ["seed", "content", *KEY, "start"]
    # Ranges of the whole order: even one seed or passage of very many copies is dealt over tasks.
    found = materialize(
        docs.select(*KEY, "text").mapInArrow(_seeds(width, seed), f"seed long, content long, {place}, windows int")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_compare, f"{place}, windows int, whole boolean"), "copied_passages", spread=False)
    listed = found.where("not whole").groupBy(KEY).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    first = (docs.select(*KEY, "text").join(listed, KEY).select(*KEY, "text", "spans")
             .mapInArrow(_single_windows(width), f"content long, {place}")
             .groupBy("content").agg(F.min(F.struct(*KEY, "start")).alias("at")).select("at.*"))
    spans = (found.select(*KEY, "start", "windows", F.lit(False).alias("first"))
             .unionByName(first.select("*", F.lit(1).alias("windows"), F.lit(True).alias("first")))
             .groupBy(KEY).agg(F.collect_list(F.struct("start", "windows", "first")).alias("spans")))
    return (docs.join(materialize(spans, "copied_passages", spread=False), KEY, "left")
            .select(F.col("id").alias("doc_id"), "text", "spans")
            .mapInArrow(_cut(width), "doc_id long, text string, n_words long, n_removed long"))


def documents_without_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without passages of 20 words and more copied from earlier documents."""
    return without_copied_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

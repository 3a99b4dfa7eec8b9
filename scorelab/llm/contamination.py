"""Documents that hold passages of a benchmark, found with suffix arrays.

The words of the documents are the text that is indexed.  Each task sorts the
suffixes of its shard, a few hundred thousand words at a time, by their first
``window`` words and looks up every suffix of the benchmark by binary search.
Only suffixes that begin like some benchmark suffix are sorted at all; the
others can't match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelab.llm import textarrays
from scorelab.llm.rows import packed, unpacked
from scorelab.session import materialize, ship_package
from scorelab.sources.tables import read_table

SHARD = 1 << 18  # suffixes sorted at once
FIRST = 4  # words by which suffixes are picked before sorting

_U = np.uint64
_WORD = np.zeros(256, bool)  # digits, letters and everything outside ASCII
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


class Windows:
    """The distinct windows of some benchmark items, as bounds for binary search."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        data, offsets = textarrays.utf8_column(pa.array([text for _, text in items], pa.string()))
        words, first = textarrays.word_hashes(data, offsets, _WORD)
        rows, owners, lengths = [], [], []
        for (item_id, _), a, b in zip(items, first[:-1], first[1:]):
            size = min(window, b - a)
            for at in range(a, b - size + 1 if size else a):
                rows.append(np.pad(words[at:at + size], (0, window - size)))
                owners.append(item_id)
                lengths.append(size)
        rows = np.array(rows, _U).reshape(-1, window)
        both = np.column_stack([rows, np.array(lengths, _U)])
        both, inverse = np.unique(both, axis=0, return_inverse=True)
        order = np.argsort(inverse.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]  # the items of window i start at owner_at[i]
        self.owner_at = np.searchsorted(inverse.ravel()[order], np.arange(len(both) + 1))
        self.lengths = both[:, -1].astype(np.int64)
        low, high = both[:, :-1].copy(), both[:, :-1].copy()
        high[np.arange(window) >= self.lengths[:, None]] = np.iinfo(_U).max
        self.window, self.low, self.high = window, text_keys(low), text_keys(high)
        self.begins = {}  # by length: how windows of that many words or more begin
        starts = np.minimum(self.lengths, FIRST)
        for size in np.unique(starts).tolist():
            grams = [textarrays.gram_hashes(row[:size], size)[0] for row in low[starts == size]]
            grams = np.unique(np.array(grams, _U))
            seen = np.zeros(1 << 20, bool)
            seen[grams >> _U(44)] = True
            self.begins[size] = grams, seen


def text_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of words as byte strings, which sort as the rows do."""
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{rows.shape[1] * 8}").ravel()


def candidates(words: np.ndarray, windows: Windows) -> np.ndarray:
    """Places whose suffixes begin like a window."""
    keep = np.zeros(len(words), bool)
    for size, (grams, seen) in windows.begins.items():
        hashes = textarrays.gram_hashes(words, size)
        at = np.flatnonzero(seen[hashes >> _U(44)])
        found = np.minimum(np.searchsorted(grams, hashes[at]), len(grams) - 1)
        keep[at[grams[found] == hashes[at]]] = True
    return np.flatnonzero(keep)


def occurrences(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``words`` where a window begins, and which window it is.

    ``words`` ends with as many zeros as a window has words.
    """
    at = candidates(words, windows)
    places, which = [], []
    for i in range(0, len(at), SHARD):
        suffixes = at[i:i + SHARD]
        keys = text_keys(words[suffixes[:, None] + np.arange(windows.window)])
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low = np.searchsorted(keys, windows.low, "left")
        count = np.searchsorted(keys, windows.high, "right") - low
        found = np.repeat(np.arange(len(count)), count)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
        places.append(suffixes[low[found] + rank])
        which.append(found)
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(places), np.concatenate(which)


def _matches(batch_text: pa.Array, windows: Windows) -> list[tuple[int, list[dict], list[int]]]:
    """For each text its number of words, the runs of matched words and the items they are of."""
    data, offsets = textarrays.utf8_column(batch_text)
    out = []
    for i, j in textarrays.row_groups(offsets, textarrays.PIECE * 16):
        own, first = textarrays.word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], _WORD)
        sizes = np.diff(first)
        row_of = np.repeat(np.arange(j - i), sizes)
        words = np.zeros(len(own) + (j - i) + windows.window, _U)  # a zero after each text
        words[np.arange(len(own)) + row_of] = own
        begin = first[:-1] + np.arange(j - i)
        places, which = occurrences(words, windows)
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, places, 1)
        np.add.at(edges, places + windows.lengths[which], -1)
        hit = np.concatenate(([False], np.cumsum(edges)[:-1] > 0, [False]))
        change = np.flatnonzero(hit[1:] != hit[:-1])
        starts, ends = change[::2], change[1::2]
        rows = np.searchsorted(begin, starts, "right") - 1
        spans = [[] for _ in range(j - i)]
        for row, start, end in zip(rows.tolist(), (starts - begin[rows]).tolist(), (ends - starts).tolist()):
            spans[row].append({"start": start, "words": end})
        items = [set() for _ in range(j - i)]
        pairs = np.unique(np.column_stack([np.searchsorted(begin, places, "right") - 1, which]), axis=0)
        for row, window in pairs.tolist():
            items[row].update(windows.owners[windows.owner_at[window]:windows.owner_at[window + 1]].tolist())
        out += zip(sizes.tolist(), spans, map(list, items))
    return out


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of about ``block_bytes`` of text."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    for row in rows.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1].encode())
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


_SPANS = "array<struct<start: long, words: long>>"


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """``docs`` with the passages that each text shares with benchmark items.

    ``docs`` has text and any other columns, ``items`` has item_id and text.
    Words are runs of digits, letters and bytes outside ASCII; A-Z count as
    a-z.  A passage is found when ``window`` consecutive words of an item occur
    in a text; an item of fewer words must occur as a whole.  Items without
    words, text or id match nothing.

    Adds n_words, spans (start and length, in words, of the longest runs that
    are matched) and items (the ids of the items).  The items are searched for
    in blocks of about ``block_bytes``, so tasks never hold a large benchmark
    as a whole; spans of different blocks may overlap.  Columns of ``docs`` with
    these names give way to the new ones.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.drop("n_words", "spans", "items").select("*", F.lit(0).cast("long").alias("n_words"),
                        F.expr(f"cast(array() as {_SPANS})").alias("spans"),
                        F.expr("cast(array() as array<long>)").alias("items"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])

    def search(block):
        def run(batches):
            windows = Windows(block.value, window)
            for batch in batches:
                n_words, spans, found_items = zip(*_matches(batch.column("text"), windows)) \
                    if batch.num_rows else ((), (), ())
                before = [batch.column(c).to_pylist() for c in ("spans", "items")]
                columns = batch.columns[:-3]
                for name, values in (("n_words", n_words),
                                     ("spans", [a + b for a, b in zip(before[0], spans)]),
                                     ("items", [a + b for a, b in zip(before[1], found_items)])):
                    columns.append(pa.array(values, batch.schema.field(name).type))
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)
        return run

    for i, block in enumerate(item_blocks(items, block_bytes) if items.take(1) else ()):
        if i:
            found = materialize(found, "contamination", spread=False)
        found = found.mapInArrow(search(spark.sparkContext.broadcast(block)), schema)
    return found


#: Words inside any span; spans may overlap.
N_HIT = """aggregate(array_sort(spans), named_struct('n', 0L, 'upto', 0L),
    (a, s) -> named_struct('n', a.n + greatest(0L, s.start + s.words - greatest(a.upto, s.start)),
                           'upto', greatest(a.upto, s.start + s.words)), a -> a.n)"""


def contamination_report(docs: DataFrame, items: DataFrame, window: int = 13,
                         percent: int = 5) -> DataFrame:
    """How much of each text is taken from benchmark items.

    Returns for each row of ``docs`` (doc_id, text; other columns are ignored)
    doc_id, n_words, n_hit (words inside a passage found by
    ``benchmark_passages``), n_items, items_sha256 (of the item ids, sorted as
    strings and joined by commas) and contaminated: some word is hit, and at
    least ``percent`` per cent of them are.  A null or empty text has no words.
    """
    found = benchmark_passages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                               items, window)
    found = found.select("doc_id", "n_words", F.expr(N_HIT).alias("n_hit"),
                         F.array_sort(F.array_distinct(F.col("items").cast("array<string>"))).alias("items"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words"), percent).alias("contaminated"))


def contaminated(n_hit, n_words, percent: int):
    """Whether so much of a text is matched that the document has to go."""
    return (n_hit > 0) & (100 * n_hit >= percent * n_words)


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = 13,
                         percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that ``contamination_report`` doesn't call contaminated."""
    found = benchmark_passages(packed(docs), items, window)
    clean = found.where(~contaminated(F.expr(N_HIT), F.col("n_words"), percent))
    return unpacked(clean, docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the benchmark table in the documents table."""
    return contamination_report(read_table(spark, data_dir, "documents"),
                                read_table(spark, data_dir, "benchmark"))

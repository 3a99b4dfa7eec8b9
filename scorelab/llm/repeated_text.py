"""Removal of long passages that repeat anywhere in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import textarrays
from scorelab.llm.rows import packed, unpacked
from scorelab.session import materialize, ship_package
from scorelab.sources.tables import read_table

_U = np.uint64
_HIGH = _U(0xFFFFFFFF00000000)
_LOW = _U(0xFFFFFFFF)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    full[:len(values)] = values
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def window_starts(offsets: np.ndarray, lo: int, hi: int, width: int) -> np.ndarray:
    """Which of the places lo..hi-1 start ``width`` bytes of one row."""
    valid = np.ones(hi - lo, bool)
    for end in offsets[np.searchsorted(offsets, lo, "right"):]:
        if end - width + 1 >= hi:
            break
        valid[max(0, end - width + 1 - lo):max(0, end - lo)] = False
    return valid


def _runs(width: int, gram: int):
    """A function for mapInArrow: the windows of each text, in runs with one first digit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            for lo in range(0, len(data) - width + 1, textarrays.PIECE):
                hi = min(lo + textarrays.PIECE, len(data) - width + 1)
                sums = textarrays.prefix_hash(data[lo:hi + width - 1])
                at = np.arange(len(sums) - gram)
                grams = textarrays.span_hashes(sums, at, at + gram)
                least = sliding_minimum((grams & _HIGH) | at.astype(_U), width - gram + 1)
                anchor = (least & _LOW).astype(np.int64)
                valid = window_starts(offsets, lo, hi, width)
                new = np.ones(hi - lo + 1, bool)
                new[1:-1] = (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])
                cuts = np.flatnonzero(new)
                start, end = cuts[:-1], cuts[1:]
                start, end = start[valid[start]], end[valid[start]]
                row = np.searchsorted(offsets, start + lo, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("version").take(pa.array(row)),
                    pa.array(start + lo - offsets[row]), pa.array(end - start),
                    pa.array(grams[anchor[start]].view(np.int64)),
                    pa.array(textarrays.span_hashes(sums, start, end + width - 1).view(np.int64))],
                    ["doc_id", "version", "start", "windows", "digit", "content"])
    return run


def _window_hashes(width: int):
    """A function for mapInArrow: hashes of every window of the runs listed in column runs.

    The windows of a first digit with very many different runs are dealt out
    over several parts by their hash; equal windows always meet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            rows = []
            for row, runs in enumerate(batch.column("runs").to_pylist()):
                doc_id, version = batch.column("doc_id")[row].as_py(), batch.column("version")[row].as_py()
                for x in runs:
                    begin = offsets[row] + x["start"]
                    sums = textarrays.prefix_hash(data[begin:begin + x["windows"] + width - 1])
                    at = np.arange(x["windows"])
                    hashes = textarrays.span_hashes(sums, at, at + width)
                    part = (hashes % _U(x["parts"])).astype(np.int64)
                    for p in range(x["parts"]) if x["parts"] > 1 else (0,):
                        here = part == p
                        rows.append((x["digit"], p, doc_id, version, x["copies"],
                                     at[here] + x["start"], hashes[here].view(np.int64)))
                    if len(rows) > 5000:
                        yield _window_batch(rows)
                        rows = []
            if rows:
                yield _window_batch(rows)
    return run


_WINDOWS = pa.schema([("digit", pa.int64()), ("part", pa.int32()), ("doc_id", pa.int64()),
                      ("version", pa.int64()), ("copies", pa.int64()),
                      ("starts", pa.list_(pa.int64())), ("hashes", pa.list_(pa.int64()))])


def _window_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), _WINDOWS)], schema=_WINDOWS)


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur in more than one run; rows come sorted by digit and part."""
    def found(table: pa.Table) -> pa.RecordBatch:
        hashes = table.column("hashes").combine_chunks()
        lengths = np.diff(hashes.offsets.to_numpy())
        hashes = hashes.flatten().to_numpy()
        starts = table.column("starts").combine_chunks().flatten().to_numpy()
        ordered = np.sort(hashes)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        place = np.searchsorted(twice, hashes)
        again = np.zeros(len(hashes), bool)
        if len(twice):
            again = twice[np.minimum(place, len(twice) - 1)] == hashes
        row = np.repeat(np.arange(len(lengths)), lengths)
        again &= (table.column("copies").to_numpy() == 1)[row]  # the others repeat as a whole
        row, starts = row[again], starts[again]
        new = np.ones(len(row) + 1, bool)
        new[1:-1] = (row[1:] != row[:-1]) | (starts[1:] != starts[:-1] + 1)
        cuts = np.flatnonzero(new)
        first, last = cuts[:-1], cuts[1:] - 1
        take = pa.array(row[first])
        return pa.RecordBatch.from_arrays(
            [table.column(c).combine_chunks().take(take) for c in ("doc_id", "version")]
            + [pa.array(starts[first]), pa.array(starts[last] - starts[first] + 1)],
            ["doc_id", "version", "start", "windows"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        digit, part = batch.column("digit").to_numpy(), batch.column("part").to_numpy()
        same = (digit == digit[-1]) & (part == part[-1])
        cut = int(np.argmax(same))
        if cut or (waiting and waiting[-1].column("digit")[-1].as_py() != digit[0]
                   or waiting and waiting[-1].column("part")[-1].as_py() != part[0]):
            yield found(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield found(pa.Table.from_batches(waiting))


def repeated_spans(docs: DataFrame, width: int, part_windows: int = 1_000_000) -> DataFrame:
    """Where texts hold windows of ``width`` bytes that also start anywhere else.

    ``docs`` has doc_id (never null), version (a hash of the text) and text.  Returns doc_id,
    version and spans, an array of (start, windows): so many consecutive
    windows from that byte on occur more than once.

    The windows are grouped by hashes, called digits here, and only as far as
    equal windows need to be told from others; a window that is alone
    with its digits so far drops out.  The first digit is the smallest hash of
    the 100-byte grams (or quarter widths) in the window: neighbouring windows
    share it, so one row stands for about a hundred windows.  The second digit
    is all the text that a run of such neighbours covers; equal runs repeat as
    a whole.  Only where different runs share a first digit, single windows are
    told apart, one copy of each run.
    """
    runs = materialize(docs.mapInArrow(_runs(width, max(1, width // 4)),
                                       "doc_id long, version long, start long, windows long, "
                                       "digit long, content long"), "repeated_text", spread=False)
    # Written first: adaptive execution splits the hot digits of a join only between plain tables.
    repeated = materialize(runs.groupBy("digit").agg(
        F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"),
        F.sum("windows").alias("digit_windows")).where("n > 1").drop("n"), "repeated_text", spread=False)
    runs = materialize(runs.join(repeated, "digit"), "repeated_text", spread=False)
    classes = materialize(runs.groupBy("digit", "content").agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "version", "start", "windows")).alias("one"),
        F.first(F.expr("least < most")).alias("mixed"),
        F.first(F.ceil(F.col("digit_windows") / part_windows).cast("int")).alias("parts")),
        "repeated_text", spread=False)
    whole = (runs.join(classes.where("copies > 1").select("digit", "content"), ["digit", "content"],
                       "left_semi").select("doc_id", "version", "start", "windows"))
    listed = (classes.where("mixed").groupBy("one.doc_id", "one.version")
              .agg(F.collect_list(F.struct("digit", "parts", "copies", "one.start", "one.windows"))
                   .alias("runs")))
    windows = (docs.join(listed, ["doc_id", "version"]).dropDuplicates(["doc_id", "version"])
               .select("doc_id", "version", "text", "runs")
               .mapInArrow(_window_hashes(width),
                           "digit long, part int, doc_id long, version long, copies long, "
                           "starts array<long>, hashes array<long>"))
    single = (windows.repartition("digit", "part").sortWithinPartitions("digit", "part")
              .mapInArrow(_repeated_windows, "doc_id long, version long, start long, windows long"))
    return (whole.unionByName(single).groupBy("doc_id", "version")
            .agg(F.sort_array(F.collect_set(F.struct("start", "windows"))).alias("spans")))


def merged(spans: list[dict], width: int) -> list[tuple[int, int]]:
    """Byte ranges that the windows of sorted spans cover; ranges that touch are one."""
    out: list[tuple[int, int]] = []
    for span in spans or ():
        start, end = span["start"], span["start"] + span["windows"] + width - 1
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _with_spans(docs: DataFrame, width: int) -> DataFrame:
    ship_package(docs.sparkSession)
    # texts without an id share one, which joins can match; equal texts of one id have the same spans
    docs = docs.withColumns({"version": F.xxhash64("text"), "key": F.coalesce("doc_id", F.lit(0))})
    spans = materialize(repeated_spans(docs.select(F.col("key").alias("doc_id"), "version", "text"), width),
                        "repeated_text", spread=False)
    return docs.join(spans.withColumnRenamed("doc_id", "key"), ["key", "version"], "left")


def repeated_text_report(docs: DataFrame, width: int = 400) -> DataFrame:
    """What is left of each text without the passages that repeat.

    ``docs`` has doc_id and text; other columns are ignored, null is an empty
    text.  Every UTF-8 byte inside a string of ``width`` bytes that also starts
    anywhere else in the table, the same text included, is removed; all
    occurrences go, and repeats are judged on the texts as given.  Rows that
    repeat as a whole are occurrences of each other.

    Returns for each row doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept_sha256 (of the remaining bytes).
    """
    def run(batches):
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            rows = []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                text = data[offsets[i]:offsets[i + 1]]
                digest, at, removed, ranges = hashlib.sha256(), 0, 0, merged(spans, width)
                for start, end in ranges:
                    digest.update(text[at:start])
                    removed, at = removed + end - start, end
                digest.update(text[at:])
                rows.append((len(text), removed, len(ranges), digest.hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]) if rows else \
                pa.RecordBatch.from_pylist([], pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                    ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (_with_spans(docs, width).select("doc_id", "text", "spans")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                             "kept_sha256 string"))


def without_repeated_text(docs: DataFrame, width: int = 400) -> DataFrame:
    """``docs`` (doc_id, text, maybe more) with repeated passages cut out of text.

    As repeated_text_report, but a character goes only if all its bytes do, so
    the text stays valid.  Rows and other columns are kept as they are; null
    stays null.
    """
    def run(batches):
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            texts, valid = [], batch.column("text").is_valid().to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                text, at, kept = data[offsets[i]:offsets[i + 1]], 0, []
                for start, end in merged(spans, width):
                    while start < end and text[start] & 0xC0 == 0x80:
                        start += 1
                    while end > start and end < len(text) and text[end] & 0xC0 == 0x80:
                        end -= 1
                    kept.append(text[at:start].tobytes())
                    at = end
                texts.append(b"".join([*kept, text[at:].tobytes()]).decode() if valid[i] else None)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())],
                                             ["row", "text"])

    own = packed(docs).select("row", F.col("row.doc_id").cast("long").alias("doc_id"), "text")
    schema = own.select("row", "text").schema
    cut = (_with_spans(own, width).select("row", "text", "spans").mapInArrow(run, schema))
    return unpacked(cut, docs.columns)


def repeated_text_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without its repeated 400-byte strings, as digests."""
    return repeated_text_report(read_table(spark, data_dir, "documents"))

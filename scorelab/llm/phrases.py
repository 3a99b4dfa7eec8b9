"""Phrases whose words occur together more often than by chance.

Every task indexes its share of the corpus as a Burrows-Wheeler transform over
word numbers.  In that index, all places of a phrase are one interval of rows, and
one more word to the left turns all intervals of n words into those of n + 1
at once.  Counts of the shares are then added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorelab.llm import textarrays
from scorelab.session import materialize, ship_package
from scorelab.sources.tables import read_table

_U = np.uint64
_BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD = ~_BREAKS
_IS_WORD[[9, 32]] = False
_LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
SHARE = 1 << 21  # bytes of text in one index
FILTER_BITS = 1 << 26


def sorted_order(numbers: np.ndarray) -> np.ndarray:
    """The stable ascending order of numbers below 2**32, by two passes over 16 bits each."""
    order = np.argsort((numbers & 0xFFFF).astype(np.uint16), kind="stable").astype(np.int32)
    return order[np.argsort((numbers[order] >> 16).astype(np.uint16), kind="stable")]


class WordIndex:
    """Burrows-Wheeler index over a sequence of word numbers, for phrases of ``most`` words at most.

    0 ends a piece of text and is part of no phrase; ``text`` starts and ends with it.
    Rows are the places of the text in the order of the ``most`` words from there on.
    """

    def __init__(self, text: np.ndarray, most: int):
        self.text, self.most = text, most
        rows = np.arange(len(text), dtype=np.int32)
        for i in reversed(range(most)):
            rows = rows[sorted_order(text[(rows + i) % len(text)])]
        self.rows = rows
        self.before = text[rows - 1]  # the transform: the word before each row
        self.step = sorted_order(self.before)  # from the rows of a phrase to those with one word before it

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the length, a place of each phrase and how often it occurs."""
        interval, length = self.text[self.rows], 1
        while True:
            cuts = np.flatnonzero(np.concatenate([[True], interval[1:] != interval[:-1], [True]]))
            known = interval[cuts[:-1]] > 0
            yield length, self.rows[cuts[:-1]][known], np.diff(cuts)[known]
            if length == self.most:
                return
            word, after = self.before[self.step], interval[self.step]
            new = np.concatenate([[True], (word[1:] != word[:-1]) | (after[1:] != after[:-1])])
            interval = np.where((word > 0) & (after > 0), np.cumsum(new), 0)
            length += 1


def _shares(batch: pa.RecordBatch, most: int):
    """Indexes of a batch: the index, a code for the word at each place, the texts of words and languages.

    Equal words of different languages are different words.
    """
    data, offsets = textarrays.utf8_column(batch.column("text"))
    langs = batch.column("lang").dictionary_encode()
    # mixed once more, or the word "de" in English would equal the word "en" in German
    lang_codes = textarrays.mix(hash_texts(langs.dictionary))[langs.indices.to_numpy()]
    for i, j in textarrays.row_groups(offsets, SHARE):
        part = _LOWER[data[offsets[i]:offsets[j]]]
        starts, ends, first = textarrays.word_spans(part, offsets[i:j + 1] - offsets[i], _IS_WORD)
        if not len(starts):
            continue
        row = np.repeat(np.arange(j - i), np.diff(first))
        codes = textarrays.mix(textarrays.hash_spans(part, starts, ends) + lang_codes[row + i])
        piece = np.searchsorted(np.flatnonzero(_BREAKS[part]), starts)
        edge = np.concatenate([[True], (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])])
        place = np.arange(len(starts)) + np.cumsum(edge)
        _, number = np.unique(codes, return_inverse=True)
        text, at = np.zeros(place[-1] + 2, np.uint32), np.zeros(place[-1] + 2, np.int64)
        text[place], at[place] = number + 1, np.arange(len(starts))
        yield WordIndex(text, most), codes[at], part, starts[at], ends[at], row[at] + i


def hash_texts(texts: pa.Array) -> np.ndarray:
    """64-bit codes of short texts."""
    data, offsets = textarrays.utf8_column(texts)
    return textarrays.hash_spans(data, offsets[:-1], offsets[1:])


def _phrase_codes(codes: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the phrases of ``length`` words at the given places."""
    return textarrays.gram_hashes(codes, length)[places]


def _coded_counts(most: int):
    """A function for mapInArrow: hash and count of every phrase shorter than ``most`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, codes, *_ in _shares(batch, most - 1):
                for length, places, count in index.phrases():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_phrase_codes(codes, places, length).view(np.int64)), pa.array(count.astype(np.int32))],
                        ["code", "n"])
    return run


def _counts(most: int, frequent):
    """A function for mapInArrow: language, text and count of phrases that may be frequent.

    A phrase takes part if the filter holds it or, at full length, both phrases of
    one word less inside it.  The empty phrase stands for all words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for batch in batches:
            for index, codes, part, starts, ends, row in _shares(batch, most):
                passed = np.zeros(len(codes) + 1, bool)
                words = np.bincount(row[index.text > 0], minlength=batch.num_rows)
                own = np.flatnonzero(words)
                yield _named(batch, own, 0, [""] * len(own), words[own])
                for length, places, count in index.phrases():
                    if length < most:
                        code = _phrase_codes(codes, places, length)
                        slot = (code % _U(64 * len(bits))).astype(np.int64)
                        good = (bits[slot >> 6] >> (slot & 63)) & 1 == 1
                        if length == most - 1:
                            every = _phrase_codes(codes, np.arange(len(codes) - length + 1), length)
                            slot = (every % _U(64 * len(bits))).astype(np.int64)
                            passed[:len(every)] = (bits[slot >> 6] >> (slot & 63)) & 1 == 1
                    else:
                        good = passed[places] & passed[places + 1]
                    if length == 1:  # a place of each word, in the order of their numbers
                        data = part.tobytes()
                        vocabulary = pa.array([data[a:b] for a, b in zip(starts[places].tolist(), ends[places].tolist())], pa.binary())
                    places, count = places[good], count[good]
                    texts = [vocabulary.take(pa.array(index.text[places + i] - 1)) for i in range(length)]
                    yield _named(batch, row[places], length, pc.binary_join_element_wise(*texts, b" ").cast(pa.string()), count)
    return run


def _named(batch: pa.RecordBatch, rows: np.ndarray, length: int, phrases, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [batch.column("lang").take(pa.array(rows)), pa.array(np.full(len(rows), length, np.int32)),
         phrases if isinstance(phrases, pa.Array) else pa.array(phrases, pa.string()), pa.array(count.astype(np.int64))],
        ["lang", "words", "phrase", "n"])


def frequent_phrases(docs: DataFrame, most: int = 3, least: int = 10) -> DataFrame:
    """Phrases of 1 to ``most`` words (2 at least) that occur ``least`` times or more in a language.

    ``docs`` has text and lang; null texts are empty, a null language is ``und``.
    Words stand between blanks and tabs, A-Z count as a-z, and no phrase reaches
    across a line break or one of ``.,;:!?``.  Overlapping occurrences count.

    Returns lang, words (length), phrase and n.  Each language also has an empty
    phrase of length 0, whose n is the number of all its words.

    A first pass counts hashes of the shorter phrases.  Those that are frequent set
    bits in a filter of fixed size, which all tasks get; the second pass brings only
    phrases together whose parts pass it.  A filter that fills up lets more pass, and
    the result stays the same.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    slots = FILTER_BITS // 64
    code = F.expr(f"pmod(code, {FILTER_BITS})")
    found = docs.mapInArrow(_coded_counts(most), "code long, n int").groupBy("code").agg(F.sum("n").alias("n"))
    found = (found.where(F.col("n") >= least).select(code.alias("bit")).groupBy(F.expr("bit div 64").alias("slot"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")))
    found = materialize(found, "phrases", spread=False).toArrow()
    bits = np.zeros(slots, np.int64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return (docs.mapInArrow(_counts(most, spark.sparkContext.broadcast(bits)), "lang string, words int, phrase string, n long")
            .groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def together_score(both: Column, first: Column, rest: Column) -> Column:
    """Millionths of both * both / (first * rest), rounded down; exact beyond 64 bits."""
    both, first, rest = (x.cast("decimal(19,0)") for x in (both, first, rest))
    return F.call_function("div", both * both * F.lit(1_000_000).cast("decimal(7,0)"), first * rest)


def collocations(docs: DataFrame, most: int = 3, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose parts are most bound to each other.

    Phrases have 2 to ``most`` words and occur ``least`` times or more; see
    frequent_phrases for words and languages.  A phrase that occurs a times is cut
    in two where a * a / (l * r) is lowest, l and r being the counts of the parts;
    the first such cut counts.  A phrase drops out if a longer one contains it that
    occurs at least ``inside`` percent as often.

    Returns lang, rank (by score, then a, both descending, then phrase), phrase, a,
    l, r, n (all words of the language) and score (in millionths).
    """
    counts = materialize(frequent_phrases(docs, most, least), "phrases", spread=False)
    phrases = counts.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    parts = [counts.select("lang", F.col("phrase").alias(c), F.col("n").alias(n)) for c, n in (("head", "l"), ("tail", "r"))]
    cuts = (phrases.withColumn("k", F.explode(F.expr("sequence(1, size(w) - 1)")))
            .withColumn("head", F.expr("array_join(slice(w, 1, k), ' ')"))
            .withColumn("tail", F.expr("array_join(slice(w, k + 1, size(w)), ' ')"))
            .join(parts[0], ["lang", "head"]).join(parts[1], ["lang", "tail"]))
    weakest = F.min(F.struct(together_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r", "a"))
    scored = cuts.groupBy("lang", "phrase").agg(weakest.alias("cut"))  # by the keys of the next join, which needs no shuffle then
    longer = (phrases.where("size(w) > 2")
              .withColumn("size", F.explode(F.expr("sequence(2, size(w) - 1)")))
              .withColumn("at", F.explode(F.expr("sequence(1, size(w) - size + 1)")))
              .groupBy("lang", F.expr("array_join(slice(w, at, size), ' ')").alias("phrase"))
              .agg(F.max("a").alias("longer")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < inside * F.col("cut.a"), F.lit(True)))
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language of the documents table."""
    return collocations(read_table(spark, data_dir, "documents"))

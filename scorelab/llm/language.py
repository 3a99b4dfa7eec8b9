"""The language of texts, by a small convolutional network over their bytes.

A text is read in windows of fixed length.  Filters of several widths slide
over the bytes of a window, the strongest response of each filter is kept, and
a softmax layer turns the responses into a probability for each language.  A
filter weighs each of its places by a table of byte values, so it is applied by
table look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import textarrays
from scorelab.llm.labelled import bounded_sample, held_out
from scorelab.session import ship_package
from scorelab.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS = 8  # of each width
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 13]] = 32


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts, how many bytes each has, and the first window of each text.

    The last window of a text is filled up with zeros; every text has a window.
    A-Z count as a-z, and so do the letters of two bytes that begin with 0xC3.
    """
    folded = _FOLD[data]
    if len(folded):
        upper = np.flatnonzero((folded[:-1] == 0xC3) & (folded[1:] < 0x9F)) + 1
        folded[upper] += 32
    count = np.maximum(1, -(-np.diff(offsets) // WINDOW))
    first = np.cumsum([0, *count])
    text = np.repeat(np.arange(len(count)), count)
    start = offsets[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    size = np.minimum(offsets[text + 1] - start, WINDOW)
    at = start[:, None] + np.arange(WINDOW)
    out = np.append(folded, np.uint8(0))[np.minimum(at, len(folded))]
    out[np.arange(WINDOW) >= size[:, None]] = 0
    return out, size, first


@dataclass
class ByteNetwork:
    """Filters (place, byte, filter), their bias, and the softmax layer over ``languages``."""

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    layer: np.ndarray
    layer_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every window, and where it is."""
        places = windows.shape[1] - len(self.filters) + 1
        total = np.take(self.filters[0], windows[:, :places], axis=0)
        for k in range(1, len(self.filters)):
            total += np.take(self.filters[k], windows[:, k:places + k], axis=0)
        at = total.argmax(1)
        return np.maximum(np.take_along_axis(total, at[:, None], 1)[:, 0] + self.bias, 0), at

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)))
        for i in range(0, len(windows), 64):
            part = windows[i:i + 64]
            places = part.shape[1] - len(self.filters) + 1
            total = np.take(self.filters[0], part[:, :places], axis=0)
            for k in range(1, len(self.filters)):
                total += np.take(self.filters[k], part[:, k:places + k], axis=0)
            out[i:i + 64] = softmax(np.maximum(total.max(1) + self.bias, 0) @ self.layer + self.layer_bias)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12) -> ByteNetwork:
    """Train on windows and the numbers of their languages, by stochastic gradients."""
    rng = np.random.default_rng(5)
    n = FILTERS * len(WIDTHS)
    used = np.arange(max(WIDTHS))[:, None, None] < np.repeat(WIDTHS, FILTERS)
    values = [(rng.normal(0, 0.3, (max(WIDTHS), 256, n)) * used).astype(np.float32), np.zeros(n, np.float32),
              rng.normal(0, 0.3, (n, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    net = ByteNetwork(languages, *values)
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for i in range(0, len(order), 64):
            part = order[i:i + 64]
            response, at = net.responses(windows[part])
            wrong = softmax(response @ net.layer + net.layer_bias)
            wrong[np.arange(len(part)), labels[part]] -= 1
            wrong /= len(part)
            back = (wrong @ net.layer.T) * (response > 0)
            filters = np.zeros_like(net.filters)
            for k in range(len(filters)):  # only the place of the strongest response matters
                np.add.at(filters[k], (windows[part][np.arange(len(part))[:, None], at + k], np.arange(n)), back)
            step += 1
            for v, g, m, s in zip(values, (filters * used, back.sum(0), response.T @ wrong, wrong.sum(0)), mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return net


def train(docs: DataFrame, most: int = 3000) -> ByteNetwork | None:
    """A network for the languages in column lang of documents that aren't held out.

    Learns from about ``most`` documents, as many of each language, and from one
    window of each, chosen anywhere in the text by its hash.  None without any.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    sample = bounded_sample(docs.where("text is not null"), "lang", most)

    def run(batches):
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            for i, j in textarrays.row_groups(offsets, textarrays.PIECE):
                windows, _, first = windows_of(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                draw = np.abs(batch.column("draw").to_numpy()[i:j]) % np.diff(first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(i, j - i), pa.array([w.tobytes() for w in windows[first[:-1] + draw]])],
                    ["lang", "part"])

    rows = (docs.join(F.broadcast(sample.select("doc_id").distinct()), "doc_id")  # bounded by ``most``
            .where("lang is not null").select("text", "lang", F.xxhash64("text").alias("draw"))
            .mapInArrow(run, "lang string, part binary").collect())
    if not rows:
        return None
    rows.sort()
    languages = sorted({r.lang for r in rows})
    number = {x: i for i, x in enumerate(languages)}
    return fit(np.frombuffer(b"".join(r.part for r in rows), np.uint8).reshape(-1, WINDOW),
               np.array([number[r.lang] for r in rows]), languages)


def predict_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs`` (doc_id, text).

    All windows of a text count, by their length.  A text that is null or has
    no letter is of language "und" with score 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(network)

    def run(batches):
        net = shared.value
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            names, scores = [], []
            for i, j in textarrays.row_groups(offsets, textarrays.PIECE):
                windows, size, first = windows_of(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                weight = size + 1e-9
                total = np.add.reduceat(net.probabilities(windows) * weight[:, None], first[:-1])
                total /= np.add.reduceat(weight, first[:-1])[:, None]
                names.append(total.argmax(1))
                scores.append(np.clip(total.max(1), 0, 1))
            names = np.concatenate([*names, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(net.languages, pa.string()).take(pa.array(names)),
                 pa.array(np.concatenate([*scores, np.zeros(0)])), batch.column("letters")],
                ["doc_id", "lang_pred", "score", "letters"])

    texts = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    if network is None:
        found = texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), "letters")
    else:
        found = texts.mapInArrow(run, "doc_id long, lang_pred string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def language_report(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of ``docs`` (doc_id, text, lang).

    The languages are learnt from the rows that aren't held out; other columns
    are ignored.
    """
    found = predict_languages(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), train(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the documents table."""
    return language_report(read_table(spark, data_dir, "documents"))

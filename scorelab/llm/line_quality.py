"""Document quality from the quality of its lines, by a linear-chain conditional random field.

Every line is good or bad.  Its own features and those of the lines beside it
speak for one or the other, and neighbouring lines tend to agree.  The
probability that a line is good, given the whole document, comes from the
forward-backward recursions; the average over all lines, weighted by their
length, is the quality of the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import textarrays
from scorelab.llm.labelled import bounded_sample, held_out
from scorelab.llm.rows import packed, unpacked
from scorelab.session import ship_package
from scorelab.sources.tables import read_table

#: Kinds of characters; a line is described by the share that each kind has in it.
KINDS = {"upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:",
         "calls": b"!?", "marks": b"#$%&*@^~+=_", "bars": b"|", "brackets": b"<>[]{}()/\\", "quotes": b"\"'`-",
         "spaces": b" \t\r\v\f"}

_KIND = np.zeros(256, np.int64)  # everything else is a lower-case letter
for _i, _bytes in enumerate(KINDS.values(), 1):
    _KIND[list(_bytes)] = _i
_WORD = np.ones(256, bool)
_WORD[[9, 10, 11, 12, 13, 32]] = False
FEATURES = len(KINDS) + 6


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line, and the number of the first line of each text.

    Every text has one line at least.
    """
    ends = np.flatnonzero(data == 10) + 1
    cuts = np.sort(np.concatenate([offsets[:-1], ends[~np.isin(ends, offsets)]]))
    first = np.searchsorted(cuts, offsets[:-1], "left")
    first = first + np.arange(len(first)) - np.searchsorted(offsets[:-1], offsets[:-1], "left")  # empty texts
    bounds = np.append(cuts, len(data))
    size = np.diff(bounds)
    kinds = np.zeros((len(cuts), len(KINDS) + 1))
    for at in range(0, len(data), textarrays.PIECE):
        part = data[at:at + textarrays.PIECE]
        lo = int(np.searchsorted(cuts, at, "right")) - 1
        hi = int(np.searchsorted(cuts, at + len(part), "left"))
        inside = np.clip(bounds[lo:hi + 1] - at, 0, len(part))
        line = np.repeat(np.arange(hi - lo), np.diff(inside))
        width = kinds.shape[1]
        kinds[lo:hi] += np.bincount(line * width + _KIND[part], minlength=(hi - lo) * width).reshape(-1, width)
    words, begin = textarrays.word_hashes(data, bounds, _WORD)
    n_words = np.diff(begin)
    same = np.concatenate(([0], np.cumsum(np.append(words[1:] == words[:-1], False))))[:len(words) + 1]
    again = same[np.maximum(begin[1:] - 1, begin[:-1])] - same[begin[:-1]]
    out = np.column_stack([
        kinds[:, 1:] / np.maximum(size, 1)[:, None], again / np.maximum(n_words, 1),
        np.log1p(size), np.log1p(n_words), size / np.maximum(n_words, 1) / 10, size == 0, np.ones(len(size))])
    return np.minimum(out, 20).astype(np.float32), size, np.append(first, len(cuts))


def with_neighbours(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it, zero at the ends."""
    before, after = np.zeros_like(x), np.zeros_like(x)
    before[1:], after[:-1] = x[:-1], x[1:]
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([x, before, after])


def forward_backward(good: np.ndarray, agree: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and of each pair of states of a line and the next.

    ``good`` is what speaks for each line being good rather than bad,
    ``agree[a, b]`` for state b after state a.  Texts are handled side by side,
    a line of each at a time.
    """
    lines = np.diff(first)
    order = np.argsort(-lines, kind="stable")
    begin, end = first[:-1][order], first[1:][order] - 1
    active = np.searchsorted(-lines[order], -np.arange(lines.max(initial=0)), "left")
    own = np.column_stack([np.zeros(len(good)), good])
    ahead, behind = own.copy(), np.zeros_like(own)
    for t, n in enumerate(active[1:], 1):
        i, j = begin[:n] + t, end[:n] - t
        last, following = ahead[i - 1], behind[j + 1] + own[j + 1]
        for state in (0, 1):
            ahead[i, state] += np.logaddexp(last[:, 0] + agree[0, state], last[:, 1] + agree[1, state])
            behind[j, state] = np.logaddexp(following[:, 0] + agree[state, 0], following[:, 1] + agree[state, 1])
    both = ahead + behind
    whole = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), bool)
    inner[first[1:] - 1] = False
    i = np.flatnonzero(inner)
    pairs = np.exp(ahead[i][:, :, None] + agree + (own + behind)[i + 1][:, None, :] - whole[i][:, None, None])
    return np.exp(both[:, 1] - whole), pairs


@dataclass
class LineModel:
    """Weights of the features, of neighbouring states, and the scale of document scores."""

    weights: np.ndarray
    agree: np.ndarray
    scale: np.ndarray

    def line_quality(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return forward_backward(with_neighbours(x, first) @ self.weights, self.agree, first)[0]

    def averages(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log-odds of the average quality of each text's lines, weighted by length."""
        weight = size + 1.0
        good = np.add.reduceat(self.line_quality(x, first) * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
        good = np.clip(good, 1e-6, 1 - 1e-6)
        return np.log(good / (1 - good))

    def score(self, x: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * self.averages(x, size, first) + self.scale[1])))


def _adam(values: list[np.ndarray], gradients, steps: int, rate: float) -> None:
    """Change ``values`` in place along the gradients that the function returns for them."""
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        for v, g, m, s in zip(values, gradients(), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)


def fit(x: np.ndarray, size: np.ndarray, first: np.ndarray, labels: np.ndarray, weight: np.ndarray,
        steps: int = 300) -> LineModel:
    """Learn from whole documents: all lines of a document carry its label.

    ``weight`` gives each document's share in the result.
    """
    full = with_neighbours(x, first).astype(np.float64)
    lines = np.diff(first)
    label, each = np.repeat(labels, lines), np.repeat(weight / lines ** 0.5, lines)
    inner = np.ones(len(x), bool)
    inner[first[1:] - 1] = False
    model = LineModel(np.zeros(full.shape[1]), np.zeros((2, 2)), np.array([1.0, 0.0]))
    spread = full.std(0) + 0.05  # so that one step changes every feature's part alike
    scaled = model.weights * spread

    def lines_gradient():
        model.weights = scaled / spread
        good, pairs = forward_backward(full @ model.weights, model.agree, first)
        own = np.zeros((2, 2))
        for state in (0, 1):
            own[state, state] = each[inner][label[inner] == state].sum()
        pairs = (pairs * each[inner][:, None, None]).sum(0)
        return [(((label - good) * each) @ full / spread - 0.001 * each.sum() * scaled) / each.sum(),
                (own - pairs) / each.sum() - 0.01 * model.agree]

    _adam([scaled, model.agree], lines_gradient, steps, 0.05)
    model.weights = scaled / spread
    average = model.averages(x, size, first)

    def scale_gradient():
        wrong = weight * (labels - 1 / (1 + np.exp(-(model.scale[0] * average + model.scale[1]))))
        return [np.array([(wrong * average).sum(), wrong.sum()]) / weight.sum() - [0.001 * model.scale[0], 0]]

    _adam([model.scale], scale_gradient, steps, 0.05)
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = 6000, most_bytes: int = 50_000) -> LineModel:
    """A model of the labels (doc_id, quality: 1 good, 0 bad) of documents that aren't held out.

    Learns from a sample of about ``most`` labelled documents, as many good as
    bad ones, of ``most_bytes`` each at most; weights restore their true shares.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    labels = labels.where("quality in (0, 1)")
    sample = bounded_sample(labels, "quality", most)

    def run(batches):
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            if batch.num_rows:
                x, size, first = line_features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("quality"),
                     pa.array([x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                     pa.array([size[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())],
                    ["quality", "x", "size"])

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
            .join(F.broadcast(sample), "doc_id")  # bounded by ``most``
            .select("text", "quality").mapInArrow(run, "quality int, x binary, size binary").collect())
    if not rows:
        return LineModel(np.zeros(3 * FEATURES), np.zeros((2, 2)), np.array([1.0, 0.0]))
    rows.sort()
    counts = dict(map(tuple, labels.where(~held_out(F.col("doc_id"))).groupBy("quality").count().collect()))
    quality = np.array([r.quality for r in rows])
    shares = np.array([counts.get(k, 0) / max(1, (quality == k).sum()) for k in (0, 1)])
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(-1, FEATURES)
    size = np.frombuffer(b"".join(r.size for r in rows), np.int64)
    first = np.cumsum([0, *(len(r.size) // 8 for r in rows)])
    return fit(x, size, first, quality.astype(float), (shares / shares.mean())[quality])


def score_texts(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` (text and any other columns) with score, the probability of good quality.

    The whole text counts; a null or empty text is one empty line.  A column of
    ``docs`` that is called score gives way to the new one.
    """
    spark = docs.sparkSession
    docs = docs.drop("score")
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            data, offsets = textarrays.utf8_column(batch.column("text"))
            scores = [shared.value.score(*line_features(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]))
                      for i, j in textarrays.row_groups(offsets, textarrays.PIECE * 8)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on, else 0) of every row of ``docs``.

    The model is learnt from the labels of documents that aren't held out;
    without any, every score is 0.5.  Columns other than doc_id and text are
    ignored.
    """
    scored = score_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_bad_quality(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more."""
    return unpacked(score_texts(packed(docs), model).where(F.col("score") >= threshold), docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the documents table, learnt from the labels table."""
    return quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))

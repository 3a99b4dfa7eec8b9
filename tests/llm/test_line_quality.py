import itertools

import numpy as np
import pyarrow as pa

from scorelab.llm import line_quality as lq
from scorelab.llm import textarrays
from scorelab.sources.tables import read_table


def test_forward_backward_equals_adding_up_all_labellings():
    rng = np.random.default_rng(3)
    first = np.array([0, 1, 5, 8])
    good, agree = rng.normal(size=8), rng.normal(size=(2, 2))
    found, pairs = lq.forward_backward(good, agree, first)
    want, want_pairs = np.zeros(8), []
    for a, b in zip(first[:-1], first[1:]):
        total, own, both = 0.0, np.zeros(b - a), np.zeros((b - a - 1, 2, 2))
        for states in itertools.product((0, 1), repeat=b - a):
            p = np.exp(good[a:b] @ states + sum(agree[s, t] for s, t in zip(states, states[1:])))
            total, own = total + p, own + p * np.array(states)
            for i, (s, t) in enumerate(zip(states, states[1:])):
                both[i, s, t] += p
        want[a:b] = own / total
        want_pairs.extend(both / total)
    np.testing.assert_allclose(found, want)
    np.testing.assert_allclose(pairs, want_pairs)


def test_lines_of_odd_texts():
    texts = ["", None, "\n", "AB c\n\n12", "", "é|\n"]
    x, size, first = lq.line_features(*textarrays.utf8_column(pa.array(texts)))
    want = [[0], [0], [1], [5, 1, 2], [0], [4]]
    assert [size[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == want
    assert x[first[3], 0] == np.float32(0.4) and x[first[3] + 2, 1] == 1


def test_held_out_labels_are_found(spark, sf001):
    docs, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    found = lq.quality_report(docs, labels).join(labels, "doc_id").toPandas()
    found = found[found.held_out]
    assert len(found) > 50 and (found.predicted == found.quality).mean() > 0.95


def test_odd_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "A b c.\n" * 30000, 3), (1, "", 2)],
                                 "doc_id long, text string, score int")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [round(r.score, 6) for r in lq.quality_report(docs, labels).collect()] == [0.5] * 4
    kept = lq.without_bad_quality(docs, lq.train(docs, labels))
    assert sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)
    assert lq.quality_report(docs.limit(0), labels).count() == 0


def test_score_replaces_a_column_of_that_name(spark):
    docs = spark.createDataFrame([("Some words.", "old", 1)], "text string, score string, n int")
    found = lq.score_texts(docs, lq.LineModel(np.zeros(3 * lq.FEATURES), np.zeros((2, 2)), np.array([1.0, 0.0])))
    assert found.columns == ["text", "n", "score"] and 0 <= found.first().score <= 1

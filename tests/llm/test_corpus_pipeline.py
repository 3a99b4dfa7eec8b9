import os

import corpus_pipeline
from scorelab.sources.tables import read_table


def test_each_stage_keeps_columns_and_clean_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001), "test", spread=False)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left = docs.count()
        assert 0.5 * count < left <= count, name
        count = left
    ids = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert ids.count() == count and ids.columns == ["doc_id", "ids"]


def test_odd_documents(spark, sf0001):
    # made-up rows: no id, no text, repeated ids
    rows = [(None, None, None, None, None), (None, "a b c", "en", "s", 5), (1, "", "en", None, 0), (1, "", "en", None, 0),
            (2, None, "en", "s", None), (3, "One line of plain words.", "en", "s", 24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for empty in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            empty = stage(spark, empty, sf0001)
        assert empty.count() in (0, len(rows) - 1)
    assert os.environ["TOKENIZER_DIR"]


def test_near_duplicates_without_an_id(spark, sf0001):
    text = " ".join(f"word{i}" for i in range(60))  # made-up texts
    rows = [(None, text), (None, text), (None, text + " more"), (7, text), (None, "another text"), (None, "another text"),
            (None, None), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[3], rows[4], *rows[6:]]))


def test_near_duplicates_keep_columns_of_any_name(spark, sf0001):
    text = " ".join(f"word{i}" for i in range(60))  # made-up texts
    docs = spark.createDataFrame([(1, text, 7, 1), (2, text, 8, 2), (3, "other", 9, 3)],
                                 "doc_id long, text string, Order int, order_ int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [(1, text, 7, 1), (3, "other", 9, 3)]

import random

from pyspark.sql import functions as F

from scorelab.llm import kept
from scorelab.llm import near_duplicates as near_duplicates_module
from scorelab.llm.components import connected_components
from scorelab.llm.near_duplicates import near_duplicates
from scorelab.session import setting
from scorelab.sources.tables import read_table

SCHEMA = "doc_id long, text string, component_id string"


def expected(rows, length, percent):
    """Every pair compared on its shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        k = min(length, len(words))
        sets[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x, i in enumerate(ids):
        for j in ids[x + 1:]:
            a, b = sets[i], sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                i0, j0 = sorted((find(i), find(j)))
                root[j0] = i0
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def got(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_equals_comparing_all_pairs(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert got(near_duplicates(docs, 3, 85)) == expected(rows, 3, 85)


def test_copies_and_odd_rows(spark):
    rng = random.Random(5)  # made-up words, copied with a few changes
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(80)]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(80)] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"),
             (906, "one\ttwo "), (907, "Été one"), (908, "été one"),
             (909, "a " * 5000), (910, "a " * 4000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    want = expected(rows, 3, 80)
    assert got(near_duplicates(docs, 3, 80)) == want
    assert got(near_duplicates(docs, 3, 80, block=3)) == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_long_chains(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.unionByName(spark.range(400, 420).select(F.lit(400).cast("long").alias("a"),
                                                           F.col("id").alias("b")))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(301)}, **{i: 400 for i in range(400, 420)}}


def test_rows_without_an_id(spark):
    text = "one two three four five six seven"  # made-up texts
    docs = spark.createDataFrame([(None, text), (None, text), (None, "alone in the world"), (4, text), (5, text)],
                                 "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(4, 4, True), (5, 4, False)] + [(None, None, True)] * 3


def test_only_texts_with_a_possible_copy_are_shuffled(spark, monkeypatch, tmp_path):
    rng = random.Random(9)  # made-up words; every tenth text has a near copy
    texts = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(900)) for _ in range(60)) for _ in range(200)]
    rows = list(enumerate(texts)) + [(1000 + i, texts[i] + " more") for i in range(0, 200, 10)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "docs"))
    plans, write = [], near_duplicates_module.materialize
    monkeypatch.setattr(near_duplicates_module, "materialize", lambda df, *args, **settings: plans.append(
        df._jdf.queryExecution().optimizedPlan().toString()) or write(df, *args, **settings))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert got(near_duplicates(spark.read.parquet(str(tmp_path / "docs")), 3, 85)) == expected(rows, 3, 85)
    assert [plan for plan in plans if "might_contain" in plan and "text" in plan]


def test_memory_of_encoded_words_is_released():
    kept.once("words", dict)["a"] = 1  # made-up entry
    assert kept.once("words", dict) == {"a": 1}
    list(near_duplicates_module._shingles(iter([]), 3))
    assert kept.once("words", dict) == {}

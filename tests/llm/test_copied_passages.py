import random

from scorelab.llm.copied_passages import without_copied_passages
from scorelab.sources.tables import read_table

SCHEMA = "doc_id long, text string, start string"


def expected(rows, width):
    """Every window in reading order, with a mark on the words of those seen before."""
    seen, out = set(), []
    for i, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for s in range(len(words) - width + 1):
            window = tuple(words[s:s + width])
            if window in seen:
                gone[s:s + width] = [True] * width
            seen.add(window)
        out.append((i, b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone)))
    return out


def test_equals_reading_all_windows_in_order(spark):
    rng = random.Random(4)  # made-up words with shared passages
    passages = [[rng.choice("ab cd éf gh ij".split()) + str(rng.randint(0, 3)) for _ in range(rng.randint(3, 60))]
                for _ in range(10)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            words += [str(rng.randint(0, 40)) for _ in range(rng.randint(0, 6))]
            p = rng.choice(passages)
            a = rng.randint(0, 10)
            words += p[a:a + rng.randint(5, 60)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, None), (201, ""), (202, "x " * 300), (203, "x " * 7), (204, "a b " * 9), (205, "y" * 70_000),
             (206, rows[0][1]), (207, "x " * 8)]
    for width, seed in ((8, 3), (20, 6)):
        docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
        got = sorted(tuple(r) for r in without_copied_passages(docs, width, seed).collect())
        assert got == expected(rows, width)


def test_documents_equal_reading_all_windows_in_order(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    got = sorted(tuple(r) for r in without_copied_passages(docs).collect())
    assert got == expected(sorted((r.doc_id, r.text) for r in docs.collect()), 20)


def test_repeated_rows_and_missing_ids(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(25)) for x in "ab")
    rows = [(None, a), (3, a + " " + b), (3, a + " " + b), (None, "few words"), (None, None)]
    got = without_copied_passages(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [
        (0, 0, 0), (0, 2, 0), (0, 25, 25), (3, 50, 0), (3, 50, 0)]


def test_empty_table(spark):
    assert without_copied_passages(spark.createDataFrame([], SCHEMA)).count() == 0

import hashlib
import random
from collections import Counter

from scorelab.llm.repeated_text import repeated_text_report, without_repeated_text
from scorelab.sources.tables import read_table

SCHEMA = "doc_id long, text string, spans string"


def expected(rows, width):
    """Counts of all windows, then a mark on every byte of each repeated one."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + width] for _, t in texts for s in range(len(t) - width + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - width + 1):
            if seen[t[s:s + width]] > 1:
                gone[s:s + width] = b"\1" * width
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)  # made-up letters with shared passages
    passages = ["".join(rng.choice("abcdeé ") for _ in range(rng.randint(20, 300))) for _ in range(8)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.randint(1, 5)):
            parts.append("".join(rng.choice("abcdefgh") for _ in range(rng.randint(0, 60))))
            p = rng.choice(passages)
            a = rng.randint(0, 20)
            parts.append(p[a:a + rng.randint(10, 300)])
        rows.append((i, "".join(parts)))
    return rows + [(100, None), (101, ""), (102, "x" * 39), (103, "x" * 500), (104, "y" * 41),
                   (105, "ab" * 70), (106, rows[0][1]), (106, rows[0][1]), (107, "é" * 30),
                   (108, "short")]


def test_equals_counting_all_windows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in repeated_text_report(docs, 40).collect())
    assert got == expected(rows, 40)


def test_equals_counting_all_windows_of_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text")
    got = sorted(tuple(r) for r in repeated_text_report(docs, 400).collect())
    assert got == expected([tuple(r) for r in docs.collect()], 400)


def test_cut_texts_stay_valid_and_keep_rows(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = without_repeated_text(docs, 40)
    assert got.columns == docs.columns
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.count() == len(rows)
    assert texts[100] is None and texts[101] == "" and texts[106] == "" and texts[108] == "short"


def test_texts_without_an_id(spark):
    rng = random.Random(8)
    a, b, c = ("".join(rng.choice("abcdefgh") for _ in range(90)) for _ in range(3))  # made-up letters
    rows = [(None, a + b), (None, b + c), (None, c), (1, a[10:80]), (2, a[5:60] + c[:50]), (None, None), (None, "short")]
    got = repeated_text_report(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), 40).collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(r[1:] for r in expected([(0, t) for _, t in rows], 40))


def test_empty_table(spark):
    assert repeated_text_report(spark.createDataFrame([], SCHEMA)).count() == 0

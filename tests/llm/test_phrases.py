import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from scorelab.llm.phrases import SHARE, _counts, collocations, together_score
from scorelab.session import setting
from scorelab.sources.tables import read_table

SCHEMA = "text string, lang string, phrase string"
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, most=3, least=10, top=2000):
    """All phrases counted and compared one by one."""
    counts, total, out = {}, Counter(), []
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            for n in range(1, most + 1):
                own.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, own in counts.items():
        phrases = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in phrases.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        scored = []
        for p, a in phrases.items():
            if 100 * covered[p] < 50 * a:
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                     for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s)
                for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_documents_equal_counting_all_phrases(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    rows = expected([(r.text, r.lang) for r in docs.collect()])
    assert len(rows) > 100
    assert sorted(tuple(r) for r in collocations(docs).collect()) == rows


def test_odd_rows_and_other_lengths(spark):
    rng = random.Random(2)  # made-up words
    words = ["The", "the", "É", "é", "x" * 300, "a-b", " ", "1", "re"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "."]) for _ in range(rng.randint(0, 40))),
             rng.choice(["en", "fr", None, "und"])) for _ in range(300)]
    rows += [(None, "en"), ("", None), (" ., ", "de"), ("over and " * 70_000, "es"), *rows[:20]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(4)
    for most, top in ((3, 2000), (4, 7), (2, 5)):
        assert sorted(tuple(r) for r in collocations(docs, most, top=top).collect()) == expected(rows, most, top=top)


def test_phrases_read_as_in_their_text():
    # made-up words; equal ones stand in several languages, rows and shares
    texts = ["Ab  cé\tab, ab", None, "cé AB cé", "", " x" * 3, "ab cé " * (SHARE // 5)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en", "fr", "fr", "en", "fr"], "text": texts})
    everything = SimpleNamespace(value=np.full(1, -1))
    got, want = Counter(), Counter()
    for part in _counts(3, everything)([batch]):
        for row in part.to_pylist():
            got[row["lang"], row["words"], row["phrase"]] += row["n"]
    for lang, text in zip(batch["lang"].to_pylist(), texts):
        for piece in (text or "").lower().split(","):
            words = piece.split()
            want[lang, 0, ""] += len(words)
            want.update((lang, n, " ".join(words[i:i + n])) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    assert got == want


def test_scored_phrases_are_joined_where_they_are(spark):
    docs = spark.createDataFrame([("made up words " * 20, "en")], "text string, lang string")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = collocations(docs)._jdf.queryExecution().executedPlan().toString()
    # the cuts for each of their two joins, their counts twice, the scores, the longer phrases, the ranks, all words
    assert plan.count("Exchange hashpartitioning") == 8


def test_score_is_exact_beyond_64_bits(spark):
    rows = [(3_000_000_019, 3_000_000_021, 7_000_000_001), (999_999_999_989, 999_999_999_989, 999_999_999_990), (1, 1, 1)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", together_score(*map(F.col, "alr")))
    assert [r[3] for r in got.collect()] == [10**6 * a * a // (l * r) for a, l, r in rows]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0

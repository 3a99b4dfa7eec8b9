import hashlib
import re

from scorelab.llm import contamination
from scorelab.sources.tables import read_table

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORDS.findall((text or "").translate(ASCII_LOWER))


def expected(docs, items, window=13):
    """Every window of every item looked up at every place."""
    owners = {}
    for item_id, text in items:
        own = words(text)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            owners.setdefault(tuple(own[i:i + n]), set()).add(item_id)
    sizes = {len(w) for w in owners}
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if w := owners.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= w
        listed = ",".join(sorted(map(str, found)))
        out.append((doc_id, len(own), len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(own)))
    return sorted(out, key=str)


def got(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_looking_up_every_window(spark, sf0001):
    docs, items = (read_table(spark, sf0001, t) for t in ("documents", "benchmark"))
    want = expected([tuple(r) for r in docs.select("doc_id", "text").collect()],
                    [tuple(r) for r in items.select("item_id", "text").collect()])
    assert any(r[5] for r in want)
    assert got(contamination.contamination_report(docs, items)) == want


ITEMS = [(1, "one two three four five"), (2, "Zwei"), (3, None), (4, " ... "), (None, "seven"), (10, "a b a b a b"),
         (10, "x y z x y"), (5, "one two three four five")]
DOCS = [(1, "ONE two, three-four five six", "s"), (2, None, "s"), (3, "", "s"), (4, "zwei zwei", "s"),
        (4, "zwei zwei", "s"), (None, "seven", "s"), (6, "a b " * 50000, "s"), (7, "x y z x", "s"),
        (8, "two three four", "s"), (9, "two three", "s")]


def made_up(spark):
    return (spark.createDataFrame(DOCS, "doc_id long, text string, items string"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_odd_rows_and_items_in_blocks(spark):
    docs, items = made_up(spark)
    want = expected([r[:2] for r in DOCS], [r for r in ITEMS if r[0]], 3)
    assert got(contamination.contamination_report(docs, items, 3)) == want
    found = contamination.benchmark_passages(docs.select("doc_id", "text"), items, 3, block_bytes=1)
    one = {r.doc_id: r for r in found.selectExpr("doc_id", f"{contamination.N_HIT} n", "items").collect()}
    assert {(i, one[i].n, len(set(one[i].items))) for i in one} == {(r[0], r[2], r[3]) for r in want}


def test_clean_rows_stay_whole(spark):
    docs, items = made_up(spark)
    kept = contamination.without_contaminated(docs, items, 3)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == ["2", "3", "9", "None"]
    assert contamination.without_contaminated(docs, items.limit(0)).count() == len(DOCS)
    assert contamination.contamination_report(docs.limit(0), items).count() == 0


def test_found_passages_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([("one two three", "x", 1.5)], "text string, items string, n_words double")
    items = spark.createDataFrame([(7, "two three")], "item_id long, text string")
    found = contamination.benchmark_passages(docs, items)
    assert found.columns == ["text", "n_words", "spans", "items"] and found.first().items == [7]

import numpy as np
import pyarrow as pa

from scorelab.llm import language, textarrays
from scorelab.sources.tables import read_table


def test_windows_hold_every_byte():
    texts = ["", None, "ABÉ", "x" * 600]
    windows, size, first = language.windows_of(*textarrays.utf8_column(pa.array(texts)))
    joined = [b"".join(w.tobytes()[:n] for w, n in zip(windows[a:b], size[a:b])) for a, b in zip(first[:-1], first[1:])]
    assert joined == [b"", b"", "abé".encode(), b"x" * 600]


def test_held_out_languages_are_found(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    found = found[found.held_out & found.lang.notna() & (found.lang_pred != "und")]
    assert len(found) > 100 and (found.lang_pred == found.lang).mean() > 0.9


def test_odd_rows(spark):
    rows = [(i, "one and the other " * 9, "en", 1) for i in range(40)] + [
        (i, "una y los otros " * 9, "es", 1) for i in range(40, 80)]
    odd = [(None, None, None, 1), (90, "", "en", 1), (91, "12 !", "es", 1), (91, "12 !", "es", 1),
           (92, "UNA Y LOS OTROS " * 30000, None, 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    found = sorted(((r.doc_id, r.lang_pred) for r in language.language_report(docs).collect()
                    if r.doc_id is None or r.doc_id >= 90), key=str)
    assert found == [(90, "und"), (91, "und"), (91, "und"), (92, "es"), (None, "und")]
    assert language.language_report(docs.limit(0)).count() == 0
    scores = np.array([r.score for r in language.language_report(docs).collect()])
    assert ((scores >= 0) & (scores <= 1)).all()


def test_every_one_of_many_languages_is_learnt(spark):
    rows = [(i, f"{chr(0x4e00 + i % 300)} word", f"l{i % 300}") for i in range(3000)]  # made-up languages
    network = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=600)
    assert len(network.languages) == 300

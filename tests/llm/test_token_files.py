import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from scorelab.llm.token_files import token_file_index, write_token_files
from scorelab.session import job_dir
from scorelab.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string"


def expected(rows):
    tokenizer, out, start = Tokenizer.from_file(PATH), [], 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def written(spark, docs):
    path = job_dir(spark, "test")
    write_token_files(docs, PATH, 2, path)
    return path, sorted(tuple(r) for r in token_file_index(spark, path).collect())


def test_documents_equal_encoding_whole_texts(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    path, got = written(spark, docs)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()])
    plan = spark.read.orc(path).where("doc_id = 7")
    assert plan.count() == 1
    assert "EqualTo(doc_id,7)" in plan._jdf.queryExecution().toString()


def test_odd_rows(spark):
    rows = [(5, None), (3, ""), (9, "A  b\n\nC\t d e"), (2, "é ́x İ Σ"),
            (9, "twice"), (9, "twice"), (-4, "don't 12 <|endoftext|> x"), (11, "z" * 3000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    assert written(spark, docs)[1] == expected(rows)


def test_empty_table(spark):
    assert written(spark, spark.createDataFrame([], SCHEMA))[1] == []

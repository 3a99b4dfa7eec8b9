import hashlib
import os
import random

import tiktoken

from scorelab.llm.bpe import SPLIT_PATTERN, encode_texts, encoding_report, read_ranks, text_encoder
from scorelab.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, ids string"


def known_encoder():
    ranks = text_encoder(read_ranks(PATH)).encoder.ranks
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_merging_by_rank():
    encode, known = text_encoder(read_ranks(PATH)).encode, known_encoder()
    rng = random.Random(1)  # made-up texts over small alphabets, to meet many merges
    for letters in ("ab", "etaoin shrdlu", " \n\t\x1c\xa0a", "'s 'll't", "éàüß ñ", "0123 $%&*#\n",
                    "漢字かな😀 　", "<|endoftext|>"):
        for _ in range(400):
            text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 50)))
            assert encode(text).tolist() == known.encode_ordinary(text), repr(text)


def test_documents_round_trip(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    known = known_encoder()
    got = {r.doc_id: r.ids for r in encode_texts(docs, PATH).collect()}
    assert got == {i: known.encode_ordinary(t) for i, t in texts.items()}
    for r in encoding_report(docs, PATH).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert r.n_tokens == len(got[r.doc_id])


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a" * 3000, "x"), (3, "a" * 3000, "x"), (4, "\n", "x")]
    got = sorted(tuple(r) for r in encoding_report(spark.createDataFrame(rows, SCHEMA), PATH).collect())
    nothing = hashlib.sha256(b"").hexdigest()
    assert got[0] == (1, 0, nothing, nothing) and got[1] == (2, 0, nothing, nothing)
    assert got[2] == got[3] and got[2][3] == hashlib.sha256(b"a" * 3000).hexdigest()
    assert encoding_report(spark.createDataFrame([], SCHEMA), PATH).count() == 0

"""Byte-level BPE encoding and decoding of text columns.

A piece of text is encoded in time linear in its length.  An Aho-Corasick
automaton over the vocabulary (bytes mapped to Latin-1 characters) gives the
longest token at each place.  A row of tokens is the one that merging by rank
produces if and only if every two neighbours, encoded together, stay as they
are; so the encoder takes the longest token, falls back to shorter ones where
it doesn't fit its predecessor, and steps back where none does.  Which
neighbours fit is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import kept, textarrays
from scorelab.session import ship_package
from scorelab.sources.tables import read_table

#: Contractions, words, numbers and other signs, each with one space before it, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = float("inf")


def read_ranks(path: str) -> bytes:
    """The vocabulary file: a line for each token, its bytes in base 64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


class BytePairEncoder:
    """Encodes a piece of text by longest matches and steps back where they can't stand."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.codes = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.automaton.make_automaton()
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]] | None] = {}
        self.following = Remembered(lambda pair: self.longest_fitting(*pair))
        self.shorter = Remembered(self.next_shorter)

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes this one; None if merging by rank never does."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, NEVER), i)
                          for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                return None
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, float]] | None:
        """What stands at the left (0) or right (1) end of a token while it is merged.

        Each part comes with the rank of the merge that ends it.
        """
        key = (token, side)
        if key not in self.edges:
            if len(token) == 1:
                found = [(token, NEVER)]
            else:
                halves = self.halves(token)
                inner = None if halves is None else self.edge(halves[side], side)
                found = None if inner is None else \
                    [*inner[:-1], (inner[-1][0], self.ranks[token]), (token, NEVER)]
            self.edges[key] = found
        return self.edges[key]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether no merge ever joins the two tokens across their border.

        Merges happen in the order of their ranks, of equal ones the leftmost
        first, so each pair of parts that meet at the border is met in turn.
        An empty left token stands for the start of the text.
        """
        lefts = self.edge(left, 1) if left else [(b"", NEVER)]
        rights = self.edge(right, 0)
        if lefts is None or rights is None:
            return False
        i = j = 0
        while left:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.ranks.get(a + b, NEVER)
            if rank < a_ends and rank <= b_ends:
                return False
            if a_ends == b_ends == NEVER:
                break
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
        return True

    def next_shorter(self, token: bytes) -> bytes:
        """The longest token that this one begins with; empty for a single byte."""
        token = token[:-1]
        while token and token not in self.ranks:
            token = token[:-1]
        return token

    def longest_fitting(self, left: bytes, token: bytes) -> bytes:
        """The token, or the longest one it begins with, that fits after the left one; empty if none."""
        while token and not self.fits(left, token):
            token = self.shorter[token]
        return token

    def encode(self, data: bytes) -> bytes:
        """The ids of a piece of text, each as four bytes, the lowest first."""
        if data in self.codes:
            return self.codes[data]
        text = data.decode("latin-1")
        longest, following, shorter = self.automaton.iter_long, self.following, self.shorter
        tokens, last, at, end, dead = [], b"", 0, len(data), set()
        option = next(longest(text))[1]
        while True:
            option = following[last, option]
            while at + len(option) in dead:
                option = following[last, shorter[option]]
            if option:
                tokens.append(option)
                at += len(option)
                if at == end:
                    return b"".join(map(self.codes.__getitem__, tokens))
                last, option = option, next(longest(text, at))[1]
            else:  # no token can follow here, so no way leads through this place
                dead.add(at)
                option = shorter[tokens.pop()]
                at -= len(last)
                last = tokens[-1] if tokens else b""


class Remembered(dict):
    """Results of a function of the key, up to a number of them."""

    def __init__(self, function, most: int = 500_000):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = found = self.function(key)
        return found


class TextEncoder:
    """Encodes texts word by word; the ids of words are remembered.

    A word is what stands between two spaces.  It is encoded with the space
    before it, or with a line break where it begins with one.
    """

    def __init__(self, encoder: BytePairEncoder, pattern: str):
        self.encoder, self.split = encoder, regex.compile(pattern).findall
        self.pieces = Remembered(lambda piece: encoder.encode(piece.encode()))
        self.words = Remembered(lambda word: self.ids(word if word[0] == "\n" else " " + word), 1_000_000)

    def ids(self, text: str) -> bytes:
        pieces, encode = self.pieces, self.encoder.encode
        return b"".join([pieces[p] if len(p) < 64 else encode(p.encode()) for p in self.split(text)])

    def encode(self, text: str) -> np.ndarray:
        """All ids of a text.

        Where all white space is single spaces and line breaks between words,
        a piece begins at each of them, so words can be taken one by one.
        """
        words, apart = text.replace("\n", " \n").split(" "), text.split()
        if len(words) != len(apart) or len(text) - len(words) + 1 != sum(map(len, apart)):
            ids = self.ids(text)
        else:
            ids = self.ids(words[0]) + b"".join(map(self.words.__getitem__, words[1:]))
        return np.frombuffer(ids, "<i4")


def text_encoder(vocabulary: bytes, pattern: str = SPLIT_PATTERN) -> TextEncoder:
    """The encoder of a vocabulary, kept by each Python process for its next tasks."""
    return kept.once(("bpe", hashlib.sha256(vocabulary).hexdigest(), pattern),
                     lambda: TextEncoder(BytePairEncoder(vocabulary), pattern))


def encode_texts(docs: DataFrame, vocabulary_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """doc_id and ids (array<int>) of each text; null is an empty text.

    ``vocabulary_path`` is a file of base-64 tokens and ranks that holds all
    single bytes.  Each match of ``pattern`` is encoded on its own and no text
    is taken for a special token.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoding(docs.sparkSession, vocabulary_path, pattern),
                                                    "doc_id long, ids array<int>")


def _encoding(spark: SparkSession, vocabulary_path: str, pattern: str):
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(read_ranks(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value, pattern).encode
        for batch in batches:
            _, offsets = textarrays.utf8_column(batch.column("text"))
            for i, j in textarrays.row_groups(offsets, 1 << 22):
                ids = [encode(text or "")
                       for text in batch.column("text").slice(i, j - i).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))],
                    ["doc_id", "ids"])
    return run


def decode_ids(vocabulary: bytes, ids: np.ndarray) -> bytes:
    """The bytes that the tokens stand for."""
    return b"".join(map(text_encoder(vocabulary).encoder.tokens.__getitem__, ids.tolist()))


def encoding_report(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    ``docs`` has doc_id and text; other columns are ignored, null is an empty
    text.  Returns for each row doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encode = _encoding(docs.sparkSession, vocabulary_path, SPLIT_PATTERN)
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))

    def run(batches):
        for batch in encode(batches):
            ends = batch.column("ids").offsets.to_numpy()
            ids = batch.column("ids").values.to_numpy()
            own = [ids[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(ends).astype(np.int64)),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in own]),
                pa.array([hashlib.sha256(decode_ids(vocabulary.value, x)).hexdigest() for x in own])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token digests of the documents table under the multilingual byte-level vocabulary.

    ``tokenizer_dir`` holds the vocabulary files; by default the environment
    variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encoding_report(read_table(spark, data_dir, "documents"),
                           os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))

"""Token ids as ORC files in document order, for training loaders.

ORC stores integers run-length encoded in stripes that are read in parallel,
with a row index and a Bloom filter on doc_id, so one document is found
without reading the others.  Each row has doc_id, block, start_in_block,
n_tokens and ids; blocks are numbered in the order of doc_id.
"""

from __future__ import annotations

import os
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorelab.llm import kept, textarrays
from scorelab.session import job_dir, ship_package
from scorelab.sources.tables import read_table

FORMAT = {
    "compression": "zstd",
    "orc.stripe.size": str(32 << 20),
    "orc.row.index.stride": "2000",
    "orc.create.index": "true",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class WordTokens(dict):
    """Ids of words, as 32-bit integers, under a tokenizer that ignores white space between words."""

    def __init__(self, definition: str, most: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text

    def fill(self, words: set[str]) -> None:
        """Encode the words that aren't known yet, all at once."""
        if len(self) + len(words) > self.most:
            self.clear()
        new = [w for w in words if w not in self]
        for at in range(0, len(new), 20_000):
            part = new[at:at + 20_000]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.update(zip(part, (array("i", x.ids).tobytes() for x in found)))


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path``.

    ``docs`` has doc_id and text; other columns are ignored, null is an empty
    text.  ``tokenizer_path`` is a definition for the tokenizers library whose
    pre-tokenizer drops white space, so that words are encoded one by one.
    Rows are in ascending order of doc_id, within and across files; rows that
    repeat a doc_id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = kept.once(("words", definition.value), lambda: WordTokens(definition.value))
        block, start, end = TaskContext.get().partitionId(), 0, array("i", [end_id]).tobytes()
        for batch in batches:
            _, offsets = textarrays.utf8_column(batch.column("text"))
            for i, j in textarrays.row_groups(offsets, 1 << 22):
                words = [(text or "").replace("\n", " ").split(" ")
                         for text in batch.column("text").slice(i, j - i).to_pylist()]
                known.fill(set().union(*words))
                ids = [b"".join(map(known.__getitem__, own)) + end for own in words]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(np.full(j - i, block, np.int32)),
                     pa.array(ends[:-1] + start), pa.array(np.diff(ends)),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                              pa.array(np.frombuffer(b"".join(ids), np.int32)))],
                    ["doc_id", "block", "start_in_block", "n_tokens", "ids"])
                start += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "doc_id long, block int, start_in_block long, n_tokens long, "
                         "ids array<int>")
     .write.options(**FORMAT).orc(path))


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in token files, read from the files.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("doc_id", "block", "start_in_block", "n_tokens")),
                pa.array([zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])],
                         pa.int64())],
                ["doc_id", "block", "start_in_block", "n_tokens", "ids_crc32"])

    files = spark.read.schema("doc_id long, block int, start_in_block long, n_tokens long, "
                              "ids array<int>").orc(path)
    rows = files.mapInArrow(run, "doc_id long, block int, start_in_block long, n_tokens long, "
                                 "ids_crc32 long")
    last = files.groupBy("block").agg(F.max_by(F.expr("start_in_block + n_tokens"),
                                               "start_in_block").alias("size"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = last.select("block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return (rows.join(F.broadcast(first), "block")  # one row for each file
            .select("doc_id", (F.col("first") + F.col("start_in_block")).alias("start"),
                    "n_tokens", "ids_crc32"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents table as token files and return the index read back from them.

    ``tokenizer_dir`` holds the tokenizers' files; by default the environment
    variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = job_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"),
                      os.path.join(folder, "word_bpe_49k.json"), 2, path)
    return token_file_index(spark, path)

"""From raw documents to token ids: filter, deduplicate, decontaminate, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import bpe, contamination, line_quality, near_duplicates, repeated_text
from scorelab.llm.rows import free_name
from scorelab.session import materialize
from scorelab.sources.tables import read_table


def drop_bad_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier doesn't reject.

    It learns from the labels table and the texts that it marks.
    """
    model = line_quality.train(docs, read_table(spark, data_dir, "labels"))
    return line_quality.without_bad_quality(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates.

    Documents without an id come after all others, in the order of a hash of their
    text.  Rows that repeat both id and text are one document.
    """
    key = F.expr("coalesce(doc_id, if(text != '', shiftrightunsigned(xxhash64(text), 2) + 4611686018427387904, null))")
    order = free_name(docs, "order")
    keyed = docs.withColumn(order, key)
    known = keyed.where(F.col(order).isNotNull())
    found = near_duplicates.near_duplicates(known.select(F.col(order).alias("doc_id"), "text"))
    kept = keyed.join(found.where("not kept").select(F.col("doc_id").alias(order)), order, "left_anti")
    repeated = known.groupBy(order).agg(F.count("*").alias("rows")).where("rows > 1").select(order)
    return (kept.join(repeated, order, "left_anti")
            .unionByName(kept.join(repeated, order, "left_semi").dropDuplicates([order, "text"]))
            .select(*docs.columns))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 200 bytes and more, some 35 to 50 words, that occur anywhere else."""
    return repeated_text.without_repeated_text(docs, width=200).withColumn("n_chars", F.length("text").cast("long"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that don't hold passages of the benchmark table."""
    return contamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token ids of each text, by the vocabulary in the folder TOKENIZER_DIR."""
    return bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("contamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), "corpus_pipeline", spread=False)
    return docs

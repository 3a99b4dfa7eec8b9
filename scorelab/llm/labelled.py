"""Choosing labelled rows to learn from, apart from those held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all training: a fifth, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, label: str, most: int, least: int = 20) -> DataFrame:
    """About ``most`` rows (doc_id, ``label``), evenly over all labels, chosen by hash of id.

    With very many labels there are more rows: each label gives ``least`` if it has
    them.  Only ids and labels are read, and rows beyond each label's share drop out
    before any shuffle.
    """
    rows = rows.select("doc_id", label)
    rows = rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_rows"))
    labels = max(1, counts.count())
    share = max(most / labels, least)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0 ** 53
    drawn = rows.join(counts, label).where(draw * F.col("_rows") < share).select("doc_id", label)
    return drawn.limit(int(2 * labels * share))  # reached only where one id has very many rows

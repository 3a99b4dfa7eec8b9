"""Whole rows that travel beside their text, whatever their other columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """text, and all other columns as the struct row."""
    others = [c for c in docs.columns if c != "text"]
    return docs.select((F.struct(*others) if others else F.lit(0)).alias("row"), "text")


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``packed`` took, in their order."""
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores after it if the table has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name

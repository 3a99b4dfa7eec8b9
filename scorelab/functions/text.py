"""Parsing of raw text fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with at most one decimal point, and at least one digit.
NUMBER_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# First run of three ASCII letters anywhere in the text.
THREE_LETTER_PATTERN = r"[A-Za-z]{3}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def number_or_null(c: str | Column) -> Column:
    """Trimmed text read as a double when it is digits with at most one decimal
    point, else NULL.  The row itself is never dropped."""
    text = strip_space(c)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def text_kind(c: str | Column) -> Column:
    """Classify raw numeric text as 'null', 'empty', 'numeric' or 'other'."""
    text = strip_space(c)
    return (F.when(_col(c).isNull(), F.lit("null"))
            .when(text == "", F.lit("empty"))
            .when(text.rlike(NUMBER_PATTERN), F.lit("numeric"))
            .otherwise(F.lit("other")))


def extract_code(c: str | Column, pattern: str = THREE_LETTER_PATTERN) -> Column:
    """First match of ``pattern`` in the text, or NULL when nothing matches."""
    return F.regexp_substr(_col(c), F.lit(pattern))

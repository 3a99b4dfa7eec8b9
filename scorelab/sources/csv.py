"""Headered CSV scans with missing-value tokens turned into NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that spreadsheet and notebook exports write for a missing value.
MISSING_TOKENS = ("", "NA", "NaN")

# Digits with an optional sign, decimal point and exponent.
SIGNED_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             missing: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Read a headered CSV into a typed table, one row per record.

    Quoted cells may hold commas, line breaks and doubled quotes.

    With a schema, every column is read as text and converted with
    ``try_cast`` so a bad value becomes NULL instead of failing the job; a
    floating NaN also becomes NULL.  The header must name the schema's columns in their order.  Text columns keep their blanks, and a
    number with a type suffix (``5d``) is a bad value.  Without one, Spark infers the types.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("multiLine", True).option("escape", '"')
    if schema is None:
        df = reader.option("inferSchema", True).option("nullValue", "NA").csv(path)
        return df.select([_nan_to_null(df, f) for f in df.schema.fields])
    raw = reader.option("enforceSchema", False).schema(T.StructType([T.StructField(f.name, T.StringType(), True)
                                      for f in schema.fields])).csv(path)
    cols = []
    for f in schema.fields:
        text = F.col(f"`{f.name}`")
        if not isinstance(f.dataType, T.StringType):
            text = F.trim(text)
        value = F.when(text.isin(*missing) | text.isNull(), F.lit(None)).otherwise(text)
        if isinstance(f.dataType, T.BooleanType):
            low = F.lower(value)
            typed = F.when(low.isin("true", "1"), F.lit(True)).when(
                low.isin("false", "0"), F.lit(False))
        else:
            if isinstance(f.dataType, T.NumericType):
                value = F.when(value.rlike(SIGNED_NUMBER), value)
            typed = value.try_cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            typed = F.nanvl(typed, F.lit(None).cast(f.dataType))
        cols.append(typed.alias(f.name))
    return raw.select(cols)


def _nan_to_null(df: DataFrame, field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return F.nanvl(c, F.lit(None).cast(field.dataType)).alias(field.name)
    return c

"""Typed views of raw exports whose fields arrive as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import parse_decimal, parse_truncated_int, strip_ws

# The census extract's 15 fields in file order, with their declared types.
CENSUS_FIELDS = [
    ("age", "int"), ("workclass", "string"), ("fnlwgt", "int"), ("education", "string"),
    ("education_num", "int"), ("marital_status", "string"), ("occupation", "string"),
    ("relationship", "string"), ("race", "string"), ("sex", "string"), ("capital_gain", "int"),
    ("capital_loss", "int"), ("hours_per_week", "int"), ("native_country", "string"), ("income", "string"),
]
CENSUS_COLUMNS = [c for c, _ in CENSUS_FIELDS]
CENSUS_INT_COLUMNS = [c for c, t in CENSUS_FIELDS if t == "int"]

# Headerless census CSV: every field read as text, typed afterwards.
CENSUS_RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CENSUS_COLUMNS])


def census_typed(raw: DataFrame) -> DataFrame:
    """Strip white space from every field; integer fields parse as decimal
    numbers truncated toward zero ('NaN', '?', empty or bad text give null);
    text fields keep their value, '?' included."""
    out = []
    for c, t in CENSUS_FIELDS:
        out.append((parse_truncated_int(c) if t == "int" else strip_ws(c)).alias(c))
    return raw.select(*out)


def heart_typed(raw: DataFrame) -> DataFrame:
    """Heart exports with ``age`` read from its stripped text as a double."""
    return raw.withColumn("age", parse_decimal("age"))


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows without a null (or NaN) in any of ``columns`` (default: all)."""
    return df.dropna("any", subset=columns)


def absolute(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumns({c: F.abs(F.col(c)) for c in columns})

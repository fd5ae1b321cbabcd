"""Delimited-text sinks with a header, and their exact readers.

Spark's CSV defaults read an empty string back as NULL and trim spaces on
write.  These options keep both apart: NULL is written as the marker \\N and
an empty string as "", a text that reads like the
marker gets one more backslash, nothing is trimmed, and quotes are doubled (RFC 4180),
so commas, quotes, line breaks and Unicode survive a round trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def _marked(df: DataFrame) -> DataFrame:
    return _texts(df, lambda c: F.regexp_replace(c, r"^(\\+N)\z", r"\\$1"))


def _unmarked(df: DataFrame) -> DataFrame:
    return _texts(df, lambda c: F.regexp_replace(c, r"^\\(\\+N)\z", "$1"))


def write_delimited(df: DataFrame, path: str) -> None:
    """Writes `df` under `path` with a header row, replacing earlier output (one file per task)."""
    _marked(df).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def write_report(report: DataFrame, path: str, order: Sequence[Column | str]) -> None:
    """Writes a small ordered report as one file, rows in `order`.

    Reports have one row per group (at most a few thousand), so one task is enough.
    """
    _marked(report).coalesce(1).sortWithinPartitions(*order).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Reads files written by `write_delimited` back with the given column names and types."""
    return _unmarked(spark.read.schema(schema).options(**_READ_OPTIONS).csv(path))


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a one-file report back in file order."""
    df = read_delimited(spark, path, schema).withColumn("_line", F.monotonically_increasing_id())
    return df.orderBy("_line").drop("_line")

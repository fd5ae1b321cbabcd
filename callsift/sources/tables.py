"""Reading the landed and stored tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift import schema


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_calls(spark: SparkSession, tables_dir: str, name: str = "stored_calls") -> DataFrame:
    """The typed call table with the columns of the call schema, in order."""
    df = read_table(spark, tables_dir, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.CALLS_SCHEMA.fields])


def read_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON-lines landings: batch_id, line_no, received_at, payload."""
    return read_table(spark, tables_dir, "call_records").select("batch_id", "line_no", "received_at", "payload")


def empty_calls(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schema.CALLS_SCHEMA)

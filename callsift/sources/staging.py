"""Intermediate tables in the shared work folder.

A frame that several later steps read, or that a lost executor must not force
to be computed again, is written once as Parquet under the session's shared
checkpoint folder and read back from there.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.session import fresh_folder


def staged(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, written to a new folder of the shared work folder and read back."""
    spark = frame.sparkSession
    path = fresh_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A few rows as a frame of one part, for log rows and lists of dates.

    The rows travel as a literal, so writing them starts no Python worker.  Times are moments, not local times.
    """

    def text(value) -> str:
        return (value.astimezone(timezone.utc) if isinstance(value, datetime) else value).isoformat()

    literal = json.dumps([dict(zip(schema.names, row)) for row in rows], default=text)
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(literal), T.ArrayType(schema))))

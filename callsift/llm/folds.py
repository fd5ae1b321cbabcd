"""Deterministic folds and bounded training samples of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PARTS = 20


def fold(id_col: str, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo `folds`; an id of null falls in no fold (null)."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """At most `per_class` rows of each class, chosen by a hash of the id, so alike at every size of the table.

    Each class is drawn in `SAMPLE_PARTS` equal parts, so that a class holding most rows is not ranked in one task.
    """
    part = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(SAMPLE_PARTS)).alias("_part")
    order = Window.partitionBy(class_col, "_part").orderBy(F.xxhash64(id_col), id_col)
    ranked = rows.select("*", part).withColumn("_rank", F.row_number().over(order))
    return ranked.filter(F.col("_rank") <= per_class // SAMPLE_PARTS).drop("_rank", "_part")

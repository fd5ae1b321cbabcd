"""Checks and hashing for tables of vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_vector(vector: Column | str) -> Column:
    """True for a vector that is not null or empty and has only finite components."""
    v = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(v.isNotNull() & (F.size(v) > 0) & ~odd, F.lit(False))


def stacked(column) -> np.ndarray:
    """A pandas column of equally long vectors as a matrix of doubles."""
    return np.stack(column.to_list()).astype(np.float64)

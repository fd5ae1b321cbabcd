"""The reporting job: saved reports equal the individual reports, headlines equal their queries."""

from __future__ import annotations

from callsift import schema


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_exact_rounding(spark):
    from pyspark.sql import functions as F

    from callsift.functions.rounding import mean_of_cents, pct_half_up

    df = spark.createDataFrame([(1, 16, 23, 4000, 10050, 2)], "a long, b long, c long, d long, s long, n long")
    (r,) = df.select(
        pct_half_up("a", "b", 2), pct_half_up("a", "b", 1), pct_half_up("c", "d", 2), mean_of_cents("s", "n"), mean_of_cents(F.lit(-5), F.lit(2))
    ).collect()
    assert tuple(r) == (6.25, 6.3, 0.58, 50.25, -0.03)

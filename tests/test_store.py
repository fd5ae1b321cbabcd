"""Multi-run scenarios of the call store: idempotence, moved dates, rejects, stops and invalid input."""

from __future__ import annotations

import datetime as dt

import pytest
from callsift.sources.staging import small_frame

RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def table(st):
    return sorted((tuple(r) for r in st.calls().collect()), key=repr)


def test_small_frames_keep_dates_times_and_nulls(spark):
    rows = [(1, dt.date(2025, 3, 1), RUN_TIME, "é\"\\"), (None, None, None, None)]
    got = small_frame(spark, rows, spark.createDataFrame([], "n long, d date, t timestamp, s string").schema)
    assert got.selectExpr("n", "d", "unix_seconds(t)", "s").collect() == [(1, rows[0][1], int(RUN_TIME.timestamp()), rows[0][3]), rows[1]]
    assert small_frame(spark, [], got.schema).count() == 0

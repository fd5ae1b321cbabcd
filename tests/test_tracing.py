"""Repairs, version histories and lost calls on small hand-made records."""

from __future__ import annotations

import datetime as dt

import pytest

from callsift import schema
from callsift.operators.enrich import enrich
from callsift.plans import tracing
from callsift.plans.ingest import classify_records
from rawrecords import raw_frame, record

RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_good_record_behind_a_bad_one_is_recoverable(spark):
    raw = raw_frame(spark, [
        record(call_id="A", start_time="soon"), record(call_id="A"),
        record(call_id="B", start_time="soon"), record(call_id="B", end_time="2020-01-01T00:00:00"),
        record(call_id="C", language="x"), record(call_id="C"),
        record(call_id="D", language="x"), record(call_id="a", language="x"), record(call_id=None, language="x"),
    ])
    stored = spark.createDataFrame([("D",)], "call_id string")
    got = {r["call_id"]: (r["records"], r["first_reason"], r["recoverable"]) for r in tracing.lost_calls(classify_records(raw), stored).collect()}
    assert got == {"A": (2, "malformed_timestamp", True), "B": (2, "malformed_timestamp", False), "a": (1, "bad_type: invalid language 'x'", False)}

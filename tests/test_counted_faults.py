"""Faults injected by exact count, and one run over landed files of both kinds."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from callsift import schema
from callsift.operators.faults import BAD_TIMESTAMPS, inject_faults_by_count
from rawrecords import absent, raw_frame, record

RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_exact_counts_of_faults(spark):
    raw = raw_frame(spark, [record(call_id=f"C{i // 3}", start_time=absent() if i % 5 == 0 else "2024-01-02T10:00:00") for i in range(300)])
    raw = raw.unionByName(raw.filter("line_no < 40"))  # a batch landed twice in part
    rows = inject_faults_by_count(raw, seed=5, missing=60, copies=50, bad_times=70).collect()
    assert len(rows) == 340 + 50 and sum(r["is_copy"] for r in rows) == 50
    assert sum(r["removed_key"] is not None and not r["is_copy"] for r in rows) == 60
    assert sum(r["bad_time_key"] is not None for r in rows) == 70
    assert {r["removed_key"] for r in rows} - {None} == set(schema.REQUIRED_KEYS)
    original = {r["line_no"]: json.loads(r["payload"]) for r in raw.collect()}
    for r in rows:
        want, got = dict(original[r["line_no"]]), json.loads(r["payload"])
        want.pop(r["removed_key"], None)
        if r["bad_time_key"] in want:
            assert got[r["bad_time_key"]] in BAD_TIMESTAMPS
            want[r["bad_time_key"]] = got[r["bad_time_key"]]
        assert got == want
    again = inject_faults_by_count(raw.repartition(7), seed=5, missing=60, copies=50, bad_times=70).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    other = inject_faults_by_count(raw, seed=6, missing=60, copies=50, bad_times=70).collect()
    assert Counter(map(tuple, other)) != Counter(map(tuple, rows))


def test_every_row_where_there_are_fewer(spark):
    raw = raw_frame(spark, [record(), record()])
    rows = inject_faults_by_count(raw, seed=1, missing=9, copies=9, bad_times=9).collect()
    assert len(rows) == 4 and all(r["removed_key"] and r["bad_time_key"] for r in rows)
    assert inject_faults_by_count(raw.filter("false"), seed=1, missing=9, copies=9, bad_times=9).count() == 0

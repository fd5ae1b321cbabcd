"""Fault injectors keep every other JSON value exact; sinks round-trip exactly."""

from __future__ import annotations

import json

from callsift.operators import faults
from callsift.plans.ingest import classify_records
from callsift.plans.stress import quarantine_csv_roundtrip
from callsift.session import fresh_folder
from rawrecords import absent, raw_frame, record


def _payloads(df):
    return {r["line_no"]: json.loads(r["payload"]) for r in df.collect()}


def _lines(spark, n):
    recs = [record(call_id=f"C{i}", agent_id=None if i % 3 == 0 else "AGT1", amount_promised=None) for i in range(n)]
    return raw_frame(spark, recs)


def test_missing_fields_removes_exactly_one_key(spark):
    raw = _lines(spark, 120)
    out = _payloads(faults.inject_missing_fields(raw))
    src = _payloads(raw)
    for line, rec in out.items():
        if line % 50 == 7:
            gone = set(src[line]) - set(rec)
            assert len(gone) == 1 and rec == {k: v for k, v in src[line].items() if k not in gone}
        else:
            assert rec == src[line]
    reasons = {r["line_no"]: r["rejection_reason"] for r in classify_records(faults.inject_missing_fields(raw)).collect()}
    assert all(reasons[line].startswith("missing_field") for line in out if line % 50 == 7)


def test_duplicate_rows_arrive_later_and_are_duplicates(spark):
    raw = _lines(spark, 100)
    out = faults.inject_duplicate_rows(raw)
    assert out.count() == 100 + sum(1 for i in range(100) if i % 40 == 3)
    reasons = {r["line_no"]: r["rejection_reason"] for r in classify_records(out).collect()}
    assert reasons[1_000_003].startswith("duplicate") and reasons[3] is None


def test_malformed_timestamps_follow_the_rule(spark):
    raw = raw_frame(spark, [record(call_id=f"C{i}") if i != 71 else record(call_id="C71", end_time=absent()) for i in range(200)])
    out = _payloads(faults.inject_malformed_timestamps(raw))
    assert out[11]["start_time"] == faults.BAD_TIMESTAMPS[0]
    assert out[71] == _payloads(raw)[71]
    assert out[131]["start_time"] == faults.BAD_TIMESTAMPS[2]
    assert out[191]["end_time"] == faults.BAD_TIMESTAMPS[3]


def test_quarantine_csv_round_trip_is_exact(spark):
    recs = [
        record(language=" Hindi,\n\"x\""),
        record(call_id="C2", disposition_code=""),
        record(call_id="C3", start_time="2024/01/15 25:61:00", amount_promised=0),
    ]
    raw = raw_frame(spark, recs)
    from callsift.operators.enrich import quarantine_rows

    want = sorted(tuple(r) for r in quarantine_rows(classify_records(raw)).collect())
    got = sorted(tuple(r) for r in quarantine_csv_roundtrip(raw, fresh_folder(spark, "csv-test")).collect())
    assert got == want and any(r[6] == ' Hindi,\n"x"' for r in got) and any(r[7] == "" for r in got)

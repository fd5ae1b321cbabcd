"""Edge records: each changes one valid record and checks the first failing rule, or the enriched row."""

from __future__ import annotations

import datetime as dt

import pytest

from callsift.operators import enrich as enrich_ops
from callsift.operators import validate
from callsift.plans.ingest import classify_records
from rawrecords import absent, raw_frame, record


def reasons(spark, records, rules=validate.DEFAULT_RULES):
    rows = classify_records(raw_frame(spark, records), rules).orderBy("line_no").collect()
    return [r["rejection_reason"] for r in rows]


def enriched(spark, records):
    return enrich_ops.enrich(classify_records(raw_frame(spark, records))).collect()


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({}, None),
        ({"language": absent(), "agent_id": absent()}, "missing_field: agent_id, language"),
        ({"agent_id": None}, None),
        ({"retry_flag": 1}, "bad_type: retry_flag must be boolean"),
        ({"retry_flag": "true"}, "bad_type: retry_flag must be boolean"),
        ({"retry_flag": None}, "bad_type: retry_flag must be boolean"),
        ({"call_outcome": None}, "bad_type: invalid call_outcome 'None'"),
        ({"language": "hindi"}, "bad_type: invalid language 'hindi'"),
        ({"language": " Hindi"}, "bad_type: invalid language ' Hindi'"),
        ({"disposition_code": ""}, "bad_type: invalid disposition_code ''"),
        ({"call_id": absent(), "start_time": "bad"}, "missing_field: call_id"),
        ({"start_time": None}, "malformed_timestamp"),
        ({"start_time": "2024-02-30T10:00:00"}, "malformed_timestamp"),
        ({"start_time": "30-13-2024 10:00:00"}, "malformed_timestamp"),
        ({"start_time": ""}, "malformed_timestamp"),
        ({"start_time": "not-a-timestamp"}, "malformed_timestamp"),
        ({"start_time": "2024/01/15 25:61:00"}, "malformed_timestamp"),
        ({"start_time": "2024"}, "malformed_timestamp"),
        ({"start_time": "2024-01-02T10:00:00+05:30"}, "malformed_timestamp"),
        ({"start_time": "2024-01-02T10:00:00Z"}, "malformed_timestamp"),
        ({"start_time": "2024-01-02T10:00:00.5"}, "malformed_timestamp"),
        ({"start_time": 1704189600000}, "malformed_timestamp"),
        ({"end_time": "2024-01-02T09:59:59"}, "negative_duration"),
        ({"extra_key": {"nested": [1, 2]}}, None),
    ],
)
def test_single_record(spark, changes, expected):
    assert reasons(spark, [record(**changes)]) == [expected]


def test_clean_record_is_enriched_in_local_time(spark):
    (row,) = enriched(spark, [record()])
    assert row["start_time"] == dt.datetime(2024, 1, 2, 15, 30)
    assert row["call_hour"] == 15 and row["call_duration_seconds"] == 120.0
    assert row["duration_bucket"] == "medium" and row["is_weekend"] is False
    assert row["amount_promised"] == 100.5 and row["is_amount_imputed"] is False


@pytest.mark.parametrize("seconds, bucket", [(0, "short"), (59, "short"), (60, "medium"), (300, "medium"), (301, "long")])
def test_duration_buckets(spark, seconds, bucket):
    end = (dt.datetime(2024, 1, 2, 10) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S")
    (row,) = enriched(spark, [record(end_time=end)])
    assert row["duration_bucket"] == bucket


@pytest.mark.parametrize(
    "amount, value, flagged",
    [(None, 0.0, True), (absent(), 0.0, True), (0, 0.0, False), ("n/a", 0.0, True), ("", 0.0, True), (-5, -5.0, False)],
)
def test_amount_imputation(spark, amount, value, flagged):
    (row,) = enriched(spark, [record(amount_promised=amount)])
    assert (row["amount_promised"], row["is_amount_imputed"]) == (value, flagged)


@pytest.mark.parametrize(
    "start, date, hour, weekend",
    [
        ("2024-01-05T18:29:59", dt.date(2024, 1, 5), 23, False),
        ("2024-01-05T18:30:00", dt.date(2024, 1, 6), 0, True),
        ("2024-01-07T18:30:00", dt.date(2024, 1, 8), 0, False),
    ],
)
def test_local_day_boundaries(spark, start, date, hour, weekend):
    (row,) = enriched(spark, [record(start_time=start, end_time=start)])
    assert (row["call_date"], row["call_hour"], row["is_weekend"]) == (date, hour, weekend)


def test_result_does_not_depend_on_session_time_zone(spark):
    rec = record(start_time="2024-03-10T02:30:00", end_time="2024-03-10T02:31:00")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = enriched(spark, [rec])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["start_time"] == dt.datetime(2024, 3, 10, 8, 0)


def test_phone_sent_as_number_keeps_its_digits(spark):
    (row,) = enriched(spark, [record(customer_phone=7000000000)])
    assert row["customer_phone"] == "7000000000"


def test_first_wins_and_later_copies_are_duplicates(spark):
    got = reasons(spark, [record(), record(start_time="2024-01-02T11:00:00", end_time="2024-01-02T11:01:00")])
    assert got == [None, "duplicate: call_id C1 already seen"]


def test_structurally_bad_first_copy_does_not_claim_the_id(spark):
    assert reasons(spark, [record(language=absent()), record()]) == ["missing_field: language", None]


def test_bad_time_first_copy_claims_the_id(spark):
    got = reasons(spark, [record(start_time="bad"), record()])
    assert got == ["malformed_timestamp", "duplicate: call_id C1 already seen"]


def test_time_rules_first_variant_lets_the_good_copy_load(spark):
    got = reasons(spark, [record(start_time="bad"), record()], validate.TIME_FIRST_RULES)
    assert got == ["malformed_timestamp", None]


def test_null_ids_deduplicate_as_one_key(spark):
    assert reasons(spark, [record(call_id=None), record(call_id=None)]) == [None, "duplicate: call_id None already seen"]


def test_exact_copies_with_one_arrival_key_give_one_winner(spark):
    # Two rows with the same (batch_id, line_no) and payload: a replayed landing.
    import json

    from callsift import schema

    text = json.dumps(record())
    raw = spark.createDataFrame([(1, 0, None, text), (1, 0, None, text)], schema.RAW_RECORD_SCHEMA)
    got = sorted(r["rejection_reason"] or "" for r in classify_records(raw).collect())
    assert got == ["", "duplicate: call_id C1 already seen"]


def test_hot_null_id_does_not_change_results(spark):
    records = [record(call_id=None, start_time=f"2024-01-02T10:{i % 60:02d}:00", end_time="2024-01-02T11:00:00") for i in range(300)]
    got = reasons(spark, records)
    assert got[0] is None and all(r == "duplicate: call_id None already seen" for r in got[1:])


def test_quarantine_keeps_raw_text(spark):
    rec = record(start_time="2024/01/15 25:61:00", amount_promised=3843.10)
    text = '{"call_id": "C9", "start_time": "2024/01/15 25:61:00", "amount_promised": 3843.10, "retry_flag": true}'
    rows = enrich_ops.quarantine_rows(classify_records(raw_frame(spark, [rec, text]))).orderBy("line_no").collect()
    assert rows[0]["start_time"] == "2024/01/15 25:61:00" and rows[0]["rejection_reason"] == "malformed_timestamp"
    assert rows[1]["amount_promised"] == "3843.10" and rows[1]["retry_flag"] == "true"
    assert rows[1]["agent_id"] is None


def test_invalid_json_fails_the_classification(spark):
    with pytest.raises(Exception):
        classify_records(raw_frame(spark, ['{"call_id": "C1",'])).collect()

"""Follow-up measures against reference SQL and hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callsift.plans import followups
from oracle import assert_same
from rawrecords import raw_frame, record


@pytest.mark.parametrize("name", ["repeat_contact_rate", "promise_kept_followups", "agent_utilisation_by_hour"])
def test_matches_reference_sql(spark, sf_mid, name):
    assert_same(getattr(followups, f"run_{name}")(spark, sf_mid), sf_mid, getattr(followups, f"{name.upper()}_SQL"))


def test_a_call_over_midnight_is_split(spark):
    t = lambda d, h, m: dt.datetime(2024, 1, d, h, m)
    rows = [("A", t(1, 21, 30), t(1, 21, 45)), ("A", t(1, 23, 50), t(2, 0, 10)), ("A", t(2, 5, 0), t(2, 5, 0))]
    df = spark.createDataFrame(rows, "agent_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = [tuple(r) for r in followups.agent_utilisation_by_hour(df).orderBy("hour_start").collect()]
    assert got == [("A", t(1, 21, 0), 900.0, 25.0), ("A", t(1, 22, 0), 0.0, 0.0), ("A", t(1, 23, 0), 600.0, 16.67), ("A", t(2, 0, 0), 600.0, 16.67)]


def test_rejects_are_counted_by_day_of_arrival(spark):
    raw = raw_frame(spark, [record(), record(), record(call_id="C2", retry_flag="yes")])
    raw = raw.withColumn("received_at", F.timestamp_seconds(F.lit(1704153599) + F.col("line_no")))  # around midnight UTC
    got = {(r["received_date"].day, r["reason"]): (r["rejected"], r["received"]) for r in followups.quarantine_trend_by_day(raw).collect()}
    assert len(got) == 10
    assert got[1, "duplicate"] == (0, 1) and got[2, "duplicate"] == (1, 2) and got[2, "bad_type"] == (1, 2)

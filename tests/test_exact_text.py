"""Text that must survive exactly: numbers as written, null markers, strict times; and sequential writers of one store."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from callsift.functions import calltime, rawjson
from callsift.operators.components import connected_components
from callsift.plans import analytics
from callsift.plans.ingest import classify_records
from callsift.session import fresh_folder
from callsift.sources import sinks
from rawrecords import raw_frame, record

RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_a_time_with_a_trailing_line_break_is_malformed(spark):
    rows = classify_records(raw_frame(spark, [record(start_time="2024-01-02T10:00:00\n")])).collect()
    assert rows[0]["rejection_reason"].startswith("malformed_timestamp")


@pytest.mark.parametrize(
    ("payload", "written"),
    [
        ('{"amount_promised": 3843.10}', "3843.10"),
        ('{"meta":{"amount_promised":1.5},"amount_promised":3843.10}', "3843.10"),
        ('{"list":[{"amount_promised":7}],"notes":"a \\"} {\\" b","amount_promised" : -2e3}', "-2e3"),
        ('{"amount_promised":5.0,"meta":{"amount_promised":1.5}}', "5.0"),
    ],
)
def test_number_text_comes_from_the_top_level(spark, payload, written):
    df = spark.createDataFrame([(payload,)], "p string")
    assert df.select(rawjson.number_token(F.col("p"), "amount_promised")).first()[0] == written


def test_values_that_read_like_the_null_marker_survive(spark):
    values = ["\\N", "\\\\N", None, "", "N", "a\\N", "\\N\n"]
    folder = fresh_folder(spark, "marker")
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    sinks.write_delimited(df, folder)
    assert [r["v"] for r in sinks.read_delimited(spark, folder, df.schema).orderBy("i").collect()] == values


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # this hour does not exist there
        assert df.select(calltime.hour_start("t").cast("string")).first()[0] == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_an_empty_table_has_a_grand_total(spark):
    empty = spark.createDataFrame([], "language string, call_outcome string")
    assert [tuple(r) for r in analytics.outcome_rollup_by_language(empty).collect()] == [(None, None, "all", 0)]


def test_a_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(f"n{i:04}", f"n{i + 1:04}") for i in range(250)] + [("x", "y"), ("y", "y"), (None, "z")], "a string, b string")
    got = connected_components(edges).collect()
    assert {r["component"] for r in got if r["node"].startswith("n")} == {"n0000"} and len(got) == 251
    assert [(r["node"], r["component"]) for r in got if r["node"] == "y"] == [("y", "x")]


def test_decoding_columns_are_put_together_once(spark, monkeypatch):
    raw = spark.createDataFrame([('{"call_id": "C1", "amount_promised": 1.50}',)], "payload string")
    first = rawjson.decode(raw).collect()
    monkeypatch.setattr(rawjson, "number_token", None)  # a second landing needs no new expressions
    assert rawjson.decode(raw).collect() == first
    assert first[0]["x_amount_promised"] == "1.50"

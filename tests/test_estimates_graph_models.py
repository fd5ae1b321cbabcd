"""Queries without a fixed answer, checked against brute force or their stated laws."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from callsift import schema
from callsift.plans import contacts, graph


@pytest.fixture(scope="module")
def stored(sf_mid):
    con = duckdb.connect()
    path = os.path.join(sf_mid, "stored_calls.parquet")
    return con.execute(
        f"SELECT call_id, agent_id, customer_phone, call_date, call_duration_seconds, call_outcome FROM '{path}'"
    ).fetchall()


def test_components_equal_union_find(spark, sf_mid, stored):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in stored:
        if r[1] is not None:
            find(("a", r[1]))
            if r[2] is not None:
                ra, rb = find(("a", r[1])), find(("p", r[2]))
                if ra != rb:
                    parent[ra] = rb
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {}
    for members in groups.values():
        agents = sorted(m[1] for m in members if m[0] == "a")
        for a in agents:
            want[a] = (min(agents), len(agents), sum(1 for m in members if m[0] == "p"))
    got = {r[0]: (r[1], r[2], r[3]) for r in graph.run_agent_customer_components(spark, sf_mid).collect()}
    assert got == want


def test_gaps_count_fractions_of_a_second(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("A", "a", start, "callback_requested"), ("B", "a", start + dt.timedelta(seconds=86400.5), "dropped")]
    rows += [("C", "b", start, "dropped"), ("D", "b", start + dt.timedelta(seconds=7200.5), "dropped"), ("E", "c", start, "dropped"), ("F", "c", start + dt.timedelta(seconds=7200), "dropped")]
    calls = spark.createDataFrame(rows, "call_id string, customer_phone string, start_time timestamp_ntz, call_outcome string").withColumn("call_date", F.to_date("start_time"))
    assert contacts.callback_sla_breaches(calls).first()["breached"] == 1
    assert contacts.customer_contact_sessions(calls).groupBy("customer_phone").count().sort("customer_phone").collect() == [("a", 2), ("b", 2), ("c", 1)]

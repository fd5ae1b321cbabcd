"""The bucketed sequence operators equal a brute-force reading, including for one very hot group."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from callsift.operators import sequence
from callsift.plans import contacts


def _calls(spark, n=400, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        phone = "7000000000" if rnd.random() < 0.4 else f"6{rnd.randint(0, 20):09d}"
        start = base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        if rnd.random() < 0.05 and rows:
            start = rows[-1][3]
        end = start + dt.timedelta(seconds=rnd.choice([0, 30, 600, 4000, 90000]))
        outcome = rnd.choice(["connected", "callback_requested", "callback_requested", "no_answer"])
        rows.append((f"C{i:05d}", "AGT1", phone, start, end, outcome, start.date()))
    return spark.createDataFrame(
        rows, "call_id string, agent_id string, customer_phone string, start_time timestamp_ntz, end_time timestamp_ntz, call_outcome string, call_date date"
    ), rows


def _by_phone(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[3], r[0])):
        out.setdefault(r[2], []).append(r)
    return out


def test_next_and_prev_match_brute_force(spark):
    df, rows = _calls(spark)
    got = sequence.with_prev(
        sequence.with_next(df.withColumn("_b", sequence.hour_bucket("start_time")), ["customer_phone"], "_b", ["start_time", "call_id"], []),
        ["customer_phone"],
        "_b",
        ["start_time", "call_id"],
        [],
    )
    got = {r["call_id"]: (r["next"]["call_id"] if r["next"] else None, r["prev"]["call_id"] if r["prev"] else None) for r in got.collect()}
    want = {}
    for calls in _by_phone(rows).values():
        for i, r in enumerate(calls):
            want[r[0]] = (calls[i + 1][0] if i + 1 < len(calls) else None, calls[i - 1][0] if i else None)
    assert got == want


def test_sessions_match_brute_force(spark):
    df, rows = _calls(spark)
    got = sorted((r["customer_phone"], r["session_start"], r["calls"]) for r in contacts.customer_contact_sessions(df).collect())
    want = []
    for phone, calls in _by_phone(rows).items():
        start, last, n = None, None, 0
        for r in calls:
            if last is None or (r[3] - last).total_seconds() > 7200:
                if start is not None:
                    want.append((phone, start, n))
                start, n = r[3], 0
            last, n = r[3], n + 1
        want.append((phone, start, n))
    assert got == sorted(want)


def test_chains_match_brute_force(spark):
    df, rows = _calls(spark)
    got = {r["call_id"]: (r["chain_length"], r["final_call_id"]) for r in contacts.callback_chain_depth(df).collect()}
    want = {}
    for calls in _by_phone(rows).values():
        for i, r in enumerate(calls):
            cb = r[5] == "callback_requested"
            if cb and (i == 0 or calls[i - 1][5] != "callback_requested"):
                j, links = i, 0
                while calls[j][5] == "callback_requested" and j + 1 < len(calls):
                    j, links = j + 1, links + 1
                want[r[0]] = (links, calls[j][0])
    assert got == want


def test_peak_concurrency_matches_brute_force(spark):
    df, rows = _calls(spark, n=150)
    got = {r["day"]: (r["peak_concurrent"], r["peak_at"]) for r in contacts.peak_concurrent_calls(df).collect()}
    want = {}
    instants = sorted({max(r[3], dt.datetime.combine(d, dt.time())) for r in rows for d in {r[3].date()}} | {
        dt.datetime.combine(r[3].date() + dt.timedelta(days=k), dt.time()) for r in rows for k in range(1, 3)
    })
    for t in instants:
        n = sum(1 for r in rows if r[3] <= t < r[4])
        if n == 0:
            continue
        best = want.get(t.date())
        if best is None or n > best[0]:
            want[t.date()] = (n, t)
    assert got == want


def test_hot_group_is_split_over_buckets(spark):
    df, _ = _calls(spark)
    buckets = df.filter(F.col("customer_phone") == "7000000000").select(sequence.hour_bucket("start_time")).distinct().count()
    assert buckets > 10

"""Plan shape: no Python evaluation in batch queries, pruned scans, partial aggregation before shuffles."""

from __future__ import annotations

import re

import pytest

from callsift.plans import analytics, roster


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_grouped_measures_aggregate_before_the_shuffle(spark, sf_small):
    plan = _plan(analytics.run_customer_call_history(spark, sf_small))
    assert "partial_" in plan


def test_roster_is_broadcast(spark, sf_small):
    df = roster.run_connect_rate_by_team(spark, sf_small)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_date_filter_reaches_the_scan(spark, sf_small):
    from pyspark.sql import functions as F

    from callsift.sources import tables

    df = tables.read_calls(spark, sf_small).filter(F.col("call_date") >= F.lit("2025-01-01").cast("date"))
    assert "PushedFilters: [IsNotNull(call_date), GreaterThanOrEqual(call_date" in _plan(df)

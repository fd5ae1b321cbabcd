"""Calls checked against the agent roster.

The roster is a dimension of a few hundred agents; it is broadcast behind a
row-count check, so the call table is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.functions.rounding import pct_half_up
from callsift.sources import tables


def connect_rate_by_team(calls: DataFrame, agents: DataFrame) -> DataFrame:
    roster = agents.select("agent_id", "team")
    joined = calls.select("agent_id", "call_outcome").join(roster, "agent_id", "left")
    matched = F.when(F.col("team").isNotNull(), F.col("agent_id"))
    g = joined.groupBy("team").agg(
        F.count_distinct(matched).alias("agents"),
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("call_outcome") == "connected").alias("connected"),
    )
    return g.withColumn("connect_rate_pct", pct_half_up("connected", "calls", 2))


CONNECT_RATE_BY_TEAM_SQL = """
WITH j AS (SELECT c.agent_id, c.call_outcome, a.team FROM stored_calls c LEFT JOIN agents a ON a.agent_id = c.agent_id)
SELECT team, count(DISTINCT CASE WHEN team IS NOT NULL THEN agent_id END) AS agents, count(*) AS calls,
       count(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       ((20000 * count(*) FILTER (WHERE call_outcome = 'connected') + count(*)) // (2 * count(*))) / 100.0 AS connect_rate_pct
FROM j GROUP BY team
"""


def calls_by_unrostered_agent(calls: DataFrame, agents: DataFrame) -> DataFrame:
    roster = agents.select("agent_id")
    unrostered = calls.select("agent_id", "call_date").join(roster, "agent_id", "left_anti")
    return unrostered.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"), F.min("call_date").alias("first_date"), F.max("call_date").alias("last_date")
    )


CALLS_BY_UNROSTERED_AGENT_SQL = """
SELECT agent_id, count(*) AS calls, min(call_date) AS first_date, max(call_date) AS last_date
FROM stored_calls c WHERE NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = c.agent_id) GROUP BY agent_id
"""


def agent_language_mismatch(calls: DataFrame, agents: DataFrame) -> DataFrame:
    roster = agents.filter(F.col("languages").isNotNull()).select("agent_id", "languages")
    joined = calls.select("agent_id", "language").join(roster, "agent_id")
    listed = F.coalesce(F.array_contains("languages", F.col("language")), F.lit(False))
    g = joined.groupBy("agent_id").agg(F.count(F.lit(1)).alias("calls"), F.count_if(~listed).alias("mismatched"))
    return g.withColumn("mismatch_pct", pct_half_up("mismatched", "calls", 2))


AGENT_LANGUAGE_MISMATCH_SQL = """
WITH j AS (SELECT c.agent_id, c.language, a.languages FROM stored_calls c JOIN agents a ON a.agent_id = c.agent_id
           WHERE a.languages IS NOT NULL)
SELECT agent_id, count(*) AS calls,
       count(*) FILTER (WHERE NOT coalesce(list_contains(languages, language), false)) AS mismatched,
       ((20000 * count(*) FILTER (WHERE NOT coalesce(list_contains(languages, language), false)) + count(*)) // (2 * count(*))) / 100.0 AS mismatch_pct
FROM j GROUP BY agent_id
"""


def calls_outside_agent_tenure(calls: DataFrame, agents: DataFrame) -> DataFrame:
    roster = agents.select("agent_id", "active_from", "active_to")
    joined = calls.select("call_id", "agent_id", "call_date").join(roster, "agent_id")
    outside = (F.col("call_date") < F.col("active_from")) | (
        F.col("active_to").isNotNull() & (F.col("call_date") > F.col("active_to"))
    )
    return joined.filter(outside).select("call_id", "agent_id", "call_date", "active_from", "active_to")


CALLS_OUTSIDE_AGENT_TENURE_SQL = """
SELECT c.call_id, c.agent_id, c.call_date, a.active_from, a.active_to
FROM stored_calls c JOIN agents a ON a.agent_id = c.agent_id
WHERE c.call_date < a.active_from OR (a.active_to IS NOT NULL AND c.call_date > a.active_to)
"""


def _inputs(spark, tables_dir):
    return tables.read_calls(spark, tables_dir), tables.read_table(spark, tables_dir, "agents")


def run_connect_rate_by_team(spark, tables_dir):
    return connect_rate_by_team(*_inputs(spark, tables_dir))


def run_calls_by_unrostered_agent(spark, tables_dir):
    return calls_by_unrostered_agent(*_inputs(spark, tables_dir))


def run_agent_language_mismatch(spark, tables_dir):
    return agent_language_mismatch(*_inputs(spark, tables_dir))


def run_calls_outside_agent_tenure(spark, tables_dir):
    return calls_outside_agent_tenure(*_inputs(spark, tables_dir))

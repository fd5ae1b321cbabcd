"""Connected components of the agent-customer call graph.

Each call with both an agent and a phone joins the two.  Agents and phones are
separate kinds of node, even where their texts are equal; agents sort first, so
the smallest node of a component is its smallest agent id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.components import connected_components
from callsift.sources import tables

_AGENT, _PHONE = "a", "p"


def agent_customer_components(calls: DataFrame) -> DataFrame:
    """agent_id, component_id (its smallest agent id) and how many agents and phones the component has."""
    agent, phone = F.concat(F.lit(_AGENT), "agent_id"), F.concat(F.lit(_PHONE), "customer_phone")
    roots = connected_components(calls.select(agent.alias("a"), phone.alias("b")).distinct())
    reached = roots.select("node", "component").unionByName(roots.select(F.col("component").alias("node"), "component")).distinct()
    sizes = reached.groupBy("component").agg(
        F.count_if(F.col("node").startswith(_AGENT)).alias("component_agents"), F.count_if(F.col("node").startswith(_PHONE)).alias("component_phones")
    )
    agents = calls.filter(F.col("agent_id").isNotNull()).select("agent_id", agent.alias("node")).distinct()
    return (
        agents.join(reached, "node", "left")
        .join(sizes, "component", "left")
        .select(
            "agent_id",
            F.coalesce(F.expr("substring(component, 2)"), F.col("agent_id")).alias("component_id"),
            F.coalesce("component_agents", F.lit(1)).cast("long").alias("component_agents"),
            F.coalesce("component_phones", F.lit(0)).cast("long").alias("component_phones"),
        )
    )


def run_agent_customer_components(spark, tables_dir):
    return agent_customer_components(tables.read_calls(spark, tables_dir))

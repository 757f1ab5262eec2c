"""Agent productivity ranked within peer groups, since the case mix differs between sites and teams."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.ratios import RoundingMode, rounded_mean, rounded_percent
from deskpulse.functions.segments import tenure_segment
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.model.roster import with_agent_attributes
from deskpulse.operators.ranking import dense_rank_by_count
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

PEER_GROUP = (*SITE_DAY, "team")


def agent_loads(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate measures per day, site and agent, and add the agent's ``team`` and ``tenure_months``."""
    return with_agent_attributes(
        aggregate_measures(facts, *SITE_DAY, "agent_id"),
        roster,
        "team",
        "tenure_months",
    )


def compute_productivity_rank(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute cases, handle time, breach rate and within-team dense rank by case count per day, site and agent."""
    return rank_agents(agent_loads(facts, roster))


def rank_agents(agent_days: DataFrame) -> DataFrame:
    """Build the ``compute_productivity_rank`` result from aggregates that already include team and tenure."""
    agent_metrics = agent_days.withColumnRenamed("total_cases", "handled_cases").select(
        *PEER_GROUP,
        tenure_segment().alias("tenure_segment"),
        "agent_id",
        "handled_cases",
        rounded_mean("handle_sum", "handle_count", RoundingMode.AWAY_FROM_ZERO).alias(
            "avg_handle_sec"
        ),
        rounded_percent(
            "breached_cases", "handled_cases", RoundingMode.AWAY_FROM_ZERO
        ).alias("sla_breach_pct"),
    )
    materialized = materialize(agent_metrics, "agent_loads")
    return dense_rank_by_count(
        materialized, PEER_GROUP, "handled_cases", "handled_rank_in_team_site"
    )


def kpi_productivity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by handled cases within each day, site and team, with handle time and breach rate."""
    warehouse = Warehouse(spark, data_dir)
    return compute_productivity_rank(
        warehouse.capped_facts("site_code", "sla_breached", "agent_id"),
        warehouse.roster(),
    )

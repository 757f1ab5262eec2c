"""Find cases the roster cannot map to a team. The fallback team keeps them in the totals, masking sync problems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from deskpulse.functions.ratios import percent
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.model.roster import IS_NAMED_AGENT, get_latest_roster_entries
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import UNKNOWN
from deskpulse.sources.warehouse import Warehouse


def find_agents_missing_from_roster(
    facts: DataFrame, roster: DataFrame, roster_history: DataFrame
) -> DataFrame:
    """Summarize case activity for each agent missing from the roster, with their latest roster history entry."""
    per_site = aggregate_measures(
        facts.filter(IS_NAMED_AGENT),
        "agent_id",
        "site_code",
        first_date=F.min("report_date"),
        last_date=F.max("report_date"),
    )
    unmapped = (
        null_safe_join(per_site, roster, ["agent_id"], "anti")
        .groupBy("agent_id")
        .agg(
            F.sum("total_cases").alias("handled_cases"),
            count("site_code").alias("site_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    latest_entries = get_latest_roster_entries(
        roster_history, order=["export_date", "row_id"]
    ).selectExpr("agent_id", "export_date AS last_listed_on", "team AS last_team")
    return null_safe_join(unmapped, latest_entries, ["agent_id"])


def compute_roster_gap_share(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Count cases per site-day with no agent, an agent missing from the roster, or an agent with no team."""
    agents = null_safe_join(
        aggregate_measures(facts, *SITE_DAY, "agent_id"),
        roster.select("agent_id", "team"),
        ["agent_id"],
    )
    gap_conditions = {
        "unassigned_cases": f"NOT {IS_NAMED_AGENT}",
        "unmapped_cases": f"{IS_NAMED_AGENT} AND team IS NULL",
        "teamless_cases": f"team = '{UNKNOWN}'",
    }
    site_days = agents.groupBy(*SITE_DAY).agg(
        F.sum("total_cases").alias("total_cases"),
        *[
            expr(f"sum(IF({condition}, total_cases, 0)) AS {name}")
            for name, condition in gap_conditions.items()
        ],
    )
    return site_days.withColumn(
        "unknown_pct", percent(" + ".join(gap_conditions), "total_cases")
    )


def unmapped_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agents who handle cases but are missing from the current roster, and when they were last listed."""
    warehouse = Warehouse(spark, data_dir)
    return find_agents_missing_from_roster(
        warehouse.facts(), warehouse.roster(), warehouse.table("roster_history")
    )


def unknown_agent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each site-day's cases attributed to the unknown team, with counts by cause."""
    warehouse = Warehouse(spark, data_dir)
    return compute_roster_gap_share(warehouse.facts(), warehouse.roster())

"""Point-in-time attribution of cases to the agent's team on the case date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskpulse.functions.ratios import percent
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.model.roster import agent_versions, get_latest_roster_entries
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import UNKNOWN
from deskpulse.sources.warehouse import Warehouse


def _build_team_periods(roster_history: DataFrame, roster: DataFrame) -> DataFrame:
    """Build each agent's SCD Type 2 ``team`` history, including ``current_team`` so cases need only one join.

    For agents on the current roster, the history also covers the period before their first export,
    with an unknown team.
    """
    exports = get_latest_roster_entries(roster_history, within=["export_date"]).select(
        "agent_id", "export_date", "team"
    )
    sentinel_rows = roster.selectExpr(
        "agent_id",
        "DATE '0000-01-01' AS export_date",
        f"'{UNKNOWN}' AS team",
        "team AS current_team",
    )
    current_team = F.max("current_team").over(Window.partitionBy("agent_id"))
    entries = exports.unionByName(sentinel_rows, allowMissingColumns=True).withColumn(
        "current_team", current_team
    )
    return agent_versions(entries, ["team", "current_team"])


def compute_historical_team_kpis(
    facts: DataFrame, roster_history: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute case counts and breach rates per week, site and team as of the case date.

    ``misattributed_cases`` counts the cases that the current roster would assign to a different team.
    """
    agent_days = aggregate_measures(facts, "week_start", *SITE_DAY, "agent_id")
    in_valid_period = (
        "valid_from <= report_date AND (is_current OR report_date <= valid_to)"
    )
    return (
        null_safe_join(
            agent_days,
            _build_team_periods(roster_history, roster),
            ["agent_id"],
            also=in_valid_period,
        )
        .fillna(UNKNOWN, ["team", "current_team"])
        .groupBy("week_start", "site_code", "team")
        .agg(
            expr("sum(total_cases) AS handled_cases"),
            percent("sum(breached_cases)", "sum(total_cases)").alias("sla_breach_pct"),
            expr(
                "sum(IF(team != current_team, total_cases, 0)) AS misattributed_cases"
            ),
        )
    )


def team_kpis_as_of_case_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly team KPIs using the point-in-time roster, counting cases the current roster would misattribute."""
    warehouse = Warehouse(spark, data_dir)
    return compute_historical_team_kpis(
        warehouse.facts(), warehouse.table("roster_history"), warehouse.roster()
    )

"""Demand and coverage reports for shift planning and case assignment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from deskpulse.functions.ratios import mean, percent
from deskpulse.functions.segments import tenure_segment
from deskpulse.functions.times import SECONDS_PER_HOUR
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.model.roster import IS_NAMED_AGENT, with_agent_attributes
from deskpulse.plans.kpis.productivity import PEER_GROUP, agent_loads
from deskpulse.sources.warehouse import Warehouse


def compute_weekday_profile(capped_facts: DataFrame) -> DataFrame:
    """Compute volume statistics, average work hours and average agents per site and weekday, over days with cases."""
    site_days = aggregate_measures(
        aggregate_measures(capped_facts, *SITE_DAY, "agent_id"),
        *SITE_DAY,
        agents=expr(f"count_if({IS_NAMED_AGENT})"),
    )
    return (
        site_days.withColumn("day_of_week", expr("weekday(report_date) + 1"))
        .groupBy("site_code", "day_of_week")
        .agg(
            expr("day_of_week >= 6 AS is_weekend"),
            expr("count(*) AS observed_days"),
            expr("avg(total_cases) AS avg_cases"),
            expr("stddev_samp(total_cases) AS stddev_cases"),
            expr("max(total_cases) AS max_cases"),
            expr(f"avg(DOUBLE(handle_sum)) / {SECONDS_PER_HOUR} AS avg_work_hours"),
            expr("avg(agents) AS avg_agents"),
        )
    )


def compute_workload_balance(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute the maximum load, minimum load and cases in excess of an even split per day, site and team.

    Agents are pre-aggregated by load, so each window partition holds one row per distinct load rather than
    one per agent.
    """
    load_levels = (
        agent_loads(facts.filter(IS_NAMED_AGENT), roster)
        .groupBy(*PEER_GROUP, col("total_cases").alias("load"))
        .agg(count("*").alias("agents"), F.min("agent_id").alias("first_agent"))
    )
    team_window = Window.partitionBy(*PEER_GROUP)
    return (
        load_levels.withColumns(
            {
                "staff": F.sum("agents").over(team_window),
                "cases": expr("sum(agents * load)").over(team_window),
            }
        )
        .withColumn("fair_load", expr("(cases + staff - 1) DIV staff"))
        .groupBy(*PEER_GROUP)
        .agg(
            expr("max(staff) AS active_agents"),
            expr("max(cases) AS team_cases"),
            expr("max_by(first_agent, load) AS busiest_agent_id"),
            expr("max(load) AS max_cases"),
            expr("min(load) AS min_cases"),
            expr("sum(agents * greatest(load - fair_load, 0)) AS cases_to_move"),
        )
    )


def compute_complex_case_coverage(
    capped_facts: DataFrame, roster: DataFrame
) -> DataFrame:
    """Compute the share, breach rate and average handle time of complex cases per week, site and tenure segment."""
    site_week = ("week_start", "site_code")
    agent_totals = aggregate_measures(
        capped_facts.filter("case_complexity = 'complex'"), *site_week, "agent_id"
    )
    with_tenure = with_agent_attributes(
        agent_totals, roster, "tenure_months"
    ).withColumn("tenure_segment", tenure_segment())
    return (
        aggregate_measures(with_tenure, *site_week, "tenure_segment")
        .withColumn(
            "site_week_cases",
            F.sum("complex_cases").over(Window.partitionBy(*site_week)),
        )
        .select(
            *site_week,
            "tenure_segment",
            "complex_cases",
            percent("complex_cases", "site_week_cases").alias("share_pct"),
            percent("breached_cases", "complex_cases").alias("sla_breach_pct"),
            mean("handle_sum", "handle_count").alias("avg_handle_sec"),
        )
    )


def weekday_staffing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's volume, variability, workload and staffing by day of the week, including weekends."""
    return compute_weekday_profile(
        Warehouse(spark, data_dir).capped_facts("site_code", "agent_id")
    )


def team_workload_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily workload imbalance across the agents of each site and team, and the number of cases to reassign."""
    warehouse = Warehouse(spark, data_dir)
    return compute_workload_balance(warehouse.facts(), warehouse.roster())


def complex_case_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution and outcomes of each site's complex cases by agent tenure."""
    warehouse = Warehouse(spark, data_dir)
    facts = warehouse.capped_facts(
        "site_code", "issue_type", "priority", "sla_breached", "agent_id"
    )
    return compute_complex_case_coverage(facts, warehouse.roster())

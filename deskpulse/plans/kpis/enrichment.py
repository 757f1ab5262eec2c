"""The case-level view that analysts drill into from any KPI."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.segments import tenure_segment
from deskpulse.model.facts import build_facts, with_report_date
from deskpulse.model.roster import get_latest_roster_entries, with_agent_attributes
from deskpulse.model.thresholds import threshold_periods, with_thresholds
from deskpulse.policy import AS_OF
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize


def enrich(cases: DataFrame, roster: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Enrich cleaned cases with agent attributes, the thresholds effective on their date and three segment columns.

    Duplicate roster IDs and overlapping thresholds do not cause join fan-out.
    """
    attributes = ("team", "manager", "tenure_months")
    facts_with_agents = with_agent_attributes(
        build_facts(with_report_date(cases.drop(*attributes))), roster, *attributes
    )
    return with_thresholds(facts_with_agents, thresholds).select(
        "row_id",
        "case_id",
        "customer_id",
        "site_code",
        "channel",
        "issue_type",
        "priority",
        "created_ts",
        "resolved_ts",
        "first_response_seconds",
        "handle_seconds_capped",
        "sla_breached",
        "is_open_case",
        "agent_id",
        "team",
        "manager",
        "tenure_months",
        "warn_threshold_pct",
        "bad_threshold_pct",
        "priority_segment",
        "channel_segment",
        tenure_segment().alias("tenure_segment"),
    )


def materialize_dimensions(
    raw_roster: DataFrame, thresholds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the latest roster entries and the threshold periods so they are computed only once.

    This gives the planner accurate size statistics, so Spark can broadcast a small dimension without
    first shuffling the cases.
    """
    return run_in_parallel(
        raw_roster.sparkSession,
        lambda: materialize(get_latest_roster_entries(raw_roster), "roster"),
        lambda: materialize(threshold_periods(thresholds), "threshold_periods"),
    )


def enrich_cases(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all cases with typed columns, agent attributes, thresholds and segments."""
    warehouse = Warehouse(spark, data_dir)
    raw_roster, thresholds = map(warehouse.table, ("agents_raw", "sla_thresholds"))
    cases, dimensions = run_in_parallel(
        spark,
        lambda: warehouse.cleaned_cases(as_of),
        lambda: materialize_dimensions(raw_roster, thresholds),
    )
    return enrich(cases, *dimensions)

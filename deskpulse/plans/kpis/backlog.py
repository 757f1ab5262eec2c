"""Backlog risk KPI: the percentage of each day's cases that remain open and add to the next day's workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.ratios import RoundingMode, rounded_percent
from deskpulse.functions.segments import status
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.policy import BACKLOG_THRESHOLDS
from deskpulse.sources.warehouse import Warehouse


def backlog_risk(
    facts: DataFrame, segments: Sequence[str] = ("channel_segment", "priority_segment")
) -> DataFrame:
    """Compute open case count and percentage per day, site and ``segments``. Status uses the rounded percentage."""
    open_pct = rounded_percent("open_cases", "total_cases", RoundingMode.AWAY_FROM_ZERO)
    return (
        aggregate_measures(facts, *SITE_DAY, *segments)
        .select(
            *SITE_DAY,
            *segments,
            "total_cases",
            "open_cases",
            open_pct.alias("open_case_pct")
        )
        .withColumn("backlog_status", status("open_case_pct", BACKLOG_THRESHOLDS))
    )


def kpi_backlog_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open case percentage and backlog status per day, site, channel segment and priority segment."""
    return backlog_risk(Warehouse(spark, data_dir).facts())

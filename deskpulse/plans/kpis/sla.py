"""SLA breach rates, evaluated against site-specific thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ratios import RoundingMode, rounded_percent
from deskpulse.functions.segments import priority_segment, status
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.model.thresholds import with_thresholds
from deskpulse.policy import StatusThresholds
from deskpulse.sources.warehouse import Warehouse


def compute_segment_sla(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Aggregate per day, site and priority segment, adding thresholds, ``sla_breach_pct`` and ``sla_status``.

    Thresholds depend only on site, priority and day, so they are joined after aggregating the cases.
    A segment that spans several priorities uses the highest of their thresholds.
    """
    priority_days = with_thresholds(
        aggregate_measures(facts, *SITE_DAY, "priority"), thresholds
    )
    segment_days = aggregate_measures(
        priority_days.withColumn("priority_segment", priority_segment()),
        *SITE_DAY,
        "priority_segment",
        warn_limit=F.max("warn_limit"),
        bad_limit=F.max("bad_limit"),
    )
    breach_pct = rounded_percent(
        "breached_cases", "total_cases", RoundingMode.AWAY_FROM_ZERO
    )
    sla_status = status(
        "sla_breach_pct", StatusThresholds(warn="warn_limit", bad="bad_limit")
    )
    return segment_days.withColumn("sla_breach_pct", breach_pct).withColumn(
        "sla_status", sla_status
    )


def sla_breach(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Compute the rounded breach percentage and SLA status per day, site and priority segment."""
    return compute_segment_sla(facts, thresholds).select(
        *SITE_DAY, "priority_segment", "total_cases", "sla_breach_pct", "sla_status"
    )


def kpi_sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report SLA breach percentage per day, site and priority segment, classified by the effective thresholds."""
    warehouse = Warehouse(spark, data_dir)
    return sla_breach(warehouse.facts(), warehouse.table("sla_thresholds"))

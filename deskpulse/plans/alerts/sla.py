"""Alerts on SLA status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_union, col, sort_array

from deskpulse.functions.segments import PRIORITY_SEGMENTS, STATUSES
from deskpulse.model.facts import SITE_DAY
from deskpulse.operators.series import with_lagged_values
from deskpulse.plans.kpis.dashboard import compute_site_day_signals
from deskpulse.plans.kpis.sla import compute_segment_sla
from deskpulse.sources.warehouse import Warehouse


def critical_red(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the site-days whose P1 breach rate reaches the site's red threshold, along with that threshold."""
    return (
        compute_segment_sla(facts.filter("priority = 'P1'"), thresholds)
        .filter("sla_status = 'red'")
        .selectExpr(
            *SITE_DAY, "total_cases", "sla_breach_pct", "bad_limit AS bad_threshold_pct"
        )
    )


def sustained_status(
    facts: DataFrame,
    thresholds: DataFrame,
    segment: str = "critical",
    least_status: str = "yellow",
) -> DataFrame:
    """Return the site-days where ``segment`` is ``least_status`` or worse on both that and the previous calendar day."""
    if segment not in PRIORITY_SEGMENTS or least_status not in STATUSES:
        raise ValueError(
            f"expected one of {PRIORITY_SEGMENTS} and one of {STATUSES}, got {segment}, {least_status}"
        )
    alert_statuses = STATUSES[STATUSES.index(least_status) :]
    alert_days = (
        compute_segment_sla(facts, thresholds)
        .filter(
            (col("priority_segment") == segment)
            & col("sla_status").isin(*alert_statuses)
        )
        .select(*SITE_DAY, "sla_breach_pct", "sla_status")
    )
    lag_cols = {
        "previous_breach_pct": "sla_breach_pct",
        "previous_status": "sla_status",
    }
    return with_lagged_values(alert_days, ["site_code"], lag_cols).filter(
        "previous_status IS NOT NULL"
    )


def find_sla_jumps_with_slow_response(facts: DataFrame) -> DataFrame:
    """Return the site-days that went from green to red in one day, with a response alert on either day."""
    lag_cols = {
        "previous_breach_pct": "sla_breach_pct",
        "previous_status": "sla_status",
        "previous_alerts": "alert_segments",
    }
    return (
        with_lagged_values(compute_site_day_signals(facts), ["site_code"], lag_cols)
        .filter("previous_status = 'green' AND sla_status = 'red'")
        .withColumn(
            "alert_segments",
            sort_array(array_union("previous_alerts", "alert_segments")),
        )
        .filter("size(alert_segments) > 0")
        .select(*SITE_DAY, "previous_breach_pct", "sla_breach_pct", "alert_segments")
    )


def alert_sla_critical_red(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sites whose P1 SLA status is red. Action: reassign senior agents within the same shift."""
    warehouse = Warehouse(spark, data_dir)
    return critical_red(warehouse.facts(), warehouse.table("sla_thresholds"))


def alert_sla_two_days_yellow(
    spark: SparkSession,
    data_dir: str,
    segment: str = "critical",
    least_status: str = "yellow",
) -> DataFrame:
    """Report sites whose ``segment`` (P1 by default) is ``least_status`` or worse for a second consecutive day."""
    warehouse = Warehouse(spark, data_dir)
    return sustained_status(
        warehouse.facts(), warehouse.table("sla_thresholds"), segment, least_status
    )


def alert_sla_jump_with_slow_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-day green-to-red jumps with a first-response alert. Action: escalate to the program manager."""
    return find_sla_jumps_with_slow_response(Warehouse(spark, data_dir).facts())

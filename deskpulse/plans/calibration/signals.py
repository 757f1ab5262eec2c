"""Backtesting of the first-response alert, and reconciliation of snapshot and segment-level SLA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskpulse.functions.ratios import percent
from deskpulse.functions.segments import STATUSES, max_severity_level
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.operators.series import with_lagged_values
from deskpulse.plans.kpis.daily import snapshot_metric_columns
from deskpulse.plans.kpis.dashboard import compute_site_day_signals
from deskpulse.plans.kpis.sla import compute_segment_sla
from deskpulse.sources.warehouse import Warehouse


def backtest_response_alert(facts: DataFrame, across_gaps: bool = False) -> DataFrame:
    """Compute each site's confusion matrix and rates for the response alert as a predictor of next-day red SLA.

    With ``across_gaps``, the site's next day with cases is used instead, e.g. for sites closed on weekends.
    """
    lag_days = None if across_gaps else 1
    trials = (
        with_lagged_values(
            compute_site_day_signals(facts),
            ["site_code"],
            {"previous_signal": "frt_signal"},
            lag_days,
        )
        .filter("previous_signal IS NOT NULL")
        .selectExpr(
            "site_code",
            "previous_signal = 'alert' AS alerted",
            "sla_status = 'red' AS turned_red",
        )
    )
    confusion_counts = trials.groupBy("site_code").agg(
        expr("count(*) AS trials"),
        expr("count_if(alerted AND turned_red) AS true_alerts"),
        expr("count_if(alerted AND NOT turned_red) AS false_alerts"),
        expr("count_if(NOT alerted AND turned_red) AS missed_reds"),
        expr("count_if(NOT alerted AND NOT turned_red) AS quiet_days"),
    )
    return confusion_counts.withColumns(
        {
            "precision_pct": percent("true_alerts", "true_alerts + false_alerts"),
            "recall_pct": percent("true_alerts", "true_alerts + missed_reds"),
            "false_positive_pct": percent("false_alerts", "false_alerts + quiet_days"),
        }
    )


def find_snapshot_sla_mismatches(facts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the site-days whose snapshot and segment-level SLA differ in breach count or status.

    The snapshot pools all priorities, sums the breach flags and uses fixed thresholds, so it can be
    green while a segment is red.
    """
    site_days = aggregate_measures(
        compute_segment_sla(facts, thresholds),
        *SITE_DAY,
        worst_segment_status=max_severity_level("sla_status", STATUSES),
    )
    return (
        site_days.withColumns(snapshot_metric_columns())
        .filter(
            "breach_flag_sum != breached_cases OR sla_status != worst_segment_status"
        )
        .selectExpr(
            *SITE_DAY,
            "try_cast(breach_flag_sum AS BIGINT) AS snapshot_breaches",
            "breached_cases AS kpi_breaches",
            "sla_status AS snapshot_status",
            "worst_segment_status",
            "sla_status = 'green' AND worst_segment_status = 'red' AS hides_red",
        )
    )


def response_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and false-positive rate of the first-response alert against the next day's SLA."""
    return backtest_response_alert(Warehouse(spark, data_dir).facts())


def kpi_layer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the site-days where the daily snapshot and the segment-level SLA KPI disagree."""
    warehouse = Warehouse(spark, data_dir)
    return find_snapshot_sla_mismatches(
        warehouse.facts(), warehouse.table("sla_thresholds")
    )

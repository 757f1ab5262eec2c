"""Quantify two playbook actions: overtime for red backlogs and complexity-adjusted throughput targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_date

from deskpulse.functions.ratios import RoundingMode, mean, percent, rounded_percent
from deskpulse.functions.times import SECONDS_PER_HOUR
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.policy import BACKLOG_THRESHOLDS
from deskpulse.sources.warehouse import Warehouse


def _with_rolling_mean(
    daily_totals: DataFrame, output_column: str, history_days: int, *keys: str
) -> DataFrame:
    """Add the rolling mean handle time per site and ``keys`` over ``history_days``, including the current day."""
    window = (
        Window.partitionBy("site_code", *keys)
        .orderBy(unix_date("report_date"))
        .rangeBetween(1 - history_days, 0)
    )
    rolling_sums = {
        "seconds": F.sum("handle_sum").over(window),
        "timed": F.sum("handle_count").over(window),
    }
    return (
        daily_totals.withColumns(rolling_sums)
        .withColumn(output_column, mean("seconds", "timed"))
        .drop(*rolling_sums)
    )


def estimate_overtime(capped_facts: DataFrame, history_days: int = 28) -> DataFrame:
    """Estimate the case closures and hours needed to turn a red backlog green, per day, site and channel segment.

    The expected handle time per case is the mean for its site and segment over ``history_days``.
    """
    daily_totals = aggregate_measures(capped_facts, *SITE_DAY, "channel_segment")
    max_open_cases = f"ceil({BACKLOG_THRESHOLDS.warn} * total_cases / 100) - 1"
    return (
        _with_rolling_mean(
            daily_totals, "usual_handle_seconds", history_days, "channel_segment"
        )
        .filter(
            rounded_percent("open_cases", "total_cases", RoundingMode.AWAY_FROM_ZERO)
            >= BACKLOG_THRESHOLDS.bad
        )
        .withColumn("cases_to_close", expr(f"open_cases - ({max_open_cases})"))
        .select(
            *SITE_DAY,
            "channel_segment",
            "total_cases",
            "open_cases",
            "cases_to_close",
            "usual_handle_seconds",
        )
        .withColumn(
            "overtime_hours",
            expr(f"cases_to_close * usual_handle_seconds / {SECONDS_PER_HOUR}"),
        )
    )


def compute_throughput_targets(
    capped_facts: DataFrame, history_days: int = 28
) -> DataFrame:
    """Compute ``target_pct`` per site-day: the percentage of baseline throughput expected for its complexity mix.

    The expected handle time for each complexity class is its mean at the site over ``history_days``,
    falling back to the site's overall mean if the class has no recorded handle times.
    """
    class_totals = aggregate_measures(capped_facts, *SITE_DAY, "case_complexity")
    with_site_mean = _with_rolling_mean(class_totals, "site_seconds", history_days)
    site_days = aggregate_measures(
        _with_rolling_mean(
            with_site_mean, "class_seconds", history_days, "case_complexity"
        ),
        *SITE_DAY,
        usual_handle_seconds=F.max("site_seconds"),
        mix_handle_seconds=mean(
            "sum(total_cases * coalesce(class_seconds, site_seconds))",
            "sum(total_cases)",
        ),
    )
    return site_days.select(
        *SITE_DAY,
        "total_cases",
        percent("complex_cases", "total_cases").alias("complex_pct"),
        "usual_handle_seconds",
        "mix_handle_seconds",
        percent("usual_handle_seconds", "mix_handle_seconds").alias("target_pct"),
    )


def backlog_overtime_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the case closures and overtime hours needed to bring each red backlog back to green."""
    return estimate_overtime(
        Warehouse(spark, data_dir).capped_facts("site_code", "channel", "is_open_case")
    )


def complexity_adjusted_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site-day's throughput target as a percentage of baseline, adjusted for case complexity."""
    return compute_throughput_targets(
        Warehouse(spark, data_dir).capped_facts("site_code", "issue_type", "priority")
    )

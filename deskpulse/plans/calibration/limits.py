"""Week-over-week breach rate trends and SLA threshold calibration."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    stddev_samp,
)

from deskpulse.functions.ratios import percent
from deskpulse.model.facts import aggregate_measures
from deskpulse.model.thresholds import THRESHOLD_KEY, with_thresholds
from deskpulse.operators.quantiles import quantile_position_sql
from deskpulse.operators.series import with_lagged_values
from deskpulse.policy import AS_OF, SLA_THRESHOLDS
from deskpulse.sources.warehouse import Warehouse

_SITE_WEEK = ("week_start", "site_code")


def _compute_daily_breach_rates(facts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate measures by day and ``group_cols``, adding the unrounded breach percentage as ``rate``."""
    return aggregate_measures(facts, "report_date", *group_cols).withColumn(
        "rate", percent("breached_cases", "total_cases")
    )


def count_red_days_by_threshold(
    facts: DataFrame, limits_pct: Sequence[float] = (8, 12, 20)
) -> DataFrame:
    """Count the red site-days, red sites and breaches on red days per week and candidate threshold."""
    site_counts = (
        _compute_daily_breach_rates(facts, *_SITE_WEEK)
        .withColumn("red_limit_pct", explode(lit(sorted(set(limits_pct)))))
        .groupBy(*_SITE_WEEK, "red_limit_pct")
        .agg(
            expr("count(*) AS days"),
            expr("count_if(rate >= red_limit_pct) AS red_days"),
            expr("sum(IF(rate >= red_limit_pct, breached_cases, 0)) AS covered"),
        )
    )
    return site_counts.groupBy("week_start", "red_limit_pct").agg(
        expr("sum(days) AS site_days"),
        expr("sum(red_days) AS red_site_days"),
        expr("count_if(red_days > 0) AS red_sites"),
        percent("sum(red_days)", "sum(days)").alias("red_pct"),
        expr("sum(covered) AS breaches_covered"),
    )


def compute_weekly_stability(facts: DataFrame) -> DataFrame:
    """Compute the pooled breach rate, week-over-week change and daily variability per week and site."""
    site_weeks = aggregate_measures(
        _compute_daily_breach_rates(facts, *_SITE_WEEK).repartition("site_code"),
        *_SITE_WEEK,
        observed_days=count("*"),
        red_days=expr(f"count_if(rate >= {SLA_THRESHOLDS.bad})"),
        daily_stddev_points=stddev_samp("rate"),
        worst_date=expr("min_by(report_date, struct(-rate, report_date))"),
    ).withColumn("sla_breach_pct", percent("breached_cases", "total_cases"))
    return with_lagged_values(
        site_weeks,
        ["site_code"],
        {"previous_pct": "sla_breach_pct"},
        days=7,
        day="week_start",
    ).selectExpr(
        *_SITE_WEEK,
        "total_cases",
        "sla_breach_pct",
        "sla_breach_pct - previous_pct AS change_points",
        "observed_days",
        "red_days",
        "daily_stddev_points",
        "worst_date",
    )


def propose_thresholds(
    facts: DataFrame,
    thresholds: DataFrame,
    as_of_date: date,
    warn_quantile: float = 0.75,
    bad_quantile: float = 0.9,
    min_days: int = 14,
) -> DataFrame:
    """Propose thresholds from daily breach rate quantiles, alongside those in effect on ``as_of_date``.

    Each site and priority needs at least ``min_days`` of history. Its rates are collected into an
    array with at most one element per calendar day.
    """
    rate_histories = (
        _compute_daily_breach_rates(
            facts.filter("site_code IS NOT NULL AND priority IN ('P1', 'P2', 'P3')"),
            *THRESHOLD_KEY,
        )
        .groupBy(*THRESHOLD_KEY)
        .agg(
            sort_array(collect_list("rate")).alias("rates"),
            count("*").alias("observed_days"),
        )
        .filter(col("observed_days") >= min_days)
    )
    return with_thresholds(
        rate_histories, thresholds, day=f"DATE '{as_of_date}'"
    ).selectExpr(
        *THRESHOLD_KEY,
        "observed_days",
        f"rates[{quantile_position_sql(warn_quantile, 'observed_days')}] AS proposed_warn_pct",
        f"rates[{quantile_position_sql(bad_quantile, 'observed_days')}] AS proposed_bad_pct",
        "warn_limit AS current_warn_pct",
        "bad_limit AS current_bad_pct",
        "BIGINT(size(filter(rates, rate -> rate >= bad_limit))) AS days_red_now",
    )


def threshold_sensitivity(
    spark: SparkSession, data_dir: str, limits_pct: Sequence[float] = (8, 12, 20)
) -> DataFrame:
    """Report how often sites would be red each week under strict, current and lenient SLA thresholds."""
    return count_red_days_by_threshold(Warehouse(spark, data_dir).facts(), limits_pct)


def weekly_sla_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's weekly SLA breach rate, week-over-week change, daily variability and red days."""
    return compute_weekly_stability(Warehouse(spark, data_dir).facts())


def threshold_recalibration(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    warn_quantile: float = 0.75,
    bad_quantile: float = 0.9,
    min_days: int = 14,
) -> DataFrame:
    """Propose warn and bad thresholds for each site and priority from its history, alongside the current ones."""
    warehouse = Warehouse(spark, data_dir)
    thresholds = warehouse.table("sla_thresholds")
    return propose_thresholds(
        warehouse.facts(),
        thresholds,
        as_of.date(),
        warn_quantile,
        bad_quantile,
        min_days,
    )

"""First response time against its moving average: a leading indicator, as queues slow down before SLA breaches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lag, unix_date

from deskpulse.functions.ratios import RoundingMode, rounded_mean
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.policy import (
    RESPONSE_ALERT_RATIO,
    RESPONSE_TREND_DAYS,
    RESPONSE_WATCH_RATIO,
)
from deskpulse.sources.warehouse import Warehouse

RESPONSE_SERIES_KEYS = ("site_code", "channel_segment")


def with_response_trend(
    segment_days: DataFrame, by_calendar: bool = False
) -> DataFrame:
    """Add the daily mean, moving average, daily delta and signal to aggregates per day, site and segment.

    The window counts observed days, so it extends further back across gaps, unless ``by_calendar`` is
    set. Rows without a measured response are excluded from the average and get nulls. Calculations use
    exact arithmetic on rounded decimals.
    """
    series_window = Window.partitionBy(
        *RESPONSE_SERIES_KEYS, expr("response_count > 0")
    ).orderBy(unix_date("report_date"))
    frame_between = (
        series_window.rangeBetween if by_calendar else series_window.rowsBetween
    )
    trailing_window = frame_between(1 - RESPONSE_TREND_DAYS, 0)
    daily_mean = rounded_mean(
        "response_sum", "response_count", RoundingMode.AWAY_FROM_ZERO, "DECIMAL(21, 2)"
    )
    signal_sql = f"""CASE WHEN today > {RESPONSE_ALERT_RATIO} * level THEN 'alert'
                      WHEN today > {RESPONSE_WATCH_RATIO} * level THEN 'watch'
                      WHEN today IS NOT NULL THEN 'normal' END"""
    return (
        segment_days.withColumn("today", daily_mean)
        .withColumns(
            {
                "level": F.round(avg("today").over(trailing_window), 2),
                "last": lag("today").over(series_window),
            }
        )
        .withColumns(
            {
                "avg_frt_sec": expr("DOUBLE(today)"),
                "frt_7d_ma": expr("DOUBLE(level)"),
                "frt_day_delta_sec": expr("DOUBLE(today - last)"),
                "frt_signal": expr(signal_sql),
            }
        )
        .drop("today", "level", "last")
    )


def response_days(facts: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Return aggregates and trend columns for each day, site and channel segment with a measured response."""
    return with_response_trend(
        aggregate_measures(facts, "report_date", *RESPONSE_SERIES_KEYS).filter(
            "response_count > 0"
        ),
        by_calendar,
    )


def first_response_trend(facts: DataFrame, by_calendar: bool = False) -> DataFrame:
    """Compute mean first response time, moving average, daily delta and signal per day, site and channel segment."""
    return response_days(facts, by_calendar).select(
        *SITE_DAY,
        "channel_segment",
        "avg_frt_sec",
        "frt_7d_ma",
        "frt_day_delta_sec",
        "frt_signal",
    )


def kpi_first_response_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily mean first response time per site and channel segment against its seven-day moving average."""
    return first_response_trend(Warehouse(spark, data_dir).facts())

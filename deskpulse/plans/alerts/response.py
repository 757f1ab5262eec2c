"""Alerts on the first-response signal."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.model.facts import SITE_DAY
from deskpulse.operators.series import with_lagged_values
from deskpulse.plans.kpis.response import RESPONSE_SERIES_KEYS, response_days
from deskpulse.sources.warehouse import Warehouse


def find_slow_realtime_response(facts: DataFrame) -> DataFrame:
    """Return the site-days with a first-response alert for chat and phone."""
    return (
        response_days(facts.filter("channel_segment = 'realtime'"))
        .filter("frt_signal = 'alert'")
        .selectExpr(
            *SITE_DAY, "response_count AS measured_cases", "avg_frt_sec", "frt_7d_ma"
        )
    )


def find_sustained_slow_response(facts: DataFrame) -> DataFrame:
    """Return first-response alerts whose site and channel segment also alerted on the previous calendar day."""
    alerts = (
        response_days(facts)
        .filter("frt_signal = 'alert'")
        .select("report_date", *RESPONSE_SERIES_KEYS, "avg_frt_sec", "frt_7d_ma")
    )
    with_previous = with_lagged_values(
        alerts, RESPONSE_SERIES_KEYS, {"previous_avg_frt_sec": "avg_frt_sec"}
    )
    return with_previous.filter("previous_avg_frt_sec IS NOT NULL")


def alert_response_realtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report realtime first-response time above 120% of its moving average. Action: triage the queue."""
    return find_slow_realtime_response(Warehouse(spark, data_dir).facts())


def alert_response_two_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-response alerts on a second consecutive day for the same site and channel segment."""
    return find_sustained_slow_response(Warehouse(spark, data_dir).facts())

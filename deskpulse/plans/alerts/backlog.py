"""Alerts on the share of open cases."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.plans.kpis.backlog import backlog_risk
from deskpulse.sources.warehouse import Warehouse


def find_red_backlog(facts: DataFrame, segment_col: str) -> DataFrame:
    """Return the (day, site, ``segment_col``) groups whose aggregate backlog status is red."""
    return (
        backlog_risk(facts, [segment_col])
        .filter("backlog_status = 'red'")
        .drop("backlog_status")
    )


def find_red_realtime_backlog(facts: DataFrame) -> DataFrame:
    """Return each site-day's priority segments whose chat and phone backlog status is red."""
    return find_red_backlog(
        facts.filter("channel_segment = 'realtime'"), "priority_segment"
    )


def alert_backlog_realtime_red(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report red backlog in a site's realtime channels. Action: pause other work and clear the queue."""
    return find_red_realtime_backlog(Warehouse(spark, data_dir).facts())


def alert_backlog_site_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report red backlog by site and channel segment. Action: add overtime and adjust next-day staffing."""
    return find_red_backlog(Warehouse(spark, data_dir).facts(), "channel_segment")

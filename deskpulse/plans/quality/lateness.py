"""Measure late-arriving cases and their impact on previously reported KPIs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskpulse.functions.ratios import percent
from deskpulse.functions.segments import classify_ratio
from deskpulse.model.deliveries import with_delivery
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.policy import SLA_THRESHOLDS
from deskpulse.sources.warehouse import Warehouse


def _aggregate_by_delivery(
    facts: DataFrame, deliveries: DataFrame, *keys: str
) -> DataFrame:
    """Aggregate measures by logged delivery and ``keys``, adding ``days_late`` (0 for next-morning arrival)."""
    delivered = with_delivery(
        aggregate_measures(facts, "delivery_id", *keys), deliveries, "inner"
    )
    return delivered.withColumn(
        "days_late", expr("datediff(run_date, report_date) - 1")
    )


def compute_arrival_delays(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count cases and breaches per feed and days of delay, with the feed's cumulative arrival percentage."""
    feed_window = Window.partitionBy("feed")
    case_count = F.sum("total_cases")
    return (
        aggregate_measures(
            _aggregate_by_delivery(facts, deliveries, "report_date"),
            "feed",
            "days_late",
        )
        .withColumns(
            {
                "so_far": case_count.over(feed_window.orderBy("days_late")),
                "feed_cases": case_count.over(feed_window),
            }
        )
        .withColumn("cumulative_pct", percent("so_far", "feed_cases"))
        .selectExpr(
            "feed",
            "days_late",
            "total_cases AS case_count",
            "breached_cases",
            "cumulative_pct",
        )
    )


def compute_sla_revisions(facts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each site-day's SLA metrics as of the next morning with their final values."""
    site_days = (
        _aggregate_by_delivery(facts, deliveries, *SITE_DAY)
        .groupBy(*SITE_DAY)
        .agg(
            expr("sum(IF(days_late <= 0, total_cases, 0)) AS first_cases"),
            expr("sum(IF(days_late <= 0, breached_cases, 0)) AS first_breaches"),
            expr("sum(total_cases) AS final_cases"),
            expr("sum(breached_cases) AS final_breaches"),
            expr("max(run_date) AS settled_on"),
        )
    )
    metrics = [
        metric
        for version in ("first", "final")
        for metric in (
            f"{version}_cases",
            percent(f"{version}_breaches", f"{version}_cases").alias(
                f"{version}_breach_pct"
            ),
            classify_ratio(
                f"{version}_breaches", f"{version}_cases", SLA_THRESHOLDS
            ).alias(f"{version}_status"),
        )
    ]
    false_green = expr("first_status <=> 'green' AND final_status = 'red'")
    return site_days.select(*SITE_DAY, *metrics, "settled_on").withColumn(
        "false_green", false_green
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per feed to show how far back reports must be restated."""
    warehouse = Warehouse(spark, data_dir)
    return compute_arrival_delays(warehouse.facts(), warehouse.table("deliveries"))


def kpi_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare initial and final SLA per site-day, flagging green statuses that late-arriving rows turned red."""
    warehouse = Warehouse(spark, data_dir)
    return compute_sla_revisions(warehouse.facts(), warehouse.table("deliveries"))

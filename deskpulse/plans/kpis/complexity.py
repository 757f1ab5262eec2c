"""Daily case complexity mix, so that low throughput on complex cases isn't mistaken for low effort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.ratios import RoundingMode, rounded_percent
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.sources.warehouse import Warehouse


def complexity_mix(facts: DataFrame) -> DataFrame:
    """Count cases per day, site and complexity class, with their rounded percentage of the site-day total."""
    site_day_pct = rounded_percent(
        "case_count", "site_day_cases", RoundingMode.AWAY_FROM_ZERO
    )
    return (
        aggregate_measures(facts, *SITE_DAY, "case_complexity")
        .withColumnRenamed("total_cases", "case_count")
        .withColumn(
            "site_day_cases", F.sum("case_count").over(Window.partitionBy(*SITE_DAY))
        )
        .select(
            *SITE_DAY,
            "case_complexity",
            "case_count",
            site_day_pct.alias("pct_of_site_day")
        )
    )


def kpi_complexity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the breakdown of complex, medium and simple cases per day and site."""
    return complexity_mix(Warehouse(spark, data_dir).facts())

"""Reconcile the corrected case table against the source systems' open-ticket snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from deskpulse.sources.warehouse import Warehouse


def find_open_ticket_mismatches(
    versions: DataFrame, open_tickets: DataFrame
) -> DataFrame:
    """Return the cases that are listed but not open, or open but not listed, at midnight on each snapshot date.

    Each case has a set of open dates and a set of listed dates, both bounded by the number of snapshot
    dates. Only their symmetric difference is exploded into rows.
    """
    all_dates = open_tickets.agg(collect_set("snapshot_date")).scalar()
    midnight = "CAST(day AS TIMESTAMP_NTZ)"
    is_unresolved = (
        f"created_ts < {midnight} AND (is_open_case = 1 OR resolved_ts >= {midnight})"
    )
    spans_midnight = "is_open_case = 1 OR DATE(resolved_ts) > DATE(created_ts)"
    open_on = f"IF({spans_midnight}, filter(snapshot_dates, day -> {is_unresolved}), array()) AS open_on"
    known_cases = versions.withColumn("snapshot_dates", all_dates).selectExpr(
        "case_id", "site_code", open_on
    )
    tickets_with_id = open_tickets.filter("case_id != ''")
    listed_cases = tickets_with_id.groupBy("case_id").agg(
        collect_set("snapshot_date").alias("listed_on")
    )
    findings = """stack(3,
        'listed_unknown', IF(open_on IS NULL, listed_on, NULL),
        'listed_not_open', array_except(listed_on, open_on),
        'open_not_listed', coalesce(array_except(open_on, listed_on), open_on)) AS (finding, dates)"""
    return (
        known_cases.join(listed_cases, "case_id", "full")
        .selectExpr("case_id", "site_code", findings)
        .selectExpr(
            "explode(dates) AS snapshot_date", "case_id", "site_code", "finding"
        )
    )


def open_ticket_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all mismatches between the weekly open-ticket snapshots and the corrected cases."""
    warehouse = Warehouse(spark, data_dir)
    return find_open_ticket_mismatches(
        warehouse.current_versions(), warehouse.table("open_tickets")
    )

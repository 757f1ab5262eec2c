"""Repeat contacts from the same customer about the same issue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead

from deskpulse.functions.ratios import mean, percent
from deskpulse.functions.times import SECONDS_PER_HOUR, seconds_between
from deskpulse.operators.dedupe import filter_duplicate_candidates
from deskpulse.operators.joins import null_safe_join
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

_CUSTOMER_ISSUE_KEYS = ("customer_id", "issue_type")
_REPORT_KEYS = ("site_code", "is_open_case")


def _find_follow_ups(contacts: DataFrame, horizon_seconds: int) -> DataFrame:
    """Return the ``wait`` until the next contact within ``horizon_seconds``, per customer, issue and ``moment``.

    One reseller can account for a large share of all contacts, so time is bucketed by the horizon to limit
    skew. A follow-up is either the next contact in the same bucket or the first in the next bucket, which is
    copied into the current one. A window partition therefore holds at most one row per second of the horizon.
    """
    contact_times = contacts.selectExpr(
        *_CUSTOMER_ISSUE_KEYS, "moment", f"moment DIV {horizon_seconds} AS slice"
    ).distinct()
    bucket_window = Window.partitionBy(*_CUSTOMER_ISSUE_KEYS, "slice").orderBy("moment")
    boundary_rows = contact_times.groupBy(
        *_CUSTOMER_ISSUE_KEYS, expr("slice - 1 AS slice")
    ).agg(F.min("moment").alias("moment"))
    return (
        contact_times.unionByName(boundary_rows)
        .select(
            *_CUSTOMER_ISSUE_KEYS,
            "moment",
            (lead("moment").over(bucket_window) - col("moment")).alias("wait"),
        )
        .filter(f"wait <= {horizon_seconds}")
    )


def compute_repeat_contact_rates(
    facts: DataFrame, within_hours: int = 168
) -> DataFrame:
    """Compute repeat contact rates per site and open flag, matching on customer and issue across all sites."""
    created_seconds = seconds_between("TIMESTAMP_NTZ '0001-01-01'", "created_ts")
    customer_cases = facts.filter("customer_id IS NOT NULL").select(
        *_CUSTOMER_ISSUE_KEYS, created_seconds.alias("moment"), *_REPORT_KEYS
    )
    # Aggregate duplicate contacts before any join. They compress so well that Spark wouldn't detect the skew.
    contacts = materialize(
        customer_cases.groupBy(*customer_cases.columns).agg(count("*").alias("cases")),
        "contacts",
    )
    repeat_candidates = materialize(
        filter_duplicate_candidates(contacts, *_CUSTOMER_ISSUE_KEYS),
        "recurring_contacts",
    )
    follow_up_totals = (
        null_safe_join(
            repeat_candidates,
            _find_follow_ups(repeat_candidates, within_hours * SECONDS_PER_HOUR),
            [*_CUSTOMER_ISSUE_KEYS, "moment"],
            "inner",
        )
        .groupBy(*_REPORT_KEYS)
        .agg(
            expr("sum(cases) AS followed_up_cases"),
            expr(f"sum(DOUBLE(wait) * cases) / {SECONDS_PER_HOUR} AS hours_waited"),
        )
    )
    totals = contacts.groupBy(*_REPORT_KEYS).agg(F.sum("cases").alias("total_cases"))
    site_totals = null_safe_join(totals, follow_up_totals, _REPORT_KEYS).fillna(
        {"followed_up_cases": 0}
    )
    rates = {
        "repeat_pct": percent("followed_up_cases", "total_cases"),
        "avg_hours_to_repeat": mean("hours_waited", "followed_up_cases"),
    }
    return site_totals.withColumns(rates).drop("hours_waited")


def repeat_contact_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare repeat contact rates between open and closed cases."""
    return compute_repeat_contact_rates(Warehouse(spark, data_dir).facts())

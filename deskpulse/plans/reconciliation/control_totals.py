"""Reconcile site-day counts against the control totals reported by the source systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from deskpulse.functions.text import blank_to_null
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.operators.joins import null_safe_join
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder

_CONTROL_COLUMN_ALIASES = {
    "created_cases": "control_cases",
    "breached_cases": "control_breached",
    "opening_queue": "opening_queue",
}


def control_figures(control_totals: DataFrame) -> DataFrame:
    """Sum the latest control totals from each feed per site-day.

    A total is null if no feed provides a value or if the sum overflows a 64-bit integer.
    """
    latest_per_feed = control_totals.groupBy(
        "feed", "report_date", blank_to_null("site_code").alias("site_code")
    ).agg(
        *[
            max_by(source, "total_id").alias(name)
            for source, name in _CONTROL_COLUMN_ALIASES.items()
        ]
    )
    totals = [
        F.sum(col(name).cast("decimal(20, 0)")).try_cast("bigint").alias(name)
        for name in _CONTROL_COLUMN_ALIASES.values()
    ]
    return latest_per_feed.groupBy(*SITE_DAY).agg(*totals)


def reconcile_totals(facts: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Return case and breach counts, their differences and an ``outcome`` for each site-day in either input."""
    return reconcile_prepared_totals(facts, control_figures(control_totals))


def reconcile_prepared_totals(
    facts: DataFrame, prepared_totals: DataFrame
) -> DataFrame:
    """Like ``reconcile_totals``, but for totals already aggregated by ``control_figures``."""
    extract_totals = aggregate_measures(facts, *SITE_DAY).selectExpr(
        *SITE_DAY, "total_cases AS extract_cases", "breached_cases AS extract_breached"
    )
    outcome = """CASE WHEN control_cases IS NULL THEN 'no_control'
                      WHEN extract_cases = 0 AND control_cases != 0 THEN 'no_extract'
                      WHEN extract_cases != control_cases OR extract_breached != control_breached THEN 'mismatch'
                      ELSE 'match' END"""
    return (
        null_safe_join(extract_totals, prepared_totals, SITE_DAY, "full")
        .fillna(0, ["extract_cases", "extract_breached"])
        .selectExpr(
            *SITE_DAY,
            "extract_cases",
            "control_cases",
            "try_subtract(extract_cases, control_cases) AS case_diff",
            "extract_breached",
            "control_breached",
            "try_subtract(extract_breached, control_breached) AS breach_diff",
            f"{outcome} AS outcome",
        )
    )


def reconcile_queues(facts: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Compare open and carried-over cases with the next morning's queue, for each site-day with cases.

    Cases that have since closed no longer count as open, so ``hidden_backlog`` is the backlog that the
    open-case KPI omits.
    """
    carryover_count = expr(
        "count_if(is_open_case = 1 OR DATE(resolved_ts) > report_date)"
    )
    site_days = aggregate_measures(facts, *SITE_DAY, carried_cases=carryover_count)
    return null_safe_join(
        site_days, control_figures(control_totals), SITE_DAY
    ).selectExpr(
        *SITE_DAY,
        "open_cases",
        "carried_cases",
        "opening_queue",
        "try_subtract(opening_queue, carried_cases) AS queue_gap",
        "try_subtract(opening_queue, open_cases) AS hidden_backlog",
    )


def control_total_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site-day's case and breach counts alongside the source systems' control totals."""
    warehouse = Warehouse(spark, data_dir)
    reconciliation = reconcile_totals(
        warehouse.facts(), warehouse.table("control_totals")
    )
    return OutputFolder.at(spark, output_dir).write_table(
        "reconciliation", reconciliation
    )


def opening_queue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each site-day's open cases against the next opening queue reported by the source."""
    warehouse = Warehouse(spark, data_dir)
    return reconcile_queues(warehouse.facts(), warehouse.table("control_totals"))

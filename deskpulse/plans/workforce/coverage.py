"""Hourly comparison of scheduled staffing and incoming workload.

Cases are never joined directly to shifts. Each side is first aggregated to one row per site and clock hour:
shifts to a bitmask of staffed minutes, and cases to per-minute counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, minute, struct

from deskpulse.functions.ratios import percent
from deskpulse.functions.text import detect_time_format
from deskpulse.functions.times import hour_start
from deskpulse.model.facts import aggregate_measures
from deskpulse.model.schedule import MINUTES_PER_DAY, get_scheduled_shifts
from deskpulse.operators.joins import null_safe_join
from deskpulse.sources.warehouse import Warehouse

SITE_HOUR = ("hour_start", "site_code")


def compute_hourly_staffing(shifts: DataFrame) -> DataFrame:
    """Return ``staffed_minutes`` and an ``on_duty`` bitmask of covered minutes for each site and hour with a shift."""
    return (
        shifts.filter(f"0 <= start_minute AND start_minute < {MINUTES_PER_DAY}")
        .withColumn("end_minute", expr("start_minute + scheduled_minutes"))
        .withColumn(
            "hour",
            expr("explode(sequence(start_minute DIV 60, (end_minute - 1) DIV 60))"),
        )
        .selectExpr(
            "site_code",
            "CAST(work_date AS TIMESTAMP_NTZ) + make_dt_interval(0, INT(hour)) AS hour_start",
            "INT(greatest(start_minute - 60 * hour, 0)) AS begins",
            "INT(least(end_minute - 60 * hour, 60)) AS ends",
        )
        .groupBy(*SITE_HOUR)
        .agg(
            expr("sum(ends - begins) AS staffed_minutes"),
            expr("bit_or(shiftleft(1L, ends) - shiftleft(1L, begins)) AS on_duty"),
        )
    )


def compute_hourly_coverage(facts: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compute staffing, workload and unattended cases for each site and hour with a case or a shift.

    A case is unattended if it was created while no agent was on duty. Cases with a date-only creation time
    are excluded. ``work_seconds`` is clamped to the BIGINT range.
    """
    timestamped_facts = facts.filter(
        detect_time_format("created_at") != "date_only"
    ).withColumns(
        {"hour_start": hour_start("created_ts"), "minute": minute("created_ts")}
    )
    by_minute = collect_list(struct("minute", "total_cases"))
    arrivals = aggregate_measures(
        aggregate_measures(timestamped_facts, *SITE_HOUR, "minute"),
        *SITE_HOUR,
        by_minute=by_minute,
    )
    unattended_sql = "filter(by_minute, cases -> on_duty IS NULL OR bit_get(on_duty, cases.minute) = 0).total_cases"
    return (
        null_safe_join(arrivals, compute_hourly_staffing(shifts), SITE_HOUR, "full")
        .withColumn(
            "unattended_cases",
            expr(f"aggregate({unattended_sql}, 0L, (total, cases) -> total + cases)"),
        )
        .fillna(0, ["staffed_minutes", "total_cases", "unattended_cases", "handle_sum"])
        .select(
            *SITE_HOUR,
            "staffed_minutes",
            "total_cases",
            "unattended_cases",
            expr(
                f"BIGINT(least(greatest(handle_sum, {-(2**63)}), {2**63 - 1})) AS work_seconds"
            ),
            percent("handle_sum", "60 * staffed_minutes").alias("load_pct"),
        )
    )


def shift_coverage_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scheduled minutes, incoming workload and unattended cases per site and hour."""
    warehouse = Warehouse(spark, data_dir)
    shifts = get_scheduled_shifts(warehouse.table("agent_schedule"))
    return compute_hourly_coverage(
        warehouse.capped_facts("site_code", "created_at", "created_ts"), shifts
    )

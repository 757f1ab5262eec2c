"""Backlog of unresolved cases, reconstructed from the corrected case table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, row_number

from deskpulse.functions.times import (
    SECONDS_PER_HOUR,
    seconds_between,
    timestamp_literal,
)
from deskpulse.model.facts import SITE_DAY, build_dated_facts
from deskpulse.policy import AS_OF, PERIOD_END, PERIOD_START
from deskpulse.sources.warehouse import Warehouse

# Exclusive upper bound of each age band, in hours. Anything older is "over_7d".
AGE_BANDS = {"under_1d": 24, "1d_to_3d": 72, "3d_to_7d": 168}


def compute_daily_backlog_flow(
    facts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute cases opened, cases closed and end-of-day backlog per site and calendar day in the period.

    A case's closing date is clamped to no earlier than its opening date. Cases from before the period
    count towards the backlog.
    """
    if last_day < first_day:
        raise ValueError(
            f"the period ends on {last_day}, before its start on {first_day}"
        )
    start_sql = f"DATE '{first_day}'"
    end_sql = f"DATE '{last_day}'"
    closing_day_sql = (
        "IF(is_open_case = 0, greatest(DATE(resolved_ts), report_date), NULL)"
    )
    event_days = (
        facts.selectExpr(
            "site_code",
            f"stack(2, report_date, 1, 0, {closing_day_sql}, 0, 1) AS (day, opened, closed)",
        )
        .filter("day IS NOT NULL")
        .groupBy(
            "site_code",
            expr(f"least(greatest(day, {start_sql} - 1), {end_sql} + 1) AS day"),
        )
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    # Fill date gaps by forward-filling each event day's backlog up to the next one. A site's first
    # event day also generates the zero rows before it.
    day_window = Window.partitionBy("site_code").orderBy("day")
    backlog_intervals = event_days.withColumns(
        {
            "backlog": expr("sum(opened - closed)").over(day_window),
            "is_first": row_number().over(day_window) == 1,
            "next_day": lead("day").over(day_window),
        }
    )
    date_range_sql = f"sequence(IF(is_first, {start_sql} - 1, day), coalesce(next_day - 1, {end_sql} + 1))"
    return (
        backlog_intervals.withColumn("report_date", expr(f"explode({date_range_sql})"))
        .filter(f"report_date BETWEEN {start_sql} AND {end_sql}")
        .selectExpr(
            *SITE_DAY,
            "IF(report_date = day, opened, 0) AS opened_cases",
            "IF(report_date = day, closed, 0) AS closed_cases",
            "IF(report_date >= day, backlog, 0) AS closing_backlog",
        )
    )


def compute_backlog_ageing(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Return open and overdue counts and the oldest case at ``as_of``, per site, priority segment and age band."""
    when_clauses = " ".join(
        f"WHEN age < {hours * SECONDS_PER_HOUR} THEN '{band}'"
        for band, hours in AGE_BANDS.items()
    )
    return (
        facts.withColumn("age", seconds_between("created_ts", timestamp_literal(as_of)))
        .filter("is_open_case = 1 AND age >= 0")
        .groupBy(
            "site_code",
            "priority_segment",
            expr(f"CASE {when_clauses} ELSE 'over_7d' END AS age_band"),
        )
        .agg(
            expr("count(*) AS open_cases"),
            expr("count_if(age > sla_target_seconds) AS overdue_cases"),
            expr("min_by(case_id, struct(-age, case_id)) AS oldest_case_id"),
            expr("max(age) AS max_age_seconds"),
        )
    )


def open_backlog_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Report each site's daily inflow, outflow and carried-over backlog, to anticipate the next day's load."""
    return compute_daily_backlog_flow(
        build_dated_facts(Warehouse(spark, data_dir).current_versions()),
        first_day,
        last_day,
    )


def open_case_ageing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each site's open cases by priority and age, with the overdue count and the oldest case."""
    return compute_backlog_ageing(
        build_dated_facts(Warehouse(spark, data_dir).current_versions()), as_of
    )

"""Effective-dated SLA thresholds per site and priority.

The table is maintained manually, so it contains overlapping and duplicate ranges. Joining it directly
would fan out each case to one row per match. It is therefore flattened into non-overlapping periods,
taking the highest threshold wherever rules conflict.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from deskpulse.operators.intervals import flatten_overlapping_ranges
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import SLA_THRESHOLDS

THRESHOLD_KEY = ("site_code", "priority")

# Sentinel end date for open-ended ranges.
OPEN_END = date(2999, 12, 31)


def normalize_threshold_rules(thresholds: DataFrame) -> DataFrame:
    """Keep rules with a site and priority, fill missing end dates, replace NaN with null, and add ``is_valid``."""
    last_day = f"coalesce(effective_end_dt, DATE '{OPEN_END}')"
    return thresholds.filter("site_code != '' AND priority != ''").selectExpr(
        *THRESHOLD_KEY,
        "effective_start_dt AS first_day",
        f"{last_day} AS last_day",
        f"coalesce(effective_start_dt <= {last_day}, false) AS is_valid",
        "nanvl(warn_threshold_pct, NULL) AS warn_threshold_pct",
        "nanvl(bad_threshold_pct, NULL) AS bad_threshold_pct",
    )


def threshold_periods(thresholds: DataFrame) -> DataFrame:
    """Flatten valid rules into non-overlapping periods from ``first_day`` to ``last_day``. See ``with_thresholds``.

    Already flattened input is returned unchanged, so a job can materialize the periods once and reuse them.
    """
    if "bad_limit" in thresholds.columns:
        return thresholds
    limits = {
        "warn_limit": coalesce("warn_threshold_pct", lit(SLA_THRESHOLDS.warn)),
        "bad_limit": coalesce("bad_threshold_pct", lit(SLA_THRESHOLDS.bad)),
    }
    rules = normalize_threshold_rules(thresholds).filter("is_valid").withColumns(limits)
    return flatten_overlapping_ranges(
        rules, THRESHOLD_KEY, ["warn_threshold_pct", "bad_threshold_pct", *limits]
    )


def with_thresholds(
    df: DataFrame, thresholds: DataFrame, day: str = "report_date"
) -> DataFrame:
    """Add the thresholds in effect for each row's site, priority and day, without duplicating rows.

    ``warn_threshold_pct`` and ``bad_threshold_pct`` are the highest configured values, or null.
    ``warn_limit`` and ``bad_limit`` determine the status and fall back to the defaults.
    """
    joined = null_safe_join(
        df,
        threshold_periods(thresholds),
        THRESHOLD_KEY,
        also=f"{day} BETWEEN first_day AND last_day",
    )
    return joined.drop("first_day", "last_day").fillna(
        {"warn_limit": SLA_THRESHOLDS.warn, "bad_limit": SLA_THRESHOLDS.bad}
    )

"""Business rules for segments, complexity classes and status bands."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from deskpulse.functions.text import format_sql_list
from deskpulse.policy import StatusThresholds

# Ordinal scales, from least to most severe.
STATUSES = ("green", "yellow", "red")
SIGNALS = ("normal", "watch", "alert")
PRIORITY_SEGMENTS = ("standard", "high", "critical")
COMPLEXITIES = ("simple", "medium", "complex")

CHANNEL_SEGMENTS = ("realtime", "async", "scheduled")

# Codes that map a case to a segment. Unmapped or null codes fall back to the default segment.
REALTIME_CHANNELS = ("chat", "phone")
COMPLEX_ISSUES = ("payment", "account")
MEDIUM_ISSUES = ("refund", "delivery_delay")

# Minimum months of tenure for the mid-tenure and senior segments.
MID_TENURE_MONTHS = 6
SENIOR_MONTHS = 18


def priority_segment() -> Column:
    """Map ``priority`` to the critical, high or standard segment."""
    return expr(
        "CASE priority WHEN 'P1' THEN 'critical' WHEN 'P2' THEN 'high' ELSE 'standard' END"
    )


def channel_segment() -> Column:
    """Map ``channel`` to the realtime, async or scheduled segment."""
    return expr(
        f"IF(channel IN ({format_sql_list(REALTIME_CHANNELS)}), 'realtime', IF(channel = 'email', 'async', 'scheduled'))"
    )


def tenure_segment() -> Column:
    """Map ``tenure_months`` to the senior, mid-tenure or new-hire segment."""
    return expr(
        f"""CASE WHEN tenure_months >= {SENIOR_MONTHS} THEN 'senior'
                 WHEN tenure_months >= {MID_TENURE_MONTHS} THEN 'mid_tenure' ELSE 'new_hire' END"""
    )


def complexity(issue_type: str = "issue_type", priority: str = "priority") -> Column:
    """Classify case complexity by issue type and priority."""
    return expr(
        f"""CASE WHEN {priority} = 'P1' OR {issue_type} IN ({format_sql_list(COMPLEX_ISSUES)}) THEN 'complex'
                 WHEN {issue_type} IN ({format_sql_list(MEDIUM_ISSUES)}) THEN 'medium' ELSE 'simple' END"""
    )


def status(pct: str, thresholds: StatusThresholds) -> Column:
    """Map a percentage to its status band, preserving nulls. Thresholds are inclusive lower bounds."""
    return expr(
        f"""CASE WHEN {pct} >= {thresholds.bad} THEN 'red' WHEN {pct} >= {thresholds.warn} THEN 'yellow'
                 WHEN {pct} IS NOT NULL THEN 'green' END"""
    )


def classify_ratio(
    numerator: str, denominator: str, thresholds: StatusThresholds
) -> Column:
    """Return the status band of the unrounded ratio, or null if the denominator is zero."""
    return status(f"try_divide(100D * {numerator}, {denominator})", thresholds)


def severity_rank(level: str, scale: Sequence[str]) -> Column:
    """Return the rank of ``level`` in ``scale``, starting at 1 for the least severe."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {rank}" for rank, name in enumerate(scale, start=1)
    )
    return expr(f"CASE {level} {when_clauses} END")


def max_severity_level(level: str, scale: Sequence[str]) -> Column:
    """Aggregate a group to its most severe level, or null if it has none."""
    when_clauses = " ".join(
        f"WHEN bool_or({level} = '{name}') THEN '{name}'" for name in reversed(scale)
    )
    return expr(f"CASE {when_clauses} END")

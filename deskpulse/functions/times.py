"""Arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``timestampdiff`` and ``date_trunc`` use the session time zone and shift timestamps that fall
in a daylight-saving gap. These helpers avoid that.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timezone-aware datetime to naive UTC. Naive datetimes are returned unchanged."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a SQL ``TIMESTAMP_NTZ`` literal."""
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'"


def to_utc_ntz_sql(timestamp: str) -> str:
    """Return SQL that converts a ``TIMESTAMP`` to ``TIMESTAMP_NTZ`` in UTC."""
    return f"TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_micros({timestamp}) * 0.000001)"


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return expr(f"CAST({end} - {start} AS BIGINT)")


def week_start(day: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return expr(f"trunc({day}, 'week')")


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}))"
    )

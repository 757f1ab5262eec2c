"""Percentages and means of integer totals, unrounded or rounded exactly to two decimals.

A floating-point mean can round ties incorrectly (1.005 is stored as 1.00499...), which can move a
site into another status band. Rounding therefore always starts from the integer numerator and denominator.
"""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import expr


class RoundingMode(Enum):
    """Tie-breaking rule: daily tables round half to even, and the KPI layer rounds half away from zero."""

    TO_EVEN = "bround"
    AWAY_FROM_ZERO = "round"


# Below this limit, 100 * numerator fits well within a double's 53-bit precision. Division then
# cannot produce a false tie, so the much slower decimal arithmetic isn't needed.
_DOUBLE_PRECISION_LIMIT = 10**13


def mean(total: str, count: str) -> Column:
    """Return ``total / count`` as a double, or null if ``count`` is zero."""
    return expr(f"try_divide(CAST({total} AS DOUBLE), {count})")


def percent(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as an unrounded percentage, or null if the denominator is zero."""
    return expr(f"try_divide(100D * ({numerator}), {denominator})")


def rounded_mean(
    total: str, count: str, rounding: RoundingMode, result_type: str = "DOUBLE"
) -> Column:
    """Round the exact quotient of two integers to two decimals. Return null unless ``count`` is positive."""
    total, count = f"({total})", f"({count})"
    hundredths = f"100D * {total} / {count}"
    if rounding is RoundingMode.TO_EVEN:
        rounded = f"CAST(rint({hundredths}) AS BIGINT)"
    else:
        rounded = f"CAST({hundredths} + IF({total} < 0, -0.5D, 0.5D) AS BIGINT)"
    remainder = f"({total} % CAST({count} AS DECIMAL(19, 0)))"
    decimal_mean = f"({total} - {remainder}) / {count} + {rounding.value}({remainder} / {count}, 2)"
    return expr(f"""CASE WHEN {count} <= 0 THEN NULL
                 WHEN abs({total}) < {_DOUBLE_PRECISION_LIMIT} THEN CAST({rounded} / 100D AS {result_type})
                 ELSE CAST({decimal_mean} AS {result_type}) END""")


def round_to_two_decimals(value: str) -> Column:
    """Convert a double to a decimal with scale 2.

    A plain cast uses the double's string representation, whose last digits depend on the Java version
    for very large values. Splitting at a power of two is exact.
    """
    high_part = f"CAST(BIGINT({value} / 1024) AS DECIMAL(20, 0))"
    return expr(
        f"1024 * {high_part} + CAST(bround({value} % 1024, 2) AS DECIMAL(6, 2))"
    )


def rounded_percent(
    numerator: str,
    denominator: str,
    rounding: RoundingMode,
    result_type: str = "DOUBLE",
) -> Column:
    """Return ``numerator / denominator`` as a percentage, rounded exactly to two decimals."""
    return rounded_mean(f"100 * ({numerator})", denominator, rounding, result_type)

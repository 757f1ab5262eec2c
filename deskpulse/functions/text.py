"""Parsing helpers for string-typed case tool exports: blanks, numbers and four timestamp formats."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

_YEAR = r"(?!0000)\d{4}"

# Regex patterns for the supported timestamp formats.
TIME_FORMATS = {
    "iso": rf"{_YEAR}-\d\d?-\d\d?\s+\d\d?:\d\d?:\d\d?",
    "slash": rf"\d\d?/\d\d?/{_YEAR}\s+\d\d?:\d\d?",
    "dayfirst": rf"\d\d?-\d\d?-{_YEAR}\s+\d\d?:\d\d?",
    "date_only": rf"{_YEAR}-\d\d?-\d\d?",
}

# Pattern and replacement that normalize any supported date to year-month-day. Unmatched groups are empty.
_ANY_DATE = r"^(?:(\d{4})-(\d+)-(\d+)|(\d+)/(\d+)/(\d+)|(\d+)-(\d+)-(\d+))\s*"
_YEAR_FIRST_REPLACEMENT = "$1$6$9-$2$4$8-$3$5$7 "

# Fast path: most values can be cast directly and skip normalization.
_CASTABLE_TIME = r"^[1-9]\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"

_PLAIN_NUMBER = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_ANY_NUMBER = r"^\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def format_sql_list(values: Iterable[str]) -> str:
    """Format constants as a comma-separated list of SQL string literals. Values are not escaped."""
    return ", ".join(f"'{value}'" for value in values)


def blank_to_null(text: str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return expr(f"IF({text} = '', NULL, {text})")


def fill_blank(text: str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return expr(f"IF({text} != '', {text}, '{default}')")


def is_blank(text: str) -> Column:
    """Check whether a string is null or empty. The result is never null."""
    return expr(f"{text} IS NULL OR {text} = ''")


def parse_timestamp(text: str) -> Column:
    """Parse a string in one of ``TIME_FORMATS`` as ``TIMESTAMP_NTZ``, or return null if it is invalid.

    The regexes validate the format, because Spark's built-in parsers are more permissive. The
    cast then rejects invalid dates and times.
    """
    return expr(
        rf"""try_cast(CASE WHEN {text} RLIKE r'{_CASTABLE_TIME}' THEN {text}
                           WHEN {text} RLIKE r'^(?:{"|".join(TIME_FORMATS.values())})\z'
                           THEN regexp_replace({text}, r'{_ANY_DATE}', '{_YEAR_FIRST_REPLACEMENT}') END AS TIMESTAMP_NTZ)"""
    )


def detect_time_format(text: str) -> Column:
    """Return the name of the matching format, without checking that the timestamp is valid."""
    when_clauses = " ".join(
        rf"WHEN {text} RLIKE r'^{pattern}\z' THEN '{name}'"
        for name, pattern in TIME_FORMATS.items()
    )
    return expr(f"CASE {when_clauses} END")


def parse_long(text: str) -> Column:
    """Parse a decimal string as ``BIGINT``, truncating toward zero. Return null on invalid input or overflow.

    Exponents are applied by shifting the decimal point within the string, so no rounding occurs.
    """
    digits = rf"regexp_replace({text}, r'(?s)^[^1-9eE]+|[eE].*|\D', '')"
    scale = rf"length(regexp_extract({text}, r'\.(\d*)'))"
    exponent = rf"DOUBLE(regexp_extract({text} || 'e0', r'[eE]([+-]?\d+)'))"
    int_part = f"rpad({digits}, INT(least(greatest(length({digits}) - {scale} + {exponent}, 0), 20)), '0')"
    return expr(
        rf"""try_cast(CASE WHEN {text} RLIKE r'{_PLAIN_NUMBER}' THEN substring_index({text}, '.', 1)
                           WHEN {text} RLIKE r'{_ANY_NUMBER}' THEN IF({text} RLIKE r'^\s*-', '-0', '0') || {int_part}
                      END AS BIGINT)"""
    )

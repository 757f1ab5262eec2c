"""Cases as additive facts.

Every KPI is a ratio of the sums in ``MEASURES``. A single case is a fact with a count of 1, and the output
of ``aggregate_measures`` is itself a fact table. The same KPI function therefore works on raw cases, a
shared rollup and cases stored by a stream, and percentages are never averaged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.segments import channel_segment, complexity, priority_segment
from deskpulse.functions.times import week_start

SITE_DAY = ("report_date", "site_code")

# Exported numbers can span the full 64-bit range, so they are summed as decimals to avoid overflow.
_WIDE_DECIMAL_TYPE = "DECIMAL(20, 0)"

# Per-case measure expressions, keyed by source column.
_MEASURES_BY_SOURCE = {
    "report_date": {"total_cases": "1L"},
    "priority": {"p1_cases": "IF(priority = 'P1', 1L, 0L)"},
    "case_complexity": {"complex_cases": "IF(case_complexity = 'complex', 1L, 0L)"},
    "is_open_case": {"open_cases": "BIGINT(is_open_case)"},
    # The KPI layer counts flags equal to 1. The daily tables sum the raw flag values, so that
    # a tool that writes 100 for "breached" fails the range check.
    "sla_breached": {
        "breached_cases": "IF(sla_breached = 1, 1L, 0L)",
        "breach_flag_sum": f"CAST(coalesce(sla_breached, 0) AS {_WIDE_DECIMAL_TYPE})",
    },
    "first_response_seconds": {
        "response_count": "BIGINT(first_response_seconds IS NOT NULL)",
        "response_sum": f"CAST(coalesce(first_response_seconds, 0) AS {_WIDE_DECIMAL_TYPE})",
    },
    "handle_seconds_capped": {
        "handle_count": "BIGINT(handle_seconds_capped IS NOT NULL)",
        "handle_sum": f"CAST(coalesce(handle_seconds_capped, 0) AS {_WIDE_DECIMAL_TYPE})",
    },
}
MEASURES = tuple(name for measures in _MEASURES_BY_SOURCE.values() for name in measures)


def with_report_date(cases: DataFrame) -> DataFrame:
    """Add ``report_date`` to parsed or cleaned cases. It is null when ``created_ts`` is null."""
    # The generator blocks predicate pushdown. Without it, a filter on the date would be pushed
    # down to the scan, and every creation time would be parsed twice.
    parsed_once = cases.withColumn("created_ts", F.expr("explode(array(created_ts))"))
    return parsed_once.withColumn("report_date", F.expr("DATE(created_ts)"))


def build_facts(cases: DataFrame) -> DataFrame:
    """Add ``week_start`` to cases with a ``report_date``, plus each segment and measure whose source columns exist."""
    dimension_specs = {
        "week_start": ({"report_date"}, week_start("report_date")),
        "priority_segment": ({"priority"}, priority_segment()),
        "channel_segment": ({"channel"}, channel_segment()),
        "case_complexity": ({"issue_type", "priority"}, complexity()),
    }
    input_columns = set(cases.columns)
    dimensions = {
        name: expr
        for name, (sources, expr) in dimension_specs.items()
        if sources <= input_columns
    }
    measures = {
        name: F.expr(expr)
        for source, exprs in _MEASURES_BY_SOURCE.items()
        if source in input_columns or source in dimensions
        for name, expr in exprs.items()
    }
    return cases.withColumns(dimensions).withColumns(measures)


def filter_dated(cases: DataFrame) -> DataFrame:
    """Keep the cases or facts with a non-null ``report_date``."""
    return cases.filter("report_date IS NOT NULL")


def build_dated_facts(cases: DataFrame) -> DataFrame:
    """Build facts from parsed or cleaned cases with a valid creation time. This is the input to nearly every report."""
    return build_facts(filter_dated(with_report_date(cases)))


def aggregate_measures(facts: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Group by ``keys``, sum the measures and compute any additional named aggregates.

    Catalyst prunes the measures that the caller doesn't use, so their source columns are not scanned.
    """
    input_columns = set(facts.columns)
    sums = [
        F.expr(f"sum({measure}) AS {measure}")
        for measure in MEASURES
        if measure in input_columns
    ]
    return facts.groupBy(*keys).agg(
        *sums, *[expr.alias(name) for name, expr in aggregates.items()]
    )

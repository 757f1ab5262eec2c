"""Operators on daily time series.

Inputs have one row per series and day, so window partitions are bounded by the number of
calendar days.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lag, row_number, unix_date, when


def with_lagged_values(
    df: DataFrame,
    group_cols: Sequence[str],
    lag_cols: Mapping[str, str],
    days: int | None = 1,
    day: str = "report_date",
) -> DataFrame:
    """Add values from each series' previous row; ``lag_cols`` maps output names to source columns.

    The values are null unless that row is exactly ``days`` days earlier. ``days=None`` allows any gap.
    """
    day_window = Window.partitionBy(*group_cols).orderBy(day)
    lag_exprs = {
        name: lag(source_col).over(day_window) for name, source_col in lag_cols.items()
    }
    if days is not None:
        has_expected_gap = datediff(day, lag(day).over(day_window)) == days
        lag_exprs = {
            name: when(has_expected_gap, expr) for name, expr in lag_exprs.items()
        }
    return df.withColumns(lag_exprs)


def find_consecutive_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    day: str = "report_date",
    **aggregates: Column
) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``aggregates`` for each maximal run of consecutive days per series."""
    day_window = Window.partitionBy(*group_cols).orderBy(day)
    return (
        df.withColumn("run", unix_date(day) - row_number().over(day_window))
        .groupBy(*group_cols, "run")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            *[expr.alias(name) for name, expr in aggregates.items()],
        )
        .drop("run")
    )

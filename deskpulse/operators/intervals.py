"""Flatten overlapping date ranges without pairwise comparisons.

Days are numbered and split into blocks of 1, 2, 4, 8... days (levels 0, 1, 2, 3...). Every range
has one level at which it covers a suffix of an even block and a prefix of the next. At that level,
the ranges covering a day are exactly those that start on or before it in an even block, or end on
or after it in an odd block. Both cases can be computed as running maxima.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, explode, expr, lag, struct

# Offset that keeps day numbers non-negative.
_SHIFT = 2**31


def flatten_overlapping_ranges(
    ranges: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Flatten each group's ranges into non-overlapping periods with the maximum of each value column.

    Ranges and periods both run from ``first_day`` to ``last_day``, inclusive. A period ends only where
    a value changes, and days without any value are omitted. Ranges are pre-aggregated by endpoint,
    so a task's row count per group is bounded by the number of calendar days.
    """
    max_aggs = [F.max(c).alias(c) for c in value_cols]
    start_sql, end_sql = (
        f"(unix_date({date_col}) + {_SHIFT}L)" for date_col in ("first_day", "last_day")
    )
    endpoints = (
        ranges.selectExpr(
            *group_cols,
            *value_cols,
            f"length(bin({start_sql} ^ {end_sql})) - 1 AS level",
            f"stack(3, {start_sql}, true, {end_sql}, true, {end_sql} + 1, false) AS (day, inside)",
        )
        .groupBy(*group_cols, "day", "level", "inside")
        .agg(*max_aggs)
    )

    block_sql = "shiftright(day, probe)"
    block_window = Window.partitionBy(*group_cols, "probe", expr(block_sql)).orderBy(
        expr(f"IF({block_sql} % 2 = 0, day, -day)")
    )
    effective_values = (
        endpoints.withColumn(
            "levels", collect_set("level").over(Window.partitionBy(*group_cols))
        )
        .withColumn("probe", explode("levels"))
        .withColumns(
            {
                c: expr(f"max(IF(inside AND level = probe, {c}, NULL))").over(
                    block_window
                )
                for c in value_cols
            }
        )
        .groupBy(*group_cols, "day")
        .agg(*max_aggs)
    )

    day_window = Window.partitionBy(*group_cols).orderBy("day")
    changes = effective_values.withColumn(
        "same",
        struct(*value_cols).eqNullSafe(lag(struct(*value_cols)).over(day_window)),
    )
    periods = changes.filter("NOT same").select(
        *group_cols,
        expr(f"date_from_unix_date(INT(day - {_SHIFT})) AS first_day"),
        expr(f"lead(date_from_unix_date(INT(day - {_SHIFT} - 1)))")
        .over(day_window)
        .alias("last_day"),
        *value_cols,
    )
    return periods.dropna(how="all", subset=list(value_cols))

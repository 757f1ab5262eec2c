"""Ranking within groups that may be too large for a single task.

Both operators scan their input twice, so pass a materialized or cached DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, dense_rank, desc, expr, lit, row_number

from deskpulse.operators.joins import null_safe_join


def dense_rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add the dense rank of ``count_col`` within each group, with 1 for the highest count.

    Only distinct counts are ranked. Counts that sum to n have fewer than ``sqrt(2n) + 1``
    distinct values, so the window stays small regardless of group size.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(count_col))
    ranks = (
        df.select(*group_cols, count_col)
        .distinct()
        .withColumn(output_col, dense_rank().over(rank_window).cast("bigint"))
    )
    return null_safe_join(df, ranks, [*group_cols, count_col])


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, in ascending order of ``bucket_cols`` and then ``tiebreak_cols``.

    ``bucket_cols`` must split a group into a bounded number of buckets. Each bucket is numbered
    independently, then offset by the row count of the preceding buckets.
    """
    partition_cols = [*group_cols, *bucket_cols]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*bucket_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*partition_cols)
        .count()
        .select(
            *partition_cols,
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias("_offset"),
        )
    )
    numbered = df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*partition_cols).orderBy(*tiebreak_cols)),
    )
    return (
        null_safe_join(numbered, offsets, partition_cols)
        .withColumn(output_col, expr(f"_offset + {output_col}"))
        .drop("_offset")
    )

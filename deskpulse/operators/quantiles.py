"""Exact integer quantiles, computed without sorting the data.

A quantile is the value at zero-based position ``floor(quantile * (n - 1))`` among n values, with
no interpolation. Nulls are ignored.

Each pass builds a histogram with a bounded number of buckets and finds the bucket containing that
position. For realistic durations the bucket holds a single value. Otherwise the next pass
subdivides it, at most four times.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from deskpulse.operators.joins import null_safe_join
from deskpulse.storage.scratch import materialize

_MAX_EXACT_BUCKET_VALUE = 50_000


def has_exact_bucket(value_col: str) -> Column:
    """Return whether ``value_bucket`` assigns the value a bucket of its own."""
    return col(value_col).between(-_MAX_EXACT_BUCKET_VALUE, _MAX_EXACT_BUCKET_VALUE)


def value_bucket(value_col: str) -> Column:
    """Map any 64-bit integer to one of fewer than 110,000 ordered buckets.

    Magnitudes up to 50,000 get one bucket per value. Larger ones use logarithmic buckets about 1% wide.
    """
    log_bucket_sql = f"BIGINT(signum({value_col}) * ({_MAX_EXACT_BUCKET_VALUE} + 100 * ln(abs(DOUBLE({value_col})))))"
    return when(has_exact_bucket(value_col), col(value_col)).otherwise(
        expr(log_bucket_sql)
    )


def _to_decimal(quantile: Decimal | float) -> Decimal:
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, got {quantile}")
    return Decimal(str(quantile))


def quantile_position_sql(quantile: Decimal | float, count_col: str) -> str:
    """Return SQL for a quantile's zero-based position among ``count_col`` sorted values, using exact arithmetic."""
    return f"CAST(floor({_to_decimal(quantile):f} * ({count_col} - 1)) AS BIGINT)"


def _sub_bucket(value_col: str, lower_bound: str, upper_bound: str) -> Column:
    return expr(
        f"({value_col} - ({lower_bound})) DIV (({upper_bound} - ({lower_bound})) DIV {_MAX_EXACT_BUCKET_VALUE} + 1)"
    )


def _build_histogram(
    df: DataFrame, value_col: str, bucket: Column, *group_cols: str
) -> DataFrame:
    bounds = (F.min(value_col).alias("lowest"), F.max(value_col).alias("highest"))
    return (
        df.groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count(value_col).alias("weight"), *bounds)
        .filter("weight > 0")
    )


def compute_global_quantile(
    df: DataFrame, value_col: str, quantile: Decimal | float
) -> int | None:
    """Return the quantile over all rows, or None if there are no non-null values."""
    buckets = sorted(
        _build_histogram(df, value_col, value_bucket(value_col)).collect(), reverse=True
    )
    position = int(
        _to_decimal(quantile) * (sum(bucket.weight for bucket in buckets) - 1)
    )
    while buckets:
        _, weight, lower_bound, upper_bound = buckets.pop()
        if position >= weight:
            position -= weight
        elif lower_bound == upper_bound:
            return lower_bound
        else:
            bucket_rows = df.filter(col(value_col).between(lower_bound, upper_bound))
            sub_buckets = _build_histogram(
                bucket_rows,
                value_col,
                _sub_bucket(value_col, f"{lower_bound}L", f"{upper_bound}L"),
            )
            buckets = sorted(sub_buckets.collect(), reverse=True)
    return None


def compute_group_quantiles(
    df: DataFrame, value_col: str, quantile: Decimal | float, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``group_cols`` and each group's quantile as ``value_col``, materialized. All-null groups are omitted."""
    buckets = (
        _build_histogram(df, value_col, value_bucket(value_col), *group_cols)
        .withColumn("size", F.sum("weight").over(Window.partitionBy(*group_cols)))
        .withColumn("position", expr(quantile_position_sql(quantile, "size")))
    )
    while True:
        quantile_buckets = materialize(
            _find_quantile_bucket(buckets, group_cols), "quantile_buckets"
        )
        if quantile_buckets.filter("lowest < highest").isEmpty():
            return quantile_buckets.select(*group_cols, col("lowest").alias(value_col))
        bucket_rows = null_safe_join(
            df.select(*group_cols, value_col),
            quantile_buckets,
            group_cols,
            "inner",
            also=f"{value_col} BETWEEN lowest AND highest",
        )
        buckets = _build_histogram(
            bucket_rows,
            value_col,
            _sub_bucket(value_col, "lowest", "highest"),
            *group_cols,
            "position",
        )


def _find_quantile_bucket(buckets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the bounds of each group's bucket containing ``position``, and the offset within that bucket."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        buckets.withColumn(
            "position",
            col("position") - F.sum("weight").over(cumulative_window) + col("weight"),
        )
        .filter("0 <= position AND position < weight")
        .select(*group_cols, "lowest", "highest", "position")
    )

"""Outlier limits per site and channel segment, using iterative three-sigma clipping.

Running one Spark job per iteration would take dozens of passes. Instead, each group is aggregated into
a bounded number of value buckets with exact sums, and a task drops whole buckets as long as the limit
falls between two of them. Handle times up to many hours get one bucket per value, so real data
converges in one pass. If a group's limit falls inside a bucket, its values up to that limit are
processed in another pass.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable
from decimal import Decimal
from functools import reduce
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, pandas_udf, struct, when

from deskpulse.functions.segments import channel_segment
from deskpulse.operators.joins import null_safe_join
from deskpulse.operators.quantiles import has_exact_bucket, value_bucket
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

_GROUP_KEYS = ("site_code", "channel_segment")

# Summing squares of 64-bit values can overflow every exact Spark type, so values are split at this base
# and the three partial products are summed separately.
_BASE = 2**32

# Per-group result of one pass: either the final statistics or the ``ceiling`` for the next pass.
_TRIM_RESULT_SCHEMA = """cases BIGINT, steps INT, ceiling DECIMAL(19, 0), kept_cases BIGINT, mean_seconds DOUBLE,
    stddev_seconds DOUBLE, limit_seconds DOUBLE"""
_FINAL_STAT_COLUMNS = ("mean_seconds", "stddev_seconds", "limit_seconds")


def _summarize_buckets(values: DataFrame) -> DataFrame:
    """Aggregate each group into ``parts``: one with counts of the small values, plus one summary per other bucket."""
    high = f"CAST(seconds DIV {_BASE} AS DECIMAL(10, 0))"
    low = f"CAST(seconds % {_BASE} AS DECIMAL(10, 0))"
    terms = (
        "1",
        "CAST(seconds AS DECIMAL(20, 0))",
        f"{high} * {high}",
        f"{high} * {low}",
        f"{low} * {low}",
    )
    sums_sql = ", ".join(
        f"sum({term} * cases) FILTER (WHERE bucket IS NOT NULL)" for term in terms
    )
    return (
        values.groupBy(*_GROUP_KEYS, "seconds")
        .agg(F.count("seconds").alias("cases"))
        .where("cases > 0")
        .withColumn(
            "bucket", when(~has_exact_bucket("seconds"), value_bucket("seconds"))
        )
        .groupBy(*_GROUP_KEYS, "bucket")
        .agg(
            expr(
                "flatten(collect_list(array(seconds, cases)) FILTER (WHERE bucket IS NULL)) AS listed"
            ),
            expr(
                f"IF(bucket IS NULL, NULL, array(min(seconds), max(seconds), {sums_sql})) AS summed"
            ),
        )
        .groupBy(*_GROUP_KEYS)
        .agg(collect_list(struct("listed", "summed")).alias("parts"))
    )


def _sigma_clip_buckets(parts_column: str, num_stddevs: int) -> Column:
    """Sigma-clip each group's buckets in exact integer arithmetic until it converges or must split a bucket.

    The helpers are nested so they are serialized with the UDF and executors don't need this package installed.
    """

    def unpack_buckets(part: dict) -> list[tuple[int, ...]]:
        """Return the min, max, count, sum and sum of squares of each bucket."""
        if part["summed"] is None:
            return [
                (x, x, count, count * x, count * x * x)
                for x, count in part["listed"].reshape(-1, 2).tolist()
            ]
        (
            min_value,
            max_value,
            count,
            total,
            high_squares,
            cross_products,
            low_squares,
        ) = map(int, part["summed"])
        return [
            (
                min_value,
                max_value,
                count,
                total,
                (high_squares * _BASE + 2 * cross_products) * _BASE + low_squares,
            )
        ]

    def clip_group(group: Iterable[dict]) -> tuple:
        bucket_mins, bucket_maxes, *sums = zip(
            *sorted(bucket for part in group for bucket in unpack_buckets(part))
        )
        cum_counts, cum_sums, cum_squares = (
            list(accumulate(column)) for column in sums
        )
        last_index, iterations = len(cum_counts) - 1, 0
        while True:
            count = cum_counts[last_index]
            total = cum_sums[last_index]
            scaled_var = count * cum_squares[last_index] - total * total
            upper_bound = (total + math.isqrt(num_stddevs**2 * scaled_var)) // count
            if bucket_maxes[last_index] <= upper_bound:
                scaled_std = math.sqrt(scaled_var)
                return (
                    cum_counts[-1],
                    iterations,
                    None,
                    count,
                    total / count,
                    scaled_std / count,
                    (total + num_stddevs * scaled_std) / count,
                )
            last_index = bisect_right(bucket_mins, upper_bound) - 1
            iterations = iterations + 1
            if bucket_maxes[last_index] > upper_bound:
                return (
                    cum_counts[-1],
                    iterations,
                    Decimal(upper_bound),
                    None,
                    None,
                    None,
                    None,
                )

    @pandas_udf(_TRIM_RESULT_SCHEMA)
    def clip_groups(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([clip_group(group) for group in groups], dtype=object)

    return clip_groups(parts_column)


def compute_sigma_clipped_limits(cases: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute handle time statistics per site and channel segment after iteratively removing high outliers."""
    values = cases.withColumn("channel_segment", channel_segment()).selectExpr(
        *_GROUP_KEYS, "handle_seconds AS seconds"
    )
    pass_results = []
    while True:
        clipped = _summarize_buckets(values).select(
            *_GROUP_KEYS, _sigma_clip_buckets("parts", num_stddevs).alias("outcome")
        )
        pass_results.append(
            materialize(clipped.select(*_GROUP_KEYS, "outcome.*"), "trimming_pass")
        )
        unconverged = (
            pass_results[-1]
            .where("ceiling IS NOT NULL")
            .select(*_GROUP_KEYS, "ceiling")
        )
        if unconverged.isEmpty():
            break
        values = materialize(
            null_safe_join(
                values, unconverged, _GROUP_KEYS, "semi", also="seconds <= ceiling"
            ),
            "untrimmed_values",
        )

    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr("max(cases) AS measured_cases"),
            expr("max(kept_cases) AS kept_cases"),
            expr("INT(sum(steps)) AS trim_rounds"),
            *[F.max(column).alias(column) for column in _FINAL_STAT_COLUMNS],
        )
    )


def iterative_handle_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report handle time outlier limits per site and channel segment, for when a global cap is a poor fit."""
    return compute_sigma_clipped_limits(Warehouse(spark, data_dir).cases())

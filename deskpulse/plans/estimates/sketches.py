"""Approximate percentiles and distinct counts from mergeable sketches over all cases, without sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from deskpulse.functions.ratios import mean
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import HANDLE_CAP_QUANTILE
from deskpulse.sources.warehouse import Warehouse

RESPONSE_PERCENTILES = (50, 90, 99)


def _accuracy_for_rank_error(rank_error: float) -> int:
    """Convert a rank error, given as a fraction of the rows, to a conservative ``approx_percentile`` accuracy."""
    if not 0 < rank_error < 1:
        raise ValueError(
            f"the rank error lies strictly between 0 and 1, got {rank_error}"
        )
    return math.ceil(2 / rank_error)


def estimate_handle_cap(cases: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the handle time cap to within ``rank_error`` and compute the exact effect of applying it.

    Returns one row, or no rows if no case has a handle time.
    """
    approx_cap = cases.selectExpr(
        f"approx_percentile(DOUBLE(handle_seconds), {HANDLE_CAP_QUANTILE}, {_accuracy_for_rank_error(rank_error)})"
    )
    seconds_sql = "CAST(handle_seconds AS DECIMAL(20, 0))"
    totals = cases.withColumn(
        "is_above", expr("DOUBLE(handle_seconds)") > approx_cap.scalar()
    ).selectExpr(
        "count(handle_seconds) AS measured_cases",
        "max(IF(is_above, NULL, handle_seconds)) AS approx_cap_seconds",
        "count_if(is_above) AS capped_cases",
        f"sum(IF(is_above, NULL, {seconds_sql})) AS uncut_sum",
        f"sum({seconds_sql}) AS raw_sum",
    )
    capped_sum_sql = (
        "uncut_sum + CAST(approx_cap_seconds AS DECIMAL(19, 0)) * capped_cases"
    )
    return totals.filter("measured_cases > 0").select(
        "measured_cases",
        "approx_cap_seconds",
        "capped_cases",
        mean(capped_sum_sql, "measured_cases").alias("avg_capped_seconds"),
        mean("raw_sum", "measured_cases").alias("avg_raw_seconds"),
    )


def estimate_response_percentiles(
    facts: DataFrame, rank_error: float = 0.005
) -> DataFrame:
    """Estimate first response percentiles per week, site and channel segment, each a value observed in its group."""
    keys = ("week_start", "site_code", "channel_segment")
    quantiles = [percentile / 100 for percentile in RESPONSE_PERCENTILES]
    responses = facts.selectExpr(
        *keys,
        "first_response_seconds AS seconds",
        "DOUBLE(first_response_seconds) AS rough",
    )
    estimates = responses.groupBy(*keys).agg(
        count("seconds").alias("measured_cases"),
        approx_percentile(
            "rough", quantiles, _accuracy_for_rank_error(rank_error)
        ).alias("estimates"),
    )
    # The sketch stores doubles, which lose integer precision from 2^53 up, so look up those original values.
    large_values = responses.groupBy(
        *keys, expr("IF(abs(rough) >= pow(2, 53), rough, NULL) AS rough")
    )
    large_values = large_values.agg(F.min("seconds").alias("seconds"))
    observed_values = [
        expr(
            f"coalesce(min(IF(rough = estimates[{index}], seconds, NULL)), try_cast(estimates[{index}] AS BIGINT))"
        )
        for index in range(len(quantiles))
    ]
    return (
        null_safe_join(
            estimates.filter("measured_cases > 0"),
            large_values,
            keys,
            also="array_contains(estimates, rough) IS TRUE",
        )
        .groupBy(*estimates.columns)
        .agg(
            *[
                value.alias(f"p{percentile}_seconds")
                for percentile, value in zip(RESPONSE_PERCENTILES, observed_values)
            ]
        )
        .drop("estimates")
    )


def estimate_customers_affected(
    facts: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct customers, and those with a breached case, per site-week, per week and overall.

    Coarser grains merge the site-week HyperLogLog sketches, so the cases are scanned only once. The
    standard error is about ``1.04 / sqrt(2 ** precision_bits)``.
    """
    sketches = (
        facts.filter("customer_id IS NOT NULL")
        .groupBy("week_start", "site_code")
        .agg(
            count("*").alias("total_cases"),
            hll_sketch_agg("customer_id", precision_bits).alias("served"),
            hll_sketch_agg(
                expr("IF(breached_cases = 1, customer_id, NULL)"), precision_bits
            ).alias("let_down"),
        )
    )
    rolled_up = sketches.rollup("week_start", "site_code").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'site_week' WHEN 1 THEN 'week' ELSE 'overall' END AS grain"
        ),
        F.sum("total_cases").alias("total_cases"),
        hll_sketch_estimate(hll_union_agg("served")).alias("customers"),
        hll_sketch_estimate(hll_union_agg("let_down")).alias("breached_customers"),
    )
    return rolled_up.select(
        "grain",
        "week_start",
        "site_code",
        "total_cases",
        "customers",
        "breached_customers",
    )


def approx_handle_cap(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Report a low-cost estimate of the 99th-percentile handle time cap and the effect of applying it."""
    return estimate_handle_cap(Warehouse(spark, data_dir).cases(), rank_error)


def approx_response_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Report weekly median and tail first response times, which reveal queue delays that averages hide."""
    return estimate_response_percentiles(Warehouse(spark, data_dir).facts(), rank_error)


def approx_customers_affected(
    spark: SparkSession, data_dir: str, precision_bits: int = 13
) -> DataFrame:
    """Report approximate distinct customers served and affected by a breach, per site-week, week and overall."""
    return estimate_customers_affected(
        Warehouse(spark, data_dir).facts(), precision_bits
    )

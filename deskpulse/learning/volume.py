"""Forecast each site's daily volume from recency-weighted weekday medians over its full history.

Medians are robust to outages and spikes without clipping outliers. They are noisy at small sites, so each
site's weekly profile is shrunk toward the global profile to the extent that noise explains the difference.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    posexplode,
    try_divide,
)

from deskpulse.learning.holdout import MODEL_DECIMALS, QUALITY_DOCUMENT, split_by_date
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import HOLDOUT_START
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope

FORECAST = "volume_forecast"

HALF_LIFE_DAYS = 56.0

# Lookback window for the trailing-mean baseline that the model is evaluated against.
_BASELINE_DAYS = 49

# For n normally distributed values, the variance of the median is this factor times IQR^2 / n.
_MEDIAN_VARIANCE = math.pi / 2 / 1.349**2


def _compute_weekday_quartiles(history: DataFrame, half_life_days: float) -> DataFrame:
    """Return weighted ``quartiles`` of daily volume and the number of ``days`` with cases, per site and weekday.

    Weights decay with age and scale with the number of active sites, which downweights outlier dates.
    From a site's first date onward, dates on which only other sites have cases are zero-filled.
    """
    date_desc_window = Window.orderBy(desc("report_date"))
    age_days = datediff(first("report_date").over(date_desc_window), "report_date")
    cumulative_weights = [
        expr(f"sum(IF(weekday = {weekday}, weight, 0))").over(date_desc_window)
        for weekday in range(7)
    ]
    calendar = (
        history.groupBy("report_date")
        .count()
        .withColumn("weekday", F.weekday("report_date"))
        .withColumn(
            "weight", ceil(col("count") * 1e6 * F.pow(0.5, age_days / half_life_days))
        )
        .withColumn("weights_since", array(*cumulative_weights))
    )
    site_days = null_safe_join(history, calendar, ["report_date"], "inner")
    observed_weights = [
        f"sum(IF(weekday = {weekday}, weight, 0))" for weekday in range(7)
    ]
    missing_weights = expr(
        f"zip_with(min_by(weights_since, report_date), array({', '.join(observed_weights)}), (all, own) -> all - own)"
    )
    zero_fill_df = site_days.groupBy("site_code").agg(missing_weights.alias("unseen"))
    zero_fill_df = zero_fill_df.select(
        "site_code",
        posexplode("unseen").alias("weekday", "weight"),
        lit(0).alias("total_cases"),
    )
    return (
        site_days.select(zero_fill_df.columns)
        .union(zero_fill_df)
        .groupBy("site_code", "weekday")
        .agg(
            expr(
                "percentile(total_cases, array(0.25, 0.5, 0.75), weight) AS quartiles"
            ),
            expr("count_if(total_cases > 0) AS days"),
        )
    )


def forecast_volume(
    history: DataFrame,
    start_date: date,
    days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Use site-day counts to predict ``forecast_cases`` per site and ``forecast_date``, beginning on ``start_date``."""
    weekday_stats = _compute_weekday_quartiles(history, half_life_days).selectExpr(
        "site_code",
        "weekday",
        "coalesce(quartiles[1], 0) AS median",
        f"coalesce({_MEDIAN_VARIANCE}D * try_divide(pow(quartiles[2] - quartiles[0], 2), days), 0) AS noise",
    )
    weekday_stats = materialize(weekday_stats, "site_weekdays")
    weekday_totals = dict(weekday_stats.groupBy("weekday").sum("median").collect())
    global_profile = lit(
        [
            weekday_totals.get(weekday, 0) / (sum(weekday_totals.values()) or 1)
            for weekday in range(7)
        ]
    )
    site_window = Window.partitionBy("site_code")
    median = col("median")
    prior = col("usual")
    shrinkage = least(
        lit(1),
        try_divide(
            F.sum("noise").over(site_window),
            F.sum((median - prior) ** 2).over(site_window),
        ),
    )
    forecast_dates = expr(
        f"filter(sequence(DATE '{start_date}', DATE '{start_date}' + {days - 1:d}), day -> weekday(day) = weekday)"
    )
    return (
        weekday_stats.withColumn(
            "usual", F.sum(median).over(site_window) * global_profile[col("weekday")]
        )
        .withColumn(
            "forecast_cases",
            F.round(median + shrinkage * (prior - median), MODEL_DECIMALS),
        )
        .select(
            "site_code",
            explode(forecast_dates).alias("forecast_date"),
            "forecast_cases",
        )
    )


def forecast_and_report(
    facts: DataFrame,
    cutoff: date,
    output: OutputFolder,
    days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Write the forecast starting at the cutoff, and the holdout errors of the model and a trailing-mean baseline."""
    with scratch_scope(output.spark):
        site_days = materialize(
            aggregate_measures(facts, *SITE_DAY).select(*SITE_DAY, "total_cases"),
            "site_volumes",
        )
        train_df, holdout_df = split_by_date(site_days, cutoff)
        forecast = output.write_table(
            FORECAST, forecast_volume(train_df, cutoff, days, half_life_days)
        )
        baseline = train_df.filter(
            f"report_date >= DATE '{cutoff}' - {_BASELINE_DAYS}"
        ).groupBy("site_code")
        baseline = baseline.agg(
            expr(f"sum(total_cases) / {_BASELINE_DAYS} AS flat_cases")
        )
        actuals = holdout_df.withColumnRenamed("report_date", "forecast_date")
        comparison_df = null_safe_join(
            null_safe_join(forecast, baseline, ["site_code"]),
            actuals,
            ["site_code", "forecast_date"],
        ).fillna(0)
        metrics = comparison_df.selectExpr(
            "count(*) AS site_days",
            "sum(abs(forecast_cases - total_cases)) AS absolute_error",
            "sum(abs(flat_cases - total_cases)) AS flat_absolute_error",
        )
        output.write_document(QUALITY_DOCUMENT, metrics.first().asDict())
    return forecast


def learn_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
    days: int = 14,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Write each site's daily case volume forecast (two weeks by default) for weekday and weekend staffing."""
    output = OutputFolder.at(spark, output_dir)
    return forecast_and_report(
        Warehouse(spark, data_dir).facts(), cutoff, output, days, half_life_days
    )

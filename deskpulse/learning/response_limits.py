"""Anomaly thresholds for daily mean first response time that adapt to site, channel and case volume.

The fixed 120% rule alerts too often on small queues and too late on large ones. This model predicts
the log of a day's mean as the series baseline plus a fraction of the previous day's site-wide
residual, with an error variance that decreases as the case count grows.
"""

from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, unix_date

from deskpulse.functions.ratios import mean
from deskpulse.learning.features import encode_category, log_seconds
from deskpulse.learning.holdout import (
    MODEL_DECIMALS,
    MODEL_DOCUMENT,
    QUALITY_DOCUMENT,
    split_by_date,
)
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.operators.quantiles import compute_global_quantile
from deskpulse.plans.kpis.response import RESPONSE_SERIES_KEYS
from deskpulse.policy import HOLDOUT_START
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize

_DAY_COLUMNS = (*SITE_DAY, "channel_segment", "measured_cases", "avg_frt_sec")

# Weight, in days, of the channel segment mean used as the prior for each series baseline.
_PRIOR_DAYS = 1

# Pseudo-count of zero-residual cases used to smooth a site's daily residual.
_PRIOR_CASES = 3

# Variance floor: even a very large queue varies a little from day to day.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class LimitModel:
    """Fitted parameters of the response time threshold model.

    :param segment_levels: the average ``log_mean`` of each channel segment.
    :param carry_over: the autoregressive coefficient on the previous day's site-wide residual.
    :param day_variance: the variance component that is independent of case count.
    :param case_variance: the variance component that is divided by the day's case count.
    :param deviations: the anomaly threshold, in standard deviations above the expected value.
    """

    segment_levels: dict[str, float]
    carry_over: float = 0.0
    day_variance: float = _MIN_VARIANCE
    case_variance: float = 0.0
    deviations: float = 0.0

    @property
    def expectation(self) -> str:
        return f"(usual + {self.carry_over}D * site_slowness)"

    @property
    def spread(self) -> str:
        return f"sqrt({self.day_variance}D + {self.case_variance}D / measured_cases)"


def aggregate_daily_responses(facts: DataFrame) -> DataFrame:
    """Return the response count, mean time and ``log_mean`` per day, site and channel segment with any responses."""
    return (
        aggregate_measures(facts, *SITE_DAY, "channel_segment")
        .filter("response_count > 0")
        .withColumns(
            {
                "measured_cases": col("response_count"),
                "avg_frt_sec": mean("response_sum", "response_count"),
            }
        )
        .selectExpr(*_DAY_COLUMNS, f"{log_seconds('avg_frt_sec')} AS log_mean")
    )


def _with_history_features(daily_df: DataFrame, model: LimitModel) -> DataFrame:
    """Add the series baseline from earlier days (``usual``) and the previous day's site residual (``site_slowness``)."""
    history_window = (
        Window.partitionBy(*RESPONSE_SERIES_KEYS)
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    series_offset = expr("sum(log_mean - prior)").over(history_window) / (
        count("*").over(history_window) + _PRIOR_DAYS
    )
    previous_day_window = (
        Window.partitionBy("site_code")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-1, -1)
    )
    weighted_residual_sum = expr("sum((log_mean - usual) * measured_cases)").over(
        previous_day_window
    )
    site_residual = weighted_residual_sum / (
        F.sum("measured_cases").over(previous_day_window) + _PRIOR_CASES
    )
    return (
        daily_df.repartition("site_code")
        .withColumn(
            "prior",
            expr(
                f"coalesce({encode_category('channel_segment', model.segment_levels)}, 0)"
            ),
        )
        .withColumn("usual", col("prior") + coalesce(series_offset, lit(0)))
        .withColumn("site_slowness", coalesce(site_residual, lit(0)))
    )


def train(daily_df: DataFrame, output: OutputFolder, quantile: float) -> None:
    """Fit and save the model, calibrated so a ``quantile`` fraction of training rows fall within their threshold."""
    segment_means = daily_df.groupBy("channel_segment").agg(
        F.round(avg("log_mean"), MODEL_DECIMALS)
    )
    model = LimitModel(dict(sorted(segment_means.collect())))
    features_df = materialize(
        _with_history_features(daily_df, model), "response_history"
    )

    def estimate_params(*agg_exprs: str) -> list[float]:
        return [
            round(max(value or 0.0, 0.0), MODEL_DECIMALS)
            for value in features_df.selectExpr(*agg_exprs).first()
        ]

    model = replace(
        model,
        carry_over=min(
            estimate_params("regr_slope(log_mean - usual, site_slowness)")[0], 1.0
        ),
    )
    residual_sql = f"(log_mean - {model.expectation})"
    intercept, slope = estimate_params(
        *[
            f"regr_{param}(pow({residual_sql}, 2), 1 / measured_cases)"
            for param in ("intercept", "slope")
        ]
    )
    model = replace(
        model, day_variance=max(intercept, _MIN_VARIANCE), case_variance=slope
    )
    z_scores = features_df.selectExpr(
        f"BIGINT(ceil(1000 * {residual_sql} / {model.spread})) AS thousandths"
    )
    model = replace(
        model,
        deviations=(compute_global_quantile(z_scores, "thousandths", quantile) or 0)
        / 1000,
    )
    output.write_document(MODEL_DOCUMENT, asdict(model))


def score(daily_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Add ``limit_sec`` using the saved model and earlier input days, and flag rows above it as ``is_anomaly``."""
    model = LimitModel(**output.read_document(MODEL_DOCUMENT))
    threshold = F.round(
        expr(f"expm1({model.expectation} + {model.deviations}D * {model.spread})"), 2
    )
    scored_df = _with_history_features(daily_df, model).withColumn(
        "limit_sec", threshold
    )
    return scored_df.selectExpr(
        *_DAY_COLUMNS, "limit_sec", "avg_frt_sec > limit_sec AS is_anomaly"
    )


def flag_slow_days(
    facts: DataFrame, cutoff: date, output: OutputFolder, quantile: float = 0.95
) -> DataFrame:
    """Train on days before the cutoff, then write the holdout thresholds, anomaly rate and quantile loss."""
    daily_df = materialize(aggregate_daily_responses(facts), "response_days")
    train_df, _ = split_by_date(daily_df, cutoff)
    train(train_df, output, quantile)
    _, holdout_df = split_by_date(score(daily_df, output), cutoff)
    scored_df = output.write_table("response_limits", holdout_df)
    metrics = scored_df.selectExpr(
        "count(*) AS days",
        "avg(INT(is_anomaly)) AS anomaly_rate",
        f"sum((avg_frt_sec - limit_sec) * ({quantile}D - INT(NOT is_anomaly))) AS quantile_loss",
    )
    output.write_document(QUALITY_DOCUMENT, metrics.first().asDict())
    return scored_df


def learn_response_anomaly_limits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict first response time thresholds for each holdout day and flag the days that exceed them."""
    output = OutputFolder.at(spark, output_dir)
    return flag_slow_days(Warehouse(spark, data_dir).facts(), cutoff, output)

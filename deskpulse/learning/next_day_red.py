"""Predict whether a site's next-day SLA status will be red from its response, backlog and breach history."""

from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from deskpulse.functions.segments import CHANNEL_SEGMENTS, classify_ratio
from deskpulse.learning.features import log_seconds
from deskpulse.learning.holdout import (
    MODEL_DOCUMENT,
    QUALITY_DOCUMENT,
    compute_auc_metrics,
    split_by_date,
)
from deskpulse.learning.logistic import LogisticModel
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.policy import BACKLOG_THRESHOLDS, HOLDOUT_START, SLA_THRESHOLDS
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize

_RECENT_DAYS = 3


def _smoothed_excess_rate(
    numerator: str, denominator: str, threshold_pct: float, prior_cases: int
) -> str:
    """Return SQL for a rate minus a threshold, smoothed with ``prior_cases`` pseudo-observations at the threshold."""
    return f"({numerator} - {threshold_pct / 100}D * {denominator}) / ({denominator} + {prior_cases})"


# Total deviation of the day's log response times from the site's historical mean for each channel segment.
_SLOWDOWN_SQL = " + ".join(
    f"coalesce(logs_{segment} - timed_{segment} * try_divide(past_logs_{segment}, past_timed_{segment}), 0)"
    for segment in CHANNEL_SEGMENTS
)

_FEATURE_EXPRESSIONS = {
    "usual_breach_rate": _smoothed_excess_rate(
        "past_breached_cases", "past_total_cases", SLA_THRESHOLDS.warn, prior_cases=50
    ),
    "recent_breach_rate": _smoothed_excess_rate(
        "recent_breached_cases",
        "recent_total_cases",
        SLA_THRESHOLDS.warn,
        prior_cases=20,
    ),
    "recent_open_rate": _smoothed_excess_rate(
        "recent_open_cases",
        "recent_total_cases",
        BACKLOG_THRESHOLDS.warn,
        prior_cases=20,
    ),
    "response_slowdown": f"({_SLOWDOWN_SQL}) / (response_count + 3)",
    "log_recent_volume": "ln(recent_total_cases)",
}
_FEATURES = {name: name for name in _FEATURE_EXPRESSIONS}


def site_day_features(facts: DataFrame) -> DataFrame:
    """Build point-in-time features per site-day and the ``turns_red`` label, which is null without next-day data."""
    log_response_sql = log_seconds("first_response_seconds")
    response_aggs = {
        f"{prefix}_{segment}": F.expr(
            f"{agg_func}(IF(channel_segment = '{segment}', {log_response_sql}, NULL))"
        )
        for segment in CHANNEL_SEGMENTS
        for prefix, agg_func in (("logs", "sum"), ("timed", "count"))
    }
    site_days = aggregate_measures(facts, *SITE_DAY, **response_aggs).withColumn(
        "day_no", unix_date("report_date")
    )

    site_window = Window.partitionBy("site_code").orderBy("day_no")
    count_columns = ("total_cases", "breached_cases", "open_cases")
    cumulative_sums = {
        f"past_{column}": F.sum(column).over(site_window)
        for column in (*count_columns, *response_aggs)
    }
    rolling_sums = {
        f"recent_{column}": F.sum(column).over(
            site_window.rangeBetween(1 - _RECENT_DAYS, 0)
        )
        for column in count_columns
    }
    is_red = classify_ratio("breached_cases", "total_cases", SLA_THRESHOLDS) == "red"
    label = {"turns_red": F.max(is_red).over(site_window.rangeBetween(1, 1))}
    return site_days.withColumns(cumulative_sums | rolling_sums | label).selectExpr(
        *SITE_DAY,
        "total_cases",
        "turns_red",
        *[f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()],
    )


def train(features_df: DataFrame, output: OutputFolder) -> None:
    """Fit the model on site-days with a known next-day status and save it."""
    model = LogisticModel.fit(
        features_df.filter("turns_red IS NOT NULL"), _FEATURES, "turns_red", ridge=0.01
    )
    output.write_document(MODEL_DOCUMENT, asdict(model))


def score(features_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Add ``red_probability`` using the saved model."""
    model = LogisticModel(**output.read_document(MODEL_DOCUMENT))
    return features_df.withColumn("red_probability", model.probability(_FEATURES))


def predict_red_days(facts: DataFrame, cutoff: date, output: OutputFolder) -> DataFrame:
    """Train on site-days before the cutoff, score the holdout period, and write its evaluation metrics."""
    features_df = materialize(site_day_features(facts), "site_day_features")
    # Exclude the last day before the cutoff to avoid leakage: its label comes from the holdout period.
    train_df, _ = split_by_date(features_df, cutoff - timedelta(days=1))
    _, holdout_df = split_by_date(features_df, cutoff)
    train(train_df, output)
    scored_df = score(holdout_df, output)
    output.write_document(
        QUALITY_DOCUMENT, compute_auc_metrics(scored_df, "red_probability", "turns_red")
    )
    return scored_df.select(*SITE_DAY, "total_cases", "red_probability")


def learn_next_day_sla_red(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each site's next-day red SLA probability, a more accurate early warning than the fixed-rule signal."""
    output = OutputFolder.at(spark, output_dir)
    return predict_red_days(Warehouse(spark, data_dir).facts(), cutoff, output)

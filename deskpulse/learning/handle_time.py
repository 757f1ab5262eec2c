"""Predict the expected handle time of a case.

Log handle time is modeled as a baseline plus one effect per stage, from broad case class down to agent.
Each stage fits the median residual of the previous stages, which is robust to outliers such as escalations.
Effects based on few cases are shrunk toward zero, and unseen categories have zero effect.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit, ln

from deskpulse.learning.features import with_experience
from deskpulse.learning.holdout import (
    MODEL_DECIMALS,
    MODEL_DOCUMENT,
    QUALITY_DOCUMENT,
    split_by_date,
)
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import HOLDOUT_START
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize

# Maps each stage's effects table to its grouping keys.
STAGES = {
    "class_effects": ("channel_segment", "case_complexity", "experience"),
    "kind_effects": ("channel", "issue_type", "priority"),
    "agent_effects": ("agent_id",),
}

# Shrinkage strength, as a pseudo-count of cases with zero effect.
_PRIOR_CASES = 10


def case_kinds(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each case's features and ``log_handle`` target, which is null unless handle time is positive."""
    feature_columns = [column for keys in STAGES.values() for column in keys]
    return with_experience(facts, roster).select(
        "row_id",
        "case_id",
        "report_date",
        *feature_columns,
        ln("handle_seconds").alias("log_handle"),
    )


def _apply_effects(
    cases: DataFrame, effects: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    joined_df = null_safe_join(cases, effects, join_keys)
    return joined_df.withColumn(
        "log_estimate", expr("log_estimate + coalesce(effect, 0)")
    ).drop("effect")


def _approx_log_median(log_sql: str) -> Column:
    """Return the median log duration, binned to 0.01 (about 1%) so any group has under 10,000 distinct values."""
    return expr(f"median(rint(100 * ({log_sql}))) / 100")


def train(features_df: DataFrame, output: OutputFolder) -> None:
    """Fit the model on cases with a positive handle time and save it."""
    labeled_df = features_df.filter("log_handle IS NOT NULL")
    baseline = round(
        labeled_df.agg(_approx_log_median("log_handle")).first()[0] or 0.0,
        MODEL_DECIMALS,
    )
    shrinkage_factor = expr(f"count(*) / (count(*) + {_PRIOR_CASES})")
    effect = F.round(
        shrinkage_factor * _approx_log_median("log_handle - log_estimate"),
        MODEL_DECIMALS,
    ).alias("effect")
    estimates = labeled_df.withColumn("log_estimate", lit(baseline))
    for table, keys in STAGES.items():
        estimates = _apply_effects(
            estimates,
            output.write_table(table, estimates.groupBy(*keys).agg(effect)),
            keys,
        )
    output.write_document(MODEL_DOCUMENT, {"baseline_log_seconds": baseline})


def score(features_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Add ``expected_handle_seconds``, ``log_baseline`` and ``log_estimate`` using the saved model."""
    baseline = lit(output.read_document(MODEL_DOCUMENT)["baseline_log_seconds"])
    estimates = features_df.withColumns(
        {"log_baseline": baseline, "log_estimate": baseline}
    )
    for table, keys in STAGES.items():
        schema = ", ".join([*[f"{key} STRING" for key in keys], "effect DOUBLE"])
        estimates = _apply_effects(estimates, output.read_table(table, schema), keys)
    return estimates.withColumn("expected_handle_seconds", exp("log_estimate"))


def predict_handle_times(
    facts: DataFrame, roster: DataFrame, cutoff: date, output: OutputFolder
) -> DataFrame:
    """Train on cases before the cutoff, score the holdout cases, and write model and constant-baseline errors."""
    train_df, holdout_df = split_by_date(
        materialize(case_kinds(facts, roster), "case_kinds"), cutoff
    )
    train(train_df, output)
    scored_df = score(holdout_df, output)
    metrics = scored_df.selectExpr(
        "count(log_handle) AS timed_cases",
        "avg(abs(log_handle - log_estimate)) AS mean_log_error",
        "avg(abs(log_handle - log_baseline)) AS flat_mean_log_error",
    )
    output.write_document(QUALITY_DOCUMENT, metrics.first().asDict())
    return scored_df.select("row_id", "case_id", "expected_handle_seconds")


def learn_expected_handle_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each holdout case's handle time, so throughput targets can be adjusted for case mix."""
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    return predict_handle_times(warehouse.facts(), warehouse.roster(), cutoff, output)

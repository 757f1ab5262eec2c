"""Predict a case's SLA breach risk from the features available at its first response."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskpulse.functions.segments import REALTIME_CHANNELS
from deskpulse.functions.text import format_sql_list
from deskpulse.learning.features import encode_category, log_seconds, with_experience
from deskpulse.learning.holdout import (
    MODEL_DECIMALS,
    MODEL_DOCUMENT,
    QUALITY_DOCUMENT,
    compute_auc_metrics,
    split_by_date,
)
from deskpulse.learning.logistic import LogisticModel
from deskpulse.policy import HOLDOUT_START
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize

# Model inputs. All have low cardinality, so training runs on counts per combination.
_INPUT_COLUMNS = (
    "queue",
    "log_response",
    "priority_segment",
    "case_complexity",
    "experience",
)


def case_traits(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each case's model inputs and ``breached`` label, which is null while the case is open."""
    derived_columns = {
        "queue": expr(
            f"IF(channel IN ({format_sql_list(REALTIME_CHANNELS)}), channel, channel_segment)"
        ),
        "log_response": expr(
            f"rint(10 * {log_seconds('first_response_seconds')}) / 10"
        ),
        "breached": expr("IF(is_open_case = 0, breached_cases = 1, NULL)"),
    }
    features_df = with_experience(facts, roster).withColumns(derived_columns)
    return features_df.select(
        "row_id", "case_id", "report_date", *_INPUT_COLUMNS, "breached"
    )


def _build_feature_expressions(
    mean_log_response: Mapping[str, float],
) -> dict[str, str]:
    """Build the SQL for each feature. Response time is centered per queue: ten minutes is fast for email, slow for chat."""
    return {
        "slow_response": f"coalesce(log_response - {encode_category('queue', mean_log_response)}, 0)",
        "async_channel": "queue = 'async'",
        "scheduled_channel": "queue = 'scheduled'",
        "critical_priority": "priority_segment = 'critical'",
        "high_priority": "priority_segment = 'high'",
        "complex_case": "case_complexity = 'complex'",
        "medium_case": "case_complexity = 'medium'",
        "new_hire": "experience = 'new_hire'",
        "senior_agent": "experience = 'senior'",
    }


def train(features_df: DataFrame, output: OutputFolder) -> None:
    """Fit the model on closed cases and save it."""
    grouped_counts = materialize(
        features_df.filter("breached IS NOT NULL")
        .groupBy(*_INPUT_COLUMNS, "breached")
        .count(),
        "breach_cells",
    )
    queue_means = (
        grouped_counts.filter("log_response IS NOT NULL")
        .groupBy("queue")
        .agg(F.round(expr("sum(log_response * count) / sum(count)"), MODEL_DECIMALS))
    )
    mean_log_response = dict(sorted(queue_means.collect()))
    model = LogisticModel.fit(
        grouped_counts,
        _build_feature_expressions(mean_log_response),
        "breached",
        weight="count",
    )
    output.write_document(
        MODEL_DOCUMENT,
        {"usual_log_response": mean_log_response, "log_odds": asdict(model)},
    )


def score(features_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Add ``breach_probability`` using the saved model."""
    model_params = output.read_document(MODEL_DOCUMENT)
    probability = LogisticModel(**model_params["log_odds"]).probability(
        _build_feature_expressions(model_params["usual_log_response"])
    )
    return features_df.withColumn("breach_probability", probability)


def predict_breaches(
    facts: DataFrame, roster: DataFrame, cutoff: date, output: OutputFolder
) -> DataFrame:
    """Train on cases before the cutoff, score all holdout cases, and write metrics for the closed ones."""
    train_df, holdout_df = split_by_date(
        materialize(case_traits(facts, roster), "case_traits"), cutoff
    )
    train(train_df, output)
    scored_df = score(holdout_df, output)
    output.write_document(
        QUALITY_DOCUMENT,
        compute_auc_metrics(scored_df, "breach_probability", "breached"),
    )
    return scored_df.select("row_id", "case_id", "breach_probability")


def learn_breach_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = HOLDOUT_START,
) -> DataFrame:
    """Predict each holdout case's SLA breach probability, so high-risk cases can be routed to senior agents early."""
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    return predict_breaches(warehouse.facts(), warehouse.roster(), cutoff, output)

"""Streaming job that maintains the latest state of each case as corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from deskpulse.model.cases import (
    CASE_BUCKETS,
    UPDATE_ORDER,
    case_schema,
    parse_case_columns,
)
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import (
    AppendTable,
    KeyedTable,
    partition_by_bucket,
    partition_by_day,
)
from deskpulse.streaming.job import StreamJob

_TRACKED_COLUMNS = ("site_code", "priority", "agent_id", "is_open_case")
_UPDATE_SCHEMA = f"case_id STRING, update_id BIGINT, pulled_at TIMESTAMP_NTZ, {case_schema(*_TRACKED_COLUMNS)}"


def _merge_histories(histories: DataFrame) -> DataFrame:
    """Merge partial histories into one row per case using order-independent aggregates."""
    aggregated_df = histories.groupBy("case_id").agg(
        F.max(struct(*UPDATE_ORDER, *_TRACKED_COLUMNS)).alias("latest"),
        F.sum("update_count").alias("update_count"),
        F.min("first_closed_pull").alias("first_closed_pull"),
    )
    return aggregated_df.select("*", "latest.*")


class CaseStateStream(StreamJob):
    """Merges each update into its case's stored history exactly once. Executors hold no state between batches.

    Duplicates of an update share its pull time, so deduplication scans only the pull dates present in the batch.
    """

    def __init__(self, output: OutputFolder, buckets: int = CASE_BUCKETS):
        super().__init__(output)
        state_schema = (
            f"{_UPDATE_SCHEMA}, update_count BIGINT, first_closed_pull TIMESTAMP_NTZ"
        )
        self.updates = AppendTable(
            output,
            "seen_updates",
            f"{_UPDATE_SCHEMA}, pull_date DATE",
            partition_by_day("pull_date"),
        )
        self.states = KeyedTable(
            output,
            "case_state",
            state_schema,
            ["case_id"],
            partition_by_bucket("case_id", buckets),
        )

    def plan(self, updates: DataFrame) -> DataFrame:
        parsed_updates = parse_case_columns(updates.filter("case_id != ''"))
        return parsed_updates.withColumn("pull_date", expr("DATE(pulled_at)")).select(
            *self.updates.columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates = self.updates.append_unseen(
            batch_df.distinct(), batch_id, ["update_id", "pull_date"]
        )
        initial_aggregates = {
            "update_count": lit(1),
            "first_closed_pull": expr("IF(is_open_case = 0, pulled_at, NULL)"),
        }
        self.states.fold(
            new_updates.withColumns(initial_aggregates), batch_id, _merge_histories
        )

    def result(self) -> DataFrame:
        return (
            self.states.read()
            .withColumnsRenamed({column: f"last_{column}" for column in UPDATE_ORDER})
            .withColumn(
                "was_reopened",
                expr("first_closed_pull IS NOT NULL AND is_open_case = 1"),
            )
        )


def stream_case_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = CASE_BUCKETS,
) -> DataFrame:
    """Update each case's latest state from the correction stream, handling duplicate and out-of-order updates."""
    job = CaseStateStream(OutputFolder.at(spark, output_dir), buckets)
    return job.catch_up(Warehouse(spark, data_dir).stream("case_updates"))

"""Streaming job that tracks each delivery's completeness as its rows and manifest arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from deskpulse.model.deliveries import IS_SHORT_OF_MANIFEST, with_manifest
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import KeyedTable
from deskpulse.streaming.job import StreamJob

_DELIVERY_LOG_COLUMNS = ("feed", "run_at", "expected_case_rows")

_MONITOR_SCHEMA = """delivery_id BIGINT, feed STRING, run_at TIMESTAMP_NTZ, case_rows BIGINT,
    expected_case_rows BIGINT, arrival_state STRING"""

_ARRIVAL_STATE_SQL = f"""CASE WHEN run_at IS NULL THEN 'unlogged'
                          WHEN case_rows = 0 THEN 'empty'
                          WHEN expected_case_rows IS NULL THEN 'unchecked'
                          WHEN {IS_SHORT_OF_MANIFEST} THEN 'partial' ELSE 'complete' END"""


class DeliveryMonitor(StreamJob):
    """Reconciles case rows with the delivery log, regardless of arrival order.

    A stream-stream join would have to buffer every case row indefinitely. Aggregating the union of both
    streams needs only one small state row per delivery.
    """

    output_mode = "update"

    def __init__(self, output: OutputFolder):
        super().__init__(output)
        self.deliveries = KeyedTable(
            output, "delivery_monitor", _MONITOR_SCHEMA, ["delivery_id"]
        )

    def plan(self, deliveries: DataFrame, raw_cases: DataFrame) -> DataFrame:
        delivery_log = with_manifest(deliveries).select(
            "delivery_id", *_DELIVERY_LOG_COLUMNS
        )
        return (
            delivery_log.unionByName(
                raw_cases.select("delivery_id", "row_id"), allowMissingColumns=True
            )
            .groupBy("delivery_id")
            .agg(
                count("row_id").alias("case_rows"),
                *[F.max(column).alias(column) for column in _DELIVERY_LOG_COLUMNS],
            )
            .withColumn("arrival_state", expr(_ARRIVAL_STATE_SQL))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliveries.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.deliveries.read()


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile incoming case rows with incoming manifests and update each delivery's completeness status."""
    warehouse = Warehouse(spark, data_dir)
    job = DeliveryMonitor(OutputFolder.at(spark, output_dir))
    return job.catch_up(warehouse.stream("deliveries"), warehouse.stream("cases_raw"))

"""Streaming KPI status tables. Each batch incrementally updates stored aggregates from its changed cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskpulse.functions.ratios import mean
from deskpulse.functions.segments import classify_ratio
from deskpulse.jobs.site_days import AggregateTable
from deskpulse.model.facts import SITE_DAY
from deskpulse.plans.kpis.sla import sla_breach
from deskpulse.policy import BACKLOG_THRESHOLDS, SLA_THRESHOLDS
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import KeyedTable, partition_by_month
from deskpulse.streaming.cases import DatedCaseStream

_SITE_DAY_COUNTS = ("p1_cases", "breached_cases", "open_cases")

_SLA_SCHEMA = """report_date DATE, site_code STRING, priority_segment STRING, total_cases BIGINT,
    sla_breach_pct DOUBLE, sla_status STRING"""


class SiteDayStream(DatedCaseStream):
    """Maintains case counts, mean first response time, SLA status and backlog status per site and day."""

    def __init__(self, output: OutputFolder):
        super().__init__(
            output, "priority", "first_response_seconds", "sla_breached", "is_open_case"
        )
        self.site_days = AggregateTable(
            output,
            "site_day_kpis",
            [*_SITE_DAY_COUNTS, "response_count", "response_sum"],
        )

    def revise(self, changed_cases: DataFrame, batch_id: int) -> None:
        self.site_days.add(changed_cases, batch_id)

    def result(self) -> DataFrame:
        return self.site_days.read().select(
            col("report_date").alias("created_date"),
            "site_code",
            "total_cases",
            *_SITE_DAY_COUNTS,
            mean("response_sum", "response_count").alias("avg_first_response_seconds"),
            classify_ratio("breached_cases", "total_cases", SLA_THRESHOLDS).alias(
                "sla_status"
            ),
            classify_ratio("open_cases", "total_cases", BACKLOG_THRESHOLDS).alias(
                "backlog_status"
            ),
        )


class SlaStatusStream(DatedCaseStream):
    """Maintains the SLA KPI using the batch implementation. Late cases use the thresholds for their report date."""

    def __init__(self, output: OutputFolder, thresholds: DataFrame):
        super().__init__(output, "priority", "sla_breached")
        self.thresholds = thresholds
        self.priorities = AggregateTable(
            output, "priority_days", ["breached_cases"], ["priority"]
        )
        keys = [*SITE_DAY, "priority_segment"]
        self.kpis = KeyedTable(
            output, "sla_status", _SLA_SCHEMA, keys, partition_by_month("report_date")
        )

    def revise(self, changed_cases: DataFrame, batch_id: int) -> None:
        affected_site_days = self.priorities.add(changed_cases, batch_id).select(
            *SITE_DAY
        )
        self.kpis.refresh(
            lambda aggregates: sla_breach(aggregates, self.thresholds),
            self.priorities,
            affected_site_days,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.kpis.read()


def stream_site_day_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily site KPIs and statuses as case files arrive, revising past days for late-arriving rows."""
    job = SiteDayStream(OutputFolder.at(spark, output_dir))
    return job.catch_up(Warehouse(spark, data_dir).stream("cases_raw"))


def stream_sla_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the SLA status per site and priority segment, using the thresholds in effect on each report date."""
    warehouse = Warehouse(spark, data_dir)
    job = SlaStatusStream(
        OutputFolder.at(spark, output_dir), warehouse.table("sla_thresholds")
    )
    return job.catch_up(warehouse.stream("cases_raw"))

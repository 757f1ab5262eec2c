"""Streaming first-response metrics: hourly aggregates for same-shift triage and retractable alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskpulse.functions.ratios import mean
from deskpulse.functions.times import hour_start
from deskpulse.jobs.site_days import AggregateTable
from deskpulse.model.facts import SITE_DAY, build_facts, aggregate_measures
from deskpulse.plans.kpis.response import RESPONSE_SERIES_KEYS, with_response_trend
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import KeyedTable, partition_by_month
from deskpulse.streaming.cases import DatedCaseStream

_SITE_HOUR = (*SITE_DAY, "hour_start")
_SEGMENT_DAY = (*SITE_DAY, "channel_segment")


def _aggregate_hourly_response(cases: DataFrame) -> DataFrame:
    realtime_df = build_facts(cases).filter(
        "channel_segment = 'realtime' AND contains(created_at, ':')"
    )
    with_hour_df = realtime_df.withColumn("hour_start", hour_start("created_ts"))
    return aggregate_measures(
        with_hour_df, *_SITE_HOUR, max_frt_sec=F.max("first_response_seconds")
    ).withColumns(
        {
            "measured_cases": col("response_count"),
            "avg_frt_sec": mean("response_sum", "response_count"),
        }
    )


class HourlyResponseStream(DatedCaseStream):
    """Maintains chat and phone volume and first-response time per site and clock hour.

    Cases exported without a time of day are excluded because they cannot be assigned to an hour. A max
    aggregate does not support retractions, so the site-days affected by each batch are recomputed.
    """

    def __init__(self, output: OutputFolder):
        super().__init__(output, "channel", "created_ts", "first_response_seconds")
        schema = """report_date DATE, hour_start TIMESTAMP_NTZ, site_code STRING, total_cases BIGINT,
            measured_cases BIGINT, avg_frt_sec DOUBLE, max_frt_sec BIGINT"""
        self.hours = KeyedTable(
            output,
            "hourly_response",
            schema,
            _SITE_HOUR,
            partition_by_month("report_date"),
        )

    def revise(self, changed_cases: DataFrame, batch_id: int) -> None:
        affected_site_days = (
            build_facts(changed_cases)
            .filter("channel_segment = 'realtime'")
            .select(*SITE_DAY)
        )
        self.hours.refresh(
            _aggregate_hourly_response, self.cases, affected_site_days, batch_id
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("report_date")


def _find_raised_signals(segment_days: DataFrame) -> DataFrame:
    return with_response_trend(segment_days).filter("frt_signal != 'normal'")


class ResponseAlertStream(DatedCaseStream):
    """Maintains a table of the days whose first-response signal is watch or alert.

    A late-arriving row also changes the moving average of subsequent days, so its entire series is
    re-evaluated from the stored daily aggregates rather than from the cases.
    """

    def __init__(self, output: OutputFolder):
        super().__init__(output, "channel", "first_response_seconds")
        schema = """report_date DATE, site_code STRING, channel_segment STRING, avg_frt_sec DOUBLE, frt_7d_ma DOUBLE,
            frt_signal STRING"""
        self.days = AggregateTable(
            output,
            "response_days",
            ["response_count", "response_sum"],
            ["channel_segment"],
        )
        self.alerts = KeyedTable(
            output,
            "response_alerts",
            schema,
            _SEGMENT_DAY,
            partition_by_month("report_date"),
        )

    def revise(self, changed_cases: DataFrame, batch_id: int) -> None:
        changed_days = self.days.add(changed_cases, batch_id)
        self.alerts.refresh(
            _find_raised_signals,
            self.days,
            changed_days.select(*RESPONSE_SERIES_KEYS),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_hourly_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update realtime volume and first-response time per site and clock hour for same-shift triage."""
    job = HourlyResponseStream(OutputFolder.at(spark, output_dir))
    return job.catch_up(Warehouse(spark, data_dir).stream("cases_raw"))


def stream_response_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise first-response signals as rows arrive, and retract those invalidated by late-arriving data."""
    job = ResponseAlertStream(OutputFolder.at(spark, output_dir))
    return job.catch_up(Warehouse(spark, data_dir).stream("cases_raw"))

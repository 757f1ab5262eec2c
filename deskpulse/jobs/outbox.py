"""Maintain an outbox with one notification per incident rather than per alert day. Sending happens downstream."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lit,
    md5,
    row_number,
    struct,
    to_json,
    unix_date,
    when,
)

from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.operators.joins import null_safe_join
from deskpulse.operators.series import find_consecutive_runs
from deskpulse.plans.alerts.backlog import find_red_realtime_backlog
from deskpulse.plans.alerts.response import find_sustained_slow_response
from deskpulse.plans.alerts.sla import critical_red
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialized
from deskpulse.storage.tables import KeyedTable, partition_by_month

_SERIES_KEYS = ("site_code", "alert_rule")
_ID_COLUMN = "notification_id"

_OUTBOX_SCHEMA = """site_code STRING, alert_rule STRING, first_date DATE, last_date DATE, alert_days BIGINT,
    notification_id STRING"""


def segment_days(facts: DataFrame) -> DataFrame:
    """Aggregate facts by site-day and segment, as the shared input of all three alert rules."""
    keys = (*SITE_DAY, "priority", "priority_segment", "channel_segment")
    measures = (
        "total_cases",
        "breached_cases",
        "open_cases",
        "response_count",
        "response_sum",
    )
    return aggregate_measures(facts.select(*keys, *measures), *keys)


def build_dashboard_alerts(segments: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per day, site and triggered ``alert_rule``. Materialize ``segments`` first: each rule scans it."""
    alerts_by_rule = {
        "sla_critical_red": critical_red(segments, thresholds),
        "backlog_realtime_red": find_red_realtime_backlog(segments),
        "response_two_days": find_sustained_slow_response(segments),
    }
    alert_dfs = [
        df.select(*SITE_DAY, lit(rule).alias("alert_rule"))
        for rule, df in alerts_by_rule.items()
    ]
    return reduce(DataFrame.unionByName, alert_dfs).distinct()


class IncidentOutbox(KeyedTable):
    """Stores incidents: maximal runs of consecutive days on which one rule fires for one site.

    Consumers send one notification per ``notification_id``. An incident keeps its id when it is extended,
    or when late-arriving rows move its start or merge it with another. If they split it, the earliest
    part keeps the id.
    """

    def __init__(self, output: OutputFolder):
        super().__init__(
            output,
            "incident_outbox",
            _OUTBOX_SCHEMA,
            [*_SERIES_KEYS, "first_date"],
            partition_by_month("first_date"),
        )

    def update(
        self, alerts: DataFrame, evaluated: DataFrame | None = None
    ) -> DataFrame:
        """Sync the outbox with the alerts for a date range and return the changes.

        The range spans the minimum to maximum ``report_date`` of ``evaluated``, which defaults to ``alerts``.
        Alert days outside the range are preserved, so a single run's alerts can extend an existing incident.
        """
        batch = self.next_batch()
        evaluated_days = alerts if evaluated is None else evaluated
        start, end = evaluated_days.select(
            F.min(unix_date("report_date")), F.max(unix_date("report_date"))
        ).first()
        start, end = (date_from_unix_date(lit(epoch_day)) for epoch_day in (start, end))
        affected = self.read().filter(
            (col("first_date") <= end + 1) & (col("last_date") >= start - 1)
        )
        existing_days = affected.selectExpr(
            *_SERIES_KEYS,
            "explode(sequence(first_date, last_date)) AS report_date",
            _ID_COLUMN,
        )
        preserved_days = existing_days.filter(~col("report_date").between(start, end))
        alert_days = preserved_days.unionByName(
            null_safe_join(alerts, existing_days, [*_SERIES_KEYS, "report_date"])
        )
        is_first_day = (
            row_number().over(
                Window.partitionBy(*_SERIES_KEYS, _ID_COLUMN).orderBy("report_date")
            )
            == 1
        )
        alert_days = alert_days.withColumn(
            _ID_COLUMN, when(is_first_day, col(_ID_COLUMN))
        )
        incidents = find_consecutive_runs(
            alert_days, _SERIES_KEYS, alert_days=count("*"), inherited=F.min(_ID_COLUMN)
        )
        new_id = md5(to_json(struct(*self.keys, lit(batch))))
        incidents = incidents.withColumn(_ID_COLUMN, coalesce("inherited", new_id))
        return self.replace(incidents, batch, scope=affected.select(*self.keys))


def incident_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date.min,
) -> DataFrame:
    """Evaluate the three dashboard alerts and maintain one outbox entry per run of consecutive alert days.

    Days before ``first_day`` are used only for moving averages. Set it when the source tables no longer
    retain all cases for those days.
    """
    warehouse = Warehouse(spark, data_dir)
    outbox = IncidentOutbox(OutputFolder.at(spark, output_dir))
    thresholds = warehouse.table("sla_thresholds")
    date_filter = f"report_date >= DATE '{first_day}'"
    with materialized(segment_days(warehouse.facts()), "segment_days") as segments:
        outbox.update(
            build_dashboard_alerts(segments, thresholds).filter(date_filter),
            segments.filter(date_filter),
        )
    return outbox.read().drop(_ID_COLUMN)

"""Merge late-arriving corrections and closures into the case table and restate the affected days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from deskpulse.functions.segments import classify_ratio
from deskpulse.functions.text import is_blank
from deskpulse.jobs.site_days import SiteDayCounts
from deskpulse.model.cases import (
    CASE_BUCKETS,
    CASE_TYPES,
    LOAD_ORDER,
    UPDATE_ORDER,
    case_schema,
    get_latest_versions,
)
from deskpulse.model.facts import SITE_DAY, with_report_date
from deskpulse.policy import SLA_THRESHOLDS
from deskpulse.session import run_in_parallel
from deskpulse.sources.schemas import TABLE_SCHEMAS
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import REMOVED_COLUMN, KeyedTable, partition_by_bucket

_IS_NEWER = "old.update_id IS NULL OR (new.pulled_at, new.update_id) > (old.pulled_at, old.update_id)"


class CaseVersions(KeyedTable):
    """Current version of each case, with its report date and the given typed ``columns``.

    A batch of corrections reads, and compacts if needed, only the buckets containing its case ids.
    """

    def __init__(
        self, output: OutputFolder, *columns: str, buckets: int = CASE_BUCKETS
    ):
        lineage_schema = "pulled_at TIMESTAMP_NTZ, update_id BIGINT, in_extract BOOLEAN"
        schema = f"{case_schema(*columns)}, report_date DATE, {lineage_schema}"
        super().__init__(
            output,
            "case_versions",
            schema,
            ["case_id"],
            partition_by_bucket("case_id", buckets),
        )

    def start(self, raw: DataFrame) -> DataFrame:
        """Load the initial batch with the last exported row for each case id."""
        lineage_cols = {
            "pulled_at": lit(None),
            "update_id": lit(None),
            "in_extract": lit(True),
        }
        return self.upsert(
            with_report_date(
                get_latest_versions(raw, LOAD_ORDER, sift=True)
            ).withColumns(lineage_cols),
            batch=0,
        )

    def correct(self, updates: DataFrame, batch: int) -> DataFrame:
        """Overwrite each case with its latest update, if newer than the stored row, and return the changes."""
        latest = with_report_date(
            get_latest_versions(updates, UPDATE_ORDER)
        ).withColumn("in_extract", lit(False))
        return self.merge(latest, batch, update_if=_IS_NEWER, keep=["in_extract"])


class CorrectedCases:
    """Full case table with corrections applied, plus a ``rejects`` table for rows without a case id."""

    def __init__(self, output: OutputFolder, buckets: int = CASE_BUCKETS):
        self.spark = output.spark
        self.versions = CaseVersions(output, *CASE_TYPES, buckets=buckets)
        reject_schema = f"row_id BIGINT, {TABLE_SCHEMAS['case_updates']}"
        self.rejects = KeyedTable(
            output, "rejected_rows", reject_schema, ["row_id", "update_id"]
        )

    def start(self, raw: DataFrame) -> None:
        """Initialize the tables from the extract, unless both are already initialized."""
        if not (self.versions.is_new() or self.rejects.is_new()):
            return
        rejected = raw.filter(is_blank("case_id")).withColumns(
            {column: lit(None) for column in UPDATE_ORDER}
        )
        run_in_parallel(
            self.spark,
            lambda: self.versions.start(raw),
            lambda: self.rejects.upsert(rejected, batch=0),
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates. The merge is idempotent and independent of ordering and batch boundaries."""
        rejected = (
            updates.filter(is_blank("case_id"))
            .distinct()
            .withColumn("row_id", lit(None))
        )
        run_in_parallel(
            self.spark,
            lambda: self.versions.correct(updates, self.versions.next_batch()),
            lambda: self.rejects.upsert(rejected, self.rejects.next_batch()),
        )

    def read(self) -> DataFrame:
        """Return each case's current version with its ``update_id`` and merge action (kept, updated or inserted)."""
        action = "CASE WHEN update_id IS NULL THEN 'kept' WHEN in_extract THEN 'updated' ELSE 'inserted' END"
        return self.versions.read().selectExpr(
            *CASE_TYPES, "update_id", f"{action} AS merge_action"
        )


class RestatedDays:
    """Site-day counts updated incrementally from corrections. Stores only the case columns the counts need."""

    def __init__(self, output: OutputFolder, buckets: int = CASE_BUCKETS):
        self.versions = CaseVersions(
            output,
            "case_id",
            "site_code",
            "sla_breached",
            "is_open_case",
            buckets=buckets,
        )
        self.site_days = SiteDayCounts(output)

    def start(self, raw: DataFrame) -> None:
        """Initialize the counts from the uncorrected extract, unless they are already initialized."""
        if self.site_days.is_new():
            self.site_days.add(self.versions.start(raw), batch=0)

    def apply(self, updates: DataFrame) -> DataFrame:
        """Adjust counts for each updated case's old and new site-day, and return the site-days that changed."""
        batch = self.site_days.next_batch()
        return _compare_site_day_counts(
            self.site_days.add(self.versions.correct(updates, batch), batch)
        )


def _compare_site_day_counts(changes: DataFrame) -> DataFrame:
    states = {"before": REMOVED_COLUMN, "after": f"NOT {REMOVED_COLUMN}"}
    count_exprs = [
        expr(f"sum(IF({condition}, {metric}_cases, 0)) AS {metric}_{state}")
        for metric in ("total", "breached", "open")
        for state, condition in states.items()
    ]
    status_cols = {
        f"sla_status_{state}": classify_ratio(
            f"breached_{state}", f"total_{state}", SLA_THRESHOLDS
        )
        for state in states
    }
    return changes.groupBy(*SITE_DAY).agg(*count_exprs).withColumns(status_cols)


def merge_case_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = CASE_BUCKETS,
) -> DataFrame:
    """Upsert late-arriving corrections and closures into the case table, keeping each case's latest version."""
    raw, updates = map(Warehouse(spark, data_dir).table, ("cases_raw", "case_updates"))
    cases = CorrectedCases(OutputFolder.at(spark, output_dir), buckets)
    cases.start(raw)
    cases.apply(updates)
    return cases.read()


def restate_corrected_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = CASE_BUCKETS,
) -> DataFrame:
    """Restate only the site-days affected by corrections, and return their before and after counts."""
    raw, updates = map(Warehouse(spark, data_dir).table, ("cases_raw", "case_updates"))
    restated_days = RestatedDays(OutputFolder.at(spark, output_dir), buckets)
    restated_days.start(raw)
    return restated_days.apply(updates)

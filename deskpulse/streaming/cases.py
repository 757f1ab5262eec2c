"""Case deduplication across micro-batches, and the streaming job that maintains the cleaned case table."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from deskpulse.model.cases import (
    CASE_KEY,
    CASE_TYPES,
    apply_handle_cap,
    case_schema,
    deduplicate_cases,
    parse_case_columns,
)
from deskpulse.model.facts import filter_dated, with_report_date
from deskpulse.model.roster import with_agent_attributes
from deskpulse.policy import FIXED_HANDLE_CAP_SECONDS
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import KeyedTable, partition_by_day
from deskpulse.streaming.job import StreamJob

_CLEANED_COLUMNS = (
    "site_code",
    "channel",
    "issue_type",
    "priority",
    "created_ts",
    "resolved_ts",
    "is_open_case",
    "first_response_seconds",
    "handle_seconds_capped",
    "sla_breached",
    "agent_id",
    "team",
    "manager",
)


class CaseDeduplicator(KeyedTable):
    """Stores the first pull of each case with its report date, the given parsed ``columns`` and any ``added`` ones.

    ``dropDuplicates`` would keep whichever row is read first, shuffle all duplicates of a case to one task,
    and hold every key in executor state indefinitely. This table keeps the lowest row ID regardless of
    arrival order, and scans only the report dates present in the batch.
    """

    def __init__(self, output: OutputFolder, *columns: str, added: Sequence[str] = ()):
        base_schema = (
            "row_id BIGINT, case_id STRING, created_at STRING, report_date DATE"
        )
        schema = ", ".join([base_schema, case_schema(*columns), *added])
        super().__init__(
            output,
            "cases",
            schema,
            [*CASE_KEY, "report_date"],
            partition_by_day("report_date"),
        )

    def absorb(self, cases: DataFrame, batch_id: int) -> DataFrame:
        """Merge a deduplicated micro-batch, keeping the lowest row ID per case. Return the new and replaced rows."""
        return self.merge(cases, batch_id, update_if="new.row_id < old.row_id")


class DatedCaseStream(StreamJob, ABC):
    """Base class for streaming jobs over cases that have a report date. Stores the given parsed ``columns``."""

    def __init__(self, output: OutputFolder, *columns: str):
        super().__init__(output)
        self.cases = CaseDeduplicator(output, "site_code", *columns)

    def plan(self, raw_cases: DataFrame) -> DataFrame:
        return filter_dated(with_report_date(parse_case_columns(raw_cases))).select(
            *self.cases.columns
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.revise(self.cases.absorb(deduplicate_cases(batch_df), batch_id), batch_id)

    @abstractmethod
    def revise(self, changed_cases: DataFrame, batch_id: int) -> None:
        """Update the results from the change records for new and replaced cases."""


class CleanCaseStream(StreamJob):
    """Maintains the cleaned case table, enriched with team and manager from a static roster."""

    def __init__(
        self,
        output: OutputFolder,
        roster: DataFrame,
        cap_seconds: int = FIXED_HANDLE_CAP_SECONDS,
    ):
        super().__init__(output)
        self.roster = roster
        self.cap_seconds = cap_seconds
        extra_fields = ("handle_seconds_capped BIGINT", "team STRING", "manager STRING")
        self.cases = CaseDeduplicator(
            output,
            *[column for column in _CLEANED_COLUMNS if column in CASE_TYPES],
            added=extra_fields
        )

    def plan(self, raw_cases: DataFrame) -> DataFrame:
        cases = with_report_date(
            apply_handle_cap(parse_case_columns(raw_cases), self.cap_seconds)
        )
        return cases.select(
            *[column for column in self.cases.columns if column in cases.columns]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cases.absorb(
            with_agent_attributes(
                deduplicate_cases(batch_df), self.roster, "team", "manager"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.cases.read().select("row_id", "case_id", *_CLEANED_COLUMNS)


def stream_clean_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap_seconds: int = FIXED_HANDLE_CAP_SECONDS,
) -> DataFrame:
    """Clean case rows as files arrive, deduplicating across batches and adding team and manager."""
    warehouse = Warehouse(spark, data_dir)
    job = CleanCaseStream(
        OutputFolder.at(spark, output_dir), warehouse.roster(), cap_seconds
    )
    return job.catch_up(warehouse.stream("cases_raw"))

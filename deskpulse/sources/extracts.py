"""Nightly extracts for the daily run, read from warehouse tables, CSV exports or a file inbox."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from deskpulse.errors import NotReadyError
from deskpulse.functions.csv import parse_csv_fields
from deskpulse.functions.times import SECONDS_PER_HOUR, to_utc_ntz_sql, to_naive_utc
from deskpulse.model.cases import CLEANING_COLUMNS, LOAD_ORDER
from deskpulse.model.deliveries import with_manifest
from deskpulse.model.roster import IS_NAMED_AGENT
from deskpulse.policy import MIN_ROWS_WITHOUT_MANIFEST, MIN_SHARE_OF_EXPECTED_ROWS
from deskpulse.session import run_in_parallel
from deskpulse.sources.inbox import RECORD_ORDER, parse_accepted_records
from deskpulse.sources.lines import RECORD_POSITION_COLUMNS, read_records
from deskpulse.sources.schemas import (
    CASE_FILE,
    ROSTER_FILE,
    FileLayout,
    require_columns,
)
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage import files
from deskpulse.storage.scratch import materialize


@dataclass(frozen=True)
class ArrivalMetadata:
    """An extract's latest file modification times, in UTC, and its expected row count."""

    cases_modified_at: datetime | None
    roster_modified_at: datetime | None
    has_manifest: bool = False
    expected_rows: int | None = None

    def lag_hours(self, as_of: datetime) -> dict[str, float | None]:
        """Return each file's age in hours, rounded half-even to two decimals, or None if it never arrived."""
        return {
            "case_file_lag_hours": _hours_between(self.cases_modified_at, as_of),
            "agent_file_lag_hours": _hours_between(self.roster_modified_at, as_of),
        }

    def shortfall(self, case_rows: int) -> str | None:
        """Return a failure reason if the row count suggests an incomplete delivery, otherwise None.

        The check is skipped if a manifest exists but has no valid row count.
        """
        if not self.has_manifest and case_rows < MIN_ROWS_WITHOUT_MANIFEST:
            return f"only {case_rows} rows arrived, with no manifest to confirm that"
        if (
            self.expected_rows is not None
            and case_rows < MIN_SHARE_OF_EXPECTED_ROWS * self.expected_rows
        ):
            return f"{case_rows} of about {self.expected_rows} rows arrived"
        return None


def _hours_between(start: datetime | None, end: datetime) -> float | None:
    if start is None:
        return None
    seconds = Fraction(
        (to_naive_utc(end) - to_naive_utc(start)) // timedelta(microseconds=1),
        1_000_000,
    )
    return float(round(seconds / SECONDS_PER_HOUR, 2))


@dataclass(frozen=True)
class Extract:
    """String-typed case and roster rows, with their load order columns and arrival metadata."""

    cases: DataFrame
    roster: DataFrame
    arrival: ArrivalMetadata
    order: Sequence[str] = LOAD_ORDER
    # Helper columns added by the reader and excluded from the cleaned table.
    added: Sequence[str] = ()


def summarize_delivery_log(deliveries: DataFrame) -> ArrivalMetadata:
    """Aggregate all logged deliveries into their latest modification times and total expected row count."""
    *modified_at, manifest_count, expected_rows = (
        with_manifest(deliveries)
        .selectExpr(
            "max(cases_modified_at)",
            "max(roster_modified_at)",
            "count_if(has_manifest)",
            "sum(CAST(expected_case_rows AS DECIMAL(28, 0)))",
        )
        .first()
    )
    return ArrivalMetadata(
        *modified_at,
        manifest_count > 0,
        None if expected_rows is None else int(expected_rows),
    )


def read_warehouse_extract(warehouse: Warehouse) -> Extract:
    """Read all raw case and roster rows in a warehouse as a single extract."""
    return Extract(
        *run_in_parallel(
            warehouse.spark,
            lambda: warehouse.table_as_delivered("cases_raw"),
            lambda: warehouse.table_as_delivered("agents_raw"),
            lambda: summarize_delivery_log(warehouse.table("deliveries")),
        )
    )


def read_inbox_extract(inbox: DataFrame) -> Extract:
    """Read an inbox's accepted files as an extract, parsing each record once.

    Rejected files still count toward arrival times. Roster records that don't identify an agent are dropped.
    """
    max_modified_exprs = [
        f"max(modified_at) FILTER (WHERE kind = '{layout.kind}')"
        for layout in (CASE_FILE, ROSTER_FILE)
    ]
    return Extract(
        *run_in_parallel(
            inbox.sparkSession,
            lambda: materialize(
                parse_accepted_records(inbox, CASE_FILE), "case_records"
            ),
            lambda: materialize(
                parse_accepted_records(inbox, ROSTER_FILE).filter(IS_NAMED_AGENT),
                "roster_records",
            ),
            lambda: ArrivalMetadata(*inbox.selectExpr(*max_modified_exprs).first()),
        ),
        order=RECORD_ORDER,
    )


def read_csv_extract(
    spark: SparkSession,
    cases_path: str,
    roster_path: str,
    manifest_path: str | None = None,
) -> Extract:
    """Read an extract from CSV files with headers. The optional JSON manifest is ignored if it doesn't exist.

    Each path is a single file of any size, or a directory of part files with the same header. Header names
    are case-sensitive, and duplicate names resolve to the last occurrence. Cases are parsed once and
    materialized in the shared scratch directory.
    """
    files.require_paths_exist(spark, cases_path, roster_path)
    case_columns, case_records = _read_csv(spark, cases_path, CASE_FILE)
    roster_columns, roster_records = _read_csv(spark, roster_path, ROSTER_FILE)
    has_manifest = manifest_path is not None and files.exists(spark, manifest_path)
    expected_rows = _read_expected_rows(spark, manifest_path) if has_manifest else None
    modified_at = (
        _get_latest_modification_time(spark, path) for path in (cases_path, roster_path)
    )
    arrival = ArrivalMetadata(*modified_at, has_manifest, expected_rows)

    order_column = _make_unique_name("record_place", [*case_columns, *roster_columns])
    position = struct(*RECORD_POSITION_COLUMNS).alias(order_column)
    cases = CASE_FILE.conform(case_records.select(*case_columns.values(), position))
    roster = ROSTER_FILE.conform(
        roster_records.select(*roster_columns.values(), position)
    )
    return Extract(
        materialize(cases, "case_records"),
        roster,
        arrival,
        order=[order_column],
        added=[order_column],
    )


def _read_csv(
    spark: SparkSession, path: str, layout: FileLayout
) -> tuple[dict[str, Column], DataFrame]:
    """Return column expressions keyed by header name, and the parsed records to select them from.

    Spark column names are case-insensitive, so an extra column that differs from another only in case gets a suffix.
    """
    headers, records = read_records(spark.read, path)
    distinct_headers = [
        names
        for (names,) in headers.select(parse_csv_fields("header")).distinct().take(2)
    ] or [[]]
    for names in distinct_headers:
        require_columns(layout.kind, layout.required, names)
    if len(distinct_headers) > 1:
        raise NotReadyError(
            f"The files in {path} have different headers, such as {distinct_headers[0]} and {distinct_headers[1]}"
        )
    columns = {}
    known_columns = (*layout.columns, *CLEANING_COLUMNS)
    for name, position in {
        name: position for position, name in enumerate(distinct_headers[0])
    }.items():
        name = (
            name
            if name in known_columns
            else _make_unique_name(name or "unnamed", [*known_columns, *columns])
        )
        columns[name] = expr(f"nullif(get(fields, {position}), '')").alias(name)
    return columns, records.withColumn("fields", parse_csv_fields("record"))


def _make_unique_name(name: str, used_names: Iterable[str]) -> str:
    used_names, candidates = {other.lower() for other in used_names}, chain(
        [name], (f"{name}_{suffix}" for suffix in count(2))
    )
    return next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )


def _get_latest_modification_time(spark: SparkSession, path: str) -> datetime | None:
    return (
        spark.read.load(path, "binaryFile")
        .selectExpr(to_utc_ntz_sql("max(modificationTime)"))
        .first()[0]
    )


def _read_expected_rows(spark: SparkSession, path: str) -> int | None:
    manifest = with_manifest(
        spark.read.text(path, wholetext=True).toDF("manifest")
    ).first()
    if manifest is None or not manifest.manifest_is_object:
        raise NotReadyError(f"The manifest {path} is not a JSON object")
    return manifest.expected_case_rows

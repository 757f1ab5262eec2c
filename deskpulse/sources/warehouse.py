"""Access to the warehouse tables that the built-in reports read from."""

from dataclasses import dataclass
from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, bool_or, col
from pyspark.sql.types import StructType

from deskpulse.errors import SchemaDriftError
from deskpulse.model.cases import (
    CASE_TYPES,
    cap_handle_times,
    current_versions,
    deduplicate_cases,
    deduplicate_cases_prefiltered,
    parse_case_columns,
    with_durations,
)
from deskpulse.model.facts import (
    build_facts,
    filter_dated,
    build_dated_facts,
    with_report_date,
)
from deskpulse.model.roster import get_latest_roster_entries
from deskpulse.sources.schemas import TABLE_LAYOUTS, TABLE_SCHEMAS, require_columns
from deskpulse.storage import files
from deskpulse.storage.scratch import materialize

# Starts with the highest Unicode code point, a noncharacter, so it sorts after all real text.
_MISSING_COLUMN_SENTINEL = "\U0010ffffabsent"


@dataclass(frozen=True)
class Warehouse:
    """A directory that stores each table in ``TABLE_SCHEMAS`` as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        """Return the table's path. Raises ``NotReadyError`` if it does not exist."""
        path = f"{self.root}/{name}.parquet"
        files.require_paths_exist(self.spark, path)
        return path

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raises ``SchemaDriftError`` if required columns are missing."""
        return files.read_parquet(
            self.spark, TABLE_SCHEMAS[name], self._checked_path(name)
        )

    def table_as_delivered(self, name: str) -> DataFrame:
        """Read an export table with the same validation as ``table``, preserving any extra columns."""
        return TABLE_LAYOUTS[name].conform(
            files.read_parquet(self.spark, None, self._checked_path(name))
        )

    def stream(self, name: str, batch_bytes: int = 256 * 2**30) -> DataFrame:
        """Read a table as a file stream, with about ``batch_bytes`` and at least one file per micro-batch.

        The schema is validated as in ``table``. The stream fails if a later export is missing a required column.
        """
        path = self._checked_path(name)
        # Include files older than a week, because backfills keep their original modification time.
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
        )
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            return reader.schema(TABLE_SCHEMAS[name]).parquet(
                f"{files.escape_glob(self.root)}/{{{name}.parquet}}"
            )
        df = reader.schema(_schema_with_sentinel_defaults(name)).parquet(
            files.escape_glob(path)
        )
        for column in _get_required_export_columns(name):
            error_message = str(SchemaDriftError(name, [column]))
            df = df.filter(
                assert_true(
                    ~col(column).eqNullSafe(_MISSING_COLUMN_SENTINEL), error_message
                ).isNull()
            )
        return df.select(
            *[col(column).alias(column, metadata={}) for column in df.columns]
        )

    def cases(self) -> DataFrame:
        """Return the deduplicated, parsed cases, including those without a date."""
        return parse_case_columns(deduplicate_cases(self.table("cases_raw")))

    def cleaned_cases(self, as_of: datetime) -> DataFrame:
        """Return the parsed cases with capped handle times and durations, without roster attributes.

        The cases are materialized first so that deduplication runs only once for both the cap and the result.
        """
        cases = materialize(
            parse_case_columns(
                deduplicate_cases_prefiltered(self.table("cases_raw"))
            ).select("row_id", *CASE_TYPES),
            "cases",
        )
        return with_durations(cap_handle_times(cases), as_of)

    def facts(self) -> DataFrame:
        """Return fact rows for the cases that have a report date."""
        return build_dated_facts(self.cases())

    def capped_facts(self, *columns: str) -> DataFrame:
        """Return fact rows with handle time measures for dated cases, using a cap computed over all cases.

        Computing the cap requires a separate pass, so the report date, handle time and additional case
        ``columns`` are materialized first to avoid deduplicating twice.
        """
        cases = materialize(
            with_report_date(self.cases()).select(
                "report_date", "handle_seconds", *columns
            ),
            "cases",
        )
        return build_facts(filter_dated(cap_handle_times(cases)))

    def current_versions(self) -> DataFrame:
        """Return the current version of each case, with all corrections applied."""
        return current_versions(self.table("cases_raw"), self.table("case_updates"))

    def roster(self) -> DataFrame:
        """Return the latest roster entry for each agent."""
        return get_latest_roster_entries(self.table("agents_raw"))

    def _checked_path(self, name: str) -> str:
        """Return the table's path after validating that no required column would silently be read as null."""
        path = self.path(name)
        layout = TABLE_LAYOUTS.get(name)
        schema = _schema_with_sentinel_defaults(name)
        required_columns = set(schema.names) - set(layout.optional if layout else ())
        if (actual_columns := files.read_parquet_columns(self.spark, path)) is None:
            return path
        require_columns(name, required_columns, actual_columns)
        if layout and not files.is_file(self.spark, path):
            # Schemas may differ between files. Valid files are skipped, as Parquet statistics rule out the sentinel.
            missing_conditions = [
                col(column) == _MISSING_COLUMN_SENTINEL for column in layout.required
            ]
            drifted_df = files.read_parquet(self.spark, schema, path).filter(
                reduce(or_, missing_conditions)
            )
            missing_flags = drifted_df.agg(*map(bool_or, missing_conditions)).first()
            require_columns(
                name,
                layout.required,
                [
                    column
                    for column, is_missing in zip(layout.required, missing_flags)
                    if not is_missing
                ],
            )
        return path


def _get_required_export_columns(name: str) -> tuple[str, ...]:
    return TABLE_LAYOUTS[name].required if name in TABLE_LAYOUTS else ()


@cache
def _schema_with_sentinel_defaults(name: str) -> StructType:
    """Return the table's schema, with missing required export columns defaulting to ``_MISSING_COLUMN_SENTINEL``."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    for column in _get_required_export_columns(name):
        schema[column].metadata = {"EXISTS_DEFAULT": f"'{_MISSING_COLUMN_SENTINEL}'"}
    return schema

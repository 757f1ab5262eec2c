"""Schemas of the delivered files and of the tables they are loaded into."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from deskpulse.errors import SchemaDriftError
from deskpulse.functions.text import format_sql_list


@dataclass(frozen=True)
class FileLayout:
    """Schema of one kind of export file. All columns are strings, and names must match exactly."""

    kind: str
    columns: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} STRING" for column in self.columns)

    def missing_required(self, header: str) -> Column:
        """Return the required column names missing from the array column ``header``, in ascending order."""
        return missing_names(self.required, header)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate that the required columns are present, and cast all layout columns to strings.

        Missing optional columns are added as nulls, and extra columns pass through unchanged.
        """
        dtypes = dict(df.dtypes)
        require_columns(self.kind, self.required, dtypes)
        string_casts = {
            column: expr(f"CAST({column if column in dtypes else 'NULL'} AS STRING)")
            for column in self.columns
            if dtypes.get(column) != "string"
        }
        return df.withColumns(string_casts) if string_casts else df


def require_columns(
    source: str, required: Iterable[str], present: Iterable[str]
) -> None:
    """Raise ``SchemaDriftError`` if any required column is missing. Names must match exactly."""
    if missing := sorted(set(required) - set(present)):
        raise SchemaDriftError(source, missing)


def missing_names(names: Iterable[str], header: str) -> Column:
    """Return the ``names`` missing from the array column ``header``, in ascending order."""
    return expr(f"array_except(array({format_sql_list(sorted(names))}), {header})")


# Columns exported by the case tools and the roster system, in file order.
CASE_FILE = FileLayout(
    kind="cases",
    columns=(
        "case_id",
        "customer_id",
        "site_code",
        "channel",
        "issue_type",
        "priority",
        "created_at",
        "first_response_seconds",
        "handle_seconds",
        "resolved_at",
        "sla_target_seconds",
        "sla_breached",
        "agent_id",
    ),
    optional=(
        "issue_type",
        "first_response_seconds",
        "resolved_at",
        "sla_target_seconds",
        "agent_id",
    ),
)
ROSTER_FILE = FileLayout(
    kind="agents",
    columns=("agent_id", "team", "shift", "manager", "tenure_months"),
    optional=("shift",),
)

CASE_TIME_COLUMNS = ("created_at", "resolved_at")
CASE_NUMBER_COLUMNS = (
    "first_response_seconds",
    "handle_seconds",
    "sla_target_seconds",
    "sla_breached",
)

TABLE_SCHEMAS = {
    "cases_raw": f"row_id BIGINT, delivery_id BIGINT, {CASE_FILE.ddl}",
    "case_updates": f"update_id BIGINT, pulled_at TIMESTAMP_NTZ, {CASE_FILE.ddl}",
    "agents_raw": f"row_id BIGINT, {ROSTER_FILE.ddl}",
    "roster_history": f"row_id BIGINT, export_date DATE, {ROSTER_FILE.ddl}",
    "sla_thresholds": """site_code STRING, priority STRING, effective_start_dt DATE, effective_end_dt DATE,
        warn_threshold_pct DOUBLE, bad_threshold_pct DOUBLE""",
    "deliveries": """delivery_id BIGINT, feed STRING, run_at TIMESTAMP_NTZ,
        cases_modified_at TIMESTAMP_NTZ, cases_header ARRAY<STRING>,
        roster_modified_at TIMESTAMP_NTZ, roster_header ARRAY<STRING>, manifest STRING""",
    "inbox_files": "file_id BIGINT, feed STRING, kind STRING, modified_at TIMESTAMP_NTZ, content STRING",
    "control_totals": """total_id BIGINT, feed STRING, site_code STRING, report_date DATE,
        created_cases BIGINT, breached_cases BIGINT, opening_queue BIGINT""",
    "open_tickets": "snapshot_date DATE, site_code STRING, case_id STRING",
    "qa_reviews": """review_id BIGINT, case_id STRING, reviewed_on DATE, issue_type STRING, priority STRING,
        sla_breached INT, remark STRING""",
    "agent_schedule": """schedule_id BIGINT, work_date DATE, agent_id STRING, site_code STRING, queue STRING,
        start_minute INT, scheduled_minutes INT""",
}

# Tables loaded from exports may omit their layout's optional columns. All other tables require every column.
TABLE_LAYOUTS = {
    "cases_raw": CASE_FILE,
    "case_updates": CASE_FILE,
    "agents_raw": ROSTER_FILE,
    "roster_history": ROSTER_FILE,
}

"""Cleaning of raw case exports: deduplication, type parsing, outlier capping and corrections."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, when

from deskpulse.functions.text import (
    fill_blank,
    blank_to_null,
    parse_long,
    parse_timestamp,
)
from deskpulse.functions.times import seconds_between, timestamp_literal
from deskpulse.model.roster import with_agent_attributes
from deskpulse.operators.dedupe import (
    keep_first_per_key,
    keep_last_per_key,
    is_duplicate_candidate,
)
from deskpulse.operators.quantiles import (
    compute_group_quantiles,
    compute_global_quantile,
)
from deskpulse.policy import HANDLE_CAP_QUANTILE, UNASSIGNED_AGENT, UNKNOWN
from deskpulse.sources.schemas import CASE_FILE, CASE_NUMBER_COLUMNS
from deskpulse.storage.scratch import materialize

# Deduplication key: rows that match on these two string columns are exports of the same case.
CASE_KEY = ("case_id", "created_at")
LOAD_ORDER = ("row_id",)

# When a case has several corrections, the one that sorts highest on these columns takes precedence.
UPDATE_ORDER = ("pulled_at", "update_id")

# Corrections are keyed by case id, not date, so the tables they update are split into this many buckets by id.
CASE_BUCKETS = 32

# Column types of a parsed case in the stored tables.
CASE_TYPES = {
    **dict.fromkeys(
        ("case_id", "customer_id", "site_code", "channel", "issue_type", "priority"),
        "STRING",
    ),
    **dict.fromkeys(("created_ts", "resolved_ts"), "TIMESTAMP_NTZ"),
    **dict.fromkeys(CASE_NUMBER_COLUMNS, "BIGINT"),
    "agent_id": "STRING",
    "is_open_case": "INT",
}

CLEANING_COLUMNS = (
    "created_ts",
    "resolved_ts",
    "resolution_seconds",
    "invalid_duration_flag",
    "is_open_case",
    "handle_seconds_capped",
    "team",
    "manager",
)


def case_schema(*columns: str) -> str:
    """Return the DDL schema string for the given case columns."""
    return ", ".join(f"{column} {CASE_TYPES[column]}" for column in columns)


def _normalize_case_keys(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns({column: blank_to_null(column) for column in CASE_KEY})


def deduplicate_cases(
    raw_df: DataFrame,
    order: Sequence[str] = LOAD_ORDER,
    within: Sequence[str] = (),
    across_formats: bool = False,
) -> DataFrame:
    """Deduplicate cases, keeping the first row of each by ``order``.

    :param within: columns that identify separate extracts, each deduplicated independently.
    :param across_formats: whether to match ``created_at`` by parsed timestamp instead of by raw string.
    """
    normalized = _normalize_case_keys(raw_df)
    if not across_formats:
        return keep_first_per_key(normalized, [*within, *CASE_KEY], order)
    created_key = coalesce(
        parse_timestamp("created_at").cast("string"),
        concat(lit("unreadable "), "created_at"),
    )
    return keep_first_per_key(
        normalized.withColumn("_moment", created_key),
        [*within, "case_id", "_moment"],
        order,
    ).drop("_moment")


def deduplicate_cases_prefiltered(
    raw_df: DataFrame,
    order: Sequence[str] = LOAD_ORDER,
    across_formats: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Run ``deduplicate_cases``, sorting and shuffling only duplicate candidates. Suits jobs that keep all columns.

    :param source: a superset of ``raw_df``, including its duplicates, whose keys are cheaper to read.
    """
    is_candidate = is_duplicate_candidate(
        _normalize_case_keys(raw_df if source is None else source),
        ["case_id"] if across_formats else CASE_KEY,
    )
    normalized = _normalize_case_keys(raw_df)
    return normalized.filter(~is_candidate).union(
        deduplicate_cases(
            normalized.filter(is_candidate), order, across_formats=across_formats
        )
    )


def get_first_row_ids(raw_df: DataFrame) -> DataFrame:
    """Return each case's first ``row_id``. Reports that need a few wide rows join on these to avoid shuffling all rows."""
    return (
        raw_df.groupBy(*map(blank_to_null, CASE_KEY))
        .agg(F.min("row_id").alias("row_id"))
        .select("row_id")
    )


def parse_case_columns(df: DataFrame) -> DataFrame:
    """Replace blanks with null or a default, parse numbers in place, and parse timestamps into new columns.

    Adds ``created_ts``, ``resolved_ts`` and ``is_open_case``, which is 1 if ``resolved_at`` is missing or unparseable.
    """
    exprs = {
        column: blank_to_null(column)
        for column in CASE_FILE.columns
        if column not in CASE_NUMBER_COLUMNS
    }
    exprs |= {column: parse_long(column) for column in CASE_NUMBER_COLUMNS}
    exprs |= {
        "issue_type": fill_blank("issue_type", UNKNOWN),
        "agent_id": fill_blank("agent_id", UNASSIGNED_AGENT),
        "created_ts": parse_timestamp("created_at"),
        "resolved_ts": parse_timestamp("resolved_at"),
    }
    return df.withColumns(exprs).withColumn(
        "is_open_case", expr("INT(resolved_ts IS NULL)")
    )


def compute_handle_cap(cases: DataFrame) -> int:
    """Return the exact 99th percentile of the handle times, or 0 if there are none.

    Without a cap, a few escalations that stay open for hours would dominate every mean.
    """
    return compute_global_quantile(cases, "handle_seconds", HANDLE_CAP_QUANTILE) or 0


def apply_handle_cap(cases: DataFrame, cap: str | int) -> DataFrame:
    """Add ``handle_seconds_capped``: the handle time capped at ``cap``, a column name or number. Nulls are preserved."""
    return cases.withColumn(
        "handle_seconds_capped",
        expr(f"IF(handle_seconds > {cap}, {cap}, handle_seconds)"),
    )


def cap_handle_times(cases: DataFrame) -> DataFrame:
    """Cap handle times using ``compute_handle_cap``. The cap is computed eagerly and added as ``cap_seconds``."""
    return apply_handle_cap(
        cases.withColumn("cap_seconds", lit(compute_handle_cap(cases)).cast("bigint")),
        "cap_seconds",
    )


def compute_handle_caps_by_group(cases: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``cap_seconds`` for each group in ``group_columns``, for extracts that are capped independently."""
    caps = compute_group_quantiles(
        cases, "handle_seconds", HANDLE_CAP_QUANTILE, group_columns
    )
    return caps.withColumnRenamed("handle_seconds", "cap_seconds")


def with_durations(cases: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``resolution_seconds``, treating open cases as resolved at ``as_of``.

    If a case has no creation time or was resolved before it was created, the duration is null and
    ``invalid_duration_flag`` is 1.
    """
    resolved = cases.withColumn(
        "resolved_ts",
        expr(f"IF(is_open_case = 1, {timestamp_literal(as_of)}, resolved_ts)"),
    )
    is_valid_duration = "created_ts <= resolved_ts"
    return resolved.withColumns(
        {
            "resolution_seconds": when(
                expr(is_valid_duration), seconds_between("created_ts", "resolved_ts")
            ),
            "invalid_duration_flag": expr(f"IF({is_valid_duration}, 0, 1)"),
        }
    )


def clean(
    raw_df: DataFrame,
    roster: DataFrame,
    as_of: datetime,
    order: Sequence[str] = LOAD_ORDER,
    across_formats: bool = False,
    cap_seconds: int | None = None,
) -> DataFrame:
    """Build the cleaned case table: one parsed row per case, with durations, capped handle time, team and manager.

    All columns of ``raw_df`` pass through, including ones that the case tools don't export.

    :param across_formats: see ``deduplicate_cases``.
    :param cap_seconds: a cap to use instead of the exact one, such as an estimate. If omitted, the cases are
        materialized in the scratch directory so that deduplication runs once for both the cap and the result.
    """
    passthrough_columns = [
        f"`{column.replace('`', '``')}`"
        for column in raw_df.columns
        if column.lower() not in CLEANING_COLUMNS
    ]
    cases = parse_case_columns(
        deduplicate_cases_prefiltered(
            raw_df.select(*passthrough_columns), order, across_formats=across_formats
        )
    )
    if cap_seconds is None:
        cases = materialize(cases, "cases")
        cap_seconds = compute_handle_cap(cases)
    capped = apply_handle_cap(cases, cap_seconds)
    enriched = with_agent_attributes(
        with_durations(capped, as_of), roster, "team", "manager"
    )
    return enriched.select(*passthrough_columns, *CLEANING_COLUMNS)


def get_latest_versions(
    df: DataFrame, order: Sequence[str], sift: bool = False
) -> DataFrame:
    """Return the latest row by ``order`` for each non-blank case id, with its columns parsed.

    :param sift: prefilter for duplicate ids and shuffle only those rows. Worthwhile when all columns are kept.
    """
    valid_df = df.filter("case_id != ''")
    if not sift:
        return parse_case_columns(keep_last_per_key(valid_df, ["case_id"], order))
    is_candidate = is_duplicate_candidate(valid_df, ["case_id"])
    return parse_case_columns(
        valid_df.filter(~is_candidate).union(
            keep_last_per_key(valid_df.filter(is_candidate), ["case_id"], order)
        )
    )


def current_versions(
    raw_df: DataFrame, updates: DataFrame, sift: bool = False
) -> DataFrame:
    """Return one parsed row per non-blank case id: its latest correction, falling back to its last exported row."""
    return get_latest_versions(
        raw_df.unionByName(updates, allowMissingColumns=True),
        [*UPDATE_ORDER, *LOAD_ORDER],
        sift,
    )

"""Export a cleaned copy of each delivered case file, preserving all of its columns.

Header names are treated as data rather than Spark column names. This supports any name, including empty
names and names that differ only in case, and lets one job clean files with different headers.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode

from deskpulse.functions.csv import format_csv_record
from deskpulse.functions.text import format_sql_list
from deskpulse.model.cases import (
    CLEANING_COLUMNS,
    apply_handle_cap,
    deduplicate_cases,
    compute_handle_caps_by_group,
    parse_case_columns,
    with_durations,
)
from deskpulse.model.roster import with_agent_attributes
from deskpulse.operators.joins import null_safe_join
from deskpulse.operators.ranking import with_row_number
from deskpulse.policy import INBOX_AS_OF
from deskpulse.sources.inbox import (
    REJECTED_FILES,
    parse_accepted_records,
    validate_file_headers,
    read_inbox_folder,
    refused_files,
)
from deskpulse.sources.schemas import CASE_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope

CLEANED_LINES = "cleaned_case_lines"
CLEANED_FILES = "cleaned_case_files"

# Columns that hold cleaned values. Any missing from a file's header are appended in this order.
_CLEANED_COLUMNS = ("agent_id", "issue_type", *CLEANING_COLUMNS)

# Chunk size for assigning row numbers within a large file, with one task per chunk.
_RECORDS_PER_CHUNK = 100_000


def _build_column_layouts(inbox: DataFrame) -> DataFrame:
    """Return each accepted file's output ``names`` and their indices (``places``) into cleaned values + raw fields."""
    cleaned_cols = f"array({format_sql_list(_CLEANED_COLUMNS)})"
    index_expr = f"""INT(IF(array_contains({cleaned_cols}, name), array_position({cleaned_cols}, name) - 1,
        {len(_CLEANED_COLUMNS)} + size(header) - array_position(reverse(header), name)))"""
    return (
        validate_file_headers(inbox, CASE_FILE)
        .filter("accepted")
        .selectExpr(
            "file_id", "header", f"array_union(header, {cleaned_cols}) AS names"
        )
        .selectExpr(
            "file_id", "names", f"transform(names, name -> {index_expr}) AS places"
        )
        .distinct()
    )


def build_cleaned_lines(
    inbox: DataFrame, roster: DataFrame, as_of: datetime
) -> DataFrame:
    """Clean each accepted file that has records independently, returning ``file_id``, ``line_no`` and ``line``.

    Line 1 is the header. A duplicate column name keeps its first position and the value of its last occurrence.
    """
    records = parse_accepted_records(inbox, CASE_FILE, with_fields=True)
    parsed_cols = (
        "agent_id",
        "issue_type",
        "created_ts",
        "resolved_ts",
        "is_open_case",
        "handle_seconds",
    )
    cases = parse_case_columns(
        deduplicate_cases(records, order=["record_no"], within=["file_id"])
    ).selectExpr(
        "file_id",
        f"record_no DIV {_RECORDS_PER_CHUNK} AS stretch",
        "record_no",
        "fields",
        *parsed_cols,
    )
    cases = materialize(cases, "file_cases")
    layouts = null_safe_join(
        _build_column_layouts(inbox),
        cases.select("file_id").distinct(),
        ["file_id"],
        "semi",
    )
    layouts = materialize(
        null_safe_join(
            layouts, compute_handle_caps_by_group(cases, "file_id"), ["file_id"]
        ),
        "file_layouts",
    )

    numbered = with_row_number(
        cases, ["file_id"], ["stretch"], ["record_no"], "case_no"
    )
    capped = apply_handle_cap(
        null_safe_join(numbered, layouts, ["file_id"], "inner"), "cap_seconds"
    )
    cleaned = with_agent_attributes(
        with_durations(capped, as_of.replace(microsecond=0)), roster, "team", "manager"
    )
    field_values = concat(
        array(*[col(column).cast("string") for column in _CLEANED_COLUMNS]), "fields"
    )
    # explode() stops Catalyst from inlining the array into the lambda, which would rebuild it for every field.
    data_rows = cleaned.withColumn("texts", explode(array(field_values))).selectExpr(
        "file_id",
        "case_no + 1 AS line_no",
        "transform(places, place -> get(texts, place)) AS fields",
    )
    headers = layouts.selectExpr("file_id", "1L AS line_no", "names AS fields")
    return headers.unionByName(data_rows).select(
        "file_id", "line_no", format_csv_record("fields").alias("line")
    )


def export_cleaned_files(
    inbox: DataFrame, roster: DataFrame, output: OutputFolder, as_of: datetime
) -> DataFrame:
    """Overwrite the exports with one CSV per input file, in ``CLEANED_FILES/file_id=<id>``, and return the lines.

    Files missing required columns are recorded in ``REJECTED_FILES``.
    """
    output.write_table(REJECTED_FILES, refused_files(inbox, CASE_FILE))
    with scratch_scope(output.spark):
        lines = output.write_table(
            CLEANED_LINES, build_cleaned_lines(inbox, roster, as_of)
        )
    output.write_texts(CLEANED_FILES, lines, "file_id", "line_no")
    return lines


def export_cleaned_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = INBOX_AS_OF,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Write a cleaned CSV for each delivered case file, preserving extra columns, and return the lines.

    Reads ``<feed>/cases*.csv`` under ``inbox_dir`` if given, otherwise the inbox table.
    """
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    roster = warehouse.roster()
    with scratch_scope(spark):
        inbox = (
            read_inbox_folder(spark, inbox_dir)
            if inbox_dir
            else warehouse.table("inbox_files")
        )
        return export_cleaned_files(inbox, roster, output, as_of)

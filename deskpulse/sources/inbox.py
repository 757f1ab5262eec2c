"""Readers that parse each delivered CSV file using its own header.

Spark's CSV source applies one header to all files, but feeds reorder, add and drop columns
independently. Files are therefore loaded as a table with one row per file (``file_id``, ``feed``, ``kind``,
``modified_at``, ``content``), and parsed into records and fields with column expressions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from deskpulse.functions.csv import parse_csv_fields, extract_csv_header, csv_records
from deskpulse.functions.times import to_utc_ntz_sql
from deskpulse.sources.lines import read_records
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE, FileLayout
from deskpulse.storage import files

# Files on disk are loaded in chunks of at most this many lines, each prefixed with the file's header.
_LINES_PER_PART = 10_000

# Sort keys that define the delivery order of records.
RECORD_ORDER = ("modified_at", "file_id", "record_no")

REJECTED_FILES = "refused_files"

FILE_LOG_SCHEMA = """file_id BIGINT, feed STRING, kind STRING, modified_at TIMESTAMP_NTZ,
    accepted BOOLEAN, missing_columns ARRAY<STRING>"""


def read_inbox_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<feed>/cases*.csv`` and ``<feed>/agents*.csv`` under ``root`` as an inbox table, with times in UTC.

    ``file_id`` is a hash of the path and modification time, so a redelivered file counts as new. Large files
    span multiple rows, and the ``first_record`` offset preserves record order across them.
    """
    files.require_paths_exist(spark, root)
    pattern = files.escape_glob(root)
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
    file_metadata = spark.read.load(pattern, "binaryFile", **read_options).selectExpr(
        "_metadata.file_path AS file",
        "xxhash64(path, modificationTime) AS file_id",
        "split_part(path, '/', -2) AS feed",
        f"regexp_extract(split_part(path, '/', -1), '^({CASE_FILE.kind}|{ROSTER_FILE.kind})') AS kind",
        f"{to_utc_ntz_sql('modificationTime')} AS modified_at",
    )
    headers, records = read_records(spark.read.options(**read_options), pattern)
    parts = records.groupBy(
        "file", "split", expr(f"line_no DIV {_LINES_PER_PART} AS part")
    ).agg(
        sort_array(collect_list(struct("line_no", "record_no", "record"))).alias(
            "records"
        ),
        count("*").alias("size"),
    )
    offset = F.sum("size").over(
        Window.partitionBy("file").orderBy("split", "part")
    ) - col("size")
    parts = parts.join(
        parts.select("file", "split", "part", offset.alias("first_record")),
        ["file", "split", "part"],
    )
    content = concat_ws("\n", "header", "records.record").alias("content")
    joined = file_metadata.join(headers, "file", "left").join(parts, "file", "left")
    return joined.select(*file_metadata.drop("file").columns, content, "first_record")


def validate_file_headers(inbox: DataFrame, layout: FileLayout) -> DataFrame:
    """Return files of the layout's kind with their parsed ``header``, ``missing_columns`` and ``accepted`` flag."""
    return (
        inbox.filter(col("kind") == layout.kind)
        .withColumn("header", extract_csv_header("content"))
        .withColumn("header", parse_csv_fields("header"))
        .withColumn("missing_columns", layout.missing_required("header"))
        .withColumn("accepted", expr("size(missing_columns) = 0"))
    )


def refused_files(inbox: DataFrame, layout: FileLayout) -> DataFrame:
    """Return file log rows for files of the layout's kind whose header is missing a required column."""
    return (
        validate_file_headers(inbox, layout)
        .filter("NOT accepted")
        .drop("content", "header", "first_record")
        .distinct()
    )


def parse_accepted_records(
    inbox: DataFrame, layout: FileLayout, with_fields: bool = False
) -> DataFrame:
    """Parse accepted files into one row per data record, with the ``RECORD_ORDER`` and layout columns.

    Duplicate header names resolve to the last occurrence. Values remain untrimmed strings, and
    empty or missing values become null. ``with_fields`` also includes each record's raw ``fields`` array.
    """
    field_indexes = {
        f"{column}_place": expr(
            f"CAST(size(header) - nullif(array_position(reverse(header), '{column}'), 0) AS INT)"
        )
        for column in layout.columns
    }
    records = posexplode(csv_records("content")).alias("record_no", "record")
    return (
        validate_file_headers(inbox, layout)
        .filter("accepted")
        .withColumns(
            field_indexes
            | ({} if "first_record" in inbox.columns else {"first_record": lit(0)})
        )
        .select("modified_at", "file_id", "first_record", *field_indexes, records)
        .filter("record_no > 0")
        .withColumn("fields", parse_csv_fields("record"))
        .selectExpr(
            "modified_at",
            "file_id",
            "CAST(first_record + record_no AS BIGINT) AS record_no",
            *[
                f"nullif(get(fields, {column}_place), '') AS {column}"
                for column in layout.columns
            ],
            *(["fields"] if with_fields else []),
        )
    )

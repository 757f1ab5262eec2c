"""Reports on duplicate cases: those that deduplication removes and those it cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskpulse.functions.text import blank_to_null
from deskpulse.model.cases import CASE_KEY, deduplicate_cases, parse_case_columns
from deskpulse.model.facts import filter_dated, with_report_date
from deskpulse.operators.dedupe import filter_duplicate_candidates
from deskpulse.sources.schemas import CASE_FILE
from deskpulse.sources.warehouse import Warehouse


def summarize_duplicate_cases(raw_cases: DataFrame) -> DataFrame:
    """Return the retained row ID, row count, delivery count and differing columns for each duplicated case.

    A column differs if its min and max strings differ, which takes only two values per group regardless of size.
    """
    non_key_columns = sorted(set(CASE_FILE.columns) - set(CASE_KEY))
    normalized = raw_cases.withColumns(
        {column: blank_to_null(column) for column in CASE_KEY}
    )
    per_delivery = (
        filter_duplicate_candidates(normalized, *CASE_KEY)
        .fillna("", non_key_columns)
        .groupBy(*CASE_KEY, "delivery_id")
        .agg(
            expr("min(row_id) AS row_id"),
            expr("count(*) AS copies"),
            *[
                expr(f"{agg}({column}) AS {agg}_{column}")
                for column in non_key_columns
                for agg in ("min", "max")
            ],
        )
    )
    differing_sql = ", ".join(
        f"IF(min(min_{column}) != max(max_{column}), '{column}', NULL)"
        for column in non_key_columns
    )
    return (
        per_delivery.groupBy(*CASE_KEY)
        .agg(
            expr("min(row_id) AS kept_row_id"),
            expr("sum(copies) AS copies"),
            expr("count(*) AS delivery_count"),
            expr(f"array_compact(array({differing_sql})) AS differing_columns"),
        )
        .filter("copies > 1")
        .select(
            "kept_row_id", *CASE_KEY, "copies", "delivery_count", "differing_columns"
        )
    )


def find_reformatted_duplicates(raw_cases: DataFrame) -> DataFrame:
    """Find cases sharing an ID and date, returning the first row's ID and site and all raw ``created_at`` strings.

    Cases are deduplicated first, so each list has one entry per distinct timestamp string for that day.
    """
    keys = ("case_id", "report_date")
    candidates = filter_duplicate_candidates(
        raw_cases.filter("case_id != ''"), "case_id"
    )
    return (
        filter_dated(
            with_report_date(parse_case_columns(deduplicate_cases(candidates)))
        )
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(row_id, site_code, created_at))) AS versions"
            )
        )
        .filter("size(versions) > 1")
        .selectExpr(
            *keys,
            "versions[0].row_id AS kept_row_id",
            "versions[0].site_code AS site_code",
            "BIGINT(size(versions)) AS version_count",
            "versions.created_at AS created_texts",
        )
    )


def repeated_pull_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cases delivered more than once and the columns where deduplication discards conflicting values."""
    return summarize_duplicate_cases(Warehouse(spark, data_dir).table("cases_raw"))


def duplicates_across_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cases that are double-counted because their creation timestamps use different formats."""
    return find_reformatted_duplicates(Warehouse(spark, data_dir).table("cases_raw"))

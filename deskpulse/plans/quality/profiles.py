"""Data profiling for the case extract: formats, blanks, defects and outliers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from deskpulse.functions.ratios import percent
from deskpulse.functions.text import (
    TIME_FORMATS,
    blank_to_null,
    is_blank,
    parse_long,
    parse_timestamp,
    detect_time_format,
)
from deskpulse.functions.times import timestamp_literal
from deskpulse.model.cases import get_first_row_ids
from deskpulse.model.deliveries import with_delivery
from deskpulse.policy import AS_OF, MAX_UNREADABLE_TIME_PCT
from deskpulse.sources.schemas import CASE_FILE, CASE_NUMBER_COLUMNS, CASE_TIME_COLUMNS
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder


def profile_time_formats(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count rows by format per feed, run date and timestamp column, flagging high parse failure rates."""
    formats = [*TIME_FORMATS, "blank", "unreadable"]
    format_label = when(is_blank("text"), "blank").when(
        parse_timestamp("text").isNull(), "unreadable"
    )
    per_delivery = (
        raw.unpivot("delivery_id", list(CASE_TIME_COLUMNS), "column_name", "text")
        .groupBy(
            "delivery_id",
            "column_name",
            format_label.otherwise(detect_time_format("text")).alias("form"),
        )
        .agg(count("*").alias("form_rows"))
    )
    return (
        with_delivery(per_delivery, deliveries)
        .groupBy("feed", "run_date", "column_name")
        .agg(
            F.sum("form_rows").alias("total_rows"),
            *[
                expr(f"sum(IF(form = '{name}', form_rows, 0)) AS {name}_rows")
                for name in formats
            ],
        )
        .withColumn(
            "is_drifting",
            expr(f"100 * unreadable_rows > {MAX_UNREADABLE_TIME_PCT} * total_rows"),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute blank, unparseable and distinct counts, maximum length and most frequent value per case column.

    Values are aggregated first, so each distinct string is parsed only once.
    """
    cells = raw.unpivot([], list(CASE_FILE.columns), "column_name", "text").withColumn(
        "occurrences", lit(1)
    )
    # Add a zero-count placeholder per column so that an empty extract still produces a profile.
    placeholders = raw.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(CASE_FILE.columns))), lit(None), lit(0)
    )
    value_counts = (
        cells.union(placeholders)
        .groupBy("column_name", blank_to_null("text").alias("text"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    column = col("column_name")
    is_unparseable = when(
        column.isin(*CASE_TIME_COLUMNS), parse_timestamp("text").isNull()
    ).when(column.isin(*CASE_NUMBER_COLUMNS), parse_long("text").isNull())
    profile = (
        value_counts.withColumn("unreadable", is_unparseable)
        .groupBy("column_name")
        .agg(
            expr("sum(occurrences) AS total_rows"),
            expr("sum(IF(text IS NULL, occurrences, 0)) AS blank_rows"),
            expr(
                "sum(INT(unreadable) * IF(text IS NULL, 0, occurrences)) AS unreadable_rows"
            ),
            expr("count(text) AS distinct_values"),
            expr("max(length(text)) AS max_length"),
            expr(
                "min(struct(-occurrences AS rarity, text)) FILTER (WHERE text IS NOT NULL) AS top"
            ),
        )
    )
    return profile.selectExpr(
        "* EXCEPT (top)", "top.text AS top_value", "-top.rarity AS top_value_rows"
    )


def defective_cases(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return the raw row and failure ``reasons`` for each case that fails a data quality check."""
    defect_conditions = {
        "blank_required": " OR ".join(
            f"coalesce({column}, '') = ''" for column in CASE_FILE.required
        ),
        "unreadable_created": "created_at != '' AND _created IS NULL",
        "unreadable_resolved": "resolved_at != '' AND _resolved IS NULL",
        "unreadable_handle": "handle_seconds != '' AND _handle IS NULL",
        "negative_handle": "_handle < 0",
        "negative_duration": f"_created > coalesce(_resolved, {timestamp_literal(as_of)})",
        "bad_breach_flag": "sla_breached != '' AND (_flag IS NULL OR _flag NOT IN (0, 1))",
    }
    parsed_values = struct(
        parse_timestamp("created_at").alias("_created"),
        parse_timestamp("resolved_at").alias("_resolved"),
        parse_long("handle_seconds").alias("_handle"),
        parse_long("sla_breached").alias("_flag"),
    )
    reasons = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in defect_conditions.items()
    )
    # The inline generator blocks predicate pushdown, which would parse every value a second time.
    return (
        raw.select("*", inline(array(parsed_values)))
        .filter(
            " OR ".join(f"({condition})" for condition in defect_conditions.values())
        )
        .join(get_first_row_ids(raw).hint("merge"), "row_id")
        .withColumn("reasons", expr(f"array_compact(array({reasons}))"))
        .drop("_created", "_resolved", "_handle", "_flag")
    )


def compute_outlier_rates(capped_facts: DataFrame) -> DataFrame:
    """Count cases with a handle time, cases above the cap and seconds removed by capping, per day and channel."""
    return (
        capped_facts.groupBy("report_date", "channel")
        .agg(
            expr("max(cap_seconds) AS cap_seconds"),
            expr("count(handle_seconds) AS measured_cases"),
            expr("count_if(handle_seconds > cap_seconds) AS outlier_cases"),
            expr(
                "sum(CAST(handle_seconds AS DECIMAL(20, 0)) - handle_seconds_capped) AS removed"
            ),
        )
        .filter("measured_cases > 0")
        .withColumn("outlier_pct", percent("outlier_cases", "measured_cases"))
        .selectExpr(
            "* EXCEPT (removed)", "try_cast(removed AS BIGINT) AS seconds_removed"
        )
    )


def timestamp_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timestamp formats per feed and run, flagging sources that start writing an unknown format."""
    warehouse = Warehouse(spark, data_dir)
    return profile_time_formats(
        warehouse.table("cases_raw"), warehouse.table("deliveries")
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank, unparseable and distinct counts, maximum length and most frequent value per raw column."""
    return profile_columns(Warehouse(spark, data_dir).table("cases_raw"))


def case_defect_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the cases that trigger warnings or block publishing, with their raw values and failure reasons."""
    defects = defective_cases(Warehouse(spark, data_dir).table("cases_raw"), as_of)
    written = OutputFolder.at(spark, output_dir).write_table("defective_cases", defects)
    return written.select(
        "row_id", "delivery_id", blank_to_null("case_id").alias("case_id"), "reasons"
    )


def outlier_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often handle times exceed the cap per day and channel, and how much time capping removes."""
    return compute_outlier_rates(Warehouse(spark, data_dir).capped_facts("channel"))

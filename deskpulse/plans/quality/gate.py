"""Withhold the SLA status of site-days that depend on deliveries with schema drift.

A delivery with a missing column is still loaded, with blanks in that column. Its cases then appear
not to have breached, which can turn a red site green.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from deskpulse.functions.ratios import percent
from deskpulse.functions.segments import classify_ratio, status
from deskpulse.functions.text import blank_to_null, parse_long, parse_timestamp
from deskpulse.model.cases import CASE_KEY
from deskpulse.model.facts import SITE_DAY, filter_dated, with_report_date
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import SLA_THRESHOLDS
from deskpulse.session import run_in_parallel
from deskpulse.sources.schemas import CASE_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder

DRIFTED_DELIVERIES = "unsound_deliveries"
GATED_SITE_DAYS = "gated_site_days"


def _with_missing_columns(deliveries: DataFrame) -> DataFrame:
    missing = CASE_FILE.missing_required("coalesce(cases_header, array())")
    return deliveries.select(
        "delivery_id", "feed", "run_at", missing.alias("missing_columns")
    )


def unsound_deliveries(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that lack required columns, listed in ``missing_columns``.

    A delivery with no header or no log entry is treated as missing every required column.
    """
    all_deliveries = null_safe_join(
        deliveries, raw.select("delivery_id").distinct(), ["delivery_id"], "full"
    )
    return _with_missing_columns(all_deliveries).filter("size(missing_columns) > 0")


def _deduplicate_with_trust_flags(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each case's first row overall and, if any, its first row from a delivery with a valid schema.

    The latter is flagged ``is_trusted``, and cases with no such row are flagged ``is_held``. Both rows
    are found in a single aggregation.
    """
    schema_checks = _with_missing_columns(deliveries).selectExpr(
        "delivery_id", "size(missing_columns) = 0 AS is_sound"
    )
    is_breached = parse_long("sla_breached").eqNullSafe(1)
    record = struct(
        "row_id",
        blank_to_null("site_code").alias("site_code"),
        is_breached.alias("is_breached"),
    )
    return (
        null_safe_join(raw, schema_checks, ["delivery_id"])
        .groupBy(*[blank_to_null(column).alias(column) for column in CASE_KEY])
        .agg(
            F.min(record).alias("earliest"),
            F.min(when(col("is_sound"), record)).alias("trusted"),
        )
        .withColumn("created_ts", parse_timestamp("created_at"))
        .selectExpr(
            "created_ts",
            "trusted IS NULL AS is_held",
            "posexplode(array_compact(array(earliest, trusted)))",
        )
        .selectExpr("created_ts", "is_held", "pos = 1 AS is_trusted", "col.*")
    )


def compute_gated_sla(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute the gated and ungated SLA status per site-day.

    The gated status uses only trusted cases and is withheld if any case has no trusted row.
    """
    site_days = (
        filter_dated(with_report_date(_deduplicate_with_trust_flags(raw, deliveries)))
        .groupBy(*SITE_DAY)
        .agg(
            expr("count_if(is_trusted) AS trusted_cases"),
            expr("count_if(is_trusted AND is_breached) AS trusted_breaches"),
            expr("count_if(is_held) AS held_cases"),
            expr("count_if(NOT is_trusted) AS ungated_cases"),
            expr("count_if(NOT is_trusted AND is_breached) AS ungated_breaches"),
        )
        .filter("trusted_cases + held_cases > 0")
        .withColumn("sla_breach_pct", percent("trusted_breaches", "trusted_cases"))
        .withColumn(
            "ungated_status",
            classify_ratio("ungated_breaches", "ungated_cases", SLA_THRESHOLDS),
        )
    )
    return site_days.select(
        *SITE_DAY,
        "trusted_cases",
        "held_cases",
        "sla_breach_pct",
        when(col("held_cases") > 0, "withheld")
        .otherwise(status("sla_breach_pct", SLA_THRESHOLDS))
        .alias("sla_status"),
        "ungated_status",
        expr(
            f"(ungated_status = 'green' AND sla_breach_pct >= {SLA_THRESHOLDS.warn}) IS TRUE AS false_green"
        ),
    )


def kpi_schema_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deliveries with schema drift and each site-day's SLA status, withheld where it depends on them."""
    raw, deliveries = map(Warehouse(spark, data_dir).table, ("cases_raw", "deliveries"))
    output = OutputFolder.at(spark, output_dir)
    site_days, _ = run_in_parallel(
        spark,
        lambda: output.write_table(GATED_SITE_DAYS, compute_gated_sla(raw, deliveries)),
        lambda: output.write_table(
            DRIFTED_DELIVERIES, unsound_deliveries(raw, deliveries)
        ),
    )
    return site_days

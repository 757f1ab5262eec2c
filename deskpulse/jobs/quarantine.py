"""Strict load: accept only complete, fresh deliveries and quarantine all other rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from deskpulse.model.cases import deduplicate_cases_prefiltered
from deskpulse.operators.joins import null_safe_join
from deskpulse.plans.quality.readiness import (
    FAIL_POLICY,
    READINESS_REPORT,
    ReadinessPolicy,
    evaluate_delivery_readiness,
)
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder

LOADED_CASES = "loaded_cases"
QUARANTINE = "quarantine"

# Verdict for rows whose delivery is missing from the delivery log.
UNKNOWN_DELIVERY = "unknown_delivery"


def load_with_quarantine(
    raw_cases: DataFrame,
    deliveries: DataFrame,
    raw_roster: DataFrame,
    output: OutputFolder,
    policy: ReadinessPolicy = FAIL_POLICY,
) -> DataFrame:
    """Load cases from accepted deliveries, quarantine the rest, and return reconciled row counts per run date.

    Only accepted rows are deduplicated, so a later valid copy is loaded when the original is quarantined.
    """
    report = output.write_table(
        READINESS_REPORT,
        evaluate_delivery_readiness(deliveries, raw_cases, raw_roster, policy),
    )
    cases_with_verdict = null_safe_join(
        raw_cases,
        report.select("delivery_id", "run_date", "verdict", "may_run"),
        ["delivery_id"],
    )
    accepted_df = cases_with_verdict.filter("may_run").drop("verdict", "may_run")
    rejected_df = (
        cases_with_verdict.filter("may_run IS NOT TRUE")
        .fillna({"verdict": UNKNOWN_DELIVERY})
        .drop("may_run")
    )
    # Duplicate entries in the delivery log fan out that delivery's rows in the join.
    dedup_source = (
        raw_cases
        if report.groupBy("delivery_id").count().filter("count > 1").isEmpty()
        else accepted_df
    )
    loaded_df, quarantined_df = run_in_parallel(
        output.spark,
        lambda: output.write_table(
            LOADED_CASES,
            deduplicate_cases_prefiltered(accepted_df, source=dedup_source),
        ),
        lambda: output.write_table(QUARANTINE, rejected_df),
    )
    return _reconcile_row_counts(report, loaded_df, quarantined_df)


def _reconcile_row_counts(
    report: DataFrame, loaded_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    combined_df = (
        report.selectExpr(
            "run_date", "may_run", "IF(may_run, case_rows, 0) AS accepted"
        )
        .unionByName(
            loaded_df.selectExpr("run_date", "true AS loaded"), allowMissingColumns=True
        )
        .unionByName(
            quarantined_df.selectExpr("run_date", "true AS quarantined"),
            allowMissingColumns=True,
        )
    )
    return combined_df.groupBy("run_date").agg(
        expr("count(may_run) AS delivery_count"),
        expr("count_if(NOT may_run) AS refused_deliveries"),
        expr("coalesce(sum(accepted), 0) + count(quarantined) AS raw_rows"),
        expr("count(quarantined) AS quarantined_rows"),
        expr("coalesce(sum(accepted), 0) - count(loaded) AS repeat_rows"),
        expr("count(loaded) AS loaded_rows"),
    )


def strict_load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deliveries that pass the readiness checks, quarantine the rest, and reconcile row counts by run date."""
    tables = map(
        Warehouse(spark, data_dir).table, ("cases_raw", "deliveries", "agents_raw")
    )
    return load_with_quarantine(*tables, OutputFolder.at(spark, output_dir))

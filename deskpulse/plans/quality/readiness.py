"""Validate deliveries before use, so that a delivery problem isn't mistaken for a business problem."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, concat, count, expr, inline, lit, size, struct

from deskpulse.functions.ratios import RoundingMode, rounded_mean
from deskpulse.functions.text import format_sql_list
from deskpulse.functions.times import SECONDS_PER_HOUR
from deskpulse.model.deliveries import IS_SHORT_OF_MANIFEST, with_manifest
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import MAX_FILE_LAG_HOURS, MIN_ROWS_WITHOUT_MANIFEST
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE, FileLayout, missing_names
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder

READINESS_REPORT = "readiness_report"

_MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class ReadinessPolicy:
    """Maximum file age, and whether to warn or fail when a delivery looks incomplete."""

    max_lag_hours: float = MAX_FILE_LAG_HOURS
    on_partial: Literal["warn", "fail"] = "warn"

    def __post_init__(self) -> None:
        if self.on_partial not in ("warn", "fail"):
            raise ValueError(f"on_partial is 'warn' or 'fail', got {self.on_partial!r}")

    @property
    def runnable_verdicts(self) -> tuple[str, ...]:
        return (
            ("ready", "partial", "low_volume")
            if self.on_partial == "warn"
            else ("ready",)
        )


WARN_POLICY = ReadinessPolicy()
FAIL_POLICY = ReadinessPolicy(on_partial="fail")


def _lag_hours(modified_at: str) -> Column:
    micros = (
        f"BIGINT(CAST(run_at - {modified_at} AS DECIMAL(20, 6)) * {_MICROS_PER_SECOND})"
    )
    return rounded_mean(
        micros, f"{SECONDS_PER_HOUR * _MICROS_PER_SECOND}L", RoundingMode.TO_EVEN
    )


def _build_verdict_rules(policy: ReadinessPolicy) -> dict[str, tuple[str, str]]:
    """Map each verdict except ``ready`` to SQL for its condition and message, in order of precedence."""
    return {
        "missing_input": (
            "cases_modified_at IS NULL OR roster_modified_at IS NULL",
            "'the ' || IF(cases_modified_at IS NULL, 'case', 'roster') || ' file never landed'",
        ),
        "schema_drift": (
            "size(missing_columns) > 0",
            "'required columns are missing: ' || array_join(missing_columns, ', ')",
        ),
        "delayed": (
            f"greatest(case_file_lag_hours, agent_file_lag_hours) > {policy.max_lag_hours:f}",
            "printf('the case file is %s hours old and the roster %s', case_file_lag_hours, agent_file_lag_hours)",
        ),
        "bad_manifest": (
            "has_manifest AND NOT manifest_is_object",
            "'the manifest is not a JSON object'",
        ),
        "empty": (
            "case_rows = 0 OR roster_is_empty",
            "'the ' || IF(case_rows = 0, 'case file', 'roster') || ' has no rows'",
        ),
        "partial": (
            IS_SHORT_OF_MANIFEST,
            "printf('%d of about %d rows arrived', case_rows, expected_case_rows)",
        ),
        "low_volume": (
            f"NOT has_manifest AND case_rows < {MIN_ROWS_WITHOUT_MANIFEST}",
            "printf('only %d rows arrived, with no manifest to confirm that', case_rows)",
        ),
    }


def evaluate_delivery_readiness(
    deliveries: DataFrame,
    raw_cases: DataFrame,
    raw_roster: DataFrame,
    policy: ReadinessPolicy = WARN_POLICY,
) -> DataFrame:
    """Return file ages, actual and expected row counts, ``verdict``, ``may_run`` and ``message`` per delivery."""
    row_counts = raw_cases.groupBy("delivery_id").agg(count("*").alias("case_rows"))
    delivery_metrics = null_safe_join(
        with_manifest(deliveries), row_counts, ["delivery_id"]
    ).withColumns(
        {
            "case_rows": expr("coalesce(case_rows, 0)"),
            "case_file_lag_hours": _lag_hours("cases_modified_at"),
            "agent_file_lag_hours": _lag_hours("roster_modified_at"),
            "missing_columns": concat(
                CASE_FILE.missing_required("coalesce(cases_header, array())"),
                ROSTER_FILE.missing_required("coalesce(roster_header, array())"),
            ),
            "roster_is_empty": lit(raw_roster.isEmpty()),
        }
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN struct('{verdict}' AS verdict, {reason} AS reason)"
        for verdict, (condition, reason) in _build_verdict_rules(policy).items()
    )
    return (
        delivery_metrics.withColumn("objection", expr(f"CASE {when_clauses} END"))
        .withColumn("verdict", expr("coalesce(objection.verdict, 'ready')"))
        .withColumn(
            "may_run", expr(f"verdict IN ({format_sql_list(policy.runnable_verdicts)})")
        )
        .selectExpr(
            "delivery_id",
            "feed",
            "DATE(run_at) AS run_date",
            "case_file_lag_hours",
            "agent_file_lag_hours",
            "case_rows",
            "expected_case_rows",
            "verdict",
            "may_run",
            "IF(may_run, 'WARN: ', 'FAIL: ') || objection.reason AS message",
        )
    )


def _header_differences(header: str, layout: FileLayout) -> Column:
    unexpected = f"sort_array(array_except({header}, array({format_sql_list(layout.columns)}, '', NULL)))"
    return struct(
        lit(layout.kind).alias("file_kind"),
        layout.missing_required(header).alias("missing_required"),
        missing_names(layout.optional, header).alias("missing_optional"),
        expr(unexpected).alias("unexpected_columns"),
    )


def detect_header_drift(deliveries: DataFrame) -> DataFrame:
    """Return delivered files with missing or unexpected columns, ignoring order, duplicates and blank names."""
    files = array(
        _header_differences("cases_header", CASE_FILE),
        _header_differences("roster_header", ROSTER_FILE),
    )
    diff_columns = ("missing_required", "missing_optional", "unexpected_columns")
    return (
        deliveries.select("delivery_id", "feed", inline(files))
        .filter(size(concat(*diff_columns)) > 0)
        .selectExpr(
            "delivery_id",
            "file_kind",
            "feed",
            *diff_columns,
            "size(missing_required) > 0 AS blocks_run",
        )
    )


def delivery_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: ReadinessPolicy = WARN_POLICY,
) -> DataFrame:
    """Write the readiness report: whether each nightly delivery is present, well-formed, fresh and complete."""
    warehouse = Warehouse(spark, data_dir)
    report = evaluate_delivery_readiness(
        *map(warehouse.table, ("deliveries", "cases_raw", "agents_raw")), policy
    )
    written = OutputFolder.at(spark, output_dir).write_table(READINESS_REPORT, report)
    return written.drop("feed", "run_date", "message")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered files whose header differs from the expected schema, and whether the drift blocks a run."""
    return detect_header_drift(Warehouse(spark, data_dir).table("deliveries"))

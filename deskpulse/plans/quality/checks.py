"""Audit counters, data quality checks and the publish decision for a run."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from deskpulse.functions.text import is_blank
from deskpulse.model.cases import with_durations
from deskpulse.model.facts import (
    SITE_DAY,
    build_facts,
    aggregate_measures,
    with_report_date,
)
from deskpulse.operators.quantiles import quantile_position_sql
from deskpulse.plans.kpis.daily import snapshot_metric_columns
from deskpulse.policy import AS_OF, HANDLE_CAP_QUANTILE, MAX_UNREADABLE_TIME_PCT
from deskpulse.session import run_in_parallel
from deskpulse.sources.extracts import ArrivalMetadata, summarize_delivery_log
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder

AUDIT_DOCUMENT = "data_quality_audit.json"
CHECKS_DOCUMENT = "validation_checks.json"
DECISION_DOCUMENT = "publish_decision.json"

# Counters included in the audit document, in output order.
AUDIT_COUNTERS = (
    "raw_case_rows",
    "raw_case_missing_resolved",
    "raw_case_missing_agent",
    "raw_case_duplicates",
    "clean_case_rows",
    "clean_missing_resolution_seconds",
    "clean_invalid_duration_flag",
    "open_case_count",
)

Counters = Mapping[str, int]


@dataclass(frozen=True)
class Check:
    """The result of one check. Its status is PASS, WARN or FAIL, and only FAIL blocks publishing."""

    seq: int
    check_name: str
    status: str
    observed: float
    message: str


def compute_raw_counters(raw_cases: DataFrame) -> dict[str, int]:
    """Count all raw rows, rows missing a resolution time and rows missing an agent."""
    counts = raw_cases.agg(
        count("*").alias("raw_case_rows"),
        count_if(is_blank("resolved_at")).alias("raw_case_missing_resolved"),
        count_if(is_blank("agent_id")).alias("raw_case_missing_agent"),
    )
    return counts.first().asDict()


def site_day_findings(facts: DataFrame, *within: str) -> DataFrame:
    """Aggregate facts with durations, including undated ones, per ``within``, day and site, adding quality counts."""
    return aggregate_measures(
        facts,
        *within,
        *SITE_DAY,
        invalid_durations=F.sum("invalid_duration_flag"),
        timed_cases=count("handle_seconds"),
        negative_cases=F.expr("count_if(handle_seconds < 0)"),
    )


def compute_case_counters(findings: DataFrame, *within: str) -> DataFrame:
    """Compute audit and check counters from ``site_day_findings``, as one row or one per ``within`` group."""
    in_range = "sla_breach_pct BETWEEN 0 AND 100 AND open_case_pct BETWEEN 0 AND 100"
    counter_exprs = {
        "clean_case_rows": "total_cases",
        # The resolution time is missing if and only if the duration is invalid.
        "clean_missing_resolution_seconds": "invalid_durations",
        "clean_invalid_duration_flag": "invalid_durations",
        "open_case_count": "open_cases",
        "undated_cases": "IF(report_date IS NULL, total_cases, 0)",
        "snapshot_rows": "INT(report_date IS NOT NULL)",
        "out_of_range_rows": f"INT(report_date IS NOT NULL AND NOT ({in_range}))",
        "timed_cases": "timed_cases",
        "negative_cases": "negative_cases",
    }
    sums = [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in counter_exprs.items()
    ]
    totals = findings.withColumns(snapshot_metric_columns()).groupBy(*within).agg(*sums)
    # Capping only introduces negative values if the cap itself is negative, which makes every value negative.
    cap_is_negative = (
        f"negative_cases > {quantile_position_sql(HANDLE_CAP_QUANTILE, 'timed_cases')}"
    )
    negative_when_capped = F.expr(f"IF({cap_is_negative}, timed_cases, negative_cases)")
    return totals.withColumn("negative_handle_cases", negative_when_capped).drop(
        "timed_cases", "negative_cases"
    )


def compute_run_counters(raw: Counters, cases: Counters) -> dict[str, int]:
    """Merge the raw and cleaned case counters and add the number of duplicates removed by cleaning."""
    return {
        **raw,
        **cases,
        "raw_case_duplicates": raw["raw_case_rows"] - cases["clean_case_rows"],
    }


def evaluate_checks(counters: Counters, arrival: ArrivalMetadata) -> list[Check]:
    """Evaluate the five checks in a fixed order. Impossible values fail; suspicious values only warn."""
    negative_cases = counters["negative_handle_cases"]
    out_of_range = counters["out_of_range_rows"]
    dropped_rows = counters["raw_case_duplicates"]
    undated_pct = 100 * counters["undated_cases"] / max(counters["clean_case_rows"], 1)
    too_many_undated = undated_pct > MAX_UNREADABLE_TIME_PCT
    row_count = counters["raw_case_rows"]
    shortfall = arrival.shortfall(row_count)
    check_specs = [
        (
            "negative_handle",
            "FAIL",
            negative_cases > 0,
            negative_cases,
            f"{negative_cases} cases have a negative handle time",
        ),
        (
            "percent_range",
            "FAIL",
            out_of_range > 0,
            out_of_range,
            f"{out_of_range} site-days are outside 0-100%",
        ),
        (
            "row_count",
            "FAIL",
            dropped_rows < 0,
            dropped_rows,
            f"cleaning removed {dropped_rows} rows",
        ),
        (
            "created_parse_rate",
            "WARN",
            too_many_undated,
            undated_pct,
            f"{undated_pct:.2f}% of the cases are undated",
        ),
        (
            "partial_arrival",
            "WARN",
            shortfall is not None,
            row_count,
            shortfall or f"{row_count} rows arrived",
        ),
    ]
    checks = []
    for seq, (name, severity, is_violated, observed, detail) in enumerate(
        check_specs, start=1
    ):
        status = severity if is_violated else "PASS"
        checks.append(Check(seq, name, status, float(observed), f"{status}: {detail}"))
    return checks


def can_publish(checks: Sequence[Check]) -> bool:
    """Return True if no check failed."""
    return all(check.status != "FAIL" for check in checks)


def build_audit_document(
    counters: Counters, arrival: ArrivalMetadata, as_of: datetime
) -> dict[str, Any]:
    """Build a run's audit record: counters, check messages, and input freshness and completeness."""
    shortfall = arrival.shortfall(counters["raw_case_rows"])
    return {
        "audit": {name: counters[name] for name in AUDIT_COUNTERS},
        "validation_checks": [
            check.message for check in evaluate_checks(counters, arrival)
        ],
        "readiness": {
            **arrival.lag_hours(as_of),
            "readiness_warnings": [f"WARN: {shortfall}"] if shortfall else [],
        },
    }


def write_checks(output: OutputFolder, checks: Sequence[Check]) -> None:
    """Write the check results as a JSON list, preserving their order."""
    output.write_document(CHECKS_DOCUMENT, [asdict(check) for check in checks])


def write_decision(output: OutputFolder, publish_allowed: bool) -> None:
    """Write the publish decision for a scheduler to branch on."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    output.write_document(
        DECISION_DOCUMENT,
        {"publish_allowed": publish_allowed, "generated_at_utc": now.isoformat()},
    )


def _collect_audit_inputs(
    warehouse: Warehouse, as_of: datetime = AS_OF
) -> tuple[Counters, ArrivalMetadata]:
    facts = build_facts(with_report_date(with_durations(warehouse.cases(), as_of)))
    case_counters, raw_counters, arrival = run_in_parallel(
        warehouse.spark,
        lambda: compute_case_counters(site_day_findings(facts)).first().asDict(),
        lambda: compute_raw_counters(warehouse.table("cases_raw")),
        lambda: summarize_delivery_log(warehouse.table("deliveries")),
    )
    return compute_run_counters(raw_counters, case_counters), arrival


def data_quality_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the audit record: raw and cleaned row counts, missing values, duplicates, open cases and file lag."""
    output = OutputFolder.at(spark, output_dir)
    output.write_document(
        AUDIT_DOCUMENT,
        build_audit_document(
            *_collect_audit_inputs(Warehouse(spark, data_dir), as_of), as_of
        ),
    )
    schema = f"""audit STRUCT<{", ".join(f"{name} BIGINT" for name in AUDIT_COUNTERS)}>,
        readiness STRUCT<case_file_lag_hours DOUBLE, agent_file_lag_hours DOUBLE>"""
    return output.document_as_table(AUDIT_DOCUMENT, schema).select(
        "audit.*", "readiness.*"
    )


def validation_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the quality checks and write their ordered results and the resulting publish decision."""
    checks = evaluate_checks(*_collect_audit_inputs(Warehouse(spark, data_dir)))
    output = OutputFolder.at(spark, output_dir)
    write_checks(output, checks)
    write_decision(output, can_publish(checks))
    schema = (
        "seq INT, check_name STRING, status STRING, observed DOUBLE, message STRING"
    )
    return output.document_as_table(CHECKS_DOCUMENT, schema).withColumn(
        "publish_allowed", lit(can_publish(checks))
    )

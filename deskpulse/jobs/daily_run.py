"""Daily batch job: check input readiness, clean, aggregate, validate, and decide whether to publish."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from deskpulse.errors import NotReadyError
from deskpulse.model.cases import CLEANING_COLUMNS, clean
from deskpulse.model.facts import build_facts, filter_dated, with_report_date
from deskpulse.model.roster import get_latest_roster_entries
from deskpulse.plans.kpis.daily import (
    AGENT_PRODUCTIVITY,
    CLEANED_CASES,
    SNAPSHOT,
    agent_productivity,
    export_csv,
    build_snapshot_from_aggregates,
)
from deskpulse.plans.quality import checks
from deskpulse.plans.quality.readiness import WARN_POLICY, ReadinessPolicy
from deskpulse.policy import AS_OF, INBOX_AS_OF
from deskpulse.session import run_in_parallel
from deskpulse.sources.extracts import (
    Extract,
    read_inbox_extract,
    read_warehouse_extract,
)
from deskpulse.sources.inbox import REJECTED_FILES, refused_files
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class RunOptions:
    """Optional settings for a daily run.

    :param across_formats: also drop duplicates that have the same creation time in a different format.
    :param cap_seconds: cap handle times at this value instead of at their exact 99th percentile.
    :param partition_by_day: partition the cleaned cases by ``created_date``, at the cost of an extra shuffle.
    :param with_csv: also export the tables as sorted CSV.
    """

    across_formats: bool = False
    cap_seconds: int | None = None
    partition_by_day: bool = False
    with_csv: bool = False


STANDARD_RUN = RunOptions()


@dataclass(frozen=True)
class DailyRun:
    """The output tables and validation results of a completed run."""

    cleaned: DataFrame
    snapshot: DataFrame
    agent_productivity: DataFrame
    checks: list[checks.Check]
    looks_partial: bool
    publish_allowed: bool


def require_ready(
    extract: Extract, case_row_count: int, as_of: datetime, policy: ReadinessPolicy
) -> None:
    """Raise ``NotReadyError`` if input is missing, stale, partial (if disallowed) or empty, checked in that order."""
    lag_hours = extract.arrival.lag_hours(as_of)
    if None in lag_hours.values():
        raise NotReadyError(f"An input file never landed: {lag_hours}")
    if max(lag_hours.values()) > policy.max_lag_hours:
        raise NotReadyError(
            f"An input file is over {policy.max_lag_hours} hours old: {lag_hours}"
        )
    if policy.on_partial == "fail" and (
        shortfall := extract.arrival.shortfall(case_row_count)
    ):
        raise NotReadyError(f"The extract looks partial: {shortfall}")
    if case_row_count == 0 or extract.roster.isEmpty():
        raise NotReadyError(
            f"The {'roster' if case_row_count else 'case extract'} is empty"
        )


def run_daily(
    extract: Extract,
    output: OutputFolder,
    as_of: datetime,
    policy: ReadinessPolicy = WARN_POLICY,
    options: RunOptions = STANDARD_RUN,
) -> DailyRun:
    """Write the three daily tables, the audit document, the check results and finally the publish decision.

    If the input is not ready, the run fails before writing anything. Failed quality checks only block
    publishing: the tables are still written because they are needed for debugging.

    :param as_of: the run timestamp, used to compute the age of input files and open cases.
    """
    raw_counters = checks.compute_raw_counters(extract.cases)
    case_row_count = raw_counters["raw_case_rows"]
    require_ready(extract, case_row_count, as_of, policy)
    if output.has(checks.DECISION_DOCUMENT):
        # Revoke the previous approval so that a run that fails midway does not leave its tables publishable.
        checks.write_decision(output, publish_allowed=False)

    with scratch_scope(output.spark):
        roster = get_latest_roster_entries(extract.roster, extract.order).select(
            "agent_id", "team", "manager"
        )
        roster = materialize(roster, "roster")
        cases = clean(
            extract.cases,
            roster,
            as_of,
            extract.order,
            options.across_formats,
            options.cap_seconds,
        )
        cleaned = _write_cases(
            cases.drop(*extract.added), output, options.partition_by_day
        )
        facts = build_facts(
            with_report_date(cleaned.select(*CASE_FILE.columns, *CLEANING_COLUMNS))
        )
        (site_days, case_counters), agent_days = run_in_parallel(
            output.spark,
            lambda: _write_snapshot(facts, output),
            lambda: output.write_table(
                AGENT_PRODUCTIVITY, agent_productivity(filter_dated(facts), roster)
            ),
        )
    # Always refresh an existing CSV export so that it stays consistent with the tables.
    if options.with_csv or output.has(f"{CLEANED_CASES}.csv"):
        for table_name, df in (
            (CLEANED_CASES, cleaned),
            (SNAPSHOT, site_days),
            (AGENT_PRODUCTIVITY, agent_days),
        ):
            export_csv(output, table_name, df)

    counters = checks.compute_run_counters(raw_counters, case_counters)
    check_results = checks.evaluate_checks(counters, extract.arrival)
    publish_allowed = checks.can_publish(check_results)
    output.write_document(
        checks.AUDIT_DOCUMENT,
        checks.build_audit_document(counters, extract.arrival, as_of),
    )
    checks.write_checks(output, check_results)
    checks.write_decision(output, publish_allowed)
    looks_partial = extract.arrival.shortfall(case_row_count) is not None
    return DailyRun(
        cleaned, site_days, agent_days, check_results, looks_partial, publish_allowed
    )


def _write_cases(
    cases: DataFrame, output: OutputFolder, partition_by_day: bool
) -> DataFrame:
    if not partition_by_day:
        return output.write_table(CLEANED_CASES, cases)
    cases_with_date = cases.withColumn("created_date", to_date("created_ts"))
    return output.write_table(
        CLEANED_CASES, cases_with_date, partition_by="created_date"
    )


def _write_snapshot(
    facts: DataFrame, output: OutputFolder
) -> tuple[DataFrame, checks.Counters]:
    """Write the snapshot and compute the case counters from one shared aggregate."""
    aggregates = materialize(checks.site_day_findings(facts), "site_day_findings")
    return run_in_parallel(
        output.spark,
        lambda: output.write_table(
            SNAPSHOT, build_snapshot_from_aggregates(filter_dated(aggregates))
        ),
        lambda: checks.compute_case_counters(aggregates).first().asDict(),
    )


def run_daily_on_inbox(
    inbox: DataFrame,
    output: OutputFolder,
    as_of: datetime,
    policy: ReadinessPolicy = WARN_POLICY,
    options: RunOptions = STANDARD_RUN,
) -> DailyRun:
    """Run the daily job on inbox CSV files. Rejected files are recorded first, as they often explain a failure."""
    rejected_files = refused_files(inbox, CASE_FILE).unionByName(
        refused_files(inbox, ROSTER_FILE)
    )
    with scratch_scope(output.spark):
        extract, _ = run_in_parallel(
            output.spark,
            lambda: read_inbox_extract(inbox),
            lambda: output.write_table(REJECTED_FILES, rejected_files),
        )
        return run_daily(extract, output, as_of, policy, options)


def daily_kpi_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    policy: ReadinessPolicy = WARN_POLICY,
) -> DataFrame:
    """Run the full daily job on the warehouse tables and return the snapshot with the publish decision."""
    run = run_daily(
        read_warehouse_extract(Warehouse(spark, data_dir)),
        OutputFolder.at(spark, output_dir),
        as_of,
        policy,
    )
    return run.snapshot.withColumn("publish_allowed", lit(run.publish_allowed))


def daily_run_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = INBOX_AS_OF,
) -> DataFrame:
    """Run the full daily job on the inbox CSV files and return agent productivity with the run's status flags."""
    inbox = Warehouse(spark, data_dir).table("inbox_files")
    run = run_daily_on_inbox(inbox, OutputFolder.at(spark, output_dir), as_of)
    status_flags = {
        "low_volume_warning": lit(run.looks_partial),
        "publish_allowed": lit(run.publish_allowed),
    }
    return run.agent_productivity.withColumns(status_flags)

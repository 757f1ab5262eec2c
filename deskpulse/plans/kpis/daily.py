"""The daily run's three output tables: cleaned cases, the site-day snapshot and agent-day productivity."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deskpulse.functions.ratios import RoundingMode, rounded_mean, rounded_percent
from deskpulse.functions.segments import classify_ratio
from deskpulse.model.cases import CLEANING_COLUMNS, clean
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.model.roster import with_agent_attributes
from deskpulse.policy import AS_OF, BACKLOG_THRESHOLDS, SLA_THRESHOLDS
from deskpulse.sources.schemas import CASE_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import scratch_scope

CLEANED_CASES = "cases_cleaned"
SNAPSHOT = "site_day_snapshot"
AGENT_PRODUCTIVITY = "agent_day_productivity"

# Sort keys for each table's CSV export.
EXPORT_ORDER = {
    CLEANED_CASES: ("created_ts", "case_id", "created_at"),
    SNAPSHOT: ("created_date", "site_code"),
    AGENT_PRODUCTIVITY: ("created_date", "agent_id"),
}

SNAPSHOT_SCHEMA = """created_date DATE, site_code STRING, total_cases BIGINT, p1_case_mix_pct DOUBLE,
    sla_breach_pct DOUBLE, sla_status STRING, avg_handle_seconds DOUBLE, avg_first_response_seconds DOUBLE,
    open_cases BIGINT, open_case_pct DOUBLE, backlog_status STRING"""

# Case columns the snapshot needs in addition to the date and handle time.
SNAPSHOT_INPUT_COLUMNS = (
    "site_code",
    "priority",
    "first_response_seconds",
    "is_open_case",
    "sla_breached",
)


def snapshot_metric_columns() -> dict[str, Column]:
    """Return the snapshot's percentage and status columns for site-day aggregates. Statuses use unrounded ratios."""
    return {
        "p1_case_mix_pct": rounded_percent(
            "p1_cases", "total_cases", RoundingMode.TO_EVEN
        ),
        "sla_breach_pct": rounded_percent(
            "breach_flag_sum", "total_cases", RoundingMode.TO_EVEN
        ),
        "sla_status": classify_ratio("breach_flag_sum", "total_cases", SLA_THRESHOLDS),
        "open_case_pct": rounded_percent(
            "open_cases", "total_cases", RoundingMode.TO_EVEN
        ),
        "backlog_status": classify_ratio(
            "open_cases", "total_cases", BACKLOG_THRESHOLDS
        ),
    }


def snapshot(facts: DataFrame) -> DataFrame:
    """Compute volume, P1 mix, SLA breaches, mean handle and response times, and open cases per day and site."""
    return build_snapshot_from_aggregates(aggregate_measures(facts, *SITE_DAY))


def build_snapshot_from_aggregates(site_days: DataFrame, *group_keys: str) -> DataFrame:
    """Build the snapshot from measures already aggregated by ``group_keys``, day and site."""
    return site_days.withColumns(snapshot_metric_columns()).select(
        *group_keys,
        col("report_date").alias("created_date"),
        "site_code",
        "total_cases",
        "p1_case_mix_pct",
        "sla_breach_pct",
        "sla_status",
        rounded_mean("handle_sum", "handle_count", RoundingMode.TO_EVEN).alias(
            "avg_handle_seconds"
        ),
        rounded_mean("response_sum", "response_count", RoundingMode.TO_EVEN).alias(
            "avg_first_response_seconds"
        ),
        "open_cases",
        "open_case_pct",
        "backlog_status",
    )


def agent_productivity(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute handled cases, mean capped handle time and breach rate per day and agent, across all sites."""
    agent_days = with_agent_attributes(
        aggregate_measures(facts, "report_date", "agent_id"), roster, "team", "manager"
    )
    return agent_days.withColumnsRenamed(
        {"report_date": "created_date", "total_cases": "handled_cases"}
    ).select(
        "created_date",
        "agent_id",
        "team",
        "manager",
        "handled_cases",
        rounded_mean("handle_sum", "handle_count", RoundingMode.TO_EVEN).alias(
            "avg_handle_seconds"
        ),
        rounded_percent("breach_flag_sum", "handled_cases", RoundingMode.TO_EVEN).alias(
            "sla_breach_pct"
        ),
    )


def export_csv(output: OutputFolder, table_name: str, df: DataFrame) -> str:
    """Export a daily table as sorted CSV, overwriting its previous export, and return the path."""
    return output.write_csv(f"{table_name}.csv", df, EXPORT_ORDER[table_name])


def clean_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Deduplicate cases, parse timestamps, cap outliers, add team and manager, and write the cleaned table."""
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    with scratch_scope(spark):
        cleaned = clean(
            warehouse.table_as_delivered("cases_raw"), warehouse.roster(), as_of
        )
        return output.write_table(CLEANED_CASES, cleaned).select(
            "row_id", *CASE_FILE.columns, *CLEANING_COLUMNS
        )


def site_day_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's site-day snapshot, including SLA and backlog statuses."""
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    with scratch_scope(spark):
        return output.write_table(
            SNAPSHOT, snapshot(warehouse.capped_facts(*SNAPSHOT_INPUT_COLUMNS))
        )


def agent_day_productivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily agent productivity, including team and manager, as Parquet and as sorted CSV."""
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    with scratch_scope(spark):
        productivity = agent_productivity(
            warehouse.capped_facts("sla_breached", "agent_id"), warehouse.roster()
        )
        written = output.write_table(AGENT_PRODUCTIVITY, productivity)
    export_csv(output, AGENT_PRODUCTIVITY, written)
    return written

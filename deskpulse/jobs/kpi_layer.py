"""The KPI layer: the enriched cases and the five KPI tables, refreshed together from one input."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from deskpulse.errors import InconsistentTotalsError
from deskpulse.jobs.agent_dimension import agent_dimension
from deskpulse.model.facts import SITE_DAY, build_dated_facts, aggregate_measures
from deskpulse.plans.kpis.backlog import backlog_risk
from deskpulse.plans.kpis.complexity import complexity_mix
from deskpulse.plans.kpis.enrichment import enrich, materialize_dimensions
from deskpulse.plans.kpis.productivity import compute_productivity_rank
from deskpulse.plans.kpis.response import first_response_trend
from deskpulse.plans.kpis.sla import sla_breach
from deskpulse.plans.quality.thresholds import audit_threshold_ranges
from deskpulse.policy import AS_OF
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope

ENRICHED_CASES = "case_enriched"
OVERLAPPING_THRESHOLDS = "overlapping_thresholds"
REPEATED_ROSTER_IDS = "repeated_roster_ids"
SUMMARY = "kpi_summary"

_SEGMENT_KEYS = (
    *SITE_DAY,
    "priority",
    "priority_segment",
    "channel_segment",
    "case_complexity",
)
_SEGMENT_MEASURES = (
    "total_cases",
    "breached_cases",
    "open_cases",
    "response_count",
    "response_sum",
)

# KPI table -> SQL expressions for a row's case count and for whether the row is flagged for action.
_SUMMARY_EXPRESSIONS = {
    "kpi_sla_breach": ("total_cases", "sla_status = 'red'"),
    "kpi_first_response_trend": ("NULL", "frt_signal = 'alert'"),
    "kpi_backlog_risk": ("total_cases", "backlog_status = 'red'"),
    "kpi_productivity_rank": ("handled_cases", "NULL"),
    "kpi_complexity_mix": ("case_count", "NULL"),
}


def refresh_kpi_layer(
    cleaned: DataFrame,
    raw_roster: DataFrame,
    thresholds: DataFrame,
    output: OutputFolder,
) -> DataFrame:
    """Write the layer's tables, register each as a temp view of the same name, and return a summary per KPI and day.

    Two audit tables list overlapping threshold ranges and duplicate roster ids. Neither causes join
    fan-out here, but both would in a query that joins the raw dimensions.

    The enriched cases are scanned twice: for agent productivity, and for an aggregate shared by all other tables.
    """
    spark = output.spark

    def write_views(plans: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return dict(
            zip(
                plans,
                run_in_parallel(
                    spark,
                    *[partial(_write_view, output, *plan) for plan in plans.items()],
                ),
            )
        )

    def write_agent_tables() -> dict[str, DataFrame]:
        duplicates = agent_dimension(raw_roster).filter("roster_rows > 1")
        return write_views(
            {
                "kpi_productivity_rank": compute_productivity_rank(facts, roster),
                REPEATED_ROSTER_IDS: duplicates,
            }
        )

    def write_segment_tables() -> dict[str, DataFrame]:
        segments = materialize(
            aggregate_measures(
                facts.select(*_SEGMENT_KEYS, *_SEGMENT_MEASURES), *_SEGMENT_KEYS
            ),
            "segment_days",
        )
        plans = {
            "kpi_sla_breach": sla_breach(segments, periods),
            "kpi_first_response_trend": first_response_trend(segments),
            "kpi_backlog_risk": backlog_risk(segments),
            "kpi_complexity_mix": complexity_mix(segments),
            OVERLAPPING_THRESHOLDS: audit_threshold_ranges(thresholds, segments).filter(
                "overlapping_pairs > 0"
            ),
        }
        return write_views(plans)

    with scratch_scope(spark):
        roster, periods = materialize_dimensions(raw_roster, thresholds)
        facts = build_dated_facts(
            _write_view(output, ENRICHED_CASES, enrich(cleaned, roster, periods))
        )
        agent_tables, segment_tables = run_in_parallel(
            spark, write_agent_tables, write_segment_tables
        )
    summary = output.write_table(SUMMARY, summarize(agent_tables | segment_tables))
    require_equal_totals(summary)
    return summary


def _write_view(output: OutputFolder, name: str, rows: DataFrame) -> DataFrame:
    table = output.write_table(name, rows)
    table.createOrReplaceTempView(name)
    return table


def summarize(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, cases and flagged (red or alert) rows per KPI table and day."""
    projections = [
        tables[name].selectExpr(
            f"'{name}' AS kpi_table",
            "report_date",
            f"BIGINT({count_expr}) AS cases",
            f"BIGINT({flag_expr}) AS flagged",
        )
        for name, (count_expr, flag_expr) in _SUMMARY_EXPRESSIONS.items()
    ]
    return (
        reduce(DataFrame.unionByName, projections)
        .groupBy("kpi_table", "report_date")
        .agg(
            count("*").alias("row_count"),
            F.sum("cases").alias("case_total"),
            F.sum("flagged").alias("flagged_rows"),
        )
    )


def require_equal_totals(summary: DataFrame) -> None:
    """Raise ``InconsistentTotalsError`` unless daily totals match across all tables that count cases."""
    expected_table_count = sum(
        count_expr != "NULL" for count_expr, _ in _SUMMARY_EXPRESSIONS.values()
    )
    totals_match = expr(
        f"count(case_total) = {expected_table_count} AND min(case_total) = max(case_total)"
    )
    if (
        mismatch := summary.groupBy("report_date")
        .agg(totals_match.alias("agree"))
        .filter("NOT agree")
        .first()
    ):
        raise InconsistentTotalsError(
            f"The KPI tables disagree on the number of cases of {mismatch.report_date}"
        )


def kpi_layer_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write the enriched cases and all five KPI tables, and return their row and case counts per day."""
    warehouse = Warehouse(spark, data_dir)
    output = OutputFolder.at(spark, output_dir)
    raw_roster, thresholds = map(warehouse.table, ("agents_raw", "sla_thresholds"))
    with scratch_scope(spark):
        return refresh_kpi_layer(
            warehouse.cleaned_cases(as_of), raw_roster, thresholds, output
        )

"""The cleaned model and the five KPIs as SQL views, for analysts who write their own queries."""

import re
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskpulse.model.cases import clean
from deskpulse.operators.joins import with_lookup_join_hint
from deskpulse.plans.kpis.enrichment import materialize_dimensions
from deskpulse.policy import AS_OF
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

# Reports written as Spark SQL queries on the views, to read, run or adapt. Each file is named after its report.
KPI_SQL_FOLDER = Path(__file__).with_name("spark_sql")

KPI_NAMES = (
    "kpi_sla_breach",
    "kpi_first_response_trend",
    "kpi_backlog_risk",
    "kpi_productivity_rank",
    "kpi_complexity_mix",
)

# The columns of ``case_enriched`` that the five KPIs read.
_KPI_INPUT_COLUMNS = (
    "created_ts",
    "site_code",
    "issue_type",
    "priority",
    "first_response_seconds",
    "handle_seconds_capped",
    "sla_breached",
    "is_open_case",
    "agent_id",
    "team",
    "priority_segment",
    "channel_segment",
    "tenure_segment",
)


def read_packaged_sql(name: str) -> str:
    """Read a report's Spark SQL query from ``KPI_SQL_FOLDER``."""
    return (KPI_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def build_model_views(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Build views for the cleaned cases (``fact_cases_raw``), dimensions, their join (``case_enriched``) and KPIs.

    Agents are unique by ID and threshold ranges don't overlap, so plain joins never fan out.
    The joined columns the KPIs read are materialized, so a query on several KPIs doesn't repeat the join.
    Other columns, such as the IDs, are joined only when a query selects them.
    """
    spark = warehouse.spark
    raw_cases, raw_roster, thresholds = map(
        warehouse.table, ("cases_raw", "agents_raw", "sla_thresholds")
    )
    roster, periods = materialize_dimensions(raw_roster, thresholds)
    threshold_ranges = periods.withColumnsRenamed(
        {"first_day": "effective_start_dt", "last_day": "effective_end_dt"}
    )
    cases = clean(raw_cases, roster, as_of)
    views = {
        "fact_cases_raw": cases,
        "dim_agents": roster.drop("row_id"),
        "dim_site_sla_thresholds": threshold_ranges,
        "case_enriched": _build_enriched_view(cases, roster, threshold_ranges),
    }
    kpi_inputs = views | {
        "case_enriched": materialize(
            views["case_enriched"].select(*_KPI_INPUT_COLUMNS), "kpi_inputs"
        )
    }
    return views | {
        name: _query_with_views(spark, read_packaged_sql(name), kpi_inputs)
        for name in KPI_NAMES
    }


def _build_enriched_view(
    cases: DataFrame, roster: DataFrame, threshold_ranges: DataFrame
) -> DataFrame:
    tables = {
        "fact_cases_raw": cases,
        "dim_agents": with_lookup_join_hint(roster.select("agent_id", "tenure_months")),
        "dim_site_sla_thresholds": with_lookup_join_hint(
            threshold_ranges.drop("warn_limit", "bad_limit")
        ),
    }
    # Replace table names with DataFrame placeholders, since join hints don't propagate out of a CTE.
    statement = re.sub(
        rf"\b({'|'.join(tables)})\b", r"{\1}", read_packaged_sql("enrich_cases")
    )
    return cases.sparkSession.sql(statement, **tables)


def register_model_views(warehouse: Warehouse, as_of: datetime) -> None:
    """Register the results of ``build_model_views`` as temporary views in the session."""
    for name, df in build_model_views(warehouse, as_of).items():
        df.createOrReplaceTempView(name)


def query_model(warehouse: Warehouse, query: str, as_of: datetime = AS_OF) -> DataFrame:
    """Run a SQL query against the views from ``build_model_views`` without modifying the session's own views."""
    return _query_with_views(
        warehouse.spark, query, build_model_views(warehouse, as_of)
    )


def _query_with_views(
    spark: SparkSession, query: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    escaped_query = query.rstrip("; \t\r\n").replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **views)


def sql_kpi_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report each site's weekly count of red and alert days and its top agent, using SQL on the five KPI views."""
    return query_model(
        Warehouse(spark, data_dir), read_packaged_sql("sql_kpi_scorecard"), as_of
    )

"""Dashboard-ready views that keep KPI logic out of the BI tool."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from deskpulse.functions.ratios import mean, percent
from deskpulse.functions.segments import CHANNEL_SEGMENTS, SIGNALS, max_severity_level
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.plans.kpis.daily import snapshot_metric_columns
from deskpulse.plans.kpis.response import with_response_trend
from deskpulse.sources.warehouse import Warehouse

DRILLDOWN_HIERARCHY = ("week_start", "site_code", "channel_segment", "priority_segment")


def compute_site_day_signals(facts: DataFrame) -> DataFrame:
    """Compute snapshot metrics, the most severe ``frt_signal`` and the ``alert_segments`` per day and site.

    Each site has at most three aggregated rows per day, so a single repartition by site covers the trend
    window, the site-day aggregation and any downstream comparison between days.
    """
    segment_days = with_response_trend(
        aggregate_measures(facts, *SITE_DAY, "channel_segment").repartition("site_code")
    )
    alert_segments_sql = ", ".join(
        f"IF(bool_or(channel_segment = '{name}' AND frt_signal = 'alert'), '{name}', NULL)"
        for name in CHANNEL_SEGMENTS
    )
    site_days = aggregate_measures(
        segment_days,
        *SITE_DAY,
        frt_signal=max_severity_level("frt_signal", SIGNALS),
        alert_segments=expr(f"array_compact(array({alert_segments_sql}))"),
    )
    return site_days.withColumns(snapshot_metric_columns())


def build_overview_panel(facts: DataFrame) -> DataFrame:
    """Return SLA status, backlog status, the most severe first response signal and P1 mix per day and site."""
    return compute_site_day_signals(facts).select(
        *SITE_DAY,
        "total_cases",
        "sla_status",
        "backlog_status",
        "frt_signal",
        "p1_case_mix_pct",
    )


def compute_drilldown_totals(facts: DataFrame) -> DataFrame:
    """Roll up totals along ``DRILLDOWN_HIERARCHY``. ``depth`` distinguishes subtotals from rows with no site."""
    measures = (
        "total_cases",
        "breached_cases",
        "open_cases",
        "response_sum",
        "response_count",
    )
    rolled_up = (
        aggregate_measures(facts, *DRILLDOWN_HIERARCHY)
        .rollup(*DRILLDOWN_HIERARCHY)
        .agg(
            expr(f"{len(DRILLDOWN_HIERARCHY)} - bit_count(grouping_id()) AS depth"),
            *[F.sum(measure).alias(measure) for measure in measures],
        )
    )
    return rolled_up.select(
        "depth",
        *DRILLDOWN_HIERARCHY,
        "total_cases",
        "breached_cases",
        "open_cases",
        percent("breached_cases", "total_cases").alias("sla_breach_pct"),
        percent("open_cases", "total_cases").alias("open_case_pct"),
        mean("response_sum", "response_count").alias("avg_first_response_seconds"),
    )


def manager_first_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the site manager overview: SLA, backlog, first response signal and P1 mix per site and day."""
    return build_overview_panel(Warehouse(spark, data_dir).facts())


def dashboard_drilldown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly KPI totals with subtotals at every drill-down level, computed from the underlying counts."""
    return compute_drilldown_totals(Warehouse(spark, data_dir).facts())

"""Alerts on the complexity mix, and on rank changes that the mix doesn't explain."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.ratios import RoundingMode, rounded_percent
from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.operators.joins import null_safe_join
from deskpulse.operators.ranking import dense_rank_by_count
from deskpulse.operators.series import with_lagged_values
from deskpulse.plans.kpis.productivity import PEER_GROUP, agent_loads
from deskpulse.policy import UNASSIGNED_AGENT
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize


def _compute_complex_shares(facts: DataFrame) -> DataFrame:
    """Compute each site-day's rounded ``complex_pct``, as a decimal so that comparisons are exact."""
    complex_pct = rounded_percent(
        "complex_cases", "total_cases", RoundingMode.AWAY_FROM_ZERO, "DECIMAL(5, 2)"
    )
    return aggregate_measures(facts, *SITE_DAY).select(
        *SITE_DAY, "total_cases", "complex_cases", complex_pct.alias("complex_pct")
    )


def find_sustained_complex_share(
    facts: DataFrame, threshold_pct: float = 35
) -> DataFrame:
    """Return the site-days whose complex share exceeds ``threshold_pct`` on both that and the previous calendar day."""
    high_complexity_days = (
        _compute_complex_shares(facts)
        .filter(f"complex_pct > {threshold_pct:f}")
        .selectExpr(
            *SITE_DAY,
            "total_cases",
            "complex_cases",
            "DOUBLE(complex_pct) AS complex_pct",
        )
    )
    with_previous = with_lagged_values(
        high_complexity_days, ["site_code"], {"previous_complex_pct": "complex_pct"}
    )
    return with_previous.filter("previous_complex_pct IS NOT NULL")


def find_rank_drops(
    facts: DataFrame, roster: DataFrame, min_drop: int = 2, max_mix_change: float = 5
) -> DataFrame:
    """Return agents who dropped at least ``min_drop`` ranks since their previous active day at the site.

    A drop counts only if the site's complex share changed by at most ``max_mix_change`` points between
    the two days. The unassigned bucket is included in the ranking but excluded from the output.
    """
    loads = agent_loads(facts, roster).select(
        *PEER_GROUP, "agent_id", "total_cases", "complex_cases"
    )
    loads = materialize(loads, "agent_loads")
    ranked = dense_rank_by_count(loads, PEER_GROUP, "total_cases", "current_rank")
    agent_days = null_safe_join(
        ranked.filter(f"agent_id != '{UNASSIGNED_AGENT}'"),
        _compute_complex_shares(loads).select(*SITE_DAY, "complex_pct"),
        SITE_DAY,
    )
    lag_cols = {
        "previous_date": "report_date",
        "previous_rank": "current_rank",
        "previous_pct": "complex_pct",
    }
    return (
        with_lagged_values(agent_days, ["site_code", "agent_id"], lag_cols, days=None)
        .filter(f"current_rank - previous_rank >= {min_drop:d}")
        .filter(f"abs(complex_pct - previous_pct) <= {max_mix_change:f}")
        .selectExpr(
            *SITE_DAY,
            "agent_id",
            "team",
            "previous_date",
            "previous_rank",
            "current_rank",
            "DOUBLE(previous_pct) AS previous_complex_pct",
            "DOUBLE(complex_pct) AS complex_pct",
        )
    )


def alert_complex_share_sustained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sites with over 35% complex cases for a second consecutive day. Action: add senior coverage."""
    return find_sustained_complex_share(Warehouse(spark, data_dir).facts())


def alert_rank_drop(
    spark: SparkSession, data_dir: str, min_drop: int = 2, max_mix_change: float = 5
) -> DataFrame:
    """Report agents whose rank fell sharply while the site's complexity mix was stable. Action: review routing."""
    warehouse = Warehouse(spark, data_dir)
    return find_rank_drops(
        warehouse.facts(), warehouse.roster(), min_drop, max_mix_change
    )

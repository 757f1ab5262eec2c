"""Playbook worklist that assigns an owner, action and response time to each triggered alert."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskpulse.model.facts import SITE_DAY, aggregate_measures
from deskpulse.plans.alerts.backlog import find_red_backlog
from deskpulse.plans.alerts.response import find_slow_realtime_response
from deskpulse.plans.alerts.sla import critical_red, sustained_status
from deskpulse.plans.alerts.workload import (
    find_rank_drops,
    find_sustained_complex_share,
)
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize


class PlaybookEntry(NamedTuple):
    """The owner, action and response time for a trigger."""

    owner: str
    action: str
    respond_within_hours: int


PLAYBOOK = {
    "slow_response": PlaybookEntry("team_manager", "triage_realtime_queue", 2),
    "sla_at_risk": PlaybookEntry("site_manager", "reallocate_staff", 4),
    "backlog_red": PlaybookEntry("workforce_planner", "add_overtime", 12),
    "complex_share": PlaybookEntry("program_manager", "add_senior_coverage", 12),
    "rank_drop": PlaybookEntry("team_manager", "review_routing", 24),
}


def build_worklist(
    facts: DataFrame, roster: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Return one row per day, site, trigger and ``subject`` (the affected queue, case category or agent).

    The SLA is at risk when a site's P1 cases are red, or yellow for the second consecutive day.
    """
    queue_keys = (*SITE_DAY, "priority", "channel_segment")
    measures = (
        "total_cases",
        "complex_cases",
        "open_cases",
        "breached_cases",
        "response_count",
        "response_sum",
    )
    cases = materialize(
        facts.select(*queue_keys, "agent_id", *measures), "playbook_cases"
    )
    queue_days = materialize(aggregate_measures(cases, *queue_keys), "queue_days")
    sla_alerts = [
        alert_fn(queue_days, thresholds).select(*SITE_DAY)
        for alert_fn in (critical_red, sustained_status)
    ]
    alerts_by_trigger = {
        "slow_response": (find_slow_realtime_response(queue_days), lit("realtime")),
        "sla_at_risk": (
            reduce(DataFrame.union, sla_alerts).distinct(),
            lit("critical"),
        ),
        "backlog_red": (
            find_red_backlog(queue_days, "channel_segment"),
            col("channel_segment"),
        ),
        "complex_share": (find_sustained_complex_share(queue_days), lit("complex")),
        "rank_drop": (find_rank_drops(cases, roster), col("agent_id")),
    }
    action_dfs = [
        alerts.select(
            *SITE_DAY,
            lit(trigger).alias("trigger"),
            subject.alias("subject"),
            *[
                lit(value).alias(field)
                for field, value in PLAYBOOK[trigger]._asdict().items()
            ],
        )
        for trigger, (alerts, subject) in alerts_by_trigger.items()
    ]
    return reduce(DataFrame.unionByName, action_dfs)


def playbook_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all playbook actions per site and day, each with its owner and response time."""
    warehouse = Warehouse(spark, data_dir)
    return build_worklist(
        warehouse.facts(), warehouse.roster(), warehouse.table("sla_thresholds")
    )

"""Scheduled agent shifts by site and date."""

from pyspark.sql import DataFrame

from deskpulse.model.roster import IS_NAMED_AGENT
from deskpulse.operators.dedupe import keep_last_per_key

MINUTES_PER_DAY = 1440


def get_scheduled_shifts(schedule: DataFrame) -> DataFrame:
    """Return each named agent's latest revision per ``work_date``, if it has a site and lasts from a minute to a day.

    A latest revision that fails these checks cancels the shift, regardless of earlier revisions.
    """
    latest_revisions = keep_last_per_key(
        schedule.filter(IS_NAMED_AGENT), ["agent_id", "work_date"], ["schedule_id"]
    )
    return latest_revisions.filter(
        f"site_code != '' AND scheduled_minutes BETWEEN 1 AND {MINUTES_PER_DAY}"
    )

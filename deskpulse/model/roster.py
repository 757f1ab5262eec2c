"""The agent roster: current entries and version history (SCD Type 2) for each agent."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from deskpulse.functions.text import fill_blank, parse_long
from deskpulse.operators.dedupe import keep_last_per_key
from deskpulse.operators.joins import with_lookup_join_hint, null_safe_join
from deskpulse.policy import UNASSIGNED_AGENT, UNKNOWN

# Defaults for missing roster values. They always apply to the unassigned placeholder agent.
AGENT_DEFAULTS = {
    "team": UNKNOWN,
    "shift": UNKNOWN,
    "manager": UNKNOWN,
    "tenure_months": 0,
}

IS_NAMED_AGENT = f"agent_id NOT IN ('', '{UNASSIGNED_AGENT}')"

# A change in any of these starts a new version of an agent. Tenure is excluded because it simply grows over time.
VERSIONED_ATTRIBUTES = ("team", "shift", "manager")


def parse_roster(df: DataFrame) -> DataFrame:
    """Parse tenure as a number and replace blank or unparseable roster values with defaults."""
    exprs = {column: fill_blank(column, UNKNOWN) for column in VERSIONED_ATTRIBUTES}
    tenure = coalesce(parse_long("tenure_months"), lit(AGENT_DEFAULTS["tenure_months"]))
    return df.withColumns({**exprs, "tenure_months": tenure})


def get_latest_roster_entries(
    df: DataFrame, order: Sequence[str] = ("row_id",), within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest parsed roster row for each named agent. ``within`` separates exports that are stored together."""
    return parse_roster(
        keep_last_per_key(df.filter(IS_NAMED_AGENT), [*within, "agent_id"], order)
    )


def with_agent_attributes(
    df: DataFrame, roster: DataFrame, *attributes: str
) -> DataFrame:
    """Join roster attributes on ``agent_id``. Unmatched agents keep their id and get the defaults."""
    joined = null_safe_join(
        df, with_lookup_join_hint(roster.select("agent_id", *attributes)), ["agent_id"]
    )
    return joined.fillna(
        {attribute: AGENT_DEFAULTS[attribute] for attribute in attributes}
    )


def with_attributes_as_of(
    df: DataFrame, exports: DataFrame, *attributes: str
) -> DataFrame:
    """Join attributes from the agent's latest entry as of each row's ``report_date``, falling back to the defaults."""
    is_effective = (
        "valid_from <= report_date AND (is_current OR report_date <= valid_to)"
    )
    joined = null_safe_join(
        df, agent_versions(exports, attributes), ["agent_id"], also=is_effective
    )
    return joined.select(*df.columns, *attributes).fillna(
        {name: AGENT_DEFAULTS[name] for name in attributes}
    )


def agent_versions(
    exports: DataFrame, attributes: Sequence[str] = VERSIONED_ATTRIBUTES
) -> DataFrame:
    """Collapse roster snapshots per ``export_date`` into SCD Type 2 versions with contiguous validity ranges.

    A version starts whenever ``attributes`` differ from the agent's previous export, and the latest
    one is open-ended. Each window partition holds only one row per export.
    """
    agent_window = Window.partitionBy("agent_id").orderBy("export_date")
    values = struct(*attributes)
    changes = exports.withColumn(
        "unchanged", values.eqNullSafe(lag(values).over(agent_window))
    ).filter("NOT unchanged")
    return changes.select(
        "agent_id",
        row_number().over(agent_window).alias("version_no"),
        *attributes,
        col("export_date").alias("valid_from"),
        date_sub(lead("export_date").over(agent_window), 1).alias("valid_to"),
    ).withColumn("is_current", expr("valid_to IS NULL"))

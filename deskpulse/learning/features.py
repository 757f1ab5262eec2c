"""Feature engineering helpers shared across models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from deskpulse.functions.segments import tenure_segment
from deskpulse.operators.joins import null_safe_join
from deskpulse.policy import UNKNOWN


def log_seconds(seconds_sql: str) -> str:
    """Return SQL that log-transforms a duration so delays are additive. Negatives are clipped to 0; nulls stay null."""
    return f"log1p(IF({seconds_sql} < 0, 0, {seconds_sql}))"


def encode_category(column: str, encodings: Mapping[str, float]) -> str:
    """Return SQL that maps a low-cardinality column to its learned encodings, or null for unseen categories."""
    decode_args = ", ".join(
        f"'{category}', {value}D" for category, value in encodings.items()
    )
    return f"decode({column}, {decode_args})" if encodings else "DOUBLE(NULL)"


def with_experience(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Add the agent's tenure segment as ``experience``.

    The KPIs treat agents missing from the roster as new hires. They perform differently, so here they are unknown.
    """
    agent_experience = roster.select("agent_id", tenure_segment().alias("experience"))
    return null_safe_join(facts, agent_experience, ["agent_id"]).withColumn(
        "experience", coalesce("experience", lit(UNKNOWN))
    )

"""Null-safe joins and join hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    also: str | None = None,
) -> DataFrame:
    """Equi-join with null keys matching each other, keeping one copy of each join key.

    ``also`` is an additional SQL join condition, such as a date range.

    Neither side gets a broadcast hint, because rosters, thresholds and delivery logs all grow with
    the business. Spark broadcasts a side that is under ``spark.sql.autoBroadcastJoinThreshold``.
    Above it, null-safe keys put a shuffle directly below the join on both sides, which is the plan
    shape adaptive query execution needs to split a skewed key across tasks.
    """
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [f"{key} <=> {alias}" for key, alias in right_aliases.items()] + (
        [f"({also})"] if also else []
    )
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def with_lookup_join_hint(dimension: DataFrame) -> DataFrame:
    """Hint a lookup table with few rows per key so that joining it never sorts the other side.

    A table small enough to broadcast is returned unchanged. A larger one gets a shuffle hash hint: each
    task holds only its own partition and streams the other side instead of buffering and spilling it.
    """
    size_bytes = dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_broadcast = (
        size_bytes <= dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return dimension if is_broadcast else dimension.hint("shuffle_hash")


def semi_join(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``scope``, using all of its columns as join keys."""
    return null_safe_join(df, scope, scope.columns, "semi")

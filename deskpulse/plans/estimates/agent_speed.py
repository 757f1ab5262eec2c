"""Agent handle times adjusted for case mix.

The model is ``log(handle) = m[case type] + a[agent]``, fitted by least squares with a ridge
penalty on the agent effects. Given the mix effects ``m``, each agent's effect has a closed form.
Substituting it into the normal equations gives one linear system with a row per case type, so
the fit is exact, needs no iteration, and collects only a 9 x 9 matrix to the driver.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, ln

from deskpulse.functions.segments import CHANNEL_SEGMENTS, COMPLEXITIES
from deskpulse.model.roster import IS_NAMED_AGENT
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

_CASE_TYPES = tuple(product(CHANNEL_SEGMENTS, COMPLEXITIES))


def _build_agent_profiles(capped_facts: DataFrame) -> DataFrame:
    """Compute each agent's count and sum of log handle times, in total and as arrays indexed by case type."""
    type_predicates = [
        f"channel_segment = '{segment}' AND case_complexity = '{complexity}'"
        for segment, complexity in _CASE_TYPES
    ]
    return (
        capped_facts.filter(IS_NAMED_AGENT)
        .withColumn("y", ln("handle_seconds_capped"))
        .groupBy("agent_id")
        .agg(
            count("y").alias("measured_cases"),
            F.sum("y").alias("y_total"),
            expr(
                f"array({', '.join(f'count(IF({predicate}, y, NULL))' for predicate in type_predicates)}) AS counts"
            ),
            expr(
                f"array({', '.join(f'sum(IF({predicate}, coalesce(y, 0), 0))' for predicate in type_predicates)}) AS y_sums"
            ),
        )
        .filter("measured_cases > 0")
    )


def _solve_mix_effects(profiles: DataFrame, ridge_penalty: float) -> list[float]:
    """Solve the normal equations for the mix effects. Unobserved case types get an effect of 0."""
    equations = (
        profiles.selectExpr("*", "posexplode(counts) AS (kind, kind_cases)")
        .filter("kind_cases > 0")
        .withColumn("pull", expr(f"kind_cases / (measured_cases + {ridge_penalty}D)"))
        .groupBy("kind")
        .agg(
            expr("sum(y_sums[kind] - pull * y_total)"),
            *[
                expr(f"sum(IF(kind = {k}, kind_cases, 0) - pull * counts[{k}])")
                for k in range(len(_CASE_TYPES))
            ],
        )
    )
    matrix = np.identity(len(_CASE_TYPES))
    targets = np.zeros(len(_CASE_TYPES))
    for type_index, target, *coefficients in equations.collect():
        matrix[type_index], targets[type_index] = coefficients, target
    return np.linalg.solve(matrix, targets).tolist()


def estimate_agent_time_factors(
    capped_facts: DataFrame, ridge_penalty: float = 10
) -> DataFrame:
    """Estimate each agent's geometric mean handle time and ``time_factor`` (above 1 if slower on the same mix).

    ``ridge_penalty`` acts as a pseudo-count of average cases, so small samples don't produce extreme factors.
    """
    if ridge_penalty <= 0:
        raise ValueError(
            f"the penalty must be positive for the solution to be unique, got {ridge_penalty}"
        )
    profiles = materialize(_build_agent_profiles(capped_facts), "agent_profiles")
    expected_total_sql = " + ".join(
        f"counts[{type_index}] * {effect}D"
        for type_index, effect in enumerate(_solve_mix_effects(profiles, ridge_penalty))
    )
    return profiles.selectExpr(
        "agent_id",
        "measured_cases",
        "exp(y_total / measured_cases) AS typical_handle_seconds",
        f"exp((y_total - ({expected_total_sql})) / (measured_cases + {ridge_penalty}D)) AS time_factor",
    )


def mix_adjusted_agent_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's handle time relative to peers, adjusted for channel and complexity mix."""
    facts = Warehouse(spark, data_dir).capped_facts(
        "channel", "issue_type", "priority", "agent_id"
    )
    return estimate_agent_time_factors(facts)

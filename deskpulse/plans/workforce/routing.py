"""Least-loaded routing of each site's open complex cases to its senior agents.

Assignments are computed without iterating over cases. The least-loaded seniors receive cases round-robin, in
ID order, until they reach the next load level, whose agents then join the rotation. Each such phase has a known
number of assignments, so a case's queue position determines its phase, its agent and that agent's load.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number

from deskpulse.functions.segments import SENIOR_MONTHS
from deskpulse.functions.times import timestamp_literal, to_naive_utc
from deskpulse.model.facts import build_dated_facts
from deskpulse.model.schedule import get_scheduled_shifts
from deskpulse.operators.joins import null_safe_join, semi_join
from deskpulse.operators.ranking import with_row_number
from deskpulse.policy import AS_OF
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

_PHASE_KEYS = ("site_code", "level")


def find_seniors_on_duty(
    shifts: DataFrame, roster: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the ``site_code`` and ``agent_id`` of senior agents with a shift on the ``as_of`` date."""
    scheduled_agents = shifts.filter(
        f"work_date = DATE '{to_naive_utc(as_of).date()}'"
    ).select("site_code", "agent_id")
    return semi_join(
        scheduled_agents,
        roster.filter(f"tenure_months >= {SENIOR_MONTHS}").select("agent_id"),
    )


def _build_assignment_phases(loads: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the round-robin phases needed to assign each site's pending cases.

    A phase has a starting load (``level``), an agent count (``seats``) and a count of prior assignments (``before``).
    A completed phase assigns at least one case per agent, so total ``seats`` never exceeds cases plus seniors.
    """
    cumulative_window = Window.partitionBy("site_code").orderBy("level")
    phases = (
        loads.groupBy("site_code", col("load").alias("level"))
        .count()
        .withColumn("seats", F.sum("count").over(cumulative_window))
        .select(
            *_PHASE_KEYS,
            "seats",
            (
                expr("level * seats")
                - expr("sum(level * count)").over(cumulative_window)
            ).alias("before"),
        )
    )
    return null_safe_join(
        phases,
        pending.groupBy("site_code").count(),
        ["site_code"],
        "semi",
        also="before < count",
    )


def route_complex_cases(open_cases: DataFrame, seniors: DataFrame) -> DataFrame:
    """Return the queue position and new assignee of each complex case not assigned to one of its site's ``seniors``.

    P1 cases are routed first, then the oldest. A senior's initial load counts their ``open_cases`` across all sites.
    ``to_agent_id`` and ``load_after`` are null at sites without seniors. Both inputs are read twice, so
    materialize them first.
    """
    open_case_counts = open_cases.groupBy("agent_id").agg(count("*").alias("load"))
    loads = null_safe_join(seniors, open_case_counts, ["agent_id"]).fillna(0, ["load"])
    pending = null_safe_join(
        open_cases.filter("case_complexity = 'complex'"),
        seniors,
        seniors.columns,
        "anti",
    ).selectExpr(
        "case_id",
        "site_code",
        "agent_id AS from_agent_id",
        "NOT priority <=> 'P1' AS can_wait",
        "DATE(created_ts) AS created_date",
        "created_ts",
    )
    loads, pending = run_in_parallel(
        seniors.sparkSession,
        lambda: materialize(loads, "senior_loads"),
        lambda: materialize(pending, "waiting_cases"),
    )
    phases = materialize(_build_assignment_phases(loads, pending), "routing_phases")
    slot_index = (
        row_number().over(Window.partitionBy(*_PHASE_KEYS).orderBy("agent_id")) - 1
    )
    agent_slots = null_safe_join(
        loads, phases, ["site_code"], "inner", also="load <= level"
    ).select(
        *_PHASE_KEYS,
        slot_index.cast("bigint").alias("seat"),
        col("agent_id").alias("to_agent_id"),
    )
    queue = with_row_number(
        pending,
        ["site_code"],
        ["can_wait", "created_date"],
        ["created_ts", "case_id"],
        "route_no",
    )
    phase_ranges = phases.withColumn(
        "last_turn",
        lead("before").over(Window.partitionBy("site_code").orderBy("level")),
    )
    in_phase = "before < route_no AND (last_turn IS NULL OR route_no <= last_turn)"
    case_phases = null_safe_join(
        queue, phase_ranges, ["site_code"], also=in_phase
    ).withColumn("turn", expr("route_no - before - 1"))
    return null_safe_join(
        case_phases.withColumn("seat", expr("turn % seats")),
        agent_slots,
        [*_PHASE_KEYS, "seat"],
    ).selectExpr(
        "case_id",
        "site_code",
        "route_no",
        "from_agent_id",
        "to_agent_id",
        "level + turn DIV seats + 1 AS load_after",
    )


def complex_case_routing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Route each site's open complex cases to its on-duty senior agents, keeping unassignable cases in the result."""
    warehouse = Warehouse(spark, data_dir)
    seniors = find_seniors_on_duty(
        get_scheduled_shifts(warehouse.table("agent_schedule")),
        warehouse.roster(),
        as_of,
    )
    open_cases = (
        build_dated_facts(warehouse.current_versions())
        .filter(f"is_open_case = 1 AND created_ts <= {timestamp_literal(as_of)}")
        .select(
            "case_id",
            "site_code",
            "agent_id",
            "priority",
            "case_complexity",
            "created_ts",
        )
    )
    materialized = run_in_parallel(
        spark,
        lambda: materialize(open_cases, "open_cases"),
        lambda: materialize(seniors, "seniors"),
    )
    return route_complex_cases(*materialized)

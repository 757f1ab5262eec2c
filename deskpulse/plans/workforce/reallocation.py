"""Agent reallocation plans for queues with a red SLA status.

A queue is a priority segment within a site. A site's daily staff are the agents who handled a case there
that day. An agent's home queue is the one where they handled the most cases, with ties going to the more urgent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline, sort_array, struct

from deskpulse.functions.segments import (
    PRIORITY_SEGMENTS,
    priority_segment,
    severity_rank,
    tenure_segment,
)
from deskpulse.functions.text import format_sql_list
from deskpulse.model.facts import SITE_DAY
from deskpulse.model.roster import IS_NAMED_AGENT, with_agent_attributes
from deskpulse.operators.joins import null_safe_join
from deskpulse.operators.ranking import with_row_number
from deskpulse.plans.kpis.sla import compute_segment_sla
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.scratch import materialize

_QUEUE_KEYS = (*SITE_DAY, "from_queue")

# At very large sites, agents with equal tenure are ranked in chunks of about this size.
_AGENTS_PER_CHUNK = 10_000


def _find_red_queues(workload: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the ``red_queues`` array, most urgent first, for each site-day with a red queue."""
    queue = struct(
        severity_rank("priority_segment", PRIORITY_SEGMENTS),
        "priority_segment",
        "sla_breach_pct",
    )
    return (
        compute_segment_sla(workload, thresholds)
        .filter("sla_status = 'red'")
        .groupBy(*SITE_DAY)
        .agg(sort_array(collect_list(queue), asc=False).alias("red_queues"))
    )


def _assign_home_queues(workload: DataFrame) -> DataFrame:
    """Return each agent's home queue per site-day as ``from_queue``."""
    queues = PRIORITY_SEGMENTS[::-1]
    loads = ", ".join(f"sum(IF(queue = '{queue}', total_cases, 0))" for queue in queues)
    busiest_queue = f"element_at(array({format_sql_list(queues)}), INT(array_position(array({loads}), greatest({loads}))))"
    assigned_workload = workload.filter(IS_NAMED_AGENT).withColumn(
        "queue", priority_segment()
    )
    return assigned_workload.groupBy(*SITE_DAY, "agent_id").agg(
        expr(busiest_queue).alias("from_queue")
    )


def _compute_spare_capacity(
    staff: DataFrame, red_queues: DataFrame, staff_pct: float
) -> DataFrame:
    """Compute ``site_staff``, the number of ``moves`` and per-queue ``offers`` for each site-day with a red queue.

    Each offer holds ``from_queue``, its ``spare`` agent count, and ``before``, the spare total of less urgent queues.
    """
    headcounts = staff.groupBy(*SITE_DAY).agg(
        *[expr(f"count_if(from_queue = '{q}') AS {q}") for q in PRIORITY_SEGMENTS]
    )
    spare_exprs = [
        f"IF(array_contains(red_queues.priority_segment, '{q}'), 0, {q} DIV 2)"
        for q in PRIORITY_SEGMENTS
    ]
    offer_exprs = [
        f"struct('{queue}' AS from_queue, {spare_exprs[index]} AS spare, {' + '.join(['0L', *spare_exprs[:index]])} AS before)"
        for index, queue in enumerate(PRIORITY_SEGMENTS)
    ]
    return (
        null_safe_join(red_queues, headcounts, SITE_DAY)
        .fillna(0, list(PRIORITY_SEGMENTS))
        .withColumn("site_staff", expr(" + ".join(PRIORITY_SEGMENTS)))
        .selectExpr(
            *SITE_DAY,
            "red_queues",
            "site_staff",
            f"least(BIGINT(round(site_staff * {staff_pct:f} / 100)), {' + '.join(spare_exprs)}) AS moves",
            f"array({', '.join(offer_exprs)}) AS offers",
        )
    )


def plan_reallocations(
    facts: DataFrame, roster: DataFrame, thresholds: DataFrame, staff_pct: float = 15
) -> DataFrame:
    """Return one row per agent to ``move`` and per red queue left ``unstaffed``, for each site-day with a red queue.

    Up to ``staff_pct`` percent of a site's staff move. The count is rounded, so the smallest sites have no moves.
    Red queues release no agents, and other queues release at most half of theirs. Agents are taken from the least
    urgent queue first, longest tenure first, and assigned round-robin to the red queues, most urgent first.
    Tenure ties are broken by a hash of agent ID and date, so the same agent is not always selected.
    """
    workload = materialize(
        facts.select(
            *SITE_DAY, "priority", "agent_id", "total_cases", "breached_cases"
        ),
        "queue_work",
    )
    staff = materialize(_assign_home_queues(workload), "site_staff")
    capacity = materialize(
        _compute_spare_capacity(
            staff, _find_red_queues(workload, thresholds), staff_pct
        ),
        "red_site_days",
    )
    source_queues = (
        capacity.select("*", inline("offers"))
        .filter("spare > 0 AND before < moves")
        .drop("offers")
    )
    tiebreaker_sql = (
        "BIGINT(conv(left(md5(agent_id || '@' || STRING(report_date)), 8), 16, 10))"
    )
    candidates = (
        with_agent_attributes(
            null_safe_join(staff, source_queues, _QUEUE_KEYS, "inner"),
            roster,
            "team",
            "tenure_months",
        )
        .withColumns(
            {"juniority": expr("~tenure_months"), "ticket": expr(tiebreaker_sql)}
        )
        .withColumn(
            "lot",
            expr(f"shiftright(ticket * (site_staff DIV {_AGENTS_PER_CHUNK} + 1), 32)"),
        )
    )
    ranked_candidates = with_row_number(
        materialize(candidates, "move_candidates"),
        _QUEUE_KEYS,
        ["juniority", "lot"],
        ["ticket", "agent_id"],
        "turn",
    )
    moves = (
        ranked_candidates.withColumn("move_no", expr("before + turn"))
        .filter("turn <= spare AND move_no <= moves")
        .withColumn("target", expr("red_queues[(move_no - 1) % size(red_queues)]"))
        .withColumn("tenure_segment", tenure_segment())
    )
    unstaffed_queues = capacity.withColumn(
        "target", expr("explode(filter(red_queues, (queue, place) -> place >= moves))")
    )
    return moves.unionByName(unstaffed_queues, allowMissingColumns=True).selectExpr(
        *SITE_DAY,
        "move_no",
        "agent_id",
        "team",
        "tenure_months",
        "tenure_segment",
        "from_queue",
        "target.priority_segment AS to_queue",
        "target.sla_breach_pct AS to_queue_breach_pct",
        "site_staff",
        "IF(agent_id IS NULL, 'unstaffed', 'move') AS outcome",
    )


def staffing_reallocation_plan(
    spark: SparkSession, data_dir: str, staff_pct: float = 15
) -> DataFrame:
    """Report which agents to move to each site's red queues: about 15% of its staff by default, senior agents first."""
    warehouse = Warehouse(spark, data_dir)
    return plan_reallocations(
        warehouse.facts(),
        warehouse.roster(),
        warehouse.table("sla_thresholds"),
        staff_pct,
    )

"""Tests for stratified QA sampling and staffing reallocation."""

import math
import statistics
from collections import Counter, defaultdict

from deskpulse.plans.reconciliation.reviews import (
    STRATUM,
    draw_stratified_sample,
    weekly_qa_sample,
)
from deskpulse.plans.workforce.reallocation import staffing_reallocation_plan
from deskpulse.sources.warehouse import Warehouse
from tests.support.cases import cases_of, fill_null_site
from tests.support.compare import assert_same_rows, collect_table
from tests.support.tables import agent, case, sample_dir

PRIORITY_ORDER = ("critical", "high", "standard")


def test_qa_sample_covers_every_stratum_without_bias(spark):
    data_dir = sample_dir("sf0.01")
    strata = {
        key: sorted(row_ids)
        for key, row_ids in cases_of(data_dir).groupby(list(STRATUM)).row_id
    }
    draw_numbers, positions = defaultdict(dict), []
    for row in weekly_qa_sample(spark, data_dir).collect():
        key = (row.week_start, row.site_code or "", row.case_complexity)
        stratum_size = len(strata[key])
        assert (row.stratum_cases, row.sample_weight) == (
            stratum_size,
            stratum_size / min(stratum_size, 3),
        )
        draw_numbers[key][row.row_id] = row.draw_no
        positions.append((strata[key].index(row.row_id) + 0.5) / stratum_size)
    assert all(
        sorted(draw_numbers[key].values()) == [1, 2, 3][: len(row_ids)]
        for key, row_ids in strata.items()
    )
    assert abs(statistics.fmean(positions) - 0.5) <= 1.5 / math.sqrt(len(positions))


def test_sample_depends_on_seed_and_not_on_partitioning(spark, messy_dir):
    facts_df = Warehouse(spark, messy_dir).facts()
    sampled_rows = draw_stratified_sample(facts_df, size=2).collect()
    assert max(row.draw_no for row in sampled_rows) == 2
    assert_same_rows(
        draw_stratified_sample(facts_df.repartition(5), size=2), sampled_rows
    )
    assert set(draw_stratified_sample(facts_df, size=2, seed=1).collect()) != set(
        sampled_rows
    )


def site(site_code, red_queues, **headcounts):
    """Build one day of cases for a site with the given headcount per queue. Agent IDs end in their tenure in months."""
    priorities = {"critical": "P1", "high": "P2", "standard": "P3"}
    queue_fields = {
        queue: {
            "priority": priorities[queue],
            "sla_breached": str(int(queue in red_queues)),
        }
        for queue in headcounts
    }
    agents = [
        (f"{queue}{months}", queue)
        for queue, count in headcounts.items()
        for months in range(1, count + 1)
    ]
    return [
        case(
            f"{site_code}-{agent_id}",
            site_code=site_code,
            agent_id=agent_id,
            **queue_fields[queue],
        )
        for agent_id, queue in agents
    ]


def test_reallocation_moves_spare_senior_agents_to_red_queues_from_lowest_priority_first(
    spark, warehouse
):
    rows = [
        *site("large", {"critical"}, critical=2, high=13, standard=5),
        *site("p1 gives last", {"high"}, critical=10, high=1, standard=3),
        *site("two red", {"critical", "standard"}, critical=1, high=5, standard=1),
        *site("lone agents", {"standard"}, critical=1, high=1, standard=18),
        *site("small", {"critical"}, critical=1, standard=2),
        case("unassigned", site_code="no staff", agent_id="", sla_breached="1"),
        *site("healthy", set(), critical=5, standard=15),
    ]
    roster = [
        agent(f"{queue}{months}", tenure_months=str(months))
        for queue in PRIORITY_ORDER
        for months in range(1, 20)
    ]
    plan_df = staffing_reallocation_plan(
        spark, warehouse(cases_raw=rows, agents_raw=roster).root
    )
    assert_same_rows(
        plan_df.select("site_code", "move_no", "agent_id", "to_queue", "outcome"),
        [
            ("large", 1, "standard5", "critical", "move"),
            ("large", 2, "standard4", "critical", "move"),
            ("large", 3, "high13", "critical", "move"),
            ("p1 gives last", 1, "standard3", "high", "move"),
            ("p1 gives last", 2, "critical10", "high", "move"),
            ("two red", 1, "high5", "critical", "move"),
            ("two red", None, None, "standard", "unstaffed"),
            ("lone agents", None, None, "standard", "unstaffed"),
            ("small", None, None, "critical", "unstaffed"),
            ("no staff", None, None, "standard", "unstaffed"),
        ],
    )


def test_reallocation_covers_every_red_queue_and_respects_move_limits(spark):
    data_dir = sample_dir("sf0.001")
    plan = fill_null_site(
        collect_table(staffing_reallocation_plan(spark, data_dir)).dicts()
    )
    red_kpis = cases_of(data_dir, "kpi_sla_breach").query("sla_status == 'red'")
    red_queues = set(
        zip(red_kpis.report_date, red_kpis.site_code, red_kpis.priority_segment)
    )
    assert set(zip(plan.report_date, plan.site_code, plan.to_queue)) == red_queues

    cases = cases_of(data_dir).query("agent != 'A999'")
    moves = plan.query("outcome == 'move'")
    case_counts = Counter(
        zip(cases.report_date, cases.site_code, cases.agent, cases.priority_segment)
    )
    primary_queues = {
        key[:3]: max(PRIORITY_ORDER, key=lambda queue: case_counts[*key[:3], queue])
        for key in case_counts
    }
    headcounts = Counter(
        (day, site_code, queue) for (day, site_code, _), queue in primary_queues.items()
    )
    outgoing_counts = Counter(
        (day, site_code, primary_queues[day, site_code, agent_id])
        for day, site_code, agent_id in zip(
            moves.report_date, moves.site_code, moves.agent_id
        )
    )
    assert outgoing_counts and all(
        2 * count <= headcounts[queue] and queue not in red_queues
        for queue, count in outgoing_counts.items()
    )
    assert (moves.move_no <= 0.15 * moves.site_staff + 0.5).all()

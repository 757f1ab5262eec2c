"""Tests for the reports based on the agent schedule: hourly shift coverage and complex case routing."""

import heapq
import random
from collections import Counter
from datetime import datetime

from deskpulse.plans.workforce.coverage import shift_coverage_by_hour
from deskpulse.plans.workforce.routing import complex_case_routing
from tests.support.compare import assert_same_rows
from tests.support.tables import agent, case, march, shift, update


def test_shift_coverage_includes_start_excludes_end_and_spans_midnight(
    spark, warehouse
):
    schedule = [
        shift("A1", 23 * 60 + 30, 45, work_date=march(3)),
        shift("A1", 10, 20, work_date=march(4)),
        shift("cancelled", 0, 600, work_date=march(4)),
        shift("cancelled", 0, 0, work_date=march(4)),
        shift("A999", 0, 600, work_date=march(4)),
        shift("idle", 2 * 60, 60, work_date=march(9)),
    ]
    timestamps = [
        "2025-03-03 23:29:59",
        "2025-03-03 23:30:00",
        "2025-03-04 00:29:59",
        "2025-03-04 00:30:00",
        "2025-03-04",
    ]
    cases = [
        *[case(created_at=ts) for ts in timestamps],
        case("C2", site_code="", handle_seconds=""),
    ]
    assert_same_rows(
        shift_coverage_by_hour(
            spark, warehouse(cases_raw=cases, agent_schedule=schedule).root
        ),
        [
            (datetime(2025, 3, 3, 23), "S1", 30, 2, 1, 1200, 100 * 1200 / 1800),
            (datetime(2025, 3, 4, 0), "S1", 35, 2, 1, 1200, 100 * 1200 / 2100),
            (datetime(2025, 3, 9, 2), "S1", 60, 0, 0, 0, 0.0),
            (datetime(2025, 3, 3, 10), None, 0, 1, 1, 0, None),
        ],
    )


def test_routing_is_limited_to_open_complex_cases_and_senior_agents_on_duty(
    spark, warehouse
):
    routable_fields = {"resolved_at": "", "issue_type": "payment", "agent_id": "junior"}
    cases = [
        case("older", **routable_fields),
        case(
            "urgent", **routable_fields, priority="P1", created_at="2025-03-05 12:00:00"
        ),
        case("too new", **routable_fields, created_at="2025-03-05 12:00:01"),
        case("closed since", **routable_fields),
        case("no site", **routable_fields, site_code=""),
        case("in good hands", **routable_fields | {"agent_id": "busy"}),
        case("simple", resolved_at=""),
    ]
    tenure_by_agent = {"busy": "18", "free": "40", "junior": "17", "away": "99"}
    tables = warehouse(
        cases_raw=cases,
        case_updates=[update("closed since", 1)],
        agents_raw=[
            agent(agent_id, tenure_months=months)
            for agent_id, months in tenure_by_agent.items()
        ],
        agent_schedule=[
            shift(agent_id, work_date=march(4 if agent_id == "away" else 5))
            for agent_id in tenure_by_agent
        ],
    )
    assert_same_rows(
        complex_case_routing(spark, tables.root, as_of=datetime(2025, 3, 5, 12)),
        [
            ("urgent", "S1", 1, "junior", "free", 1),
            ("older", "S1", 2, "junior", "busy", 2),
            ("no site", None, 1, "junior", None, None),
        ],
    )


def test_routing_matches_sequential_least_loaded_assignment(spark, warehouse):
    rng = random.Random(3)
    sites = [f"S{i}" for i in range(12)]
    site_by_agent = {f"A{i}": sites[i % len(sites)] for i in range(70)}
    workloads = Counter(
        {agent_id: rng.choice((0, 0, 1, 2, 5, 9, 30)) for agent_id in site_by_agent}
    )
    assigned_cases = [
        case(f"own{i}", resolved_at="", agent_id=agent_id)
        for i, agent_id in enumerate(workloads.elements())
    ]
    queues = {
        site: [f"{site}-{i:03}" for i in range(site_index**2)]
        for site_index, site in enumerate(sites)
    }
    unassigned_cases = [
        case(case_id, site_code=site, resolved_at="", issue_type="account", agent_id="")
        for site, queue in queues.items()
        for case_id in queue
    ]
    expected = []
    for site, queue in queues.items():
        heap = sorted(
            (workloads[agent_id], agent_id)
            for agent_id, agent_site in site_by_agent.items()
            if agent_site == site
        )
        for route_no, case_id in enumerate(queue, start=1):
            workload, agent_id = heap[0]
            heapq.heapreplace(heap, (workload + 1, agent_id))
            expected.append((case_id, site, route_no, "A999", agent_id, workload + 1))
    tables = warehouse(
        cases_raw=assigned_cases + unassigned_cases,
        agents_raw=[agent(agent_id, tenure_months="18") for agent_id in site_by_agent],
        agent_schedule=[
            shift(agent_id, site_code=site) for agent_id, site in site_by_agent.items()
        ],
    )
    assert_same_rows(complex_case_routing(spark, tables.root), expected)

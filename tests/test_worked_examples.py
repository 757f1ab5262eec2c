"""Boundary tests for reports, using small inputs and hand-calculated expected results."""

from datetime import datetime, timedelta

import pytest

from deskpulse.catalog import reports
from deskpulse.plans.quality.readiness import FAIL_POLICY
from deskpulse.policy import AS_OF
from deskpulse.sources.schemas import CASE_FILE
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    agent,
    case,
    make_cases_for_day,
    delivery,
    march,
    threshold,
    update,
)


@pytest.fixture
def expect(spark, warehouse):
    """Provide a function that runs a report on the given tables and checks a space-separated list of columns."""

    def assert_report(name, columns, expected, parameters=None, **tables):
        result = reports()[name](spark, warehouse(**tables).root, **parameters or {})
        assert_same_rows(result.selectExpr(*columns.split()), expected)

    return assert_report


def backlog(day, count, open_cases, **overrides):
    return make_cases_for_day(
        day, count - open_cases, **overrides
    ) + make_cases_for_day(day, open_cases, resolved_at=None, **overrides)


def make_response_time_cases(seconds_by_day, **overrides):
    daily_seconds = seconds_by_day.items()
    return [
        row
        for day, seconds in daily_seconds
        for row in make_cases_for_day(
            day, 1, first_response_seconds=str(seconds), **overrides
        )
    ]


def make_control_totals_row(day, created, breached=None, queue=None, feed="north"):
    counts = {
        "created_cases": created,
        "breached_cases": breached,
        "opening_queue": queue,
    }
    return {"feed": feed, "site_code": "S1", "report_date": march(day)} | counts


def review(case_id, **overrides):
    return {
        "case_id": case_id,
        "reviewed_on": march(9),
        "issue_type": "voucher",
        "priority": "P3",
    } | overrides


def test_backlog_bands_start_at_10_and_18_percent(expect):
    rows = backlog(3, 11, 1) + backlog(4, 10, 1) + backlog(5, 17, 3) + backlog(6, 50, 9)
    rows += backlog(6, 1, 0, channel="fax")
    expected = [
        (3, "realtime", 9.09, "green"),
        (4, "realtime", 10.0, "yellow"),
        (5, "realtime", 17.65, "yellow"),
        (6, "realtime", 18.0, "red"),
        (6, "scheduled", 0.0, "green"),
    ]
    expect(
        "kpi_backlog_risk",
        "day(report_date) channel_segment open_case_pct backlog_status",
        expected,
        cases_raw=rows,
    )


def test_p1_is_always_complex_and_codes_are_case_sensitive(expect):
    issue_priorities = [
        ("refund", "P1"),
        ("account", "P3"),
        ("delivery_delay", "p1"),
        ("Payment", "P2"),
        ("", ""),
        (None, "P3"),
    ]
    rows = [
        case(f"C{n}", issue_type=issue, priority=priority)
        for n, (issue, priority) in enumerate(issue_priorities)
    ]
    expected = [("complex", 2, 33.33), ("medium", 1, 16.67), ("simple", 3, 50.0)]
    expect(
        "kpi_complexity_mix",
        "case_complexity case_count pct_of_site_day",
        expected,
        cases_raw=rows,
    )


def test_tied_agents_share_a_rank_within_their_team(expect):
    case_counts = {"A1": 3, "A2": 3, "A3": 1, "A4": 1, "": 2}
    rows = [
        row
        for agent_id, count in case_counts.items()
        for row in make_cases_for_day(3, count, breached=1, agent_id=agent_id)
    ]
    tables = {
        "cases_raw": rows,
        "agents_raw": [
            agent("A1"),
            agent("A2"),
            agent("A3"),
            agent("A4", team="other"),
        ],
    }
    expected = [
        ("A1", 1, 33.33),
        ("A2", 1, 33.33),
        ("A3", 2, 100.0),
        ("A4", 1, 100.0),
        ("A999", 1, 50.0),
    ]
    expect(
        "kpi_productivity_rank",
        "agent_id handled_rank_in_team_site sla_breach_pct",
        expected,
        **tables,
    )


def test_daily_agent_productivity_aggregates_across_sites(expect):
    rows = [
        case("C1", sla_breached="1"),
        case("C2", site_code="S2", handle_seconds="100"),
        case("C3"),
    ]
    columns = "team handled_cases avg_handle_seconds sla_breach_pct"
    expected = [("care", 3, 433.33, 33.33)]
    expect(
        "agent_day_productivity",
        columns,
        expected,
        cases_raw=rows,
        agents_raw=[agent()],
    )


def test_manager_panel_shows_worst_signal_per_site(expect):
    rows = make_response_time_cases({3: 100, 4: 100}) + make_response_time_cases(
        {3: 100, 4: 151}, channel="email", priority="P1", resolved_at=""
    )
    rows += make_cases_for_day(5, 25, breached=2, first_response_seconds="")
    expected = [
        (3, "green", "red", "normal", 50.0),
        (4, "green", "red", "alert", 50.0),
        (5, "yellow", "green", None, 0.0),
    ]
    columns = "day(report_date) sla_status backlog_status frt_signal p1_case_mix_pct"
    expect("manager_first_panel", columns, expected, cases_raw=rows)


def test_subtotals_are_case_weighted_and_distinct_from_null_site(expect):
    rows = make_cases_for_day(3, 1, breached=1, site_code="") + make_cases_for_day(9, 3)
    site_rows = [
        (depth, *site)
        for depth in (2, 3, 4)
        for site in ((None, 1, 100.0), ("S1", 3, 0.0))
    ]
    columns = "depth site_code total_cases sla_breach_pct"
    expect(
        "dashboard_drilldown_totals",
        columns,
        [(0, None, 4, 25.0), (1, None, 4, 25.0), *site_rows],
        cases_raw=rows,
    )


def test_critical_red_alert_fires_at_site_specific_threshold(expect):
    rows = (
        make_cases_for_day(3, 25, 3, priority="P1")
        + make_cases_for_day(4, 25, 4, priority="P1")
        + make_cases_for_day(5, 5, 1, priority="P1")
    )
    tables = {
        "cases_raw": rows + make_cases_for_day(6, 1, 1),
        "sla_thresholds": [threshold(march(4), None, 5, 20, priority="P1")],
    }
    columns = "day(report_date) sla_breach_pct bad_threshold_pct"
    expect(
        "alert_sla_critical_red", columns, [(3, 12.0, 12.0), (5, 20.0, 20.0)], **tables
    )


def test_two_day_yellow_alert_requires_consecutive_days(expect):
    rows = [
        row
        for day, breached in {3: 2, 4: 3, 6: 2, 7: 1}.items()
        for row in make_cases_for_day(day, 25, breached)
    ]
    columns = "day(report_date) previous_status sla_status"
    expected = [(4, "yellow", "red")]
    expect(
        "alert_sla_two_days_yellow",
        columns,
        expected,
        {"segment": "standard"},
        cases_raw=rows,
    )


def test_channel_aggregate_can_mask_red_priority_segment(expect):
    rows = (
        backlog(3, 5, 1, priority="P1")
        + backlog(3, 5, 0, channel="phone")
        + backlog(3, 50, 9, channel="email")
    )
    expect(
        "alert_backlog_realtime_red",
        "priority_segment open_case_pct",
        [("critical", 20.0)],
        cases_raw=rows,
    )
    expect(
        "alert_backlog_site_channel",
        "channel_segment open_case_pct",
        [("async", 18.0)],
        cases_raw=rows,
    )


def test_response_alerts_require_over_120_percent_and_consecutive_days(expect):
    rows = make_response_time_cases(
        {3: 100, 4: 150, 5: 350, 6: 600, 8: 900}
    ) + make_response_time_cases({3: 100, 4: 900}, channel="email")
    columns = "day(report_date) avg_frt_sec frt_7d_ma"
    expect(
        "alert_response_realtime",
        columns,
        [(5, 350.0, 200.0), (6, 600.0, 300.0), (8, 900.0, 420.0)],
        cases_raw=rows,
    )
    expect(
        "alert_response_two_days",
        "day(report_date) previous_avg_frt_sec",
        [(6, 350.0)],
        cases_raw=rows,
    )


def test_sla_jump_requires_previous_green_status_and_response_alert(expect):
    rows = []
    for site, (breached, seconds) in {
        "jumps": (1, "151"),
        "was yellow": (2, "151"),
        "is quick": (1, "150"),
    }.items():
        rows += make_cases_for_day(
            3, 25, breached, site_code=site
        ) + make_cases_for_day(4, 25, 3, site_code=site, first_response_seconds=seconds)
    columns = "site_code previous_breach_pct sla_breach_pct alert_segments"
    expect(
        "alert_sla_jump_with_slow_response",
        columns,
        [("jumps", 4.0, 12.0, ["realtime"])],
        cases_raw=rows,
    )


def test_complex_share_of_exactly_35_percent_does_not_alert(expect):
    complex_counts = {3: 7, 4: 8, 5: 8, 7: 8}.items()
    rows = [
        row
        for day, n in complex_counts
        for row in make_cases_for_day(day, n, issue_type="payment")
        + make_cases_for_day(day, 20 - n)
    ]
    expect(
        "alert_complex_share_sustained",
        "day(report_date) complex_pct",
        [(5, 40.0)],
        cases_raw=rows,
    )


def test_playbook_lists_each_trigger_once_with_its_owner(expect):
    rows = make_cases_for_day(3, 1, 1, priority="P1") + make_cases_for_day(
        4, 1, 1, priority="P1", first_response_seconds="151", resolved_at=""
    )
    expected = [
        (3, "sla_at_risk", "site_manager", 4),
        (4, "sla_at_risk", "site_manager", 4),
        (4, "slow_response", "team_manager", 2),
        (4, "backlog_red", "workforce_planner", 12),
        (4, "complex_share", "program_manager", 12),
    ]
    expect(
        "playbook_actions",
        "day(report_date) trigger owner respond_within_hours",
        expected,
        cases_raw=rows,
    )


def test_first_failed_check_determines_delivery_verdict(expect):
    faults = [
        {"roster_modified_at": None},
        {"cases_header": ["case_id"]},
        {"cases_modified_at": AS_OF - timedelta(hours=30, seconds=19)},
        {"manifest": "[1]"},
    ]
    deliveries = [
        delivery(**{k: v for fault in faults[start:] for k, v in fault.items()})
        for start in range(5)
    ]
    deliveries += [
        delivery(manifest='{"expected_case_rows": 11}'),
        delivery(manifest=""),
        delivery(
            manifest='{"expected_case_rows": 10}',
            cases_modified_at=AS_OF - timedelta(hours=30, seconds=18),
        ),
    ]
    rows = [
        case(delivery_id=delivery_id) for delivery_id in (6, 7, 8) for _ in range(9)
    ]
    tables = {"deliveries": deliveries, "cases_raw": rows, "agents_raw": [agent()]}
    verdicts = (
        "missing_input",
        "schema_drift",
        "delayed",
        "bad_manifest",
        "empty",
        "partial",
        "low_volume",
        "ready",
    )
    for parameters, first_runnable_id in (({}, 6), ({"policy": FAIL_POLICY}, 8)):
        expected = [
            (delivery_id, verdict, delivery_id >= first_runnable_id)
            for delivery_id, verdict in enumerate(verdicts, start=1)
        ]
        expect(
            "delivery_readiness",
            "delivery_id verdict may_run",
            expected,
            parameters,
            **tables,
        )


def test_only_a_missing_required_column_blocks_a_run(expect):
    headers = (
        CASE_FILE.columns[::-1],
        (*CASE_FILE.columns[:-1], "note"),
        ("Case_id", *CASE_FILE.columns[1:]),
    )
    expected = [
        (2, [], ["agent_id"], ["note"], False),
        (3, ["case_id"], [], ["Case_id"], True),
    ]
    columns = (
        "delivery_id missing_required missing_optional unexpected_columns blocks_run"
    )
    expect(
        "schema_drift_report",
        columns,
        expected,
        deliveries=[delivery(cases_header=list(h)) for h in headers],
    )


def test_merge_keeps_entire_latest_record_and_breaks_ties_by_highest_update_id(expect):
    rows = [
        case("C1", site_code="first"),
        case("C1", site_code="last"),
        case("C2"),
        case(""),
    ]
    updates = [
        update("C2", 2),
        update("C2", 2, site_code=""),
        update("C2", 1),
        update("C3", 1),
        update(None, 1),
    ]
    expected = [
        ("C1", "last", None, "kept"),
        ("C2", None, 2, "updated"),
        ("C3", "S1", 4, "inserted"),
    ]
    expect(
        "merge_case_updates",
        "case_id site_code update_id merge_action",
        expected,
        cases_raw=rows,
        case_updates=updates,
    )


def test_case_is_late_from_second_day_after_creation(expect):
    rows = [
        case("C1"),
        case("C1", delivery_id=2),
        case("C2", delivery_id=2),
        case("C3", delivery_id=2, created_at=""),
    ]
    deliveries = [delivery(datetime(2025, 3, day)) for day in (4, 5, 6)]
    tables = {"cases_raw": [*rows, case("C4", delivery_id=9)], "deliveries": deliveries}
    columns = "day(run_date) raw_rows new_cases undated_cases late_cases stored_cases"
    expect(
        "incremental_daily_load",
        columns,
        [(4, 1, 1, 0, 0, 1), (5, 3, 2, 1, 1, 3), (6, 0, 0, 0, 0, 3)],
        **tables,
    )
    expect(
        "late_arrival_profile",
        "days_late case_count cumulative_pct",
        [(0, 1, 50.0), (1, 1, 100.0)],
        **tables,
    )


def test_late_breaches_flag_initial_status_as_false_green(expect):
    rows = make_cases_for_day(3, 22) + make_cases_for_day(3, 3, 3, delivery_id=2)
    tables = {
        "cases_raw": rows,
        "deliveries": [delivery(datetime(2025, 3, day)) for day in (4, 5)],
    }
    columns = "first_status final_breach_pct day(settled_on) false_green"
    expect("kpi_revision_history", columns, [("green", 12.0, 5, True)], **tables)


def test_streaming_site_day_and_segment_thresholds_are_inclusive(expect):
    rows = (
        make_cases_for_day(3, 45, 4)
        + make_cases_for_day(3, 5, resolved_at="", first_response_seconds="")
        + make_cases_for_day(4, 25, 3, priority="P1")
    )
    tables = {
        "cases_raw": rows + rows[:4],
        "sla_thresholds": [threshold(march(3), march(3), 4, 8)],
    }
    columns = "day(created_date) total_cases p1_cases avg_first_response_seconds sla_status backlog_status"
    expected = [
        (3, 50, 0, 100.0, "yellow", "yellow"),
        (4, 25, 25, 100.0, "red", "green"),
    ]
    expect("stream_site_day_kpis", columns, expected, **tables)
    columns = "priority_segment sla_breach_pct sla_status"
    expect(
        "stream_sla_status",
        columns,
        [("standard", 8.0, "red"), ("critical", 12.0, "red")],
        **tables,
    )


def test_hourly_window_includes_timestamped_realtime_cases_through_last_second(expect):
    response_times = {
        "10:00:00": "10",
        "10:59:59": "30",
        "11:00:00": "",
        "": "99",
    }.items()
    rows = [
        case(
            time,
            created_at=f"2025-03-03 {time}".strip(),
            first_response_seconds=seconds,
        )
        for time, seconds in response_times
    ]
    columns = "hour(hour_start) total_cases avg_frt_sec max_frt_sec"
    expected = [(10, 2, 20.0, 30), (11, 1, None, None)]
    expect(
        "stream_hourly_response",
        columns,
        expected,
        cases_raw=[*rows, case(channel="email")],
    )


def test_case_is_reopened_if_latest_update_is_open_after_closure(expect):
    updates = [
        update("C1", 3, resolved_at=""),
        update("C1", 2),
        update("C1", 2, update_id=2),
        update("C2", 1, resolved_at=""),
    ]
    columns = "case_id last_update_id update_count hour(first_closed_pull) was_reopened"
    expect(
        "stream_case_state",
        columns,
        [("C1", 1, 2, 2, True), ("C2", 4, 1, None, False)],
        case_updates=updates,
    )


def test_delivery_is_complete_at_90_percent_of_manifest_row_count(expect):
    deliveries = [
        delivery(manifest=f'{{"expected_case_rows": {row_count}}}')
        for row_count in (10, 11, '"10"', 1)
    ]
    tables = {
        "deliveries": deliveries,
        "cases_raw": [case(delivery_id=n) for n in (1, 2, 3, 5) for _ in range(9)],
    }
    states = enumerate(
        ("complete", "partial", "unchecked", "empty", "unlogged"), start=1
    )
    expect("stream_delivery_monitor", "delivery_id arrival_state", states, **tables)


def test_duplicate_reports_list_differing_columns_and_timestamp_formats_separately(
    expect,
):
    rows = [
        case(issue_type=""),
        case(issue_type=None, channel="email", delivery_id=2),
        case(created_at="3/3/2025 10:00"),
    ]
    columns = "kept_row_id copies delivery_count differing_columns"
    expect("repeated_pull_report", columns, [(1, 2, 2, ["channel"])], cases_raw=rows)
    expected = [(1, ["2025-03-03 10:00:00", "3/3/2025 10:00"])]
    rows.append(case(created_at="2025-03-04"))
    expect(
        "duplicates_across_time_formats",
        "kept_row_id created_texts",
        expected,
        cases_raw=rows,
    )


def test_timestamp_drift_is_flagged_above_two_percent_unparseable(expect):
    rows = [
        *[case()] * 48,
        case(created_at="2025-02-30", resolved_at="soon"),
        case(created_at="", resolved_at="late"),
    ]
    expected = [("created_at", 48, 1, 1, False), ("resolved_at", 48, 0, 2, True)]
    columns = "column_name iso_rows blank_rows unreadable_rows is_drifting"
    expect(
        "timestamp_format_drift",
        columns,
        expected,
        cases_raw=rows,
        deliveries=[delivery()],
    )


def test_column_mode_ignores_blanks_and_breaks_ties_by_smallest_value(spark, warehouse):
    rows = [
        case(handle_seconds=text) for text in ("", None, "", "9", "9", "12d", "12d")
    ]
    profile = reports()["extract_column_profile"](spark, warehouse(cases_raw=rows).root)
    assert_same_rows(
        profile.filter("column_name = 'handle_seconds'"),
        [("handle_seconds", 7, 3, 2, 2, 3, "12d", 2)],
    )


def test_defects_are_reported_after_deduplication(expect):
    rows = [
        case("C1", handle_seconds="0", resolved_at="2025-03-03 10:00:00"),
        case("C1", handle_seconds="-1"),
        case(
            "C2",
            handle_seconds="-1",
            resolved_at="2025-03-03 09:59:59",
            sla_breached="2",
        ),
        case("", created_at="soon"),
    ]
    expected = [
        (3, ["negative_handle", "negative_duration", "bad_breach_flag"]),
        (4, ["blank_required", "unreadable_created"]),
    ]
    expect("case_defect_list", "row_id reasons", expected, cases_raw=rows)


def test_handle_time_at_cap_is_not_an_outlier(expect):
    rows = [
        case(f"C{n}", handle_seconds=text)
        for n, text in enumerate(("10", "20", "20", "50", ""))
    ]
    expect(
        "outlier_rate_by_channel",
        "cap_seconds outlier_pct seconds_removed",
        [(20, 25.0, 30)],
        cases_raw=rows,
    )


def test_ranges_that_share_one_day_overlap(expect):
    ranges = [
        threshold(march(3), march(4), 8, 8),
        threshold(march(4), march(5), 9, 8),
        threshold(march(7), march(6), 1, 2),
    ]
    tables = {
        "sla_thresholds": ranges,
        "cases_raw": [row for day in (3, 4, 6) for row in make_cases_for_day(day, 1)],
    }
    columns = "invalid_ranges overlapping_pairs swapped_limits uncovered_cases multi_matched_cases is_safe"
    expect("threshold_range_audit", columns, [(1, 1, 1, 1, 1, False)], **tables)


def test_unknown_agent_cases_are_split_by_cause(expect):
    tables = {
        "cases_raw": [
            case(f"C{agent_id}", agent_id=agent_id)
            for agent_id in ("", "A999", "gone", "teamless", "A1")
        ],
        "agents_raw": [agent("A1"), agent("teamless", team=""), agent("A999")],
        "roster_history": [
            agent("gone", export_date=march(10), team="new"),
            agent("gone", export_date=march(3), team="old"),
        ],
    }
    columns = "unassigned_cases unmapped_cases teamless_cases unknown_pct"
    expect("unknown_agent_share", columns, [(2, 1, 1, 80.0)], **tables)
    expect(
        "unmapped_agents",
        "agent_id day(last_listed_on) last_team",
        [("gone", 10, "new")],
        **tables,
    )


def test_team_change_is_effective_from_export_date(expect):
    history = [
        agent(export_date=march(day), team=team)
        for day, team in ((3, "old"), (10, "care"), (17, "care"))
    ]
    rows = [row for day in (2, 9, 10) for row in make_cases_for_day(day, 1)]
    tables = {"cases_raw": rows, "roster_history": history, "agents_raw": [agent()]}
    expect(
        "team_kpis_as_of_case_day",
        "team misattributed_cases",
        [("unknown", 1), ("old", 1), ("care", 0)],
        **tables,
    )
    columns = "team day(valid_from) day(valid_to) is_current"
    expect(
        "versioned_agent_dimension",
        columns,
        [("old", 3, 9, False), ("care", 10, None, True)],
        **tables,
    )


def test_control_totals_sum_latest_record_per_feed(expect):
    totals = [
        make_control_totals_row(3, 9),
        make_control_totals_row(3, 1),
        make_control_totals_row(3, 1, feed="south"),
    ]
    totals += [
        make_control_totals_row(4, 1, breached=1),
        make_control_totals_row(6, 2),
        make_control_totals_row(7, 0),
    ]
    tables = {
        "cases_raw": make_cases_for_day(3, 2)
        + make_cases_for_day(4, 1)
        + make_cases_for_day(5, 1),
        "control_totals": totals,
    }
    expected = [
        (3, 0, "match"),
        (4, 0, "mismatch"),
        (5, None, "no_control"),
        (6, -2, "no_extract"),
        (7, 0, "match"),
    ]
    expect(
        "control_total_reconciliation",
        "day(report_date) case_diff outcome",
        expected,
        **tables,
    )


def test_case_resolved_at_midnight_is_carried_over_and_open_in_snapshot(expect):
    resolved_at_by_case = {
        "open": "",
        "midnight": "2025-03-04",
        "closed": "2025-03-03 23:59:59",
    }
    rows = [
        case(case_id, resolved_at=resolved_at)
        for case_id, resolved_at in resolved_at_by_case.items()
    ]
    columns = "open_cases carried_cases queue_gap hidden_backlog"
    expect(
        "opening_queue_reconciliation",
        columns,
        [(1, 2, 3, 4)],
        cases_raw=rows,
        control_totals=[make_control_totals_row(3, 3, queue=5)],
    )
    open_tickets = [
        {"snapshot_date": march(4), "case_id": case_id}
        for case_id in ("midnight", "closed", "other")
    ]
    expected = [
        ("open", "open_not_listed"),
        ("closed", "listed_not_open"),
        ("other", "listed_unknown"),
    ]
    expect(
        "open_ticket_reconciliation",
        "case_id finding",
        expected,
        cases_raw=rows,
        open_tickets=open_tickets,
    )


def test_case_resolved_exactly_at_sla_target_is_not_a_breach(expect):
    resolutions = [("10:00:00", "1"), ("10:00:01", "1"), ("10:00:01", "0")]
    rows = [
        case(f"C{n}", resolved_at=f"2025-03-04 {time}", sla_breached=flag)
        for n, (time, flag) in enumerate(resolutions)
    ]
    columns = "checked_cases confirmed_breaches missed_breaches false_breaches open_overdue_unflagged"
    expect(
        "sla_flag_recheck",
        columns,
        [(3, 1, 1, 1, 1)],
        cases_raw=[*rows, case("open", resolved_at="")],
    )


def test_qa_reports_use_latest_review_per_case(expect):
    reviews = [
        review("C0", priority="P1"),
        review("C0"),
        review("C1", issue_type="refund"),
        review("C2", priority=""),
    ]
    tables = {
        "cases_raw": [case(f"C{n}") for n in range(3)],
        "qa_reviews": [row | {"sla_breached": 1} for row in reviews],
    }
    columns = "reviewed_complexity review_count issue_mismatches priority_mismatches"
    expect(
        "qa_review_agreement",
        columns,
        [("simple", 1, 0, 0), ("medium", 1, 1, 0)],
        **tables,
    )
    expected = [(3, 100 * 3 / (3 + 1.96**2), 100.0, "under_reported")]
    expect(
        "sla_audit_against_sample",
        "audited_cases audit_low_pct audit_high_pct verdict",
        expected,
        **tables,
    )


def test_green_snapshot_can_mask_red_segment(expect):
    rows = (
        make_cases_for_day(3, 12)
        + make_cases_for_day(3, 1, 1, priority="P1")
        + make_cases_for_day(4, 25, 2)
    )
    expect(
        "kpi_layer_drift",
        "snapshot_status worst_segment_status hides_red",
        [("green", "red", True)],
        cases_raw=rows,
    )


def test_weeks_start_on_monday_and_compare_only_with_previous_week(expect):
    rows = (
        make_cases_for_day(3, 25, 3)
        + make_cases_for_day(9, 25, 3)
        + make_cases_for_day(10, 25, 2)
        + make_cases_for_day(24, 1)
    )
    expected = [(3, 12.0, None, 2, 3), (10, 8.0, -4.0, 0, 10), (24, 0.0, None, 0, 24)]
    columns = "day(week_start) sla_breach_pct change_points red_days day(worst_date)"
    expect("weekly_sla_stability", columns, expected, cases_raw=rows)


def test_weekday_profile_excludes_blank_ids_from_agent_count(expect):
    rows = (
        make_cases_for_day(1, 2)
        + make_cases_for_day(8, 4, agent_id="")
        + make_cases_for_day(7, 6)
    )
    columns = "day_of_week is_weekend avg_cases max_cases avg_work_hours avg_agents"
    expect(
        "weekday_staffing_profile",
        columns,
        [(6, True, 3.0, 4, 0.5, 0.5), (5, False, 6.0, 6, 1.0, 1.0)],
        cases_raw=rows,
    )


def test_cases_to_move_is_excess_over_ceiling_of_mean_workload(expect):
    rows = [
        row
        for agent_id, count in {"A2": 6, "A1": 6, "A3": 1, "": 9}.items()
        for row in make_cases_for_day(3, count, agent_id=agent_id)
    ]
    columns = "active_agents busiest_agent_id max_cases min_cases cases_to_move"
    expect("team_workload_balance", columns, [(3, "A1", 6, 1, 2)], cases_raw=rows)


def test_tenure_segments_start_at_6_and_18_months(expect):
    roster = [
        agent(f"A{months}", tenure_months=str(months)) for months in (5, 6, 17, 18)
    ]
    rows = [
        case(row["agent_id"], agent_id=row["agent_id"], priority="P1") for row in roster
    ]
    expected = [("new_hire", 25.0), ("mid_tenure", 50.0), ("senior", 25.0)]
    expect(
        "complex_case_coverage",
        "tenure_segment share_pct",
        expected,
        cases_raw=[*rows, case()],
        agents_raw=roster,
    )


def test_open_case_changes_age_band_at_exactly_one_day(expect):
    ages = (-1, 86_399, 86_400, 86_401)
    rows = [
        case(str(age), created_at=str(AS_OF - timedelta(seconds=age)), resolved_at="")
        for age in ages
    ]
    expected = [("under_1d", 1, 0, "86399"), ("1d_to_3d", 2, 1, "86401")]
    expect(
        "open_case_ageing",
        "age_band open_cases overdue_cases oldest_case_id",
        expected,
        cases_raw=rows,
    )


def test_percentiles_preserve_input_values_beyond_double_precision(expect):
    rows = [
        case(site, site_code=site, first_response_seconds=str(n))
        for site, n in (("a", 2**53 + 1), ("b", 2**63 - 2))
    ]
    expected = [(2**53 + 1,) * 2, (2**63 - 2,) * 2]
    expect(
        "approx_response_percentiles",
        "p50_seconds p99_seconds",
        expected,
        cases_raw=rows,
    )

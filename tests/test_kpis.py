"""Tests for cleaning, KPIs and alerts against hand-calculated expected results."""

from datetime import datetime

import pytest

from deskpulse.model.cases import clean
from deskpulse.plans.alerts.sla import sustained_status
from deskpulse.plans.alerts.workload import find_rank_drops
from deskpulse.plans.backlog.open_cases import open_backlog_by_day, open_case_ageing
from deskpulse.plans.backlog.repeat_contacts import compute_repeat_contact_rates
from deskpulse.plans.calibration.limits import (
    propose_thresholds,
    count_red_days_by_threshold,
)
from deskpulse.plans.calibration.signals import backtest_response_alert
from deskpulse.plans.kpis.daily import clean_cases, site_day_snapshot
from deskpulse.plans.kpis.enrichment import enrich_cases
from deskpulse.plans.kpis.response import first_response_trend
from deskpulse.plans.kpis.sla import kpi_sla_breach
from deskpulse.plans.reconciliation.control_totals import control_total_reconciliation
from deskpulse.plans.workforce.capacity import (
    backlog_overtime_plan,
    complexity_adjusted_targets,
)
from deskpulse.policy import AS_OF
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    agent,
    case,
    make_cases_for_day,
    march,
    threshold,
    update,
)


def test_deduplication_keeps_first_row_and_treats_timestamp_formats_as_distinct(
    spark, warehouse
):
    rows = [
        case(channel="chat"),
        case(channel="email"),
        case(channel="phone", created_at="03/03/2025 10:00"),
    ]
    cleaned_df = clean_cases(spark, warehouse(cases_raw=rows).root)
    assert_same_rows(
        cleaned_df.select("row_id", "channel"), [(1, "chat"), (3, "phone")]
    )


def test_durations_use_as_of_time_for_open_cases_and_are_never_negative(
    spark, warehouse
):
    rows = [
        case("open", resolved_at="soon"),
        case("early", resolved_at="2025-03-03"),
        case("undated", created_at=""),
    ]
    cleaned_df = clean_cases(
        spark, warehouse(cases_raw=rows).root, as_of=datetime(2025, 3, 3, 11)
    )
    assert_same_rows(
        cleaned_df.select(
            "case_id", "is_open_case", "resolution_seconds", "invalid_duration_flag"
        ),
        [("open", 1, 3600, 0), ("early", 0, None, 1), ("undated", 0, None, 1)],
    )


def test_handle_time_cap_ignores_duplicates_and_preserves_nulls(spark, warehouse):
    rows = [
        case(f"C{seconds}", handle_seconds=str(seconds))
        for seconds in (*range(1, 101), *[9999] * 30, "n/a")
    ]
    capped = dict(
        clean_cases(spark, warehouse(cases_raw=rows).root)[
            "case_id", "handle_seconds_capped"
        ].collect()
    )
    assert [capped[case_id] for case_id in ("C99", "C100", "C9999", "Cn/a")] == [
        99,
        100,
        100,
        None,
    ]


def test_clean_uses_last_roster_row_and_preserves_extra_columns(warehouse):
    tables = warehouse(
        cases_raw=[case("C1"), case("C2", agent_id="gone"), case("C3", agent_id="")],
        agents_raw=[agent(team="old"), agent(team="new", manager=""), agent("A999")],
    )
    raw_df = tables.table("cases_raw").selectExpr(
        "*", "map('k', row_id) AS `tool.notes`"
    )
    assert_same_rows(
        clean(raw_df, tables.roster(), AS_OF).select(
            "agent_id", "team", "manager", "`tool.notes`.k"
        ),
        [
            ("A1", "new", "unknown", 1),
            ("gone", "unknown", "unknown", 2),
            ("A999", "unknown", "unknown", 3),
        ],
    )


def test_min_bigint_cap_preserves_type_and_existing_columns(warehouse):
    tables = warehouse(cases_raw=[case(handle_seconds=str(-(2**63)))])
    cleaned_df = clean(
        tables.table("cases_raw").selectExpr("*", "'own' AS cap_seconds"),
        tables.roster(),
        AS_OF,
    )
    assert dict(cleaned_df.dtypes)["handle_seconds_capped"] == "bigint"
    assert_same_rows(
        cleaned_df.select("cap_seconds", "handle_seconds_capped"), [("own", -(2**63))]
    )


def test_snapshot_rounds_half_even_and_kpi_layer_rounds_half_up(spark, warehouse):
    data_dir = warehouse(cases_raw=make_cases_for_day(3, 32, breached=1)).root
    assert site_day_snapshot(spark, data_dir).first().sla_breach_pct == 3.12
    assert kpi_sla_breach(spark, data_dir).first().sla_breach_pct == 3.13


def test_status_uses_unrounded_rate_in_snapshot_and_rounded_rate_in_kpi_layer(
    spark, warehouse
):
    data_dir = warehouse(cases_raw=make_cases_for_day(3, 817, breached=98)).root
    assert_same_rows(
        site_day_snapshot(spark, data_dir)["sla_breach_pct", "sla_status"],
        [(12.0, "yellow")],
    )
    assert_same_rows(
        kpi_sla_breach(spark, data_dir)["sla_breach_pct", "sla_status"], [(12.0, "red")]
    )


def test_threshold_ranges_are_inclusive_and_overlaps_use_max_value(spark, warehouse):
    rules = [
        threshold(march(2), march(4), 5.0, 20.0),
        threshold(march(4), march(5), 6.0, None),
    ]
    tables = warehouse(
        cases_raw=[
            case(str(day), created_at=str(march(day))) for day in (1, 2, 4, 5, 6, 30)
        ],
        sla_thresholds=[
            *rules,
            *rules,
            threshold(march(7), None, 1.0, 2.0),
            threshold(None, None, 99.0, 99.0),
        ],
    )
    assert_same_rows(
        enrich_cases(spark, tables.root).select(
            "case_id", "warn_threshold_pct", "bad_threshold_pct"
        ),
        [
            ("1", None, None),
            ("2", 5.0, 20.0),
            ("4", 6.0, 20.0),
            ("5", 6.0, None),
            ("6", None, None),
            ("30", 1.0, 2.0),
        ],
    )


def make_response_cases(seconds_by_day, site="S1"):
    return [
        case(
            f"{site}-{day}",
            site_code=site,
            created_at=str(march(day)),
            first_response_seconds=str(seconds),
        )
        for day, seconds in seconds_by_day.items()
    ]


def test_response_signals_require_ratio_strictly_above_threshold(warehouse):
    day_two_seconds = {"at_110": 110, "over_110": 111, "at_120": 120, "over_120": 121}
    rows = [
        row
        for site, seconds in day_two_seconds.items()
        for row in make_response_cases({1: 200 - seconds, 2: seconds}, site)
    ]
    trend_df = first_response_trend(warehouse(cases_raw=rows).facts()).filter(
        "day(report_date) = 2"
    )
    signals = dict(trend_df.select("site_code", "frt_signal").collect())
    assert signals == {
        "at_110": "normal",
        "over_110": "watch",
        "at_120": "watch",
        "over_120": "alert",
    }


@pytest.mark.parametrize(("by_calendar", "average"), [(False, 200.0), (True, 100.0)])
def test_moving_average_spans_date_gaps_unless_calendar_based(
    warehouse, by_calendar, average
):
    rows = make_response_cases(
        {1: 9000, 2: 800, 3: 100, 4: 100, 5: 100, 6: 100, 14: 150, 20: 50}
    )
    last_row = (
        first_response_trend(warehouse(cases_raw=rows).facts(), by_calendar)
        .filter("day(report_date) = 20")
        .first()
    )
    assert (last_row.frt_7d_ma, last_row.frt_day_delta_sec) == (average, -100.0)


def test_backtest_pairs_consecutive_days_unless_across_gaps_is_set(warehouse):
    facts_df = warehouse(
        cases_raw=make_response_cases({6: 100, 7: 300})
        + make_cases_for_day(10, 1, breached=1)
    ).facts()
    outcome_columns = ("trials", "true_alerts", "quiet_days")
    assert_same_rows(
        backtest_response_alert(facts_df).select(*outcome_columns), [(1, 0, 1)]
    )
    assert_same_rows(
        backtest_response_alert(facts_df, across_gaps=True).select(*outcome_columns),
        [(2, 1, 1)],
    )


def test_overtime_plan_closes_minimum_cases_to_clear_yellow_status(spark, warehouse):
    data_dir = warehouse(
        cases_raw=make_cases_for_day(3, 13)
        + make_cases_for_day(3, 7, resolved_at="never")
    ).root
    assert_same_rows(
        backlog_overtime_plan(spark, data_dir),
        [(march(3), "S1", "realtime", 20, 7, 6, 600.0, 1.0)],
    )


def test_slow_complex_cases_lower_daily_target(spark, warehouse):
    rows = make_cases_for_day(3, 6, handle_seconds="300") + make_cases_for_day(
        4, 2, priority="P1", handle_seconds="900"
    )
    targets_df = complexity_adjusted_targets(spark, warehouse(cases_raw=rows).root)
    assert_same_rows(
        targets_df.select("report_date", "target_pct"),
        [(march(3), 100.0), (march(4), 50.0)],
    )


def test_sustained_status_filters_by_segment_and_minimum_status(warehouse):
    breaches_by_day = {1: 1, 2: 2, 3: 2, 5: 2}
    tables = warehouse(
        cases_raw=[
            row
            for day, breached in breaches_by_day.items()
            for row in make_cases_for_day(day, 10, breached)
        ]
    )

    def get_alert_days(**kwargs):
        alerts_df = sustained_status(
            tables.facts(), tables.table("sla_thresholds"), **kwargs
        )
        return sorted(row.report_date.day for row in alerts_df.collect())

    assert get_alert_days() == []
    assert get_alert_days(segment="standard") == [2, 3]
    assert get_alert_days(segment="standard", least_status="red") == [3]


def test_rank_drop_is_suppressed_when_case_mix_changes(warehouse):
    first_day_rows = make_cases_for_day(1, 3, agent_id="A1") + make_cases_for_day(
        1, 1, agent_id="A2"
    )
    later_day_rows = make_cases_for_day(
        9, 1, agent_id="A1", priority="P1"
    ) + make_cases_for_day(9, 3, agent_id="A2")
    tables = warehouse(cases_raw=first_day_rows + later_day_rows)
    assert find_rank_drops(tables.facts(), tables.roster(), min_drop=1).isEmpty()
    drops_df = find_rank_drops(
        tables.facts(), tables.roster(), min_drop=1, max_mix_change=25
    )
    assert_same_rows(
        drops_df, [(march(9), "S1", "A1", "unknown", march(1), 1, 2, 0.0, 25.0)]
    )


def test_candidate_thresholds_and_proposal_quantiles_are_configurable(warehouse):
    tables = warehouse(
        cases_raw=[
            row
            for day in (3, 4, 5)
            for row in make_cases_for_day(day, 10, breached=day - 3)
        ]
    )
    red_days_df = count_red_days_by_threshold(tables.facts(), [10, 15]).select(
        "red_limit_pct", "red_site_days", "breaches_covered"
    )
    assert_same_rows(red_days_df, [(10, 2, 3), (15, 1, 2)])
    proposal_df = propose_thresholds(
        tables.facts(), tables.table("sla_thresholds"), march(31), 0.5, 1, min_days=3
    )
    assert_same_rows(proposal_df, [("S1", "P3", 3, 10.0, 20.0, 8.0, 12.0, 1)])


def test_backlog_reflects_corrections_for_custom_period(spark, warehouse):
    data_dir = warehouse(
        cases_raw=[case("C1", resolved_at=""), case("C2", resolved_at="")],
        case_updates=[update("C1", 1, resolved_at="2025-03-05")],
    ).root
    backlog_df = open_backlog_by_day(spark, data_dir, march(4), march(6))
    assert_same_rows(
        backlog_df,
        [
            (march(4), "S1", 0, 0, 2),
            (march(5), "S1", 0, 1, 1),
            (march(6), "S1", 0, 0, 1),
        ],
    )
    ageing_df = open_case_ageing(spark, data_dir, as_of=datetime(2025, 3, 4, 10))
    assert_same_rows(ageing_df, [("S1", "standard", "1d_to_3d", 1, 0, "C2", 86400)])


def test_reconciliation_tolerates_control_total_overflow(spark, warehouse):
    totals = {
        "site_code": "S1",
        "report_date": march(3),
        "created_cases": 2**63 - 1,
        "breached_cases": -(2**62),
    }
    tables = warehouse(
        cases_raw=[case()],
        control_totals=[totals | {"feed": feed} for feed in ("north", "south")],
    )
    result_df = control_total_reconciliation(spark, tables.root).select(
        "control_cases", "breach_diff", "outcome"
    )
    assert_same_rows(result_df, [(None, None, "no_control")])


def test_repeat_contact_must_be_strictly_later_and_within_seven_days(warehouse):
    timestamps = (
        "2025-03-01 10:00:00",
        "2025-03-01 10:00:00",
        "2025-03-08 10:00:00",
        "2025-03-15 10:00:01",
    )
    facts_df = warehouse(
        cases_raw=[case(f"C{i}", created_at=ts) for i, ts in enumerate(timestamps)]
    ).facts()
    assert_same_rows(
        compute_repeat_contact_rates(facts_df), [("S1", 0, 4, 2, 50.0, 168.0)]
    )

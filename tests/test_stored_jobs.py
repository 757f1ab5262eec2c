"""Tests for stateful jobs: incremental, out-of-order, interrupted and repeated runs match a single full run."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from deskpulse.catalog import get_report_sql
from deskpulse.errors import InconsistentTotalsError, SchemaDriftError
from deskpulse.jobs import kpi_layer
from deskpulse.jobs.agent_dimension import (
    RosterHistory,
    build_agent_dimension,
    versioned_agent_dimension,
)
from deskpulse.jobs.corrections import CorrectedCases, RestatedDays, merge_case_updates
from deskpulse.jobs.export import export_snapshot_csv
from deskpulse.jobs.incremental import (
    LATE_DELIVERIES,
    IncrementalStore,
    incremental_daily_load,
)
from deskpulse.jobs.outbox import IncidentOutbox, incident_outbox
from deskpulse.jobs.publishing import (
    STAGED_SNAPSHOTS,
    FeedPublisher,
    scheduled_publish_by_feed,
)
from deskpulse.jobs.quarantine import (
    LOADED_CASES,
    QUARANTINE,
    strict_load_with_quarantine,
)
from deskpulse.model.facts import SITE_DAY, build_dated_facts, aggregate_measures
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import CSV_OPTIONS
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.faults import stop_at_write_of
from tests.support.tables import (
    agent,
    case,
    make_cases_for_day,
    delivery,
    march,
    update,
)


@pytest.fixture
def messy(spark, messy_dir):
    return Warehouse(spark, messy_dir)


def test_interrupted_incremental_load_matches_full_load(spark, messy, output):
    assert (
        incremental_daily_load(
            spark, messy.root, output.root, last_day=date(2025, 3, 15)
        ).count()
        == 11
    )
    with stop_at_write_of("load_ledger"):
        incremental_daily_load(
            spark, messy.root, output.root, last_day=date(2025, 3, 20)
        )
    incremental_daily_load(spark, messy.root, output.root)
    history = incremental_daily_load(spark, messy.root, output.root)

    expected = run_duckdb_query(get_report_sql(incremental_daily_load), messy.root)
    assert_same_rows(history, expected.rows)
    store = IncrementalStore(output)
    assert store.cases.read().count() == max(
        run["stored_cases"] for run in expected.dicts()
    )
    rebuilt = aggregate_measures(build_dated_facts(store.cases.read()), *SITE_DAY)
    assert_same_rows(store.site_days.read(), rebuilt.select(*store.site_days.columns))


def test_delivery_logged_after_its_run_is_reported_but_not_loaded(
    spark, warehouse, output
):
    rows = [case("C1"), case("C2", delivery_id=2)]
    run_time = datetime(2025, 3, 4)
    for delivery_count, expected_late in ((1, []), (2, [(2, "north", march(4))])):
        data_dir = warehouse(
            cases_raw=rows, deliveries=[delivery(run_time)] * delivery_count
        ).root
        assert (
            incremental_daily_load(spark, data_dir, output.root).first().stored_cases
            == 1
        )
        assert_same_rows(output.read_table(LATE_DELIVERIES), expected_late)


def test_case_updates_are_order_independent_and_idempotent(messy, output):
    cases = CorrectedCases(output)
    updates = messy.table("case_updates")
    cases.start(messy.table("cases_raw"))
    cases.apply(updates.filter("hour(pulled_at) = 2"))
    with stop_at_write_of("case_versions"):
        cases.apply(updates.filter("hour(pulled_at) = 0"))
    cases.start(messy.table("cases_raw"))
    cases.apply(updates.filter("hour(pulled_at) = 0"))
    cases.apply(updates)
    assert_same_rows(
        cases.read(),
        run_duckdb_query(get_report_sql(merge_case_updates), messy.root).rows,
    )
    missing_id_sql = """SELECT DISTINCT row_id, update_id FROM (FROM cases_raw UNION ALL BY NAME FROM case_updates)
                  WHERE coalesce(case_id, '') = ''"""
    assert_same_rows(
        cases.rejects.read().select("row_id", "update_id"),
        run_duckdb_query(missing_id_sql, messy.root).rows,
    )


def test_restated_days_match_full_rebuild(messy, output):
    days = RestatedDays(output)
    updates = messy.table("case_updates")
    days.start(messy.table("cases_raw"))
    days.apply(updates.filter("hour(pulled_at) = 1"))
    with stop_at_write_of("site_day_counts"):
        days.apply(updates)
    assert not days.apply(updates).isEmpty()
    assert days.apply(updates).isEmpty()
    rebuilt = aggregate_measures(build_dated_facts(messy.current_versions()), *SITE_DAY)
    assert_same_rows(days.site_days.read(), rebuilt.select(*days.site_days.columns))


def test_restatement_deletes_empty_site_day_and_skips_unaffected_days(
    warehouse, output
):
    tables = warehouse(
        cases_raw=[case("C1"), case("C2", created_at="2025-03-09")],
        case_updates=[update("C1", 1, site_code="S2")],
    )
    days = RestatedDays(output)
    days.start(tables.table("cases_raw"))
    changed = days.apply(tables.table("case_updates"))
    assert_same_rows(
        changed.select("site_code", "total_before", "total_after"),
        [("S1", 1, 0), ("S2", 0, 1)],
    )
    assert_same_rows(
        days.site_days.read().select(*SITE_DAY),
        [(date(2025, 3, 3), "S2"), (date(2025, 3, 9), "S1")],
    )


def test_roster_history_handles_late_and_duplicate_exports(messy, output):
    history = RosterHistory(output)
    for day in (10, 24, 31, 17, 24):
        history.apply(messy.table("roster_history").filter(f"day(export_date) = {day}"))
    assert_same_rows(
        history.versions.read(),
        run_duckdb_query(get_report_sql(versioned_agent_dimension), messy.root).rows,
    )


def test_agent_dimension_raises_on_missing_required_column(spark, messy, tmp_path):
    messy.table("agents_raw").drop("team").write.parquet(
        str(tmp_path / "agents_raw.parquet")
    )
    with pytest.raises(SchemaDriftError, match="team"):
        build_agent_dimension(spark, str(tmp_path))


def test_skipped_feed_retains_previously_published_rows(spark, warehouse, output):
    def run_publish(*cases):
        data_dir = warehouse(
            cases_raw=cases, deliveries=[delivery(feed="north"), delivery(feed="south")]
        ).root
        return scheduled_publish_by_feed(spark, data_dir, output.root).select(
            "feed", "action", "published_rows"
        )

    def read_published():
        return (
            FeedPublisher(output)
            .published.read()
            .select("feed", "site_code", "avg_handle_seconds")
        )

    run_publish(
        case(site_code="N1"), case(site_code="S1", delivery_id=2, handle_seconds="900")
    )
    bad_batch = (
        case(site_code="N2"),
        case(site_code="S2", delivery_id=2, handle_seconds="-1"),
    )
    with stop_at_write_of(STAGED_SNAPSHOTS):
        run_publish(*bad_batch)
    assert FeedPublisher(output).publish().isEmpty()
    assert_same_rows(read_published(), [("north", "N1", 600.0), ("south", "S1", 900.0)])
    assert_same_rows(
        run_publish(*bad_batch),
        [("north", "publish_outputs", 1), ("south", "skip_publish", 1)],
    )
    assert_same_rows(read_published(), [("north", "N2", 600.0), ("south", "S1", 900.0)])


def test_accepted_duplicate_is_loaded_when_original_is_quarantined(
    spark, warehouse, output
):
    data_dir = warehouse(
        cases_raw=[
            case(channel=""),
            case(delivery_id=2),
            case(delivery_id=2),
            case(delivery_id=7),
        ],
        deliveries=[delivery(manifest='{"expected_case_rows": 50}'), delivery()],
        agents_raw=[agent()],
    ).root
    for _ in range(2):
        strict_load_with_quarantine(spark, data_dir, output.root)
    assert_same_rows(output.read_table(LOADED_CASES).select("row_id"), [(2,)])
    quarantined = output.read_table(QUARANTINE).select("row_id", "channel", "verdict")
    assert_same_rows(quarantined, [(1, "", "partial"), (4, "chat", "unknown_delivery")])


@pytest.fixture
def fire_on(spark, output):
    """Provide a function that sends alerts for the given days in March to the outbox.

    It returns the outbox changes and the notification IDs keyed by (first day, last day).
    """
    outbox = IncidentOutbox(output)

    def send_alerts(*days):
        alerts = [(march(day), None, "sla_critical_red") for day in days]
        changes = outbox.update(
            spark.createDataFrame(
                alerts, "report_date DATE, site_code STRING, alert_rule STRING"
            )
        )
        incidents = outbox.read().collect()
        assert all(
            row.alert_days == (row.last_date - row.first_date).days + 1
            for row in incidents
        )
        return changes, {
            (row.first_date.day, row.last_date.day): row.notification_id
            for row in incidents
        }

    return send_alerts


def test_extended_incident_keeps_its_notification_id(fire_on):
    _, initial_ids = fire_on(3)
    _, extended_ids = fire_on(2, 3, 4, 6)
    assert (
        extended_ids.keys() == {(2, 4), (6, 6)}
        and extended_ids[2, 4] == initial_ids[3, 3] != extended_ids[6, 6]
    )
    changes, replayed_ids = fire_on(2, 3, 4, 6)
    assert changes.isEmpty() and replayed_ids == extended_ids


def test_adjacent_day_extends_incident_and_only_one_split_part_keeps_id(fire_on):
    _, initial_ids = fire_on(1, 3, 4)
    assert (
        fire_on(5)[1]
        == {(1, 1): initial_ids[1, 1], (3, 5): initial_ids[3, 4]}
        == fire_on()[1]
    )
    _, split_ids = fire_on(3, 5, 6)
    assert (
        split_ids.keys() == {(1, 1), (3, 3), (5, 6)}
        and split_ids[3, 3] == initial_ids[3, 4]
        and len(set(split_ids.values())) == 3
    )


def test_outbox_retracts_only_days_restated_as_healthy(spark, warehouse, output):
    breached_cases = [
        row
        for day in (3, 4)
        for row in make_cases_for_day(day, 1, breached=1, priority="P1")
    ]
    incident_outbox(spark, warehouse(cases_raw=breached_cases).root, output.root)
    incidents = incident_outbox(
        spark,
        warehouse(cases_raw=make_cases_for_day(4, 9, breached=1, priority="P1")).root,
        output.root,
    )
    assert_same_rows(
        incidents.select("first_date", "last_date"), [(march(3), march(3))]
    )


def test_multi_file_export_preserves_order_and_empty_export_overwrites_it(
    spark, messy, warehouse, output
):
    with patch.dict(CSV_OPTIONS, maxRecordsPerFile=7):
        lines = export_snapshot_csv(spark, messy.root, output.root)
    expected = run_duckdb_query(get_report_sql(export_snapshot_csv), messy.root).rows
    assert len(list(Path(output.root).glob("*.csv/*.csv"))) > 20
    assert_same_rows(lines, expected)
    assert_same_rows(
        export_snapshot_csv(spark, warehouse().root, output.root), [min(expected)]
    )


def test_kpi_layer_is_queryable_and_reports_unsafe_dimensions(spark, messy, output):
    summary = kpi_layer.kpi_layer_refresh(spark, messy.root, output.root)
    (dated_case_count,) = spark.sql(
        "SELECT count(created_ts) FROM case_enriched"
    ).first()
    assert (
        spark.sql("SELECT sum(handled_cases) FROM kpi_productivity_rank").first()[0]
        == dated_case_count
    )
    assert not output.read_table(kpi_layer.OVERLAPPING_THRESHOLDS).isEmpty()
    assert not output.read_table(kpi_layer.REPEATED_ROSTER_IDS).isEmpty()
    with pytest.raises(InconsistentTotalsError):
        kpi_layer.require_equal_totals(
            summary.filter("kpi_table != 'kpi_backlog_risk'")
        )

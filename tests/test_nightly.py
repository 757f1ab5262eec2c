"""Tests for incremental nightly loads with late-arriving rows, threshold changes and failure recovery."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from deskpulse.catalog import get_report_sql
from deskpulse.jobs.nightly import NightlyStore, warehouse_nightly_run
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_table,
    run_duckdb_query,
)
from tests.support.faults import stop_at_write_of
from tests.support.messy import generate_messy_tables
from tests.support.tables import agent, case, delivery, march, threshold, update


def read_written_days(table, batch_id: int) -> set[int]:
    paths = Path(table.path).glob(f"batch-{batch_id:08d}.*/*/*.parquet")
    return {
        report_date.day
        for path in paths
        for report_date in pq.ParquetFile(path).read()["report_date"].to_pylist()
    }


def test_incremental_load_matches_full_load_after_late_rows_edits_and_failure(
    spark, warehouse, messy_dir, output
):
    partial_tables = warehouse(
        **{table: rows[::2] for table, rows in generate_messy_tables().items()}
    )
    first_result = collect_table(
        warehouse_nightly_run(
            spark, partial_tables.root, output.root, last_day=march(20)
        )
    )
    assert first_result.rows

    with stop_at_write_of("alerts"):
        warehouse_nightly_run(spark, partial_tables.root, output.root)
    assert_same_table(collect_table(NightlyStore(output).overview()), first_result)

    resumed_result = collect_table(warehouse_nightly_run(spark, messy_dir, output.root))
    assert_same_table(
        resumed_result,
        run_duckdb_query(get_report_sql(warehouse_nightly_run), messy_dir),
    )


def test_nightly_run_rewrites_only_affected_dates_and_retracts_stale_alerts(
    spark, warehouse, output
):
    def make_fields(day, **overrides):
        return {"created_at": str(march(day))} | overrides

    overrides_by_day = {
        2: {"site_code": "misfiled", "resolved_at": "", "first_response_seconds": ""},
        3: {"first_response_seconds": "900"},
        4: {"first_response_seconds": "900"},
        12: {"priority": "P1", "sla_breached": "1"},
        13: {"handle_seconds": "20000"},
    }
    inputs = {
        "cases_raw": [
            case(f"C{day}", **make_fields(day, **overrides_by_day.get(day, {})))
            for day in range(1, 16)
        ],
        "deliveries": [delivery(datetime(2025, 3, 16))],
        "case_updates": [
            update("C2", 1, **make_fields(2, first_response_seconds="")),
            update("C3", 1, **make_fields(3)),
        ],
        "roster_history": [agent(export_date=march(10))],
    }
    store = NightlyStore(output)
    warehouse_nightly_run(
        spark, warehouse(**inputs).root, output.root, last_day=march(16)
    )
    assert_same_rows(
        *store.published(store.alerts),
        [
            (march(2), "misfiled", ["backlog_realtime_red"]),
            (march(4), "S1", ["response_two_days"]),
            (march(12), "S1", ["sla_critical_red"]),
        ],
    )

    inputs["roster_history"].append(agent(team="billing", export_date=march(15)))
    inputs["sla_thresholds"] = [threshold(march(1), None, 50.0, 101.0, priority="P1")]
    overview_df = warehouse_nightly_run(
        spark, warehouse(**inputs).root, output.root, cap_seconds=7200
    )
    assert_same_rows(overview_df.select("site_code", "alert_rules"), 15 * [("S1", [])])
    assert read_written_days(store.response, 1) == set(range(3, 10))
    assert read_written_days(store.sla, 1) == {2, 12}
    assert (
        read_written_days(store.backlog, 1)
        == read_written_days(store.reconciliation, 1)
        == {2}
    )
    assert read_written_days(store.productivity, 1) == {2, 13, 15}
    (productivity_df,) = store.published(store.productivity)
    assert_same_rows(
        productivity_df.filter("day(report_date) IN (9, 13, 15)").select(
            "team", "tenure_segment", "avg_handle_sec"
        ),
        [
            ("unknown", "new_hire", 600.0),
            ("care", "mid_tenure", 7200.0),
            ("billing", "mid_tenure", 600.0),
        ],
    )

    warehouse_nightly_run(
        spark, warehouse(**inputs).root, output.root, cap_seconds=7200
    )
    assert store.ledger.next_batch() == 3 and not list(
        Path(output.root).glob("*/batch-00000002.*/*/*.parquet")
    )

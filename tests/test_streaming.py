"""Streaming results match batch results across out-of-order input, multiple micro-batches and restarts."""

import random

import pytest

from deskpulse.catalog import get_report_sql, reports
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.cases import CleanCaseStream
from deskpulse.streaming.response import stream_response_alerts
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_table,
    run_duckdb_query,
)
from tests.support.faults import stop_at_write_of
from tests.support.messy import generate_messy_tables
from tests.support.tables import case, write_rows

STREAMED_TABLES = ("cases_raw", "case_updates", "deliveries")

# The table that each stream writes last in a micro-batch.
FINAL_TABLES = {
    "stream_clean_cases": "cases",
    "stream_site_day_kpis": "site_day_kpis",
    "stream_sla_status": "sla_status",
    "stream_hourly_response": "hourly_response",
    "stream_response_alerts": "response_alerts",
    "stream_case_state": "case_state",
    "stream_delivery_monitor": "delivery_monitor",
}


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def write_input_batch(landing_dir, table, batch_id, rows):
    write_rows(landing_dir / f"{table}.parquet" / f"{batch_id}.parquet", table, rows)


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_batches_and_restarts_do_not_change_the_result(
    spark, messy_dir, landing, output, name
):
    stream = reports()[name]
    tables = generate_messy_tables()
    for table, rows in tables.items():
        random.Random(3).shuffle(rows)
        if table not in STREAMED_TABLES:
            write_input_batch(landing, table, 0, rows)

    def write_and_process_batch(batch_id):
        for table in STREAMED_TABLES:
            write_input_batch(landing, table, batch_id, tables[table][batch_id::3])
        return stream(spark, str(landing), output.root)

    write_and_process_batch(0)
    with stop_at_write_of(FINAL_TABLES[name]):
        write_and_process_batch(1)
    assert_same_table(
        collect_table(write_and_process_batch(2)),
        run_duckdb_query(get_report_sql(stream), messy_dir),
    )


def test_late_row_retracts_alert_for_later_day(spark, landing, output):
    write_input_batch(
        landing,
        "cases_raw",
        0,
        [case("C1"), case("C2", created_at="2025-03-04", first_response_seconds="300")],
    )
    alerts = stream_response_alerts(spark, str(landing), output.root)
    assert_same_rows(
        alerts.select("avg_frt_sec", "frt_7d_ma", "frt_signal"),
        [(300.0, 200.0, "alert")],
    )
    write_input_batch(
        landing, "cases_raw", 1, [case("C3", row_id=3, first_response_seconds="500")]
    )
    assert stream_response_alerts(spark, str(landing), output.root).isEmpty()


def test_running_stream_caps_handle_time_and_keeps_lowest_row_id(
    spark, landing, output
):
    write_input_batch(landing, "agents_raw", 0, [])
    write_input_batch(landing, "cases_raw", 0, [case(row_id=9, handle_seconds="50")])
    tables = Warehouse(spark, str(landing))
    job = CleanCaseStream(output, tables.roster(), cap_seconds=100)
    assert_same_rows(
        job.catch_up(tables.stream("cases_raw"))["row_id", "handle_seconds_capped"],
        [(9, 50)],
    )

    write_input_batch(landing, "cases_raw", 1, [case(row_id=2, handle_seconds="500")])
    write_input_batch(landing, "cases_raw", 2, [case(row_id=5, handle_seconds="70")])
    query = job.start(
        tables.stream("cases_raw", batch_bytes=1), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result()["row_id", "handle_seconds_capped"], [(2, 100)])
    assert job.cases.next_batch() == 3

"""Test shuffle, write and memory costs per job. Very long customer IDs make full case rows dominate the metrics."""

from datetime import datetime
from random import Random

import pytest

from deskpulse.jobs.corrections import merge_case_updates
from deskpulse.jobs.daily_run import daily_kpi_run
from deskpulse.jobs.incremental import incremental_daily_load
from deskpulse.jobs.kpi_layer import kpi_layer_refresh
from deskpulse.jobs.nightly import warehouse_nightly_run
from deskpulse.jobs.quarantine import strict_load_with_quarantine
from deskpulse.plans.kpis.daily import clean_cases
from deskpulse.plans.kpis.views import query_model, sql_kpi_scorecard
from deskpulse.plans.quality.duplicates import repeated_pull_report
from deskpulse.sources.warehouse import Warehouse
from tests.support.costs import recorded_costs
from tests.support.faults import session_settings
from tests.support.tables import agent, case, delivery, march, update, write_warehouse

CASES, REPEATS, ID_BYTES = 4_000, 40, 32_000
ALL_CASES_BYTES = CASES * ID_BYTES

# Keep batches of wide rows small enough to fit in the test session's heap.
SMALL_BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": "64"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory) -> str:
    """Write wide case rows with a few duplicates and updates. Every 100th case is in the later of two deliveries."""
    # Customer IDs are synthetic random strings.
    ids = [Random(n).randbytes(ID_BYTES // 2).hex() for n in range(CASES)]
    cases = [
        case(f"C{n}", customer_id=ids[n], delivery_id=1 + (n % 100 == 99))
        for n in range(CASES)
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("wide"),
        cases_raw=cases + cases[:REPEATS],
        case_updates=[
            update(f"C{n}", 1, sla_breached="1") for n in range(0, CASES, 40)
        ],
        deliveries=[delivery(datetime(2025, 3, 4)), delivery()],
        agents_raw=[agent()],
    )


@pytest.fixture
def measured(spark, wide_dir, tmp_path):
    """Provide a helper that fully executes a report and returns an expression's sum and the cost metrics."""

    def run_report(report, sum_expr: str, settings=None, **options):
        with session_settings(spark, SMALL_BATCHES | (settings or {})):
            with recorded_costs(spark, tmp_path) as costs:
                result_df = report(spark, wide_dir, **options)
                result_df.write.format("noop").mode("overwrite").save()
            return result_df.selectExpr(f"sum({sum_expr})").first()[0], costs

    return run_report


@pytest.mark.parametrize(
    ("last_day", "expected"), [(march(31), CASES), (march(30), CASES - CASES // 100)]
)
def test_nightly_run_shuffles_compressed_cases_once(measured, last_day, expected):
    case_count, costs = measured(
        warehouse_nightly_run, "total_cases", NO_BROADCAST, last_day=last_day
    )
    assert case_count == expected
    assert costs["shuffled"] < 0.9 * ALL_CASES_BYTES


def test_merge_does_not_reshuffle_unchanged_cases(measured):
    updated_count, costs = measured(
        merge_case_updates, "INT(merge_action = 'updated')", NO_BROADCAST
    )
    assert updated_count == CASES // 40
    assert costs["shuffled"] < 1.3 * ALL_CASES_BYTES


@pytest.mark.parametrize("too_many_deliveries", [False, True])
def test_incremental_load_adds_delivery_shuffle_only_above_broadcast_limit(
    measured, monkeypatch, too_many_deliveries
):
    if too_many_deliveries:
        monkeypatch.setattr("deskpulse.jobs.incremental.MAX_BROADCAST_DELIVERIES", 1)
    case_count, costs = measured(incremental_daily_load, "new_cases", NO_BROADCAST)
    assert case_count == CASES
    assert costs["shuffled"] < (1.3 + too_many_deliveries) * ALL_CASES_BYTES


def test_duplicate_report_does_not_shuffle_unique_cases(measured):
    duplicate_count, costs = measured(repeated_pull_report, "copies - 1", NO_BROADCAST)
    assert duplicate_count == REPEATS
    assert costs["shuffled"] < 0.3 * ALL_CASES_BYTES


def test_cleaning_does_not_buffer_entire_file_in_one_task(measured):
    case_count, costs = measured(clean_cases, "1")
    assert case_count == CASES
    assert costs["task_memory"] < ALL_CASES_BYTES


def test_daily_run_does_not_buffer_entire_file_in_one_task(measured):
    case_count, costs = measured(daily_kpi_run, "total_cases")
    assert case_count == CASES
    assert costs["task_memory"] < ALL_CASES_BYTES


def test_daily_run_bounds_task_memory_under_agent_skew_without_broadcast(measured):
    case_count, costs = measured(daily_kpi_run, "total_cases", NO_BROADCAST)
    assert case_count == CASES
    assert costs["task_memory"] < ALL_CASES_BYTES


def test_scorecard_does_not_shuffle_unique_cases(measured):
    case_count, costs = measured(sql_kpi_scorecard, "total_cases")
    assert case_count == CASES
    assert costs["shuffled"] < 0.3 * ALL_CASES_BYTES


def test_scorecard_without_broadcast_writes_full_rows_once_and_does_not_shuffle_them(
    measured,
):
    case_count, costs = measured(sql_kpi_scorecard, "total_cases", NO_BROADCAST)
    assert case_count == CASES
    assert costs["shuffled"] < 0.3 * ALL_CASES_BYTES
    assert costs["written"] < 0.7 * ALL_CASES_BYTES


def test_enriched_view_bounds_task_memory_under_agent_and_site_skew(measured):
    def query_customer_ids(spark, data_dir):
        return query_model(
            Warehouse(spark, data_dir), "SELECT customer_id FROM case_enriched"
        )

    id_bytes, costs = measured(query_customer_ids, "length(customer_id)", NO_BROADCAST)
    assert id_bytes == ALL_CASES_BYTES
    assert costs["task_memory"] < ALL_CASES_BYTES


def test_kpi_layer_compresses_tables_and_does_not_shuffle_unique_cases(measured):
    case_count, costs = measured(
        kpi_layer_refresh, "IF(kpi_table = 'kpi_sla_breach', case_total, 0)"
    )
    assert case_count == CASES
    assert costs["shuffled"] < 0.3 * ALL_CASES_BYTES
    assert costs["written"] < 1.3 * ALL_CASES_BYTES


def test_strict_load_does_not_buffer_entire_file_in_one_task(measured):
    loaded_count, costs = measured(strict_load_with_quarantine, "loaded_rows")
    assert loaded_count == CASES
    assert costs["task_memory"] < ALL_CASES_BYTES

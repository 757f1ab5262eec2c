"""Compare each report with its SQL definition on sample, messy and empty tables."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from deskpulse.catalog import get_report_sql, reports
from deskpulse.errors import NotReadyError
from tests.support.compare import assert_same_table, collect_table, run_duckdb_query
from tests.support.tables import sample_dir, write_warehouse

REPORTS_WITH_DEFINITIONS = [
    name for name, report in reports().items() if get_report_sql(report)
]
REPORTS_REQUIRING_ROWS = ("daily_kpi_run", "daily_run_from_files")


@pytest.fixture(scope="module")
def folders(messy_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_warehouse(tmp_path_factory.mktemp("empty"))
    sample_dirs = (
        {"sample": sample_dir("sf0.001")} if "TEST_DATA_DIR" in os.environ else {}
    )
    return {"messy": messy_dir, "empty": empty_dir} | sample_dirs


@pytest.fixture(scope="module")
def runs(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected reports concurrently, since tables this small leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_report(name: str, tables: str):
        return collect_table(reports()[name](spark, folders[tables]))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (params["name"], params["tables"]): pool.submit(run_report, **params)
            for params in selected_params
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", REPORTS_WITH_DEFINITIONS)
def test_report_matches_sql_definition(runs, folders, name, tables):
    expected = run_duckdb_query(
        get_report_sql(reports()[name]), folders.get(tables) or sample_dir("sf0.001")
    )
    assert (
        expected.rows or tables == "sample"
    ), "the messy tables should exercise every report"
    assert_same_table(runs[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", reports())
def test_report_handles_empty_input(runs, folders, name, tables):
    if name in REPORTS_REQUIRING_ROWS:
        assert isinstance(runs[name, tables].exception(), NotReadyError)
    elif name in REPORTS_WITH_DEFINITIONS:
        assert_same_table(
            runs[name, tables].result(),
            run_duckdb_query(get_report_sql(reports()[name]), folders[tables]),
        )
    else:
        assert runs[name, tables].result().rows == []

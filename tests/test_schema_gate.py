"""Tests that reports reject input tables with missing required columns."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deskpulse.catalog import reports
from deskpulse.errors import SchemaDriftError
from deskpulse.plans.kpis.sla import kpi_sla_breach
from deskpulse.plans.quality.gate import DRIFTED_DELIVERIES, kpi_schema_gate
from deskpulse.sources.schemas import CASE_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.streaming.kpis import SiteDayStream
from tests.support.compare import assert_same_rows
from tests.support.faults import session_settings
from tests.support.tables import case, make_cases_for_day, delivery, march, write_rows

MISSING_COLUMNS = {
    "cases_raw": "sla_breached",
    "case_updates": "sla_breached",
    "agents_raw": "team",
    "roster_history": "export_date",
    "sla_thresholds": "bad_threshold_pct",
    "deliveries": "manifest",
    "inbox_files": "content",
    "control_totals": "created_cases",
    "open_tickets": "case_id",
    "qa_reviews": "sla_breached",
    "agent_schedule": "work_date",
}


def copy_with_column_changes(source, target, **column_mapping):
    """Copy a Parquet file, renaming the given columns and dropping those mapped to None."""
    table = pq.read_table(source).drop_columns(
        [name for name, new_name in column_mapping.items() if new_name is None]
    )
    pq.write_table(
        table.rename_columns(
            [column_mapping.get(name, name) for name in table.column_names]
        ),
        target,
    )


@pytest.fixture(scope="module")
def drifted_dir(messy_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("drifted")
    for table, column in MISSING_COLUMNS.items():
        copy_with_column_changes(
            f"{messy_dir}/{table}.parquet",
            target_dir / f"{table}.parquet",
            **{column: None},
        )
    return str(target_dir)


@pytest.mark.parametrize("name", reports())
def test_every_report_raises_on_missing_column_and_writes_nothing(
    spark, drifted_dir, tmp_path, name
):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_settings(spark, allow_core_confs), session_settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        with pytest.raises(SchemaDriftError) as exc_info:
            reports()[name](spark, drifted_dir)
    assert exc_info.value.missing == [MISSING_COLUMNS[exc_info.value.source]]
    assert not list(tmp_path.iterdir())


def test_column_names_are_case_sensitive_and_optional_columns_may_be_absent(
    spark, warehouse
):
    tables = warehouse(cases_raw=[case(sla_breached="1")])
    path = tables.path("cases_raw")
    copy_with_column_changes(path, path, resolved_at=None, agent_id=None)
    assert kpi_sla_breach(spark, tables.root).first().sla_status == "red"
    copy_with_column_changes(path, path, sla_breached="SLA_Breached", channel=None)
    with pytest.raises(SchemaDriftError, match=r"\['channel', 'sla_breached'\]"):
        kpi_sla_breach(spark, tables.root)


def test_schema_drift_in_single_file_fails_batch_and_stream(spark, tmp_path, output):
    table_dir = Path(tmp_path, "cases_raw.parquet")
    tables = Warehouse(spark, str(tmp_path))
    for i in range(3):
        write_rows(
            table_dir / f"{i}.parquet", "cases_raw", [case(f"C{i}", sla_breached=None)]
        )
    stream_df = tables.stream("cases_raw")
    copy_with_column_changes(
        table_dir / "1.parquet", table_dir / "1.parquet", sla_breached=None
    )
    with pytest.raises(SchemaDriftError, match="sla_breached"):
        tables.table("cases_raw")
    with pytest.raises(
        StreamingQueryException, match="Schema drift in cases_raw.*sla_breached"
    ):
        SiteDayStream(output).catch_up(stream_df)
    assert SiteDayStream(output).result().isEmpty()


def test_status_is_withheld_until_every_case_arrives_in_valid_delivery(
    spark, warehouse, output
):
    partially_drifted_rows = make_cases_for_day(3, 25, breached=2) + make_cases_for_day(
        3, 1, delivery_id=2
    )
    redelivered_rows = [
        case(created_at="2025-03-04", delivery_id=2),
        case(created_at="2025-03-04", sla_breached="1"),
    ]
    drifted_header = [
        name.replace("sla_breached", "SLA_Breached") for name in CASE_FILE.columns
    ]
    tables = warehouse(
        cases_raw=[
            *partially_drifted_rows,
            *redelivered_rows,
            *make_cases_for_day(5, 1, delivery_id=9),
        ],
        deliveries=[delivery(), delivery(cases_header=drifted_header)],
    )
    assert_same_rows(
        kpi_schema_gate(spark, tables.root, output.root),
        [
            (march(3), "S1", 25, 1, 8.0, "withheld", "green", True),
            (march(4), "S1", 1, 0, 100.0, "red", "green", True),
            (march(5), "S1", 0, 1, None, "withheld", "green", False),
        ],
    )
    assert_same_rows(
        output.read_table(DRIFTED_DELIVERIES).select("delivery_id", "missing_columns"),
        [(2, ["sla_breached"]), (9, sorted(CASE_FILE.required))],
    )

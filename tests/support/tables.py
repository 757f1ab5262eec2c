"""Builders for small test warehouses. Rows have defaults, so tests override only the values they need."""

import csv
import io
import os
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskpulse.policy import AS_OF, INBOX_AS_OF
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE, TABLE_SCHEMAS


def sample_dir(scale: str) -> str:
    """A folder of the sample tables. Without them, the calling test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder of the sample tables",
            allow_module_level=True,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def case(case_id: str | None = "C1", **values) -> dict:
    return {
        "delivery_id": 1,
        "case_id": case_id,
        "customer_id": "U1",
        "site_code": "S1",
        "channel": "chat",
        "issue_type": "voucher",
        "priority": "P3",
        "created_at": "2025-03-03 10:00:00",
        "first_response_seconds": "100",
        "handle_seconds": "600",
        "resolved_at": "2025-03-30 12:00:00",
        "sla_target_seconds": "86400",
        "sla_breached": "0",
        "agent_id": "A1",
    } | values


def march(day):
    return date(2025, 3, day)


def make_cases_for_day(day, count, breached=0, **values):
    """Build ``count`` distinct cases for a day in March, marking the first ``breached`` as SLA breaches."""
    id_prefix = "-".join(map(str, values.values()))
    return [
        case(
            f"{id_prefix}-{day}-{i}",
            created_at=str(march(day)),
            sla_breached=str(int(i < breached)),
            **values,
        )
        for i in range(count)
    ]


def update(case_id: str | None, pulled_hour: int, **values) -> dict:
    return case(case_id, pulled_at=datetime(2025, 3, 20, pulled_hour), **values)


def agent(agent_id: str | None = "A1", **values) -> dict:
    return {
        "agent_id": agent_id,
        "team": "care",
        "shift": "early",
        "manager": "M1",
        "tenure_months": "12",
    } | values


def shift(
    agent_id: str | None,
    start_minute: int | None = 480,
    scheduled_minutes: int | None = 480,
    **values,
) -> dict:
    return {
        "work_date": AS_OF.date(),
        "agent_id": agent_id,
        "site_code": "S1",
        "start_minute": start_minute,
        "scheduled_minutes": scheduled_minutes,
    } | values


def delivery(run_at: datetime = AS_OF, **values) -> dict:
    return {
        "feed": "north",
        "run_at": run_at,
        "cases_modified_at": run_at - timedelta(hours=1),
        "cases_header": list(CASE_FILE.columns),
        "roster_modified_at": run_at - timedelta(hours=2),
        "roster_header": list(ROSTER_FILE.columns),
        "manifest": '{"expected_case_rows": 1}',
    } | values


def threshold(
    start: date | None,
    end: date | None,
    warn_pct: float | None,
    bad_pct: float | None,
    **values,
) -> dict:
    return {
        "site_code": "S1",
        "priority": "P3",
        "effective_start_dt": start,
        "effective_end_dt": end,
        "warn_threshold_pct": warn_pct,
        "bad_threshold_pct": bad_pct,
    } | values


def make_inbox_file(kind: str, content: str, hours_old: float = 1) -> dict:
    return {
        "feed": "north",
        "kind": kind,
        "modified_at": INBOX_AS_OF - timedelta(hours=hours_old),
        "content": content,
    }


def to_csv_text(rows: Iterable[dict], columns: Sequence[str]) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows(
        [columns, *[[row.get(column) for column in columns] for row in rows]]
    )
    return buffer.getvalue()


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write a table's rows to a single Parquet file. Omitted IDs default to the 1-based row number."""
    schema = _arrow_schema(table)
    if schema.names[0].endswith("_id"):
        rows = [
            {schema.names[0]: row_id} | row for row_id, row in enumerate(rows, start=1)
        ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_warehouse(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every warehouse table, leaving unspecified tables empty."""
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

"""Helpers to compare results as multisets of rows and run the SQL definitions in DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from deskpulse.sources.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


class Table(NamedTuple):
    """A collected query result: column names, Spark types and rows."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]

    def dicts(self) -> list[dict]:
        return [
            {name: value for (name, _), value in zip(self.dtypes, row)}
            for row in self.rows
        ]


def collect_table(df: DataFrame) -> Table:
    return Table(df.dtypes, [tuple(row) for row in df.collect()])


def run_duckdb_query(sql: str, data_dir: str) -> Table:
    """Run a DuckDB query with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return Table(list(zip(result.columns, spark_types)), result.fetchall())


def _sort_key(row: Sequence) -> tuple:
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: Table, expected: Table) -> None:
    assert (
        actual.dtypes == expected.dtypes
    ), f"got {actual.dtypes}, expected {expected.dtypes}"
    assert_same_rows(actual.rows, expected.rows)

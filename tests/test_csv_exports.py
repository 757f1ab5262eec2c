"""Tests for reading CSV exports: header handling and files with many input splits. The malformed data is synthetic."""

import csv
import io
import random
from datetime import datetime, timezone

import pytest

from deskpulse.catalog import get_report_sql
from deskpulse.errors import NotReadyError
from deskpulse.functions.csv import parse_csv_fields
from deskpulse.jobs.daily_run import run_daily, run_daily_on_inbox
from deskpulse.model.cases import CLEANING_COLUMNS
from deskpulse.plans.kpis.daily import site_day_snapshot
from deskpulse.sources.extracts import read_csv_extract
from deskpulse.sources.inbox import REJECTED_FILES, read_inbox_folder
from deskpulse.sources.lines import RECORD_POSITION_COLUMNS, read_records
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.faults import session_settings
from tests.support.tables import agent, case, to_csv_text

SMALL_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "1k",
    "spark.sql.files.openCostInBytes": "1",
}


@pytest.fixture
def drop(tmp_path):
    def write_file(name, text):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        return str(tmp_path / name)

    return write_file


def utc_now():
    return datetime.now(timezone.utc)


def test_multiline_records_across_splits_match_python_csv_reader(spark, drop, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["ab", '"', '""', ",", "\n", "\r\n", "\r"], k=2_500))
        for _ in range(3)
    ]
    texts = [
        *random_texts,
        'h\n"' + "spans several splits\n" * 200 + '",x\nlast,"never closed\n\nend',
    ]
    texts = {
        f"file:{drop(f'parts/{index}.csv', text + '.')}": text + "."
        for index, text in enumerate(texts)
    }
    with session_settings(spark, SMALL_SPLITS):
        headers_df, records_df = read_records(spark.read, str(tmp_path / "parts"))
    actual = {
        file: [header]
        for file, header in headers_df.select(
            "file", parse_csv_fields("header")
        ).collect()
    }
    for file, fields in (
        records_df.orderBy(*RECORD_POSITION_COLUMNS)
        .select("file", parse_csv_fields("record"))
        .collect()
    ):
        actual[file].append(fields)
    assert records_df.select("file", "split").distinct().count() > 10
    assert actual == {
        file: list(filter(None, csv.reader(io.StringIO(text, newline=""))))
        for file, text in texts.items()
    }


def test_preserves_extra_columns_and_uses_last_value_for_duplicate_column(
    spark, drop, output
):
    extras = {
        "source_file": "f",
        "record_place": "p",
        "Priority": "urgent",
        "Team": "t",
        "a.b c": "x",
        "": "y",
    }
    header = [*CASE_FILE.columns, *extras, "resolved_at"]
    values = [*map(case().get, CASE_FILE.columns), *extras.values(), ""]
    cases_path = drop("cases.csv", f"{','.join(header)}\n{','.join(values)}\n")
    run = run_daily(
        read_csv_extract(
            spark,
            cases_path,
            drop("agents.csv", to_csv_text([agent()], ROSTER_FILE.columns)),
        ),
        output,
        utc_now(),
    )
    passthrough_columns = [
        "source_file",
        "record_place",
        "Priority_2",
        "Team_2",
        "a.b c",
        "unnamed",
    ]
    assert run.cleaned.columns == [
        *CASE_FILE.columns,
        *passthrough_columns,
        *CLEANING_COLUMNS,
    ]
    row = run.cleaned.first()
    assert [row[name] for name in passthrough_columns] == list(extras.values())
    assert (row.priority, row.team, row.is_open_case) == ("P3", "care", 1)


def test_rejects_part_files_with_mismatched_headers(spark, drop, tmp_path):
    for index, columns in enumerate((CASE_FILE.columns, CASE_FILE.columns[::-1])):
        drop(f"cases/{index}.csv", to_csv_text([case()], columns))
    with pytest.raises(NotReadyError, match="different headers"):
        read_csv_extract(
            spark,
            str(tmp_path / "cases"),
            drop("agents.csv", to_csv_text([agent()], ROSTER_FILE.columns)),
        )


def test_daily_run_on_csv_export_matches_source_tables(
    spark, messy_dir, output, tmp_path
):
    tables = Warehouse(spark, messy_dir)
    export = OutputFolder(spark, str(tmp_path / "export"))
    paths = [
        export.write_csv(f"{name}.csv", tables.table(name), ["row_id"])
        for name in ("cases_raw", "agents_raw")
    ]
    run = run_daily(read_csv_extract(spark, *paths), output, utc_now())
    assert_same_rows(
        run.snapshot,
        run_duckdb_query(get_report_sql(site_day_snapshot), messy_dir).rows,
    )


def test_splitting_large_inbox_file_preserves_record_order(
    spark, drop, output, tmp_path
):
    case_rows = [
        case(f"C{index}", channel=channel)
        for channel in ("first\npull", "second")
        for index in range(40)
    ]
    drop("inbox/north/cases.csv", to_csv_text(case_rows, CASE_FILE.columns))
    drop("inbox/south/cases.csv", to_csv_text(case_rows, CASE_FILE.columns[1:]))
    drop("inbox/north/agents.csv", to_csv_text([agent()], ROSTER_FILE.columns))
    drop("inbox/west/agents.csv", "\n")
    with session_settings(spark, SMALL_SPLITS):
        inbox_df = read_inbox_folder(spark, str(tmp_path / "inbox"))
    assert inbox_df.selectExpr("max(length(content))").first()[0] < 1500
    run = run_daily_on_inbox(inbox_df, output, utc_now())
    assert_same_rows(run.cleaned.groupBy("channel").count(), [("first\npull", 40)])
    assert_same_rows(
        output.read_table(REJECTED_FILES).select("feed"), [("south",), ("west",)]
    )

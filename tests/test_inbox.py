"""Test CSV ingestion against Python's ``csv`` module. The malformed inputs are synthetic."""

import csv
import io
from itertools import product

import pytest
from pyspark.sql.functions import explode, posexplode

from deskpulse.catalog import get_report_sql
from deskpulse.errors import NotReadyError
from deskpulse.functions.csv import parse_csv_fields, csv_records
from deskpulse.jobs.agent_dimension import (
    CurrentRoster,
    build_agent_dimension,
    refresh_roster_from_files,
)
from deskpulse.jobs.daily_run import daily_kpi_run, daily_run_from_files
from deskpulse.jobs.ingestion import CaseFileLoader, ingest_case_files
from deskpulse.plans.kpis.daily import agent_day_productivity
from deskpulse.sources.inbox import REJECTED_FILES
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.faults import stop_at_write_of
from tests.support.tables import (
    agent,
    case,
    to_csv_text,
    make_inbox_file,
    read_rows,
    sample_dir,
)


def reference_parse_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


def reference_accepted_records(data_dir, schema):
    """Return the records from files that match the schema's kind and required columns, in delivery order."""
    accepted = []
    for file in sorted(
        read_rows(data_dir, "inbox_files"),
        key=lambda file: (file["modified_at"], file["file_id"]),
    ):
        header = next(csv.reader(io.StringIO(file["content"], newline="")), [])
        if file["kind"] == schema.kind and set(schema.required) <= set(header):
            for record_no, record in enumerate(
                reference_parse_records(file["content"])[1:], start=1
            ):
                fields_by_name = dict(zip(header, record + [""] * len(header)))
                values = {
                    column: fields_by_name.get(column) or None
                    for column in schema.columns
                }
                accepted.append(
                    {"file_id": file["file_id"], "record_no": record_no} | values
                )
    return accepted


def make_case_file(*case_ids, columns=CASE_FILE.columns, **metadata):
    return make_inbox_file(
        "cases", to_csv_text(map(case, case_ids), columns), **metadata
    )


def make_roster_file(*agents, **metadata):
    return make_inbox_file(
        "agents", to_csv_text(agents, ROSTER_FILE.columns), **metadata
    )


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, messy_dir):
    return messy_dir if request.param == "messy" else sample_dir("sf0.01")


def test_csv_parsing_matches_python_for_all_short_inputs(spark):
    texts = [
        "".join(characters)
        for length in range(7)
        for characters in product('a,"\r\n', repeat=length)
    ]
    files_df = spark.createDataFrame(enumerate(texts), "id INT, text STRING")
    records_df = files_df.select("id", posexplode(csv_records("text")))
    expected = [
        (file_id, *record)
        for file_id, text in enumerate(texts)
        for record in enumerate(reference_parse_records(text))
    ]
    assert_same_rows(records_df.select("id", "pos", parse_csv_fields("col")), expected)


def test_long_fields_and_records_are_not_truncated(spark):
    record = ['say "x",\n' * 100_000, *["y"] * 50_000]
    file_df = spark.createDataFrame([(to_csv_text([], record),)], "text STRING")
    assert (
        file_df.select(explode(csv_records("text")))
        .select(parse_csv_fields("col"))
        .first()[0]
        == record
    )


def test_case_ingestion_uses_per_file_headers(spark, data_dir):
    expected = [
        record.values() for record in reference_accepted_records(data_dir, CASE_FILE)
    ]
    assert_same_rows(ingest_case_files(spark, data_dir), expected)


def test_roster_files_upsert_agents_in_delivery_order(spark, data_dir, warehouse):
    raw_agents = sorted(
        read_rows(data_dir, "agents_raw"), key=lambda row: row["row_id"]
    )
    rows = [
        row | {"row_id": index}
        for index, row in enumerate(
            raw_agents + reference_accepted_records(data_dir, ROSTER_FILE)
        )
    ]
    file_id_by_agent = {row["agent_id"]: row.get("file_id") for row in rows}
    dimension_rows = run_duckdb_query(
        get_report_sql(build_agent_dimension), warehouse(agents_raw=rows).root
    ).rows
    expected = [
        (*entry[:5], file_id_by_agent[entry[0]])
        for entry in dimension_rows
        if entry[0] != "A999"
    ]
    assert_same_rows(refresh_roster_from_files(spark, data_dir), expected)


def test_run_from_files_matches_run_from_loaded_records(spark, data_dir, warehouse):
    cases = reference_accepted_records(data_dir, CASE_FILE)
    loaded_dir = warehouse(
        cases_raw=cases, agents_raw=reference_accepted_records(data_dir, ROSTER_FILE)
    ).root
    run_flags = (
        len(cases) < 1500,
        run_duckdb_query(get_report_sql(daily_kpi_run), loaded_dir).dicts()[0][
            "publish_allowed"
        ],
    )
    expected = [
        (*row, *run_flags)
        for row in run_duckdb_query(
            get_report_sql(agent_day_productivity), loaded_dir
        ).rows
    ]
    assert_same_rows(daily_run_from_files(spark, data_dir), expected)


def test_files_are_loaded_exactly_once_after_interruption(warehouse, output):
    files = [
        make_case_file("C1", "C2"),
        make_case_file("C3", columns=CASE_FILE.columns[2:]),
        make_case_file("C4"),
    ]
    inbox_df = warehouse(inbox_files=files).table("inbox_files")
    loader = CaseFileLoader(output)
    loader.load(inbox_df.filter("file_id = 1"))
    with stop_at_write_of("case_file_log"):
        loader.load(inbox_df)
    loader.load(inbox_df)
    loader.load(inbox_df)
    loaded_df = loader.records.read().select("file_id", "record_no", "case_id")
    assert_same_rows(loaded_df, [(1, 1, "C1"), (1, 2, "C2"), (3, 1, "C4")])
    assert_same_rows(
        loader.refused()["file_id", "missing_columns"],
        [(2, ["case_id", "customer_id"])],
    )


def test_older_roster_file_does_not_overwrite_newer_records(warehouse, output):
    files = [
        make_roster_file(agent(team="newer")),
        make_roster_file(agent(team="older"), agent("A2"), hours_old=9),
    ]
    tables = warehouse(agents_raw=[agent(), agent("A3")], inbox_files=files)
    roster = CurrentRoster(output)
    roster.start(tables.table("agents_raw"))
    for file_id in (1, 2, 2):
        roster.apply(tables.table("inbox_files").filter(f"file_id = {file_id}"))
    roster_df = roster.read().select("agent_id", "team", "source_file_id")
    assert_same_rows(
        roster_df, [("A1", "newer", 1), ("A2", "care", 2), ("A3", "care", None)]
    )


def test_rejected_file_is_recorded_and_counts_toward_freshness(
    spark, warehouse, output
):
    files = [
        make_case_file("C1", hours_old=40),
        make_inbox_file("cases", ""),
        make_roster_file(agent()),
    ]
    assert (
        daily_run_from_files(spark, warehouse(inbox_files=files).root, output.root)
        .first()
        .publish_allowed
    )
    assert_same_rows(
        output.read_table(REJECTED_FILES)["file_id", "missing_columns"],
        [(2, sorted(CASE_FILE.required))],
    )


def test_roster_without_valid_agents_aborts_run(spark, warehouse):
    files = [make_case_file("C1"), make_roster_file(agent("A999"), agent(""))]
    with pytest.raises(NotReadyError, match="roster is empty"):
        daily_run_from_files(spark, warehouse(inbox_files=files).root)

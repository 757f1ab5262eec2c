"""Tests for exporting cleaned case files. The irregular headers and malformed records are synthetic."""

import csv
import io
from datetime import datetime
from pathlib import Path

from deskpulse.jobs.cleaned_files import CLEANED_FILES, export_cleaned_case_files
from deskpulse.model.cases import CLEANING_COLUMNS
from deskpulse.policy import AS_OF
from deskpulse.sources.inbox import REJECTED_FILES
from deskpulse.sources.schemas import CASE_FILE
from tests.support.cases import cases_of
from tests.support.tables import agent, make_inbox_file, read_rows

REQUIRED_HEADER = "case_id,customer_id,site_code,channel,priority,created_at,handle_seconds,sla_breached"

INPUT_CSV = (
    f'team,note,{REQUIRED_HEADER},Priority,"a,b",,note\r\n'
    'old,lost,C1,U1, S1,chat,P1,3/9/2025 2:30,10.9,0,low,"say ""hé""",x,"two\r\nlines",surplus\r\n'
    "old,lost,C1,U2,S2,chat,P2,3/9/2025 2:30,1,1\r\n"
    "\r\n"
    'old,lost,"C2",,,,,soon,99\r\n'
)
EXPECTED_CLEANED_CSVS = [
    f'team,note,{REQUIRED_HEADER},Priority,"a,b",,agent_id,issue_type,created_ts,resolved_ts,resolution_seconds,'
    "invalid_duration_flag,is_open_case,handle_seconds_capped,manager",
    'unknown,"two\r\nlines",C1,U1, S1,chat,P1,3/9/2025 2:30,10.9,0,low,"say ""hé""",x,A999,unknown,'
    "2025-03-09 02:30:00,2025-03-09 03:00:00,1800,0,1,10,unknown",
    "unknown,,C2,,,,,soon,99,,,,,A999,unknown,,2025-03-09 03:00:00,,1,1,10,unknown",
]


def read_exported_files(output) -> dict[int, str]:
    paths = list(Path(output.path(CLEANED_FILES)).glob("file_id=*/part-*"))
    contents_by_file_id = {
        int(path.parent.name.split("=")[1]): path.read_bytes().decode()
        for path in paths
    }
    assert len(contents_by_file_id) == len(paths), "each export should be a single file"
    return contents_by_file_id


def parse_csv(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


def test_preserves_extra_columns_from_table_and_disk_inputs(
    spark, warehouse, output, tmp_path
):
    contents = [
        INPUT_CSV,
        REQUIRED_HEADER,
        INPUT_CSV.replace("channel", "Channel").replace("case_id", "id"),
    ]
    tables = warehouse(
        inbox_files=[make_inbox_file("cases", content) for content in contents],
        agents_raw=[agent()],
    )
    (feed_dir := tmp_path / "inbox" / "north").mkdir(parents=True)
    for index, content in enumerate(contents):
        (feed_dir / f"cases{index}.csv").write_bytes(content.encode())

    for inbox_dir in (None, str(feed_dir.parent)):
        lines_df = export_cleaned_case_files(
            spark, tables.root, output.root, datetime(2025, 3, 9, 3), inbox_dir
        )
        assert sorted((row.line_no, row.line) for row in lines_df.collect()) == list(
            enumerate(EXPECTED_CLEANED_CSVS, start=1)
        )
        assert list(read_exported_files(output).values()) == [
            "\n".join(EXPECTED_CLEANED_CSVS) + "\n"
        ]
        assert [
            row.missing_columns for row in output.read_table(REJECTED_FILES).collect()
        ] == [["case_id", "channel"]]


def test_cleans_each_file_as_independent_extract(spark, messy_dir, warehouse, output):
    expected = {}
    roster = read_rows(messy_dir, "agents_raw")
    cleaned_columns = ("agent_id", "issue_type", *CLEANING_COLUMNS)
    for file in read_rows(messy_dir, "inbox_files"):
        header, *records = parse_csv(file["content"]) or [[]]
        rows = [
            dict(zip(header, record + [""] * len(header)))
            for record in records
            if record
        ]
        if rows and file["kind"] == "cases" and set(CASE_FILE.required) <= set(header):
            columns = list(dict.fromkeys([*header, *cleaned_columns]))
            expected[file["file_id"]] = [columns]
            cases = cases_of(
                warehouse(cases_raw=rows, agents_raw=roster).root, "clean_cases"
            )
            for case in cases.sort_values("row_id").to_dict("records"):
                row = rows[case["row_id"] - 1] | {
                    name: case[name] for name in cleaned_columns
                }
                expected[file["file_id"]].append(
                    ["" if row[name] is None else str(row[name]) for name in columns]
                )

    export_cleaned_case_files(spark, messy_dir, output.root, AS_OF)
    assert len(expected) > 3
    assert {
        file_id: parse_csv(text)
        for file_id, text in read_exported_files(output).items()
    } == expected

"""End-to-end tests for the daily run: quality gates, outputs, retries and publishing."""

import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from deskpulse.cli import EXIT_NOT_READY, main
from deskpulse.errors import NotReadyError, SchemaDriftError
from deskpulse.jobs.daily_run import RunOptions, run_daily
from deskpulse.jobs.publishing import PUBLISH, SKIP, get_current_release, publish_run
from deskpulse.model.cases import CLEANING_COLUMNS
from deskpulse.model.facts import build_dated_facts
from deskpulse.plans.kpis.daily import AGENT_PRODUCTIVITY, CLEANED_CASES, SNAPSHOT
from deskpulse.plans.kpis.productivity import (
    kpi_productivity_rank,
    compute_productivity_rank,
)
from deskpulse.plans.kpis.sla import kpi_sla_breach, sla_breach
from deskpulse.plans.quality.checks import AUDIT_DOCUMENT, DECISION_DOCUMENT
from deskpulse.plans.quality.readiness import FAIL_POLICY, ReadinessPolicy
from deskpulse.policy import AS_OF
from deskpulse.sources.extracts import (
    ArrivalMetadata,
    read_csv_extract,
    read_warehouse_extract,
)
from deskpulse.sources.inbox import REJECTED_FILES
from deskpulse.sources.schemas import CASE_FILE, ROSTER_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from tests.support.compare import assert_same_rows
from tests.support.faults import session_settings, stop_at_write_of
from tests.support.tables import agent, case, to_csv_text, delivery


@pytest.fixture
def extract(warehouse):
    default_tables = {
        "cases_raw": [case()],
        "agents_raw": [agent()],
        "deliveries": [delivery()],
    }
    return lambda **tables: read_warehouse_extract(warehouse(**default_tables | tables))


@pytest.fixture
def drop(tmp_path):
    """Provide a helper that writes a file with an mtime one hour before the run and returns its path."""

    def write_file(name, text):
        modified_at = (
            (AS_OF - timedelta(hours=1)).replace(tzinfo=timezone.utc).timestamp()
        )
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        os.utime(tmp_path / name, (modified_at, modified_at))
        return str(tmp_path / name)

    return write_file


def test_run_writes_tables_and_audit_before_decision(extract, output):
    rows = [
        case("C1"),
        case("C1"),
        case("C2", resolved_at="", agent_id=None),
        case("C3", created_at="yesterday"),
    ]
    run = run_daily(
        extract(
            cases_raw=rows, deliveries=[delivery(manifest='{"expected_case_rows": 5}')]
        ),
        output,
        AS_OF,
    )
    document = output.read_document(AUDIT_DOCUMENT)
    assert list(document["audit"].values()) == [4, 1, 1, 1, 3, 1, 1, 1]
    assert [message[:4] for message in document["validation_checks"]] == [
        "PASS",
        "PASS",
        "PASS",
        "WARN",
        "WARN",
    ]
    assert document["readiness"] == {
        "case_file_lag_hours": 1.0,
        "agent_file_lag_hours": 2.0,
        "readiness_warnings": ["WARN: 4 of about 5 rows arrived"],
    }
    assert [
        output.read_table(table).count()
        for table in (CLEANED_CASES, SNAPSHOT, AGENT_PRODUCTIVITY)
    ] == [3, 1, 2]
    decision = output.read_document(DECISION_DOCUMENT)
    assert (
        run.publish_allowed
        and decision["publish_allowed"]
        and datetime.fromisoformat(decision["generated_at_utc"])
    )
    written_at = {
        path.name: path.stat().st_mtime_ns for path in Path(output.root).glob("[!.]*")
    }
    assert written_at[DECISION_DOCUMENT] == max(written_at.values())


@pytest.mark.parametrize(
    ("tables", "reason"),
    [
        ({"deliveries": [delivery(roster_modified_at=None)]}, "never landed"),
        (
            {
                "deliveries": [delivery(AS_OF - timedelta(hours=28, seconds=19))],
                "cases_raw": [],
            },
            "hours old",
        ),
        ({"cases_raw": []}, "looks partial"),
        (
            {"cases_raw": [], "deliveries": [delivery(manifest="{}")]},
            "case extract is empty",
        ),
        ({"agents_raw": []}, "roster is empty"),
    ],
)
def test_readiness_failure_aborts_run_before_any_write(extract, output, tables, reason):
    with pytest.raises(NotReadyError, match=reason):
        run_daily(extract(**tables), output, AS_OF, FAIL_POLICY)
    assert not Path(output.root).exists()


def test_accepts_rounded_file_lag_equal_to_limit(extract, output):
    boundary_extract = extract(
        deliveries=[delivery(AS_OF - timedelta(hours=3, seconds=18))]
    )
    assert run_daily(
        boundary_extract, output, AS_OF, ReadinessPolicy(max_lag_hours=5)
    ).publish_allowed


@pytest.mark.parametrize(
    ("has_manifest", "expected_rows", "enough"), [(True, 100, 90), (False, None, 1500)]
)
def test_detects_partial_arrival_one_row_below_threshold(
    has_manifest, expected_rows, enough
):
    arrival = ArrivalMetadata(AS_OF, AS_OF, has_manifest, expected_rows)
    assert arrival.shortfall(enough - 1) and not arrival.shortfall(enough)


def test_manifest_without_row_count_disables_volume_check():
    assert not ArrivalMetadata(AS_OF, AS_OF, has_manifest=True).shortfall(1)


@pytest.mark.parametrize(
    "defect", [{"handle_seconds": "-5", "created_at": ""}, {"sla_breached": "100"}]
)
def test_invalid_metrics_are_written_but_not_published(
    spark, extract, output, tmp_path, defect
):
    run = run_daily(
        extract(cases_raw=[case("C1"), case("C2", **defect)]), output, AS_OF
    )
    assert not run.publish_allowed and run.snapshot.count() == 1
    assert publish_run(output, OutputFolder(spark, str(tmp_path / "live"))) == SKIP
    assert not (tmp_path / "live").exists()


def test_publish_rejects_same_source_and_target(spark, output):
    with pytest.raises(ValueError, match="its own folder"):
        publish_run(output, OutputFolder(spark, f"file://{output.root}/"))


def test_interrupted_run_revokes_approval_and_retry_leaves_no_stale_rows(
    spark, extract, output, tmp_path
):
    live = OutputFolder(spark, str(tmp_path / "live"))
    run_daily(
        extract(cases_raw=[case(site_code="old")]),
        output,
        AS_OF,
        options=RunOptions(with_csv=True),
    )
    new_extract = extract(cases_raw=[case(site_code="new")])
    with stop_at_write_of(SNAPSHOT):
        run_daily(new_extract, output, AS_OF)
    assert publish_run(output, live) == SKIP
    run_daily(new_extract, output, AS_OF)
    assert publish_run(output, live) == PUBLISH
    assert_same_rows(
        get_current_release(live).read_table(SNAPSHOT).select("site_code"), [("new",)]
    )
    assert_same_rows(
        spark.read.csv(output.path(f"{SNAPSHOT}.csv"), header=True).select("site_code"),
        [("new",)],
    )


def test_interrupted_publish_preserves_previous_release(
    spark, extract, output, tmp_path
):
    live = OutputFolder(spark, str(tmp_path / "live"))

    def read_published_keys():
        return [
            get_current_release(live).read_table(table).first()[1]
            for table in (SNAPSHOT, AGENT_PRODUCTIVITY)
        ]

    run_daily(extract(), output, AS_OF)
    publish_run(output, live)
    run_daily(extract(cases_raw=[case(site_code="S2", agent_id="A2")]), output, AS_OF)
    with stop_at_write_of(AGENT_PRODUCTIVITY):
        publish_run(output, live)
    assert read_published_keys() == ["S1", "A1"]
    publish_run(output, live)
    assert read_published_keys() == ["S2", "A2"]


def test_run_options_deduplicate_across_formats_cap_handle_time_and_partition_by_day(
    spark, extract, output
):
    options = RunOptions(across_formats=True, cap_seconds=100, partition_by_day=True)
    texts = ("2025-03-03 10:00:00", "03/03/2025 10:00", "2025-03-04", "soon", "later")
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        run_daily(
            extract(cases_raw=[case(created_at="2025-01-01")]),
            output,
            AS_OF,
            options=options,
        )
        run = run_daily(
            extract(cases_raw=[case(created_at=text) for text in texts]),
            output,
            AS_OF,
            options=options,
        )
    assert_same_rows(
        run.cleaned.select("row_id", "handle_seconds_capped"),
        [(1, 100), (3, 100), (4, 100), (5, 100)],
    )
    partitions = sorted(
        folder.name
        for folder in Path(output.path(CLEANED_CASES)).glob("created_date=2*")
    )
    assert partitions == ["created_date=2025-03-03", "created_date=2025-03-04"]


def test_csv_extract_preserves_row_order_across_partitions(spark, drop, output):
    rows = [
        case(f"C{number}", channel=channel)
        for channel in ("first", "second")
        for number in range(300)
    ]
    cases_path = drop("cases.csv", to_csv_text(rows, CASE_FILE.columns))
    roster_path = drop(
        "agents.csv",
        to_csv_text([agent(team="old"), agent(team="new")], ROSTER_FILE.required),
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        run = run_daily(read_csv_extract(spark, cases_path, roster_path), output, AS_OF)
    assert_same_rows(
        run.cleaned.groupBy("channel", "team").count(), [("first", "new", 300)]
    )
    assert run.cleaned.columns == [*CASE_FILE.columns, *CLEANING_COLUMNS]
    assert (
        run.looks_partial
        and output.read_document(AUDIT_DOCUMENT)["readiness"]["case_file_lag_hours"]
        == 1.0
    )


def test_csv_extract_reports_missing_or_invalid_files(spark, drop):
    cases_path = drop("cases.csv", to_csv_text([case()], CASE_FILE.required))
    roster_path = drop("agents.csv", to_csv_text([agent()], ROSTER_FILE.columns))
    with pytest.raises(NotReadyError, match="missing: .*absent.csv"):
        read_csv_extract(spark, cases_path, roster_path.replace("agents", "absent"))
    with pytest.raises(SchemaDriftError) as exc_info:
        read_csv_extract(
            spark, cases_path, drop("drifted.csv", "agent_id,Team,tenure_months\r\n")
        )
    assert exc_info.value.missing == ["manager", "team"]
    with pytest.raises(SchemaDriftError):
        read_csv_extract(spark, drop("empty.csv", ""), roster_path)
    with pytest.raises(NotReadyError, match="not a JSON object"):
        read_csv_extract(
            spark,
            cases_path,
            roster_path,
            drop("manifest.json", '{"expected_case_rows": 1'),
        )


def test_cli_runs_on_csv_exports_and_publishes(spark, drop, output, tmp_path, capsys):
    arguments = [
        "daily-run",
        f"--cases={drop('cases.csv', to_csv_text([case(site_code='S,1')], CASE_FILE.columns))}",
        f"--roster={drop('agents.csv', to_csv_text([agent()], ROSTER_FILE.columns))}",
        f"--manifest={drop('manifest.json', json.dumps({'expected_case_rows': 10}, indent=2))}",
        f"--output={output.root}",
        f"--as-of={AS_OF.isoformat()}",
    ]
    assert main([*arguments, "--on-partial=fail"]) == EXIT_NOT_READY
    assert main([*arguments, "--csv", f"--publish-to={tmp_path / 'live'}"]) == 0
    captured = capsys.readouterr()
    assert "1 of about 10 rows" in captured.err and captured.out.endswith(
        f"publish_allowed: True\n{PUBLISH}\n"
    )
    (part_file,) = (tmp_path / "live").glob(f"releases/*/{SNAPSHOT}.csv/*.csv")
    assert part_file.read_text().splitlines()[1:] == [
        '2025-03-03,"S,1",1,0.00,0.00,green,600.00,100.00,0,0.00,green'
    ]


def test_cli_runs_on_inbox_with_mixed_headers(spark, drop, output, tmp_path):
    drop(
        "inbox/north/cases_1.csv",
        to_csv_text([case("C1", site_code="Zürich")], CASE_FILE.columns),
    )
    drop("inbox/south/cases_1.csv", to_csv_text([case("C2")], CASE_FILE.required[::-1]))
    drop("inbox/south/cases_2.csv", to_csv_text([case("C3")], CASE_FILE.columns[1:]))
    drop("inbox/north/agents.csv", to_csv_text([agent()], ROSTER_FILE.columns))
    assert (
        main(
            [
                "daily-run",
                f"--inbox={tmp_path / 'inbox'}",
                f"--output={output.root}",
                f"--as-of={AS_OF}",
            ]
        )
        == 0
    )
    cleaned_df = output.read_table(CLEANED_CASES).select("case_id", "site_code", "team")
    assert_same_rows(cleaned_df, [("C1", "Zürich", "care"), ("C2", "S1", "unknown")])
    assert_same_rows(
        output.read_table(REJECTED_FILES).select("feed", "missing_columns"),
        [("south", ["case_id"])],
    )
    assert (
        output.read_document(AUDIT_DOCUMENT)["readiness"]["case_file_lag_hours"] == 1.0
    )


def test_reports_from_cleaned_cases_match_warehouse_reports(spark, messy_dir, output):
    tables = Warehouse(spark, messy_dir)
    facts_df = build_dated_facts(
        run_daily(read_warehouse_extract(tables), output, AS_OF).cleaned
    )
    assert_same_rows(
        sla_breach(facts_df, tables.table("sla_thresholds")),
        kpi_sla_breach(spark, messy_dir),
    )
    assert_same_rows(
        compute_productivity_rank(facts_df, tables.roster()),
        kpi_productivity_rank(spark, messy_dir),
    )

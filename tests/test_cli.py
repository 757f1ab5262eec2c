"""Tests for running reports and SQL queries from the CLI."""

import re
from pathlib import Path

import pytest

from deskpulse.catalog import get_report_sql, reports
from deskpulse.cli import EXIT_NOT_READY, main
from deskpulse.plans.kpis.enrichment import enrich_cases
from deskpulse.plans.kpis.views import (
    KPI_NAMES,
    KPI_SQL_FOLDER,
    query_model,
    register_model_views,
)
from deskpulse.policy import AS_OF
from deskpulse.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    assert_same_table,
    collect_table,
    run_duckdb_query,
)
from tests.support.tables import case, make_cases_for_day, delivery, march, threshold


def test_lists_every_report_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == reports().keys()


def test_readme_lists_every_report():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(re.findall(r"(?m)^- `(\w+)`: ", readme)) == set(reports())


def test_run_applies_date_range_and_saves_report(spark, warehouse, tmp_path):
    date_args = ["--first-day=2025-03-03", "--last-day=2025-03-04"]
    data_dir = warehouse(cases_raw=[case()]).root
    assert (
        main(
            [
                "run",
                "open_backlog_by_day",
                f"--data={data_dir}",
                f"--save={tmp_path / 'result'}",
                *date_args,
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


@pytest.mark.parametrize(
    ("name", "parameters", "column", "expected"),
    [
        ("weekly_qa_sample", ["size=2", "seed=7"], "draw_no", [1, 2]),
        ("threshold_sensitivity", ["limits_pct=[10,15]"], "red_limit_pct", [10, 15]),
        (
            "threshold_recalibration",
            ["min_days=1", "as_of=2025-03-04"],
            "observed_days",
            [1],
        ),
        ("stream_clean_cases", ["cap_seconds=5"], "handle_seconds_capped", [5] * 4),
        (
            "delivery_readiness",
            ["max_lag_hours=1.5", "on_partial=fail"],
            "verdict",
            ["delayed"],
        ),
    ],
)
def test_run_passes_parameters_to_report(
    spark, warehouse, tmp_path, name, parameters, column, expected
):
    data_dir = warehouse(
        cases_raw=make_cases_for_day(3, 4), deliveries=[delivery()]
    ).root
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                name,
                f"--data={data_dir}",
                f"--save={output_path}",
                *[f"--set={param}" for param in parameters],
            ]
        )
        == 0
    )
    assert (
        sorted(row[column] for row in spark.read.parquet(output_path).collect())
        == expected
    )


def test_rejects_unsupported_report_option():
    with pytest.raises(SystemExit, match="takes no cutoff"):
        main(["run", "kpi_sla_breach", "--data=anywhere", "--cutoff=2025-03-01"])


def test_missing_table_is_reported_with_retryable_exit_code(spark, tmp_path, capsys):
    assert main(["run", "kpi_sla_breach", f"--data={tmp_path}"]) == EXIT_NOT_READY
    assert "cases_raw.parquet" in capsys.readouterr().err


def test_joins_on_sql_views_do_not_duplicate_cases(spark, messy_dir, tmp_path):
    query = """
        SELECT f.row_id, f.resolved_ts, coalesce(a.tenure_months, 0) AS tenure, t.bad_threshold_pct
        FROM fact_cases_raw f
        LEFT JOIN dim_agents a USING (agent_id)
        LEFT JOIN dim_site_sla_thresholds t ON (t.site_code, t.priority) = (f.site_code, f.priority)
            AND DATE(f.created_ts) BETWEEN t.effective_start_dt AND t.effective_end_dt"""
    assert (
        main(
            [
                "sql",
                query,
                f"--data={messy_dir}",
                f"--as-of={AS_OF}",
                f"--save={tmp_path / 'result'}",
            ]
        )
        == 0
    )
    expected_df = enrich_cases(spark, messy_dir).select(
        "row_id", "resolved_ts", "tenure_months", "bad_threshold_pct"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected_df)


def test_spark_sql_kpis_match_reports(spark, messy_dir):
    register_model_views(Warehouse(spark, messy_dir), AS_OF)
    statements = {
        path.stem: path.read_text(encoding="utf-8")
        for path in KPI_SQL_FOLDER.glob("*.sql")
    }
    assert len(KPI_NAMES) == 5 and statements.keys() == {
        *KPI_NAMES,
        "enrich_cases",
        "sql_kpi_scorecard",
    }
    for name, statement in statements.items():
        result_df = spark.table(name) if name in KPI_NAMES else spark.sql(statement)
        assert_same_table(
            collect_table(result_df),
            run_duckdb_query(get_report_sql(reports()[name]), messy_dir),
        )


def test_sql_uses_default_for_null_threshold_overlapping_stricter_one(warehouse):
    overlapping = [
        threshold(march(1), None, 2.0, 5.0),
        threshold(march(4), None, None, None),
    ]
    tables = warehouse(
        cases_raw=make_cases_for_day(3, 10, breached=1)
        + make_cases_for_day(4, 10, breached=1),
        sla_thresholds=overlapping,
    )
    query = (
        "SELECT '{' || sla_status || '}' FROM kpi_sla_breach ORDER BY report_date DESC;"
    )
    assert [status for (status,) in query_model(tables, query).collect()] == [
        "{yellow}",
        "{red}",
    ]

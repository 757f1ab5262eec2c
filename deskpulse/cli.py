"""Command-line interface for scheduled and manual runs. See ``python -m deskpulse --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from typing import Any

from pyspark.sql import DataFrame

from deskpulse.catalog import reports
from deskpulse.errors import NotReadyError
from deskpulse.jobs.daily_run import RunOptions, run_daily, run_daily_on_inbox
from deskpulse.jobs.publishing import publish_run
from deskpulse.plans.kpis.views import register_model_views
from deskpulse.plans.quality.readiness import ReadinessPolicy
from deskpulse.policy import MAX_FILE_LAG_HOURS
from deskpulse.session import build_session
from deskpulse.sources.extracts import read_csv_extract, read_warehouse_extract
from deskpulse.sources.inbox import read_inbox_folder
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import scratch_scope

# Conventional exit code for a transient, retryable failure (EX_TEMPFAIL).
EXIT_NOT_READY = 75

# Parsers for the date parameters that reports may accept.
_DATE_PARAM_PARSERS = {
    "as_of": datetime.fromisoformat,
    "first_day": date.fromisoformat,
    "last_day": date.fromisoformat,
    "cutoff": date.fromisoformat,
}


def _run_daily_command(options: argparse.Namespace) -> None:
    if bool(options.cases) != bool(options.roster):
        raise SystemExit("--cases and --roster go together")
    spark = build_session()
    settings = {
        "output": OutputFolder(spark, options.output),
        "as_of": options.as_of,
        "policy": ReadinessPolicy(options.max_lag_hours, options.on_partial),
        "options": RunOptions(
            options.across_formats,
            options.cap_seconds,
            options.partition_by_day,
            options.csv,
        ),
    }
    with scratch_scope(spark):
        if options.inbox:
            run = run_daily_on_inbox(
                read_inbox_folder(spark, options.inbox), **settings
            )
        elif options.data:
            run = run_daily(
                read_warehouse_extract(Warehouse(spark, options.data)), **settings
            )
        else:
            run = run_daily(
                read_csv_extract(
                    spark, options.cases, options.roster, options.manifest
                ),
                **settings,
            )
    print(
        *[check.message for check in run.checks],
        f"publish_allowed: {run.publish_allowed}",
        sep="\n",
    )
    if options.publish_to:
        print(publish_run(settings["output"], OutputFolder(spark, options.publish_to)))


def _run_report_command(options: argparse.Namespace) -> None:
    report = reports()[options.name]
    accepted = list(inspect.signature(report).parameters)[2:]
    kwargs = {
        name: getattr(options, name)
        for name in ("output_dir", *_DATE_PARAM_PARSERS)
        if getattr(options, name)
    }
    kwargs |= dict(options.parameters)
    if "policy" in accepted and (
        policy_keys := kwargs.keys() & {field.name for field in fields(ReadinessPolicy)}
    ):
        kwargs["policy"] = ReadinessPolicy(
            **{name: kwargs.pop(name) for name in policy_keys}
        )
    if unknown := sorted(set(kwargs) - set(accepted)):
        raise SystemExit(
            f"{options.name} takes no {', '.join(unknown)}; it takes {', '.join(accepted) or 'nothing'}"
        )
    spark = build_session()
    with scratch_scope(spark):
        _write_or_show(report(spark, options.data, **kwargs), options.save)


def _parse_parameter(assignment: str) -> tuple[str, Any]:
    """Parse ``NAME=VALUE``: as a date for date parameters, otherwise as JSON, falling back to a string."""
    name, value = assignment.split("=", 1)
    try:
        return name, _DATE_PARAM_PARSERS.get(name, json.loads)(value)
    except json.JSONDecodeError:
        return name, value


def _run_sql_command(options: argparse.Namespace) -> None:
    spark = build_session()
    with scratch_scope(spark):
        register_model_views(Warehouse(spark, options.data), options.as_of)
        _write_or_show(spark.sql(options.query), options.save)


def _run_list_command(_: argparse.Namespace) -> None:
    for name, report in reports().items():
        print(f"{name:36}{inspect.getdoc(report).splitlines()[0]}")


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskpulse", description="KPIs and quality gates for case operations."
    )
    commands = parser.add_subparsers(required=True)

    daily = commands.add_parser(
        "daily-run", help="check, clean, aggregate and validate one extract"
    )
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder of loaded tables")
    source.add_argument(
        "--inbox",
        help="folder with FEED/cases*.csv and FEED/agents*.csv, each with its own header",
    )
    source.add_argument("--cases", help="case export: a CSV file, or a folder of them")
    daily.add_argument("--roster", help="roster export, as CSV")
    daily.add_argument(
        "--manifest", help="JSON file with expected_case_rows; it may be absent"
    )
    daily.add_argument(
        "--output",
        required=True,
        help="folder for the tables, the audit and the decision",
    )
    daily.add_argument(
        "--max-lag-hours",
        type=float,
        default=MAX_FILE_LAG_HOURS,
        help="oldest file to accept",
    )
    daily.add_argument(
        "--on-partial",
        choices=("warn", "fail"),
        default="warn",
        help="if rows seem to be missing",
    )
    daily.add_argument(
        "--across-formats",
        action="store_true",
        help="match repeats by moment instead of by text",
    )
    daily.add_argument(
        "--cap-seconds",
        type=int,
        help="fixed handle-time cap, instead of the 99th percentile",
    )
    daily.add_argument(
        "--partition-by-day",
        action="store_true",
        help="store the cleaned cases by creation date",
    )
    daily.add_argument(
        "--csv", action="store_true", help="also export the tables as ordered CSV"
    )
    daily.add_argument(
        "--publish-to",
        help="folder that gets the dashboard tables if the checks allow it",
    )
    daily.set_defaults(command=_run_daily_command)

    run = commands.add_parser("run", help="run a report or job by its name")
    run.add_argument(
        "name", choices=reports(), metavar="NAME", help="see the list command"
    )
    run.add_argument(
        "--output",
        dest="output_dir",
        help="folder in which a job keeps its tables between runs",
    )
    for name, parse in _DATE_PARAM_PARSERS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}", type=parse, help="in ISO format"
        )
    run.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="any other parameter of the report, such as size=5 or limits_pct=[10,15]",
    )
    run.set_defaults(command=_run_report_command)

    sql = commands.add_parser(
        "sql",
        help="query the five kpi_ views, case_enriched, and the model behind them",
    )
    sql.add_argument("query")
    sql.set_defaults(command=_run_sql_command)

    for command in (daily, sql):
        now = datetime.now(timezone.utc).replace(microsecond=0)
        command.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=now,
            help="time of the run, in UTC",
        )
    for command in (run, sql):
        command.add_argument("--data", required=True, help="folder of loaded tables")
        command.add_argument(
            "--save",
            help="new folder for the result as Parquet; without it the first rows are shown",
        )

    commands.add_parser("list", help="list the reports and jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. A blocked publish still counts as a successful run."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskpulse").setLevel(logging.INFO)
    try:
        options.command(options)
    except NotReadyError as error:
        print(error, file=sys.stderr)
        return EXIT_NOT_READY
    return 0

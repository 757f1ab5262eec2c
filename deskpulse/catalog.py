"""Discovery of built-in reports and their SQL definitions."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from deskpulse.plans.kpis.views import KPI_SQL_FOLDER

Report = Callable[..., DataFrame]

_PACKAGE = Path(__file__).parent
_REPORT_PACKAGES = ("jobs", "plans", "streaming", "learning")


@cache
def reports() -> dict[str, Report]:
    """Return all functions whose first parameters are ``(spark, data_dir)``, keyed by name in module order."""
    registry = {}
    for package in _REPORT_PACKAGES:
        for module_info in pkgutil.walk_packages(
            [str(_PACKAGE / package)], f"deskpulse.{package}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                param_names = list(inspect.signature(function).parameters)
                if function.__module__ == module_info.name and param_names[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = function
    return registry


@cache
def _load_sql_files() -> dict[str, str]:
    paths = [path for path in _PACKAGE.rglob("*.sql") if path.parent != KPI_SQL_FOLDER]
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_sql_dependencies(name: str) -> list[str]:
    """Return a SQL file's transitive dependencies in topological order, followed by ``name`` itself."""
    dependencies = [
        dep
        for dep in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if dep in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *[
                    relation
                    for dep in dependencies
                    for relation in _resolve_sql_dependencies(dep)
                ],
                name,
            ]
        )
    )


def build_relation_sql(name: str) -> str:
    """Build a DuckDB query over the warehouse tables from a ``.sql`` file, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{_load_sql_files()[relation]})"
        for relation in _resolve_sql_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def get_report_sql(report: Report) -> str | None:
    """Return the equivalent SQL stored alongside a report, or None if it has no SQL equivalent."""
    return (
        build_relation_sql(report.__name__)
        if report.__name__ in _load_sql_files()
        else None
    )

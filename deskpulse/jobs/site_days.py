"""Aggregate tables by day and site, updated incrementally by batch loads, corrections and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from deskpulse.model.facts import (
    SITE_DAY,
    build_facts,
    filter_dated,
    aggregate_measures,
)
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import REMOVED_COLUMN, KeyedTable, partition_by_month


class AggregateTable(KeyedTable):
    """Stores ``total_cases`` and additional measures by day, site and ``segments``, omitting groups with no cases."""

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        measures: Sequence[str],
        segments: Sequence[str] = (),
    ):
        self._measures = ("total_cases", *measures)
        column_defs = [
            "report_date DATE",
            *[f"{key} STRING" for key in ("site_code", *segments)],
            *[
                f"{measure} {'DECIMAL(30, 0)' if measure.endswith('_sum') else 'BIGINT'}"
                for measure in self._measures
            ],
        ]
        super().__init__(
            output,
            name,
            ", ".join(column_defs),
            [*SITE_DAY, *segments],
            partition_by_month("report_date"),
        )

    def add(self, changed_cases: DataFrame, batch: int) -> DataFrame:
        """Add inserted cases and subtract removed ones without rescanning other cases, and return the changes."""
        sign = (
            when(col(REMOVED_COLUMN), -1).otherwise(1)
            if REMOVED_COLUMN in changed_cases.columns
            else lit(1)
        )
        signed_facts = build_facts(filter_dated(changed_cases)).withColumns(
            {name: sign * col(name) for name in self._measures}
        )
        deltas = aggregate_measures(signed_facts, *self.keys)
        return self.fold(
            deltas,
            batch,
            lambda df: aggregate_measures(df, *self.keys).filter("total_cases > 0"),
        )


class SiteDayCounts(AggregateTable):
    """Stores total, breached and open case counts for each site-day with at least one case."""

    def __init__(self, output: OutputFolder):
        super().__init__(output, "site_day_counts", ["breached_cases", "open_cases"])

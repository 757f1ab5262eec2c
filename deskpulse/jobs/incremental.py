"""Load nightly deliveries incrementally instead of running a full refresh."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_distinct, expr

from deskpulse.jobs.site_days import SiteDayCounts
from deskpulse.model.cases import (
    CASE_KEY,
    CASE_TYPES,
    case_schema,
    deduplicate_cases_prefiltered,
    parse_case_columns,
)
from deskpulse.model.deliveries import get_delivery_runs
from deskpulse.model.facts import (
    SITE_DAY,
    build_facts,
    aggregate_measures,
    with_report_date,
)
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import AppendTable, partition_by_day

_log = logging.getLogger(__name__)

LATE_DELIVERIES = "late_deliveries"

# A case normally arrives the morning after its report date. A lag of at least this many days counts as late.
LATE_AFTER_DAYS = 2

# Each broadcast delivery (id and run date) takes about 50 bytes. Above this limit, fall back to a shuffle join.
MAX_BROADCAST_DELIVERIES = 5_000_000

_LEDGER_SCHEMA = """run_date DATE, raw_rows BIGINT, new_cases BIGINT, repeat_rows BIGINT, undated_cases BIGINT,
    late_cases BIGINT, touched_site_days BIGINT"""


class IncrementalStore:
    """Stores the loaded ``cases`` and ``deliveries``, counts per site-day, and a ``ledger`` of completed runs."""

    def __init__(self, output: OutputFolder):
        self.output = output
        metadata_ddl = "row_id BIGINT, delivery_id BIGINT, run_date DATE, created_at STRING, report_date DATE"
        self.cases = AppendTable(
            output,
            "cases",
            f"{metadata_ddl}, {case_schema(*CASE_TYPES)}",
            partition_by_day("report_date"),
        )
        self.deliveries = AppendTable(output, "loaded_deliveries", "delivery_id BIGINT")
        self.site_days = SiteDayCounts(output)
        self.ledger = AppendTable(output, "load_ledger", _LEDGER_SCHEMA)

    def load(
        self, raw_cases: DataFrame, deliveries: DataFrame, until: date = date.max
    ) -> None:
        """Load all pending run dates up to ``until`` as one batch.

        A completed run date is never reloaded, so deliveries logged for it afterwards are recorded in
        ``LATE_DELIVERIES`` instead. Rows whose delivery is missing from the log are not loaded.
        The ledger is written last to commit the batch. A load that fails earlier is superseded by the next one.
        """
        batch = self.ledger.next_batch()
        runs = get_delivery_runs(deliveries)
        completed_runs = self.ledger.read()
        late = runs.join(completed_runs, "run_date", "semi").join(
            self.deliveries.read(batch), "delivery_id", "anti"
        )
        if late_count := self.output.write_table(
            LATE_DELIVERIES, late.select(runs.columns)
        ).count():
            _log.warning(
                "%d deliveries came after their run date: see %s",
                late_count,
                self.output.path(LATE_DELIVERIES),
            )

        due_runs = runs.filter(f"run_date <= DATE '{until}'")
        pending = due_runs.join(completed_runs, "run_date", "anti").select(
            "delivery_id", "run_date"
        )
        agg_funcs = (F.min, F.max, count, count_distinct)
        min_id, max_id, pending_count, distinct_count = pending.agg(
            *[func("delivery_id") for func in agg_funcs]
        ).first()
        if min_id is None:
            return
        # Delivery ids increase in arrival order, so this range filter lets the scan skip earlier runs.
        candidates = raw_cases.filter(col("delivery_id").between(min_id, max_id))
        pending_rows = candidates.join(
            (
                broadcast(pending)
                if pending_count <= MAX_BROADCAST_DELIVERIES
                else pending
            ),
            "delivery_id",
        )
        # A delivery that is logged twice produces duplicate rows in the join.
        source = candidates if pending_count == distinct_count else pending_rows
        incoming = with_report_date(
            parse_case_columns(
                deduplicate_cases_prefiltered(
                    pending_rows, order=["run_date", "row_id"], source=source
                )
            )
        )
        inserted = self.cases.append_unseen(incoming, batch, [*CASE_KEY, "report_date"])
        run_in_parallel(
            self.output.spark,
            lambda: self.site_days.add(inserted, batch),
            lambda: self.deliveries.append(pending, batch),
        )
        self.ledger.append(_build_ledger_entries(candidates, pending, inserted), batch)

    def history(self) -> DataFrame:
        """Return the ledger, one row per run date, with a running total of stored cases."""
        return self.ledger.read().withColumn(
            "stored_cases", F.sum("new_cases").over(Window.orderBy("run_date"))
        )


def _build_ledger_entries(
    raw_cases: DataFrame, pending: DataFrame, inserted: DataFrame
) -> DataFrame:
    raw_counts = (
        pending.join(raw_cases.groupBy("delivery_id").count(), "delivery_id", "left")
        .groupBy("run_date")
        .agg(F.sum("count").alias("raw_rows"))
    )
    inserted_counts = (
        aggregate_measures(build_facts(inserted), "run_date", *SITE_DAY)
        .groupBy("run_date")
        .agg(
            expr("sum(total_cases) AS new_cases"),
            expr("sum(IF(report_date IS NULL, total_cases, 0)) AS undated_cases"),
            expr(
                f"sum(IF(datediff(run_date, report_date) >= {LATE_AFTER_DAYS}, total_cases, 0)) AS late_cases"
            ),
            expr("count(report_date) AS touched_site_days"),
        )
    )
    entries = raw_counts.join(inserted_counts, "run_date", "left").fillna(0)
    return entries.withColumn("repeat_rows", expr("raw_rows - new_cases"))


def incremental_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = date.max,
) -> DataFrame:
    """Load the pending run dates up to ``last_day`` into the store and return load statistics per run date."""
    warehouse = Warehouse(spark, data_dir)
    store = IncrementalStore(OutputFolder.at(spark, output_dir))
    store.load(
        warehouse.table("cases_raw"), warehouse.table("deliveries"), until=last_day
    )
    return store.history()

"""Publish outputs that pass quality checks. Staging and publishing are separate steps, linked by a stored decision."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, when

from deskpulse.model.cases import (
    apply_handle_cap,
    deduplicate_cases,
    compute_handle_caps_by_group,
    parse_case_columns,
    with_durations,
)
from deskpulse.model.deliveries import with_delivery
from deskpulse.model.facts import build_facts, filter_dated, with_report_date
from deskpulse.operators.joins import null_safe_join, semi_join
from deskpulse.plans.kpis.daily import (
    AGENT_PRODUCTIVITY,
    SNAPSHOT,
    SNAPSHOT_INPUT_COLUMNS,
    SNAPSHOT_SCHEMA,
    export_csv,
    build_snapshot_from_aggregates,
)
from deskpulse.plans.quality.checks import (
    DECISION_DOCUMENT,
    compute_case_counters,
    site_day_findings,
)
from deskpulse.policy import AS_OF, MAX_UNREADABLE_TIME_PCT
from deskpulse.session import run_in_parallel
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage import files
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialize, scratch_scope
from deskpulse.storage.tables import KeyedTable, partition_by_month

PUBLISH, SKIP = "publish_outputs", "skip_publish"

CURRENT_RELEASE = "current.json"
STAGED_SNAPSHOTS = "staged_snapshots"
FEED_DECISIONS = "feed_decisions"


def publish_run(staging: OutputFolder, target: OutputFolder) -> str:
    """Publish a daily run's dashboard tables to ``target`` if its decision allows it, and return the action taken.

    Tables are written to a new release folder, then the ``current.json`` pointer is updated atomically.
    Until then, readers see the complete previous release.
    """
    if files.is_same_path(staging.spark, staging.root, target.root):
        raise ValueError(
            f"A run cannot be published into its own folder, {staging.root}"
        )
    if not (
        staging.has(DECISION_DOCUMENT)
        and staging.read_document(DECISION_DOCUMENT)["publish_allowed"]
    ):
        return SKIP
    release_name = f"releases/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    release = OutputFolder(target.spark, target.path(release_name))
    previous_release = get_current_release(target)
    for table in (SNAPSHOT, AGENT_PRODUCTIVITY):
        published_df = release.write_table(table, staging.read_table(table))
        if any(
            folder and folder.has(f"{table}.csv")
            for folder in (staging, previous_release)
        ):
            export_csv(release, table, published_df)
    files.write_json(
        target.spark,
        target.path(CURRENT_RELEASE),
        {"release": release_name},
        atomically=True,
    )
    return PUBLISH


def get_current_release(target: OutputFolder) -> OutputFolder | None:
    """Return the latest release folder, or None if nothing has been published yet."""
    if not target.has(CURRENT_RELEASE):
        return None
    return OutputFolder(
        target.spark, target.path(target.read_document(CURRENT_RELEASE)["release"])
    )


class FeedPublisher:
    """Validates and publishes each feed independently, so bad data from one source doesn't block the others."""

    def __init__(self, output: OutputFolder):
        self.output = output
        keys = ("feed", "created_date", "site_code")
        schema = f"feed STRING, {SNAPSHOT_SCHEMA}"
        self.published = KeyedTable(
            output,
            "published_snapshots",
            schema,
            keys,
            partition_by_month("created_date"),
        )

    def stage(
        self, raw_cases: DataFrame, deliveries: DataFrame, as_of: datetime
    ) -> None:
        """Stage the snapshots of all feeds in one pass, then write each feed's publish decision.

        Rows whose delivery is missing from the delivery log are grouped under a null feed.
        """
        cases = with_report_date(
            with_durations(
                parse_case_columns(
                    deduplicate_cases(
                        with_delivery(raw_cases, deliveries), within=["feed"]
                    )
                ),
                as_of,
            )
        )
        columns = (
            "feed",
            "report_date",
            "handle_seconds",
            "invalid_duration_flag",
            *SNAPSHOT_INPUT_COLUMNS,
        )
        cases = materialize(cases.select(*columns), "feed_cases")
        capped_cases = apply_handle_cap(
            null_safe_join(
                cases, compute_handle_caps_by_group(cases, "feed"), ["feed"]
            ),
            "cap_seconds",
        )
        site_days = materialize(
            site_day_findings(build_facts(capped_cases), "feed"), "feed_site_days"
        )
        snapshots = build_snapshot_from_aggregates(filter_dated(site_days), "feed")
        decisions = _build_publish_decisions(compute_case_counters(site_days, "feed"))
        if self.output.has(FEED_DECISIONS):
            # Clear the decisions first so an interrupted run can't pair new snapshots with stale decisions.
            self.output.write_table(FEED_DECISIONS, decisions.limit(0))
        self.output.write_table(STAGED_SNAPSHOTS, snapshots)
        self.output.write_table(FEED_DECISIONS, decisions)

    def publish(self) -> DataFrame:
        """Replace the published rows of the allowed feeds, and return the decisions with ``published_rows``.

        Skipped feeds keep their previously published rows.
        """
        decisions, staged_snapshots = run_in_parallel(
            self.output.spark,
            lambda: self.output.read_table(FEED_DECISIONS),
            lambda: self.output.read_table(STAGED_SNAPSHOTS),
        )
        allowed_feeds = decisions.filter("publish_allowed").select("feed")
        self.published.replace(
            semi_join(staged_snapshots, allowed_feeds),
            self.published.next_batch(),
            scope=allowed_feeds,
        )
        row_counts = (
            self.published.read()
            .groupBy("feed")
            .agg(count("*").alias("published_rows"))
        )
        return null_safe_join(decisions, row_counts, ["feed"]).fillna(
            {"published_rows": 0}
        )


def _build_publish_decisions(counters: DataFrame) -> DataFrame:
    return (
        counters.selectExpr(
            "feed",
            "clean_case_rows",
            "snapshot_rows",
            "negative_handle_cases > 0 AS negative_handle",
            "out_of_range_rows > 0 AS percent_out_of_range",
            f"100 * undated_cases > {MAX_UNREADABLE_TIME_PCT} * clean_case_rows AS parse_warning",
        )
        .withColumn(
            "publish_allowed", expr("NOT (negative_handle OR percent_out_of_range)")
        )
        .withColumn("action", when(col("publish_allowed"), PUBLISH).otherwise(SKIP))
    )


def scheduled_publish_by_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and validate each feed's snapshot, then publish or skip it based on its stored decision."""
    warehouse = Warehouse(spark, data_dir)
    publisher = FeedPublisher(OutputFolder.at(spark, output_dir))
    with scratch_scope(spark):
        publisher.stage(
            warehouse.table("cases_raw"), warehouse.table("deliveries"), AS_OF
        )
    return publisher.publish()

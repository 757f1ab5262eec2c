"""Tests for the query plan and I/O properties that determine scalability on a cluster."""

import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from deskpulse.catalog import reports
from deskpulse.jobs.corrections import RestatedDays
from deskpulse.jobs.incremental import IncrementalStore
from deskpulse.model.cases import deduplicate_cases
from deskpulse.model.roster import with_agent_attributes
from deskpulse.plans.kpis.backlog import kpi_backlog_risk
from deskpulse.plans.kpis.enrichment import enrich_cases
from deskpulse.plans.kpis.sla import kpi_sla_breach
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.tables import KeyedTable, partition_by_day
from tests.support.faults import recorded_inputs, session_settings, unreadable
from tests.support.tables import case, make_cases_for_day, delivery, march, update

# Simulate large tables: disable automatic broadcast joins and lower the partition skew threshold to a few kilobytes.
LARGE_TABLES = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df: DataFrame) -> str:
        with session_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
        ):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_kpi_prunes_columns_and_shuffles_cases_once(spark, messy_dir, plan_of):
    plan = plan_of(kpi_backlog_risk(spark, messy_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "row_id",
        "case_id",
        "site_code",
        "channel",
        "priority",
        "created_at",
        "resolved_at",
    ]
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("regexp_replace(created_at") == 1


def test_cases_are_partially_deduplicated_before_shuffle(spark, messy_dir, plan_of):
    plan = plan_of(deduplicate_cases(Warehouse(spark, messy_dir).table("cases_raw")))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("report", [kpi_sla_breach, enrich_cases])
def test_dimension_joins_require_no_broadcast_or_cartesian_product(
    spark, messy_dir, plan_of, report
):
    with session_settings(spark, LARGE_TABLES):
        plan = plan_of(report(spark, messy_dir))
    assert not re.search("Broadcast|CartesianProduct|Python", plan)


def test_hot_agent_key_triggers_skew_join_optimization(spark, plan_of):
    cases_df = spark.range(0, 90_000, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', STRING(id % 900)) AS agent_id"
    )
    roster_df = (
        spark.range(900)
        .selectExpr("STRING(id) AS agent_id", "'care' AS team")
        .dropDuplicates(["agent_id"])
    )
    with session_settings(spark, LARGE_TABLES):
        assert "skew=true" in plan_of(
            with_agent_attributes(cases_df, roster_df, "team")
        )


def test_merge_does_not_read_or_compact_unaffected_partitions(spark, output):
    table = KeyedTable(
        output,
        "items",
        "id BIGINT, day DATE, batch INT",
        ["id", "day"],
        partition_by_day("day"),
        compact_after=3,
    )
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "DATE '2025-03-01' + INT(id % 6) AS day"
    )
    table.upsert(df.selectExpr("*", "0 AS batch"), 0)
    with unreadable(Path(table.path).glob("*/part=2025-03-0[!2]/*.parquet")):
        for batch_id in range(1, 8):
            table.merge(
                df.filter("id = 7").selectExpr("*", f"{batch_id} AS batch"),
                batch_id,
                "true",
            )
    assert {
        partition_dir.name for partition_dir in Path(table.path).glob("state-*/part=*")
    } == {"part=2025-03-02"}
    assert len(table.read().inputFiles()) <= 5 + 3
    assert dict(table.read().groupBy("batch").count().collect()) == {0: 59, 7: 1}


def test_incremental_load_reads_only_affected_case_partitions(warehouse, output):
    deliveries = [delivery(datetime(2025, 3, day)) for day in (4, 5)]
    tables = warehouse(
        cases_raw=[
            *make_cases_for_day(2, 2),
            *make_cases_for_day(3, 2),
            *make_cases_for_day(3, 1, delivery_id=2),
        ],
        deliveries=deliveries,
    )
    store = IncrementalStore(output)
    inputs = (tables.table("cases_raw"), tables.table("deliveries"))
    store.load(*inputs, until=march(4))
    with unreadable(Path(store.cases.path).glob("*/part=2025-03-02/*.parquet")):
        store.load(*inputs)
    assert dict(
        store.site_days.read().select("report_date", "total_cases").collect()
    ) == {march(2): 2, march(3): 3}


def test_correction_reads_only_its_bucket_and_updates_counts_incrementally(
    warehouse, output
):
    tables = warehouse(
        cases_raw=[case(f"C{n}") for n in range(20)],
        case_updates=[update("C1", 1, sla_breached="1")],
    )
    store = RestatedDays(output, buckets=4)
    store.start(tables.table("cases_raw"))
    (bucket,) = (
        tables.table("case_updates").selectExpr(store.versions.partitioning.sql).first()
    )
    with unreadable(Path(store.versions.path).glob(f"*/part=[!{bucket}]/*.parquet")):
        assert store.apply(tables.table("case_updates")).select(
            "total_after", "breached_after"
        ).collect() == [(20, 1)]


@pytest.mark.parametrize(
    "name",
    [
        "clean_cases",
        "site_day_snapshot",
        "daily_kpi_run",
        "kpi_layer_refresh",
        "incident_outbox",
        "weekly_qa_sample",
    ],
)
def test_job_with_output_deduplicates_once_and_cleans_up_checkpoints(
    spark, messy_dir, output, name
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("deskpulse/*"))
    with recorded_inputs() as read_counts:
        result_df = reports()[name](spark, messy_dir, output.root)
    assert (
        set(checkpoint_dir.glob("deskpulse/*")) == existing_checkpoints
        and not result_df.isEmpty()
    )
    assert read_counts["cases_raw.parquet"] == 1
    # Allow two reads each: enriched cases for agents and all segments, thresholds for periods and their audit.
    assert (
        read_counts["case_enriched"] <= 2 and read_counts["sla_thresholds.parquet"] <= 2
    )

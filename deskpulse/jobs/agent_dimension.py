"""Build the agent dimension from the roster, refresh it from delivered files and track its history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct

from deskpulse.functions.segments import tenure_segment
from deskpulse.model.roster import (
    AGENT_DEFAULTS,
    IS_NAMED_AGENT,
    agent_versions,
    get_latest_roster_entries,
    parse_roster,
)
from deskpulse.policy import UNASSIGNED_AGENT
from deskpulse.session import run_in_parallel
from deskpulse.sources.inbox import (
    RECORD_ORDER,
    REJECTED_FILES,
    parse_accepted_records,
    refused_files,
)
from deskpulse.sources.schemas import ROSTER_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import KeyedTable, partition_by_day

AGENT_DIMENSION = "agent_dimension"

_ATTRIBUTES_SCHEMA = "team STRING, shift STRING, manager STRING"


def agent_dimension(raw_roster: DataFrame) -> DataFrame:
    """Return one row per agent plus the unassigned member, with a ``roster_rows`` count and a conflict flag."""
    roster_entries = raw_roster.filter("agent_id != ''").selectExpr(
        "row_id",
        "agent_id",
        *[
            f"IF({IS_NAMED_AGENT}, {column}, NULL) AS {column}"
            for column in AGENT_DEFAULTS
        ],
    )
    unassigned_member = raw_roster.sparkSession.sql(
        f"SELECT '{UNASSIGNED_AGENT}' AS agent_id"
    )
    attributes = struct(*AGENT_DEFAULTS)
    agents = (
        parse_roster(
            roster_entries.unionByName(unassigned_member, allowMissingColumns=True)
        )
        .groupBy("agent_id")
        .agg(
            max_by(attributes, coalesce("row_id", lit(0))).alias("entry"),
            count("row_id").alias("roster_rows"),
            (F.min(attributes) != F.max(attributes)).alias("has_conflict"),
        )
    )
    return agents.select("*", "entry.*").select(
        "agent_id",
        *AGENT_DEFAULTS,
        tenure_segment().alias("tenure_segment"),
        "roster_rows",
        "has_conflict",
    )


class CurrentRoster:
    """Current roster table, upserted from delivered files. Agents are never deleted."""

    def __init__(self, output: OutputFolder):
        self.output = output
        source_schema = (
            "source STRUCT<modified_at TIMESTAMP_NTZ, file_id BIGINT, record_no BIGINT>"
        )
        schema = f"agent_id STRING, {_ATTRIBUTES_SCHEMA}, tenure_months BIGINT, {source_schema}"
        self.agents = KeyedTable(output, "current_roster", schema, ["agent_id"])

    def start(self, raw_roster: DataFrame) -> None:
        """Initialize the table from a full roster export, unless it is already initialized."""
        if self.agents.is_new():
            self.agents.upsert(
                get_latest_roster_entries(raw_roster).withColumn("source", lit(None)),
                batch=0,
            )

    def apply(self, inbox: DataFrame) -> None:
        """Upsert the inbox's roster files and record rejected files. Older files never overwrite newer data."""
        latest = get_latest_roster_entries(
            parse_accepted_records(inbox, ROSTER_FILE), RECORD_ORDER
        )
        entries = latest.withColumn("source", struct(*RECORD_ORDER))
        is_newer = "old.source IS NULL OR new.source > old.source"
        run_in_parallel(
            self.output.spark,
            lambda: self.agents.merge(
                entries, self.agents.next_batch(), update_if=is_newer
            ),
            lambda: self.output.write_table(
                REJECTED_FILES, refused_files(inbox, ROSTER_FILE)
            ),
        )

    def read(self) -> DataFrame:
        """Return each agent's record with its ``source_file_id``, which is null for rows from the initial export."""
        return (
            self.agents.read()
            .withColumn("source_file_id", col("source.file_id"))
            .drop("source")
        )


class RosterHistory:
    """Type 2 slowly changing dimension (SCD) of each agent's team, shift and manager.

    Export entries are stored alongside ``versions`` so that a late-arriving export can still be
    merged into the history.
    """

    def __init__(self, output: OutputFolder):
        entry_schema = f"agent_id STRING, export_date DATE, {_ATTRIBUTES_SCHEMA}"
        version_schema = f"agent_id STRING, version_no INT, {_ATTRIBUTES_SCHEMA}, valid_from DATE, valid_to DATE, is_current BOOLEAN"
        self.entries = KeyedTable(
            output,
            "roster_exports",
            entry_schema,
            ["agent_id", "export_date"],
            partition_by_day("export_date"),
        )
        self.versions = KeyedTable(
            output, "agent_versions", version_schema, ["agent_id", "version_no"]
        )

    def apply(self, exports: DataFrame) -> None:
        """Merge one or more full exports, in any order, and close superseded versions."""
        batch = self.versions.next_batch()
        changes = self.entries.merge(
            get_latest_roster_entries(exports, within=["export_date"]),
            batch,
            update_if="true",
        )
        self.versions.refresh(
            agent_versions, self.entries, changes.select("agent_id"), batch
        )


def build_agent_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per agent plus the unassigned member, flagging conflicting roster entries."""
    raw_roster = Warehouse(spark, data_dir).table_as_delivered("agents_raw")
    return OutputFolder.at(spark, output_dir).write_table(
        AGENT_DIMENSION, agent_dimension(raw_roster)
    )


def refresh_roster_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the inbox's roster files into the agent dimension, rejecting files with schema drift."""
    raw_roster, inbox = map(
        Warehouse(spark, data_dir).table, ("agents_raw", "inbox_files")
    )
    roster = CurrentRoster(OutputFolder.at(spark, output_dir))
    roster.start(raw_roster)
    roster.apply(inbox)
    return roster.read()


def versioned_agent_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each agent's team, shift and manager from the weekly roster exports."""
    history = RosterHistory(OutputFolder.at(spark, output_dir))
    history.apply(Warehouse(spark, data_dir).table("roster_history"))
    return history.versions.read()

"""Ingest delivered case files into the raw case table, loading each file exactly once."""

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.inbox import (
    FILE_LOG_SCHEMA,
    parse_accepted_records,
    validate_file_headers,
)
from deskpulse.sources.schemas import CASE_FILE
from deskpulse.sources.warehouse import Warehouse
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.tables import AppendTable


class CaseFileLoader:
    """Stores the ``records`` of accepted files as strings, and every file's validation result in ``file_log``."""

    def __init__(self, output: OutputFolder):
        self.records = AppendTable(
            output,
            "raw_case_records",
            f"file_id BIGINT, record_no BIGINT, {CASE_FILE.ddl}",
        )
        self.file_log = AppendTable(output, "case_file_log", FILE_LOG_SCHEMA)

    def load(self, inbox: DataFrame) -> None:
        """Load the inbox case files that are not yet logged. The log is written last to commit the batch."""
        batch = self.file_log.next_batch()
        new_files = inbox.join(self.file_log.read(), "file_id", "anti")
        self.records.append(parse_accepted_records(new_files, CASE_FILE), batch)
        self.file_log.append(validate_file_headers(new_files, CASE_FILE), batch)

    def refused(self) -> DataFrame:
        """Return the rejected files, with the required columns missing from their headers."""
        return self.file_log.read().filter("NOT accepted")


def ingest_case_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inbox case files using each file's own header, rejecting those with schema drift."""
    loader = CaseFileLoader(OutputFolder.at(spark, output_dir))
    loader.load(Warehouse(spark, data_dir).table("inbox_files"))
    return loader.records.read()

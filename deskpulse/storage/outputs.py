"""Reading and writing named outputs in a job's output directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskpulse.functions.ratios import round_to_two_decimals
from deskpulse.storage import files
from deskpulse.storage.scratch import new_scratch_path

_log = logging.getLogger(__name__)

# Use RFC 4180 quoting, preserve whitespace, and keep part files small enough to open in a spreadsheet.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": 250_000,
}


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. Each write overwrites only the named output under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "OutputFolder":
        """Return an instance for ``root``, defaulting to a new path in the cluster's shared scratch space."""
        return cls(spark, root or new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back.

        Partitioned tables are rebalanced first, which merges small partitions and splits large ones.
        """
        _log.info("Writing table %s", self.path(name))
        if partition_by:
            writer = files.parquet_writer(
                df.hint("rebalance", partition_by)
            ).partitionBy(partition_by)
        else:
            writer = files.parquet_writer(df)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path(name)
        )
        return self.read_table(name, df.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        return files.read_parquet(self.spark, schema, self.path(name))

    def write_csv(self, name: str, df: DataFrame, order_by: Sequence[str]) -> str:
        """Write a table as CSV for dashboards, rounding double columns to two decimals, and return its path.

        Rows are globally sorted across the part files, and each file includes the header.
        """
        _log.info("Exporting %s", self.path(name))
        rounded_columns = {
            column: round_to_two_decimals(f"`{column}`")
            for column, dtype in df.dtypes
            if dtype == "double"
        }
        writer = df.withColumns(rounded_columns).orderBy(*order_by).write
        writer.mode("overwrite").options(**CSV_OPTIONS).csv(self.path(name))
        return self.path(name)

    def write_texts(self, name: str, lines: DataFrame, key: str, order_by: str) -> None:
        """Write the ``line`` column, sorted by ``order_by``, as one UTF-8 file per ``<key>=<value>`` partition."""
        _log.info("Exporting %s", self.path(name))
        writer = (
            lines.repartition(key)
            .sortWithinPartitions(key, order_by)
            .select(key, "line")
            .write.partitionBy(key)
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").text(
            self.path(name)
        )

    def write_document(self, name: str, document: Any) -> None:
        """Write a small JSON document as a single file."""
        _log.info("Writing document %s", self.path(name))
        files.write_json(self.spark, self.path(name), document)

    def read_document(self, name: str) -> Any:
        return files.read_json(self.spark, self.path(name))

    def document_as_table(self, name: str, schema: str) -> DataFrame:
        """Read a JSON document as a single row, or as one row per element if it is an array."""
        return self.spark.read.json(
            files.escape_glob(self.path(name)), schema, multiLine=True, mode="FAILFAST"
        )

"""Export the site-day snapshot as sorted CSV for dashboards and spreadsheets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, regexp_extract, size

from deskpulse.functions.csv import csv_records
from deskpulse.plans.kpis.daily import SNAPSHOT, export_csv, site_day_snapshot
from deskpulse.storage import files
from deskpulse.storage.outputs import OutputFolder


def read_exported_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export as one ``line`` per record, numbered across part files with the header as line 1.

    Part files have a bounded number of records. Each is split into records by its own task, and its
    line numbers are offset by the record count of the preceding parts.
    """
    parts = spark.read.text(files.escape_glob(path), wholetext=True).select(
        col("_metadata.file_name").alias("part"), csv_records("value").alias("records")
    )
    # Sort numerically by the task and file numbers in the file name, as either can exceed its zero padding.
    sort_keys = [
        regexp_extract("part", pattern, 1).cast("int")
        for pattern in (r"^part-(\d+)", r"c(\d+)\.csv$")
    ]
    preceding_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = parts.select(
        "part",
        F.sum(size("records") - 1).over(preceding_window).alias("earlier_records"),
    )
    return (
        parts.join(offsets, "part")
        .select("earlier_records", posexplode("records").alias("place", "line"))
        .filter("place > 0 OR earlier_records IS NULL")
        .selectExpr("coalesce(earlier_records, 0) + place + 1 AS line_no", "line")
    )


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the site-day snapshot as sorted, formatted CSV and return the lines that were written."""
    output = OutputFolder.at(spark, output_dir)
    return read_exported_lines(
        spark,
        export_csv(output, SNAPSHOT, site_day_snapshot(spark, data_dir, output.root)),
    )

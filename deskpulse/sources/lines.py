"""Parallel reader for large CSV files whose quoted values may contain line breaks.

Spark's CSV source reads a multiline file in a single task. The text source can split the file, but doesn't
know which line breaks are inside quotes. Each line's final quote state is therefore computed for both initial
states (outside and inside quotes). These transitions are composed within each split, then across a file's splits.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from deskpulse.functions.csv import csv_records, has_unclosed_quote
from deskpulse.storage.scratch import materialize

# A record's position: its file, split and last line, and its index among records separated only by CRs.
RECORD_POSITION_COLUMNS = ("file", "split", "line_no", "record_no")

_SPLIT_KEYS = ("file", "split")


def read_records(reader: DataFrameReader, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the ``header`` of each non-empty ``file``, and each data ``record`` with its ``RECORD_POSITION_COLUMNS``."""
    lines = reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "make_valid_utf8(value) AS line",
    )
    if not lines.filter(has_unclosed_quote("line")).isEmpty():
        lines = _merge_multiline_records(materialize(lines, "csv_lines"))
    records = lines.select(
        *_SPLIT_KEYS,
        "line_no",
        posexplode(csv_records("line")).alias("record_no", "record"),
    )
    records = materialize(records, "csv_records")
    position = struct(*RECORD_POSITION_COLUMNS)
    headers = records.groupBy("file").agg(
        min_by("record", position).alias("header"), F.min(position).alias("place")
    )
    headers = materialize(headers, "csv_headers")
    return headers.drop("place"), records.join(
        headers.select("place"), position == col("place"), "anti"
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into the cumulative state after each row, for both initial states.

    A transition preserves the state, toggles it, or resets it to a fixed value.
    """
    from_outside = col("open_from_outside")
    from_inside = col("open_from_inside")
    toggle_count = col("flips")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    last_reset = last(
        when(from_outside == from_inside, from_outside.cast("int") + toggle_count),
        ignorenulls=True,
    ).over(cumulative_window)
    return transitions.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(cumulative_window)
    ).withColumns(
        {
            "open_from_outside": (coalesce(last_reset, lit(0)) + toggle_count) % 2 == 1,
            "open_from_inside": (coalesce(last_reset, lit(1)) + toggle_count) % 2 == 1,
        }
    )


def _next_non_null(value: Column, *partition_keys: str, order: str) -> Column:
    """Return the first non-null value at or after each row (backward fill)."""
    reverse_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(desc(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(value, ignorenulls=True).over(reverse_window)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that ends inside quotes with the next line. An unclosed quote extends to the end of its file."""
    end_states = {
        "open_from_outside": has_unclosed_quote("line"),
        "open_from_inside": has_unclosed_quote("'\"' || line"),
    }
    lines = _accumulate_quote_state(
        lines.withColumns(end_states),
        Window.partitionBy(*_SPLIT_KEYS).orderBy("line_no"),
    )
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        *[max_by(name, "line_no").alias(name) for name in end_states],
        expr("min(IF(open_from_outside, NULL, line_no)) AS end_from_outside"),
        expr("min(IF(open_from_inside, NULL, line_no)) AS end_from_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    position = struct("split", "line_no")
    splits = (
        _accumulate_quote_state(splits, file_window)
        .withColumn(
            "starts_inside", lag("open_from_outside", default=False).over(file_window)
        )
        .withColumn(
            "line_no", expr("IF(starts_inside, end_from_inside, end_from_outside)")
        )
        .withColumn(
            "first_end",
            _next_non_null(
                when(col("line_no").isNotNull(), position), "file", order="split"
            ),
        )
        .select(
            *_SPLIT_KEYS,
            "starts_inside",
            lead("first_end").over(file_window).alias("later_end"),
        )
    )
    ends_record = expr("NOT IF(starts_inside, open_from_inside, open_from_outside)")
    end_of_file = struct(lit(2**62).alias("split"), lit(2**62).alias("line_no"))
    record_end = coalesce(
        _next_non_null(when(ends_record, position), *_SPLIT_KEYS, order="line_no"),
        "later_end",
        end_of_file,
    )
    return (
        lines.join(splits, list(_SPLIT_KEYS))
        .withColumn("end", record_end)
        .groupBy("file", "end")
        .agg(
            sort_array(collect_list(struct("split", "line_no", "line"))).alias("parts")
        )
        .select("file", "end.*", array_join("parts.line", "\n").alias("line"))
    )

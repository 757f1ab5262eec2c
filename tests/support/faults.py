"""Helpers to inject job failures and track input files."""

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def stop_at_write_of(table: str) -> Iterator[None]:
    """Inject an error just before ``table`` is written, and assert that the block fails with it."""
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        if table in path.split("/"):
            raise OSError("stopped by the test")
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily overwrite the files with null bytes so that reading them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents, "there should be files to spoil"
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


@contextmanager
def recorded_inputs() -> Iterator[Counter[str]]:
    """Count how many Parquet writes in the block read from each input file or directory name."""
    original_write = DataFrameWriter.parquet
    input_counts = Counter()

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        input_counts.update(
            {name for file in writer._df.inputFiles() for name in file.split("/")}
        )
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield input_counts


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)

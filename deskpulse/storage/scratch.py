"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from deskpulse.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch paths allocated in the innermost scope. Jobs in other threads track theirs separately.
_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_root()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory and register it with the current scope, if any."""
    path = f"{get_shared_root(spark)}/deskpulse/{label}-{uuid.uuid4().hex}"
    _scope.get([]).append(path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch storage and return a DataFrame that reads them back.

    This truncates the lineage, avoids recomputing the rows for each consumer, and gives the
    optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but as a context manager that deletes the files on exit."""
    path = new_scratch_path(rows.sparkSession, label)
    try:
        yield _materialize_to_parquet(rows, path)
    finally:
        _remove_scratch_folder(rows.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the scratch directories created in this context and delete them on exit.

    Any results that depend on them must be saved before the context exits.
    """
    token = _scope.set(paths := [])
    try:
        yield
    finally:
        _scope.reset(token)
        for path in paths:
            _remove_scratch_folder(spark, path)


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="deskpulse-")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    files.parquet_writer(rows).parquet(path)
    return files.read_parquet(rows.sparkSession, rows.schema, path)


def _remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory. Only call this with paths from ``new_scratch_path``."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)

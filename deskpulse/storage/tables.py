"""Idempotent appends and upserts on partitioned Parquet tables.

Each write is a numbered batch in its own directory and is committed once its log entry exists. The
entry lists the directories that currently make up each partition. Lookups use partition pruning, and
a partition is compacted only when a write takes its directory count over the threshold, so the cost
of a write scales with the partitions it affects. Nothing is overwritten or deleted.

Rewriting a batch ID supersedes the earlier attempt, so a job that updates several tables under one
batch ID can be rerun from the start after a failure. Concurrent writers to a table are not supported.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from deskpulse.operators.dedupe import keep_last_per_key
from deskpulse.operators.gather import rebalance_compressed
from deskpulse.operators.joins import null_safe_join, semi_join
from deskpulse.operators.sieve import build_bloom_predicate, anti_join
from deskpulse.storage import files
from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import materialized

_log = logging.getLogger(__name__)

# Flag on a keyed table's change records: true for replaced or deleted rows, false for new row versions.
REMOVED_COLUMN = "change_removed"
_BATCH_COLUMN = "change_batch"

# Batches per commit log subdirectory. Grouping avoids listing the entire log to find the latest entry.
_BATCHES_PER_GROUP = 100

# Maps each partition's directory name to the batch directories that contain its rows, oldest first.
PartitionPaths = dict[str, list[str]]


class Partitioning(NamedTuple):
    """A source column and its SQL partition expression. Cardinality is bounded by the date range or a constant.

    :param gathered: whether to rebalance by partition before writing, to produce fewer files.
    :param packed: whether to shuffle rows as compressed columns, trading some CPU for less disk and network I/O.
    :param scattered: whether a batch affects few rows per partition. If so, rows are prefiltered before joins.
    """

    column: str
    sql: str
    gathered: bool = True
    packed: bool = False
    scattered: bool = False


def partition_by_day(column: str) -> Partitioning:
    return Partitioning(column, column)


def partition_by_month(column: str) -> Partitioning:
    """Partition by month, for aggregates where daily partitions would produce small files.

    Rebalancing is skipped because the aggregation shuffle already yields well-sized tasks that each write few months.
    """
    return Partitioning(column, f"trunc({column}, 'month')", gathered=False)


def partition_by_bucket(
    column: str, num_buckets: int, packed: bool = False
) -> Partitioning:
    """Hash-partition by an ID column. The number of buckets must not change for the lifetime of the table."""
    return Partitioning(
        column,
        f"pmod(xxhash64({column}), {num_buckets:d})",
        packed=packed,
        scattered=True,
    )


class BatchedTable:
    """Base class that manages batch directories and the commit log for append-only and keyed tables."""

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        partitioning: Partitioning | None = None,
        compact_after: int = 30,
    ):
        self.spark = output.spark
        self.path = output.path(name)
        self.schema = schema
        self.partitioning = partitioning
        self._partition = (
            f"coalesce(STRING({partitioning.sql}), 'none')" if partitioning else "'all'"
        )
        self._scattered = bool(partitioning and partitioning.scattered)
        self._compact_after = compact_after
        self._types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        self.columns = list(self._types)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        return self._read(self._pieces(before))

    def lookup(self, scope: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the table with ``scope`` on all columns of ``scope``.

        Only the partitions in ``scope`` are scanned. If ``scope`` is small, the join avoids a shuffle.
        """
        partitions = self._pieces(before)
        if (
            partitions
            and self.partitioning
            and self.partitioning.column in scope.columns
        ):
            scope_partitions = {
                name
                for (name,) in scope.selectExpr(f"'part=' || {self._partition}")
                .distinct()
                .collect()
            }
            partitions = {
                name: partitions[name] for name in scope_partitions & partitions.keys()
            }
        return semi_join(self._read(partitions), scope)

    def is_new(self, before: int | None = None) -> bool:
        """Return whether the table has no committed batches, or none preceding batch ``before``."""
        return self._last_entry(before) is None

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 for a new table."""
        return (
            _parse_batch_and_attempt(entry)[0] + 1
            if (entry := self._last_entry(None))
            else 0
        )

    def expired_folders(self) -> list[str]:
        """List directories a retention policy can delete: those not needed for reads or to replay the last batch."""
        last_batch = self.next_batch() - 1
        snapshots = (self._pieces(None), self._pieces(last_batch))
        referenced = {
            (batch_dir, name)
            for snapshot in snapshots
            for name, batch_dirs in snapshot.items()
            for batch_dir in batch_dirs
        }
        written = {
            tuple(path.split("/")[-2:]): path
            for path in files.glob_paths(self.spark, self.path, "*/part=*")
        }
        return [
            path
            for key, path in written.items()
            if key not in referenced
            and _parse_batch_and_attempt(key[0])[0] < last_batch
        ]

    def _read(self, partitions: PartitionPaths) -> DataFrame:
        return self._scan(partitions, self.schema)

    def _last_entry(self, before: int | None) -> str | None:
        """Return the log entry path for the latest committed batch and attempt, preceding ``before`` if given."""
        for log_dir in sorted(
            files.glob_paths(self.spark, self.path, "log/*"), reverse=True
        ):
            entries = files.glob_paths(self.spark, log_dir, "batch-*.json")
            if entries := [
                entry
                for entry in entries
                if before is None or _parse_batch_and_attempt(entry)[0] < before
            ]:
                return max(entries, key=_parse_batch_and_attempt)
        return None

    def _pieces(self, before: int | None) -> PartitionPaths:
        if (path := self._last_entry(before)) is None:
            return {}
        entry = files.read_json(self.spark, path)
        if entry["partitioning"] != self._partition:
            raise ValueError(
                f"{self.path} is partitioned by {entry['partitioning']}, not by {self._partition}"
            )
        return entry["pieces"]

    def _commit(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch, compact partitions over the threshold, commit both, and return the written rows."""
        attempts = [
            _parse_batch_and_attempt(path)[1]
            for path in files.glob_paths(self.spark, self.path, f"batch-{batch:08d}.*")
        ]
        suffix = f"{batch:08d}.{max(attempts, default=0) + 1}"
        partitions, written = self._pieces(batch), self._write(f"batch-{suffix}", df)
        partitions |= {
            name: partitions.get(name, []) + batch_dirs
            for name, batch_dirs in written.items()
        }
        if to_compact := {
            name: partitions.pop(name)
            for name in written
            if len(partitions[name]) > self._compact_after
        }:
            partitions |= self._write(f"state-{suffix}", self._read(to_compact))
        entry_path = (
            f"{self.path}/log/{batch // _BATCHES_PER_GROUP:06d}/batch-{suffix}.json"
        )
        files.write_json(
            self.spark,
            entry_path,
            {"partitioning": self._partition, "pieces": partitions},
            atomically=True,
        )
        return files.read_parquet(
            self.spark, df.schema, f"{self.path}/batch-{suffix}"
        ).select(df.columns)

    def _write(self, batch_dir: str, df: DataFrame) -> PartitionPaths:
        path = f"{self.path}/{batch_dir}"
        _log.info("Writing %s", path)
        df = df.withColumn("part", expr(self._partition))
        if self.partitioning and self.partitioning.gathered:
            df = (
                rebalance_compressed(df, "part")
                if self.partitioning.packed
                else df.hint("rebalance", "part")
            )
        files.parquet_writer(df).partitionBy("part").parquet(path)
        return {
            partition_path.rsplit("/", 1)[1]: [batch_dir]
            for partition_path in files.glob_paths(self.spark, path, "part=*")
        }

    def _scan(
        self, partitions: PartitionPaths, schema: str, batch_slice: slice = slice(None)
    ) -> DataFrame:
        paths = [
            f"{self.path}/{batch_dir}/{name}"
            for name, batch_dirs in partitions.items()
            for batch_dir in batch_dirs[batch_slice]
        ]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        return files.read_parquet(self.spark, schema, *paths)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            ]
        )


def _parse_batch_and_attempt(path: str) -> tuple[int, ...]:
    """Parse the batch ID and attempt number from a batch directory or log entry path."""
    return tuple(map(int, re.search(r"-(\d+)\.(\d+)(?:\.json)?$", path).groups()))


class AppendTable(BatchedTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Append ``df`` as the given batch and return the written rows."""
        return self._commit(self._conform(df), batch)

    def append_unseen(
        self, df: DataFrame, batch: int, keys: Sequence[str]
    ) -> DataFrame:
        """Like ``append``, but skip rows whose ``keys`` already exist in an earlier batch."""
        if self.is_new(batch):
            return self.append(df, batch)
        with materialized(self._conform(df), "append_source") as source_df:
            existing_keys = self.lookup(source_df.select(*keys), batch).select(*keys)
            return self.append(
                null_safe_join(source_df, existing_keys, keys, "anti"), batch
            )


class KeyedTable(BatchedTable):
    """A table with one row per key. Rows written to it must be unique by key.

    Writes store and return change records flagged with ``REMOVED_COLUMN``, which downstream tables use
    to determine what to add, subtract or recompute.
    """

    def __init__(
        self,
        output: OutputFolder,
        name: str,
        schema: str,
        keys: Iterable[str],
        partitioning: Partitioning | None = None,
        compact_after: int = 30,
    ):
        super().__init__(output, name, schema, partitioning, compact_after)
        self.keys = list(keys)
        self._values = [column for column in self.columns if column not in self.keys]
        if partitioning and partitioning.column not in self.keys:
            raise ValueError(
                f"{partitioning.column} must be one of the keys, or a row could move between partitions"
            )

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Insert or replace rows by key, without reading the table."""
        return self._commit(
            self._conform(df).withColumn(REMOVED_COLUMN, lit(False)), batch
        )

    def merge(
        self, df: DataFrame, batch: int, update_if: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Insert new keys and conditionally update existing ones, like SQL's ``MERGE``.

        :param update_if: SQL predicate over the source values (``new``) and the target values (``old``).
        :param keep: columns that retain their existing value on update.
        """
        if self.is_new(batch):
            return self.upsert(df, batch)
        with materialized(self._conform(df), "merge_source") as source_df:
            target_df = self.lookup(source_keys := source_df.select(*self.keys), batch)
            if self._scattered:
                target_df = target_df.filter(build_bloom_predicate(source_keys))
            joined_df = self._pair(source_df, target_df, "left").filter(
                f"old IS NULL OR ({update_if})"
            )
            for column in keep:
                preserved_value = expr(f"IF(old IS NULL, new.{column}, old.{column})")
                joined_df = joined_df.withColumn(
                    "new", col("new").withField(column, preserved_value)
                )
            return self._commit(self._differences(joined_df), batch)

    def replace(
        self, df: DataFrame, batch: int, scope: DataFrame | None = None
    ) -> DataFrame:
        """Replace the groups listed in ``scope`` with ``df``, or the entire table if no scope is given."""
        if self.is_new(batch):
            return self.upsert(df, batch)
        target_df = self.read(batch) if scope is None else self.lookup(scope, batch)
        return self._commit(self._differences(self._pair(df, target_df, "full")), batch)

    def fold(
        self, df: DataFrame, batch: int, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate ``df`` with the existing rows for its keys. ``combine`` must return at most one row per key."""
        df = self._conform(df)
        if self.is_new(batch):
            return self.upsert(combine(df), batch)
        with materialized(
            self.lookup(df.select(*self.keys), batch), "fold_target"
        ) as target_df:
            combined_df = combine(df.unionByName(target_df))
            return self._commit(
                self._differences(self._pair(combined_df, target_df, "full")), batch
            )

    def refresh(
        self,
        transform: Callable[[DataFrame], DataFrame],
        source: BatchedTable,
        affected_groups: DataFrame,
        batch: int,
    ) -> DataFrame:
        """Incrementally refresh the table to ``transform(source.read())``, recomputing only ``affected_groups``.

        Both tables must have the columns of ``affected_groups``, and ``transform`` must process groups independently.
        """
        if self.is_new(batch):
            return self.upsert(transform(source.read()), batch)
        groups = affected_groups.distinct()
        return self.replace(transform(source.lookup(groups)), batch, groups)

    def _read(self, partitions: PartitionPaths) -> DataFrame:
        base_df = self._scan(partitions, self.schema, slice(1))
        if all(len(batch_dirs) == 1 for batch_dirs in partitions.values()):
            return base_df
        changes_df = self._scan(
            partitions,
            f"{self.schema}, {REMOVED_COLUMN} BOOLEAN, {_BATCH_COLUMN} BIGINT",
            slice(1, None),
        )
        latest_df = keep_last_per_key(
            changes_df.withColumn("stands", ~col(REMOVED_COLUMN)),
            self.keys,
            [_BATCH_COLUMN, "stands"],
        )
        changed_keys = changes_df.select(*self.keys)
        unchanged_df = (
            anti_join(base_df, changed_keys)
            if self._scattered
            else null_safe_join(base_df, changed_keys, self.keys, "anti")
        )
        return unchanged_df.unionByName(
            latest_df.filter("stands").select(*self.columns)
        )

    def _pair(self, df: DataFrame, target_df: DataFrame, how: str) -> DataFrame:
        values_sql = f"struct({', '.join(self._values)})"
        source_df = self._conform(df).selectExpr(*self.keys, f"{values_sql} AS new")
        return null_safe_join(
            source_df,
            target_df.selectExpr(*self.keys, f"{values_sql} AS old"),
            self.keys,
            how,
        )

    def _differences(self, joined_df: DataFrame) -> DataFrame:
        return (
            joined_df.filter("NOT new <=> old")
            .selectExpr(*self.keys, "posexplode(array(new, old)) AS (place, side)")
            .filter("side IS NOT NULL")
            .selectExpr(*self.keys, "side.*", f"place = 1 AS {REMOVED_COLUMN}")
        )

    def _commit(self, df: DataFrame, batch: int) -> DataFrame:
        return (
            super()
            ._commit(df.withColumn(_BATCH_COLUMN, lit(batch).cast("bigint")), batch)
            .drop(_BATCH_COLUMN)
        )

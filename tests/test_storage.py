"""Tests for table storage: upserts, batch replays, failed writes and compaction."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from deskpulse.storage.outputs import OutputFolder
from deskpulse.storage.scratch import (
    materialize,
    materialized,
    scratch_scope,
    get_shared_root,
)
from deskpulse.storage.tables import (
    AppendTable,
    KeyedTable,
    partition_by_bucket,
    partition_by_day,
)
from tests.support.compare import assert_same_rows

SCHEMA = "site STRING, id INT, version INT"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def table(output):
    return KeyedTable(output, "items", SCHEMA, ["site", "id"], compact_after=2)


def test_merge_applies_update_condition_and_returns_changes(table, rows):
    table.upsert(rows(("a", 1, 5), (None, 2, 5)), batch=0)
    changes = table.merge(
        rows(("a", 1, 4), (None, 2, 6), ("b", 3, 1)), 1, "new.version > old.version"
    )
    assert_same_rows(
        changes, [(None, 2, 5, True), (None, 2, 6, False), ("b", 3, 1, False)]
    )
    assert_same_rows(table.read(), [("a", 1, 5), (None, 2, 6), ("b", 3, 1)])


def test_replace_deletes_only_within_its_scope(table, rows):
    table.upsert(rows(("a", 1, 1), ("a", 2, 1), ("b", 3, 1), (None, 4, 1)), batch=0)
    table.replace(
        rows(("a", 2, 2)), 1, scope=rows(("a", 0, 0), (None, 0, 0)).select("site")
    )
    assert_same_rows(table.read(), [("a", 2, 2), ("b", 3, 1)])


def test_replayed_batch_supersedes_first_attempt(table, rows):
    table.upsert(rows(("a", 1, 1)), batch=0)
    table.merge(rows(("a", 1, 9), ("a", 2, 9)), 1, "true")
    table.merge(rows(("a", 1, 2)), 1, "new.version > old.version")
    assert_same_rows(table.read(), [("a", 1, 2)])


def test_failed_write_is_not_committed(output, rows):
    log = AppendTable(output, "log", SCHEMA)
    log.append(rows(("a", 1, 1)), 0)
    with pytest.raises(Exception, match="task lost"):
        log.append(
            rows(("a", 2, 1)).withColumn("version", expr("raise_error('task lost')")), 1
        )
    assert log.next_batch() == 1
    log.append(rows(("a", 3, 1)), 1)
    assert_same_rows(log.read(), [("a", 1, 1), ("a", 3, 1)])


def test_compaction_reduces_scanned_folders_and_preserves_history(table, rows):
    for batch in range(6):
        table.replace(rows(("a", 0, batch), ("a", batch + 1, batch)), batch)
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    assert_same_rows(table.read(), [("a", 0, 5), ("a", 6, 5)])
    assert_same_rows(table.read(before=2), [("a", 0, 1), ("a", 2, 1)])


def test_expired_folders_are_not_needed_for_reading_or_writing(table, rows):
    for batch in range(8):
        table.replace(rows(("a", batch % 2, batch)), batch)
    for folder in table.expired_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    assert len(list(Path(table.path).glob("*/part=*"))) <= 3
    table.merge(
        rows(("a", 1, 0), ("b", 5, 5)), table.next_batch(), "new.version > old.version"
    )
    assert_same_rows(table.read(), [("a", 1, 7), ("b", 5, 5)])
    assert not table.is_new(before=7)


def test_append_table_compacts_and_continues_across_log_segments(output, rows):
    log = AppendTable(output, "log", SCHEMA, compact_after=2)
    for batch in range(98, 103):
        log.append(rows(("a", batch, 0)), batch)
    assert len({Path(file).parent for file in log.read().inputFiles()}) <= 2
    assert (log.read().count(), log.read(before=100).count(), log.next_batch()) == (
        5,
        2,
        103,
    )


def test_day_partitioning_handles_null_and_extreme_dates(spark, output):
    days = [(None,), (date.min,), (date(1582, 10, 10),), (date.max,)]
    table = AppendTable(output, "days", "day DATE", partition_by_day("day"))
    assert_same_rows(table.append(spark.createDataFrame(days, "day DATE"), 0), days)
    assert_same_rows(
        table.lookup(spark.createDataFrame(days[:3], "day DATE")), days[:3]
    )


def test_table_rejects_changed_bucket_count(output, rows):
    KeyedTable(output, "items", SCHEMA, ["id"], partition_by_bucket("id", 4)).upsert(
        rows(("a", 1, 1)), 0
    )
    with pytest.raises(ValueError, match="is partitioned by"):
        KeyedTable(output, "items", SCHEMA, ["id"], partition_by_bucket("id", 8)).read()


def test_paths_support_spaces_and_glob_characters(spark, tmp_path, rows):
    output = OutputFolder(spark, str(tmp_path / "week [12] {a}"))
    table = KeyedTable(output, "items", SCHEMA, ["id"])
    for batch in range(2):
        table.upsert(rows(("a", 1, batch)), table.next_batch())
    assert_same_rows(output.write_table("copy", table.read()), [("a", 1, 1)])


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    (file,) = materialize(rows(("a", 1, 1)), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scope_exit_removes_only_its_own_scratch_folders(spark, output, rows):
    def get_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_file_path(materialize(rows(("a", 1, 1)), "earlier"))
    with scratch_scope(spark):
        scoped_path = get_file_path(materialize(rows(("a", 1, 1)), "scoped"))
        result_path = get_file_path(output.write_table("result", rows(("a", 1, 1))))
        with materialized(rows(("a", 1, 1)), "brief") as temp_df:
            temp_path = get_file_path(temp_df)
        assert scoped_path.exists() and not temp_path.exists()
    assert unscoped_path.exists() and result_path.exists() and not scoped_path.exists()


def test_scratch_scope_preserves_files_from_other_threads(spark, rows):
    with scratch_scope(spark), ThreadPoolExecutor() as pool:
        other_thread_df = pool.submit(materialize, rows(("a", 1, 1)), "other").result()
    assert other_thread_df.count() == 1


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))

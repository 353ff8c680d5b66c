from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from epitally.session import session_settings, get_shared_dir
from epitally.sources.partitioned import PartitionedTable
from epitally.sources.stored import StoredTable
from epitally.sources.tables import create_small_df
from tests.support import collect_sorted

SCHEMA = "name string, total int"


def test_failed_write_leaves_published_table_unchanged(spark, target):
    table = StoredTable(spark, target, SCHEMA)
    assert collect_sorted(table.read()) == []
    table.replace(create_small_df(spark, [("a", 1)], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "'b' name", "int(IF(id < 7, id, raise_error('stop'))) total"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_replace_preserves_snapshot_isolation_for_readers(spark, target):
    table = StoredTable(spark, target, SCHEMA)
    table.replace(create_small_df(spark, [("a", 1)], SCHEMA))
    old_df = table.read()
    old_folders = table.live_folders()
    table.replace(create_small_df(spark, [("b", 2)], SCHEMA))
    assert (collect_sorted(old_df), collect_sorted(table.read())) == (
        [("a", 1)],
        [("b", 2)],
    )
    assert table.obsolete_folders() == old_folders


def test_batch_append_is_idempotent_across_retries(spark, target):
    table = StoredTable(spark, target, SCHEMA)
    df = create_small_df(spark, [("a", 1)], SCHEMA)
    table.append(df, batch=4)
    for marker in ("_ADDITION", "_CLAIM"):
        next(Path(target).rglob(marker)).unlink()
    assert table.last_batch() is None
    table.append(df, batch=4)
    table.append(df, batch=4)
    assert collect_sorted(table.read()) == [("a", 1)]


def test_upserts_update_delete_and_compact(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "a table"), SCHEMA, ["name"], compact_after=3
    )
    steps = [
        ([("a", 1, False), (None, 1, False)], [(None, 1), ("a", 1)]),
        ([(None, 2, False), ("b", 2, False)], [(None, 2), ("a", 1), ("b", 2)]),
        ([("b", None, True), (None, 3, False)], [(None, 3), ("a", 1)]),
        ([("a", None, True), ("b", 4, False)], [(None, 3), ("b", 4)]),
    ]
    for changes, expected in steps:
        table.upsert(create_small_df(spark, changes, f"{SCHEMA}, is_deleted boolean"))
        assert collect_sorted(table.read()) == expected
    assert len(table.live_folders()) == 1
    assert collect_sorted(table.read(before=2)) == steps[1][1]


def test_partitions_are_read_and_compacted_independently(spark, target):
    def make_changes(*rows):
        return create_small_df(spark, rows, f"{SCHEMA}, is_deleted boolean")

    table = PartitionedTable(
        spark, target, SCHEMA, "length(name)", ["name"], compact_after=2
    )
    table.write(make_changes(("a", 1, False), ("b", 1, False), ("cc", 1, False)))
    original_files = table.read(partitions=[2]).inputFiles()
    table.write(make_changes(("a", 2, False)))
    table.write(make_changes(("a", 9, False)), batch=1)
    assert len(table.read_near(make_changes(("z", 0, False))).inputFiles()) == 2

    reopened = PartitionedTable(spark, target, SCHEMA, "0", ["name"], compact_after=2)
    reopened.write(make_changes(("b", None, True)))
    assert len(table.read(partitions=[1]).inputFiles()) == 1
    assert table.read(partitions=[2]).inputFiles() == original_files
    assert collect_sorted(table.read()) == [("a", 2), ("cc", 1)]
    assert collect_sorted(table.read(before=2)) == [("a", 2), ("b", 1), ("cc", 1)]


def test_session_settings_are_restored_or_unset_on_exit(spark):
    overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.minPartitionNum": "3",
    }
    with session_settings(spark, overrides):
        assert {key: spark.conf.get(key) for key in overrides} == overrides
    assert [spark.conf.get(key, None) for key in overrides] == ["UTC", None]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))

"""Tests that concurrent writers lose no data and never replace a newer version with an older one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest

from epitally.plans.panel.loading import quarantine_table
from epitally.plans.panel.publishing import live_panel, refresh_panel
from epitally.sources.files import create_once
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS, create_small_df
from tests.support import PLACE_HEADER, collect_sorted, write_download

SCHEMA = "name string, total int"


@pytest.fixture
def overlap(monkeypatch):
    """Run another writer to completion between a table's next write and its commit."""

    def inject_writer(table: StoredTable, other_writer) -> None:
        original_save = StoredTable._save
        pending_writers = [other_writer]

        def save_then_run_writer(self, df, folder):
            original_save(self, df, folder)
            if self.path == table.path and pending_writers:
                pending_writers.pop()()

        monkeypatch.setattr(StoredTable, "_save", save_then_run_writer)

    return inject_writer


@pytest.mark.parametrize(("slow", "fast"), [(1, 2), (2, 1)])
def test_latest_snapshot_wins_regardless_of_completion_order(
    spark, tmp_path, target, overlap, slow, fast
):
    for snapshot_id in (1, 2):
        # Add a synthetic extra field so that each run has a line to quarantine.
        text = f"{PLACE_HEADER},1/1/24\nP,C,1,1,{snapshot_id},surplus\n"
        folder = write_download(
            tmp_path / "feeds", snapshot_id, dict.fromkeys(FEEDS, text)
        )
    panel = live_panel(spark, target)
    overlap(panel, lambda: refresh_panel(spark, folder, target, fast))
    assert collect_sorted(refresh_panel(spark, folder, target, slow), "confirmed") == [
        (2,)
    ]
    assert (panel.version(), len(panel.obsolete_folders())) == (2, 1)
    assert quarantine_table(spark, f"{target}/quarantine").read().count() == 2 * len(
        FEEDS
    )

    live_folders = panel.live_folders()
    assert collect_sorted(
        refresh_panel(spark, folder, target, snapshot_id=1), "confirmed"
    ) == [(2,)]
    assert (panel.live_folders(), len(panel.obsolete_folders())) == (live_folders, 1)


def test_compaction_preserves_concurrent_upsert(spark, target, overlap):
    table = StoredTable(spark, target, SCHEMA, ["name"], compact_after=1)
    table.upsert(create_small_df(spark, [("a", 1)], SCHEMA))
    overlap(
        table,
        lambda: table.upsert(create_small_df(spark, [("a", 2), ("b", 2)], SCHEMA)),
    )
    table.upsert(create_small_df(spark, [("a", 3)], SCHEMA))
    assert collect_sorted(table.read()) == [("a", 3), ("b", 2)]


def test_write_is_committed_if_writer_crashes_after_claim(spark, target):
    table = StoredTable(spark, target, SCHEMA)
    table.replace(create_small_df(spark, [("newer", 5)], SCHEMA), version=5)
    next(Path(target).rglob("_WHOLE_5")).unlink()
    assert not table.replace(create_small_df(spark, [("older", 4)], SCHEMA), version=4)
    assert collect_sorted(table.read()) == [("newer", 5)]
    assert table.replace(create_small_df(spark, [("mended", 5)], SCHEMA), version=5)


def test_concurrent_commits_are_serialized(spark, target):
    table = StoredTable(spark, target, SCHEMA)
    versions = [3, -1, 7, 0, 5, 2, 6, 1]
    barrier = Barrier(len(versions))

    def publish(version: int) -> bool:
        def save(folder: str) -> None:
            Path(folder, f"version-{version}").mkdir(parents=True)
            barrier.wait(timeout=60)

        return table.replace_files(save, version=version)

    with ThreadPoolExecutor(len(versions)) as pool:
        outcomes = list(pool.map(publish, versions))
    committed_versions = sorted(
        version
        for version, committed in zip(versions, outcomes, strict=True)
        if committed
    )
    markers = sorted(Path(target).glob("batch=*/attempt=*/_WHOLE*"))
    assert [marker.name for marker in markers] == [
        f"_WHOLE_{version}" for version in committed_versions
    ]
    assert table.batch_numbers() == list(range(len(committed_versions)))
    assert (markers[-1].parent / "version-7").exists()


def test_only_one_concurrent_writer_creates_file(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for trial in range(25):
            paths = [str(tmp_path / f"a claim {trial}")] * 8
            assert len(set(pool.map(create_once, [spark] * 8, paths, "abcdefgh"))) == 1
    assert len(list(tmp_path.iterdir())) == 25

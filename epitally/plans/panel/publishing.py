"""Publish panels from raw downloads to the live table, the JSON document and the archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from epitally.plans.panel.daily import PANEL_SCHEMA, build_snapshot_panels
from epitally.plans.panel.exports import export_document, panel_document
from epitally.plans.panel.loading import (
    get_malformed_lines,
    quarantine_table,
    read_typed_lines,
)
from epitally.session import materialize, work_folder
from epitally.sources.csv_files import iter_downloads_newest_first, read_feed_folder
from epitally.sources.downloads import Downloads, read_downloads
from epitally.sources.stored import StoredTable
from epitally.sources.tables import create_small_df

logger = logging.getLogger(__name__)

SKIPPED_SCHEMA = "snapshot_id bigint, reason string"


class UnusableSnapshotError(ValueError):
    """Raised when the requested snapshot is missing or has an invalid header."""


def refresh_panel(
    spark: SparkSession,
    feed_folder: str,
    target: str,
    snapshot_id: int | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Recompute the full history from a download's CSV files and overwrite the published panel.

    Defaults to the latest usable download, skipping newer unusable ones with a warning. Raises if
    an explicit ``snapshot_id`` is unusable. A rejected download never changes the panel, nor does
    one older than the published snapshot, even with concurrent runs. Malformed lines are copied to
    ``<target>/quarantine``. Returns the published panel.
    """
    table = live_panel(spark, target)
    download = _select_download(
        spark, feed_folder, snapshot_id, multiline, table.version()
    )
    if download.snapshots:
        table.replace(
            _quarantine_and_build_panel(download, target), version=download.ids[0]
        )
    return table.read()


def refresh_document(
    spark: SparkSession,
    feed_folder: str,
    target: str,
    snapshot_id: int | None = None,
    multiline: bool = False,
) -> list[str]:
    """Like :func:`refresh_panel`, but publish a single JSON array to ``<target>/document``.

    Returns the document's part files in order, or an empty list if it has never been published.
    """
    document = panel_document(spark, f"{target}/document")
    download = _select_download(
        spark, feed_folder, snapshot_id, multiline, document.table.version()
    )
    if download.snapshots:
        panel = _quarantine_and_build_panel(download, target, is_reused=True)
        export_document(panel, document.path, version=download.ids[0])
    return document.parts()


def find_latest_usable_download(
    spark: SparkSession, feed_folder: str, multiline: bool = False
) -> Downloads:
    """Return the latest usable download in a folder, if any, without opening older ones."""
    for download in iter_downloads_newest_first(spark, feed_folder, multiline):
        if not (error := download.snapshots[0].problem):
            return download
        logger.warning("Snapshot %d refused: %s", download.ids[0], error)
    return read_feed_folder(spark, feed_folder, ids=[])


def live_panel(spark: SparkSession, target: str) -> StoredTable:
    """Return the published panel table under ``target``."""
    return StoredTable(spark, f"{target}/panel", PANEL_SCHEMA)


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the panel of every archived download, so that any publication can be reproduced."""
    return backfill_archive(
        read_downloads(spark, data_dir), work_folder(spark, "panel-archive")
    )


def backfill_archive(downloads: Downloads, target: str) -> DataFrame:
    """Append missing panels to the archive in ``target`` and return the full archive.

    Unusable downloads are recorded with their reasons in ``<target>/skipped``. Each panel is
    committed separately, so an interrupted backfill resumes with the remaining snapshots.
    """
    spark = downloads.spark
    skipped = [(s.snapshot_id, s.problem) for s in downloads.snapshots if s.problem]
    skipped_table(spark, target).replace(
        create_small_df(spark, skipped, SKIPPED_SCHEMA)
    )
    archive = panel_archive(spark, target)
    pending = downloads.usable().only(set(downloads.ids) - set(archive.batch_numbers()))
    for download_batch in pending.in_jobs():
        panels = build_snapshot_panels(download_batch)
        for snapshot_id in download_batch.ids:
            archive.append(panels.filter(f"snapshot_id = {snapshot_id}"), snapshot_id)
    return archive.read()


def panel_archive(spark: SparkSession, target: str) -> StoredTable:
    """Return the archive table, which stores each panel as a batch numbered by its snapshot ID."""
    return StoredTable(
        spark, f"{target}/archive", f"snapshot_id bigint, {PANEL_SCHEMA}"
    )


def skipped_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of unusable downloads skipped by the last backfill."""
    return StoredTable(spark, f"{target}/skipped", SKIPPED_SCHEMA)


def _select_download(
    spark: SparkSession,
    feed_folder: str,
    snapshot_id: int | None,
    multiline: bool,
    published_id: int | None,
) -> Downloads:
    """Select the download to publish, if any. Stale downloads are skipped before processing."""
    if snapshot_id is None:
        download = find_latest_usable_download(spark, feed_folder, multiline)
    else:
        download = read_feed_folder(spark, feed_folder, [snapshot_id], multiline)
        if error := download.snapshots[0].problem if download.snapshots else "no files":
            raise UnusableSnapshotError(f"Snapshot {snapshot_id} refused: {error}")
    if (
        download.snapshots
        and published_id is not None
        and download.ids[0] < published_id
    ):
        logger.warning(
            "Snapshot %d refused: %d is published", download.ids[0], published_id
        )
        return download.only([])
    return download


def _quarantine_and_build_panel(
    download: Downloads, target: str, is_reused: bool = False
) -> DataFrame:
    lines = materialize(read_typed_lines(download))
    quarantine_table(download.spark, f"{target}/quarantine").upsert(
        get_malformed_lines(lines)
    )
    return build_snapshot_panels(download, lines, is_reused)

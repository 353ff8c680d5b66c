"""Checkpointing for tables that must process each download once and in order."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from epitally.sources.downloads import Downloads
from epitally.sources.files import find_files, touch

logger = logging.getLogger(__name__)


class ProcessedDownloadLog:
    """Tracks processed downloads with one empty marker file per batch in ``folder``."""

    def __init__(self, downloads: Downloads, folder: str) -> None:
        self._downloads, self._folder = downloads, folder
        batches = [
            path.rpartition("ids=")[2]
            for path in find_files(downloads.spark, folder, "ids=*")
        ]
        self._jobs = len(batches)
        self._applied = {
            int(snapshot_id) for batch in batches for snapshot_id in batch.split("_")
        }

    @property
    def last_id(self) -> int | None:
        """The id of the latest processed download, or None if there is none."""
        return max(self._applied, default=None)

    @property
    def late_ids(self) -> list[int]:
        """The ids of downloads to skip because they arrived after a newer one was processed."""
        newer_ids = self._downloads.after(self.last_id).ids
        return sorted(set(self._downloads.ids) - self._applied - set(newer_ids))

    def pending(self) -> Iterator[tuple[int, Downloads]]:
        """Yield new downloads in numbered batches, committing each when the next is requested.

        A batch that was started but not committed is replayed with the same number and downloads.
        """
        for snapshot_id in self.late_ids:
            logger.warning(
                "Snapshot %d skipped: it came after %d", snapshot_id, self.last_id
            )
        spark = self._downloads.spark
        while batch := next(self._downloads.after(self.last_id).in_jobs(), None):
            if start_markers := find_files(
                spark, self._folder, f"begun/{self._jobs}=*"
            ):
                batch = self._downloads.only(
                    map(int, start_markers[0].rpartition("=")[2].split("_"))
                )
            ids = "_".join(map(str, batch.ids))
            if not start_markers:
                touch(spark, f"{self._folder}/begun/{self._jobs}={ids}")
            yield self._jobs, batch
            touch(spark, f"{self._folder}/ids={ids}")
            self._jobs += 1
            self._applied.update(batch.ids)

"""Output tables with atomic commits, so readers never see a partial write.

Spark's overwrite mode deletes a folder before writing to it, and its append mode is not idempotent
on retry. Here every write goes to a new folder ``batch=<n>/attempt=<id>`` and is committed only
once the batch's claim file references it. Files are never modified or deleted, so an interrupted
job can be rerun and readers keep a consistent snapshot.

Writers use optimistic concurrency instead of locks. Each writes its files and then atomically
claims the next batch number. On conflict, a writer rereads the table's history: it aborts if a
higher version has been published in the meantime, and otherwise retries with the next number.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from epitally.operators.balance import ROWS_PER_TASK
from epitally.operators.joins import null_safe_join
from epitally.operators.reshape import quoted
from epitally.session import session_settings
from epitally.sources.files import create_once, find_files, read_first_line, move, touch
from epitally.sources.tables import create_small_df

DELETED_COLUMN = "is_deleted"
JSON_WITH_NULLS = {"ignoreNullFields": "false"}

# CSV options that preserve quotes, surrounding whitespace, newlines and empty strings. An unquoted
# empty field always reads as null; a nullValue that never occurs keeps a quoted one as a string.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {"csv": _CSV, "json": JSON_WITH_NULLS}
_READ_OPTIONS = {"csv": {**_CSV, "multiLine": "true", "nullValue": uuid.uuid4().hex}}

_WHOLE = "_WHOLE"
_ADDITION = "_ADDITION"
_CLAIM = "_CLAIM"
_ABANDONED = "_ABANDONED"
_MARKER_PATH = re.compile(
    rf"(.*/batch=(-?\d+)/attempt=\w+)/({_WHOLE}|{_ADDITION})(?:_(-?\d+))?"
)


class _Batch(NamedTuple):
    number: int
    folder: str
    is_whole: bool
    version: int | None


@dataclass(frozen=True)
class StoredTable:
    """A table stored in a folder. If ``key`` is set, later rows supersede those with that key."""

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    file_format: str = "parquet"
    compact_after: int = 16
    compression: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def batch_numbers(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return [batch.number for batch in self._batches()]

    def last_batch(self) -> int | None:
        """Return the highest committed batch number, or None if there is none."""
        return max(self.batch_numbers(), default=None)

    def version(self) -> int | None:
        """Return the version of the latest overwrite, if it has one."""
        return _latest_version(self._batches())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        batches = self._live(before)
        df = self._scan(batches[:1] if self.key else batches)
        if self.key and len(batches) > 1:
            df = self._apply(df, batches[1:])
        if self.key:
            df = df.filter(f"NOT {DELETED_COLUMN}")
        return df.selectExpr(*map(quoted, self.columns))

    def replace(
        self, rows: DataFrame, batch: int | None = None, version: int | None = None
    ) -> bool:
        """Overwrite the table with ``rows`` and return whether the write was committed.

        The write is skipped if the batch is already committed, or if the table has a higher
        ``version`` at commit time.
        """
        return self.replace_files(partial(self._save, rows), batch, version)

    def replace_files(
        self,
        write_files: Callable[[str], None],
        batch: int | None = None,
        version: int | None = None,
    ) -> bool:
        """Like :meth:`replace`, but call ``write_files`` to populate the new folder."""
        marker = _WHOLE if version is None else f"{_WHOLE}_{version}"
        return self._commit(write_files, marker, batch, version)

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append ``rows``, unless the batch is already committed."""
        self._commit(partial(self._save, rows), _ADDITION, batch, version=None)

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Insert or update one row per key, or delete the key if ``is_deleted`` is true.

        Only the changes are written until ``compact_after`` batches trigger a compaction.
        """
        if not self.key:
            raise ValueError(f"The table at {self.path} has no key to upsert by")
        live_batches = self._live()
        if len(live_batches) >= self.compact_after:
            # Compaction must commit as the next batch, or it would undo a concurrent write.
            batch_number = live_batches[-1].number + 1 if batch is None else batch
            unchanged = null_safe_join(
                self.read(batch_number), changes.select(*self.key), self.key, "anti"
            )
            upserts = self._stored_form(changes).filter(f"NOT {DELETED_COLUMN}")
            if self.replace(self._stored_form(unchanged).union(upserts), batch_number):
                return
        self.append(changes, batch)

    def live_folders(self) -> list[str]:
        """Return the folders that make up the current table."""
        return [batch.folder for batch in self._live()]

    def obsolete_folders(self) -> list[str]:
        """Return superseded and abandoned folders, which can be deleted once no job uses them."""
        live_folders = self.live_folders()
        abandoned_markers = find_files(
            self.spark, self.path, f"batch=*/attempt=*/{_ABANDONED}"
        )
        superseded = [
            batch.folder
            for batch in self._batches()
            if batch.folder not in live_folders
        ]
        return superseded + [marker.rpartition("/")[0] for marker in abandoned_markers]

    def _batches(self, batch_number: int | None = None) -> list[_Batch]:
        """List committed batches. A marker's path encodes its claim, which avoids a file read."""
        pattern = f"{{{_CLAIM},attempt=*/{{{_WHOLE}*,{_ADDITION}}}}}"
        paths = find_files(
            self.spark,
            self.path,
            f"batch={'*' if batch_number is None else batch_number}/{pattern}",
        )
        markers = [path for path in paths if not path.endswith(_CLAIM)]
        claimed_folders = {
            path.rpartition("/")[0] for path in paths if path.endswith(_CLAIM)
        }
        for batch_folder in claimed_folders - {
            marker.rsplit("/", 2)[0] for marker in markers
        }:
            markers.append(
                f"{batch_folder}/{read_first_line(self.spark, f'{batch_folder}/{_CLAIM}')}"
            )
        parsed_markers = (_MARKER_PATH.fullmatch(marker).groups() for marker in markers)
        return sorted(
            _Batch(int(number), folder, kind == _WHOLE, version and int(version))
            for folder, number, kind, version in parsed_markers
        )

    def _live(self, before: int | None = None) -> list[_Batch]:
        # Avoid listing the full history for streams that overwrite the table in every batch.
        if (
            before is not None
            and (previous := self._batches(before - 1)[-1:])
            and previous[0].is_whole
        ):
            return previous
        batches = [
            batch
            for batch in self._batches()
            if before is None or batch.number < before
        ]
        start = max((i for i, batch in enumerate(batches) if batch.is_whole), default=0)
        return batches[start:]

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean" if self.key else self.schema
        if not batches:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, batch bigint, attempt string")
        reader = reader.options(
            basePath=self.path, **_READ_OPTIONS.get(self.file_format, {})
        )
        return reader.load([batch.folder for batch in batches], self.file_format)

    def _apply(self, base: DataFrame, change_batches: Sequence[_Batch]) -> DataFrame:
        changes = self._scan(change_batches)
        unchanged = null_safe_join(base, changes.select(*self.key), self.key, "anti")
        if len(change_batches) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("batch"))
            )
            changes = (
                changes.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
            )
        return unchanged.unionByName(changes)

    def _stored_form(self, rows: DataFrame) -> DataFrame:
        columns = list(map(quoted, self.columns))
        if self.key:
            columns.append(
                DELETED_COLUMN
                if DELETED_COLUMN in rows.columns
                else f"false AS {DELETED_COLUMN}"
            )
        return rows.selectExpr(*columns)

    def _save(self, rows: DataFrame, folder: str) -> None:
        writer = self._stored_form(rows).write.options(
            **_WRITE_OPTIONS.get(self.file_format, {})
        )
        if self.compression:
            # Compressed text files are not splittable, so limit each to the rows for one task.
            writer = writer.options(
                compression=self.compression, maxRecordsPerFile=ROWS_PER_TASK
            )
        writer.save(folder, self.file_format)

    def _commit(
        self,
        write_files: Callable[[str], None],
        marker: str,
        batch: int | None,
        version: int | None,
    ) -> bool:
        attempt = f"attempt={uuid.uuid4().hex}"
        attempt_folder = None
        while (batch_number := self._next_number(batch, version)) is not None:
            batch_folder = f"{self.path}/batch={batch_number}"
            if attempt_folder is None:
                write_files(f"{batch_folder}/{attempt}")
            else:
                move(self.spark, attempt_folder, f"{batch_folder}/{attempt}")
            attempt_folder = f"{batch_folder}/{attempt}"
            claim = f"{attempt}/{marker}"
            if create_once(self.spark, f"{batch_folder}/{_CLAIM}", claim) == claim:
                touch(self.spark, f"{batch_folder}/{claim}")
                return True
        if attempt_folder is not None:
            touch(self.spark, f"{attempt_folder}/{_ABANDONED}")
        return False

    def _next_number(self, batch: int | None, version: int | None) -> int | None:
        """Return the batch number to claim, or None if the batch exists or the version is stale."""
        if batch is not None and self._batches(batch):
            return None
        history = self._batches() if batch is None or version is not None else []
        if (
            None not in (version, current_version := _latest_version(history))
            and version < current_version
        ):
            return None
        return (
            max((commit.number for commit in history), default=-1) + 1
            if batch is None
            else batch
        )


def _latest_version(history: Sequence[_Batch]) -> int | None:
    return next((batch.version for batch in reversed(history) if batch.is_whole), None)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    table.replace(rows)
    return table.read()


def publish_and_rebalance(rows: DataFrame, path: str) -> DataFrame:
    """:func:`publish` a large table and read it back with parallelism scaled to its row count.

    Spark sizes input partitions by bytes, so one task can get tens of millions of narrow rows. Each
    scan is split across all cores, however, so the table is read as a union of smaller scans.
    """
    spark = rows.sparkSession
    with session_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_TASK)}
    ):
        table = publish(rows, path)
    num_scans = math.ceil(
        table.count() / (ROWS_PER_TASK * spark.sparkContext.defaultParallelism)
    )
    if num_scans <= 1:
        return table
    file_names = sorted(file.rpartition("/")[2] for file in table.inputFiles())
    file_name_col = col("_metadata.file_name")
    scans = (
        table.filter(file_name_col.isin(file_names[i::num_scans]))
        for i in range(num_scans)
    )
    return reduce(DataFrame.union, scans)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of an overwrite-only Parquet table, inferring its schema."""
    folders = StoredTable(spark, path, schema="").live_folders()
    if not folders:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return spark.read.parquet(*folders)

"""Partitioned tables where the cost of a batch depends only on the partitions it touches.

As in :mod:`epitally.sources.stored`, a batch writes new folders and commits them with a marker.
Here the marker is also a manifest of each partition's active folders. A batch can therefore skip
listing the history and read only the partitions it needs. Partitions are compacted independently.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lead, row_number, struct, xxhash64
from pyspark.sql.types import StructType

from epitally.operators.balance import estimate_shuffle_partitions
from epitally.operators.joins import null_safe_join
from epitally.session import shuffle_width
from epitally.sources.files import find_files, read_first_line, write_line
from epitally.sources.stored import DELETED_COLUMN
from epitally.sources.tables import create_small_df

# PartitionedTable.arrange repartitions by these columns: the table partition and the group hash.
GROUP_COLUMN = "_group"
LAYOUT_COLUMNS = ("part", GROUP_COLUMN)

_MARKER = "_ADDITION"
_BUCKETS_PER_TASK = 2
_PERIOD_EPOCH = "DATE '1970-01-12'"


def partition_by_day(column: str) -> str:
    """Return SQL that partitions by day on a non-null date or timestamp column."""
    return f"unix_date(CAST({column} AS DATE))"


def partition_by_bucket(
    spark: SparkSession, columns: Sequence[str], follow_shuffle: bool = False
) -> str:
    """Return SQL for hash partitioning, with a bucket count that scales with shuffle parallelism.

    ``follow_shuffle`` selects the hash function Spark uses for shuffles, so grouping by
    ``columns`` keeps all rows of a bucket in one task.
    """
    hash_func = "hash" if follow_shuffle else "xxhash64"
    return f"pmod({hash_func}({', '.join(columns)}), {_BUCKETS_PER_TASK * shuffle_width(spark)})"


def period_index_sql(date_sql: str, period_days: int) -> str:
    """Return SQL for the index of the period containing a date. Period 0 starts on a Monday."""
    return f"floor(datediff({date_sql}, {_PERIOD_EPOCH}) / {period_days})"


def period_start(period_sql: str, period_days: int) -> str:
    """Return SQL for the first date of a period."""
    return f"date_add({_PERIOD_EPOCH}, int({period_sql} * {period_days}))"


def partition_by_period_and_bucket(spark: SparkSession, columns: Sequence[str]) -> str:
    """Return SQL that partitions by the ``period`` column and by hash bucket.

    A batch with new data for all keys touches every bucket, but only in the latest periods.
    """
    return f"shiftleft(period, 32) + {partition_by_bucket(spark, columns)}"


class _TableState(NamedTuple):
    batch: int
    partitioning: str
    folders: Mapping[int, list[str]]


@dataclass(frozen=True)
class PartitionedTable:
    """A table written in batches, with increasing batch IDs starting at 0.

    ``partitioning`` is a SQL expression for a row's partition ID and is fixed by the first write.
    With a ``key``, writes are upserts, and all versions of a key must be in the same partition.
    Files are sorted by ``sort_by`` so that filters on those columns can skip most Parquet pages.
    """

    spark: SparkSession
    path: str
    schema: str
    partitioning: str
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    compact_after: int = 16

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(
        self, before: int | None = None, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were before the given batch."""
        state = self._state(before)
        return self._read(
            state.folders, state.folders if partitions is None else partitions
        )

    def read_near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, pruned to the partitions that the rows of ``df`` belong to."""
        state = self._state(before)
        partition_rows = (
            df.selectExpr(state.partitioning).distinct().collect()
            if state.folders
            else []
        )
        return self._read(state.folders, [partition for (partition,) in partition_rows])

    def read_grouped(self, group_by: Sequence[str], rows_per_task: int) -> DataFrame:
        """Read the whole table, repartitioned by ``group_by`` and sorted by the other key columns.

        Groups should be small. Superseded rows are dropped in the same shuffle, and a window over
        :data:`GROUP_COLUMN` and ``group_by`` needs no additional shuffle.
        """
        folders = self._state(None).folders
        stored_df = self._scan(
            [path for paths in self._chains(folders, folders) for path in paths]
        )
        sort_keys = [name for name in self.key if name not in group_by]
        window = Window.partitionBy(GROUP_COLUMN, *group_by).orderBy(
            *sort_keys, "batch"
        )
        return (
            stored_df.withColumn(GROUP_COLUMN, xxhash64(*group_by))
            .repartition(
                estimate_shuffle_partitions(
                    self.spark, stored_df.count(), rows_per_task
                ),
                GROUP_COLUMN,
            )
            .withColumn("_next", lead(struct(*sort_keys)).over(window))
            .filter(~struct(*sort_keys).eqNullSafe(col("_next")) & ~col(DELETED_COLUMN))
            .select(GROUP_COLUMN, *self.columns)
        )

    def with_partition(
        self, df: DataFrame, name: str, before: int | None = None
    ) -> DataFrame:
        """Add a column ``name`` with each row's table partition ID."""
        return df.withColumn(name, expr(self._state(before).partitioning))

    def arrange(
        self, df: DataFrame, group_by: Sequence[str], num_tasks: int
    ) -> DataFrame:
        """Range-partition ``df`` evenly, colocating each group's rows within a table partition.

        Windows and aggregations whose keys include :data:`LAYOUT_COLUMNS` then need no additional
        shuffle, and neither does writing their result.
        """
        keyed_df = self.with_partition(df, "part").withColumn(
            GROUP_COLUMN, xxhash64(*group_by)
        )
        return keyed_df.repartitionByRange(num_tasks, *LAYOUT_COLUMNS)

    def write(
        self, changes: DataFrame, batch: int | None = None, is_arranged: bool = False
    ) -> None:
        """Write ``changes``, at most one row per key. Rows with ``is_deleted`` set are tombstones.

        Replaying a committed batch is a no-op. Set ``is_arranged`` if ``changes`` comes from
        :meth:`arrange` and still has its ``part`` column, to write it without a shuffle.
        """
        state = self._state(None if batch is None else batch + 1)
        batch = state.batch + 1 if batch is None else batch
        if batch <= state.batch:
            return
        folders = dict(state.folders)
        attempt_dir, written_parts = self._save(
            changes, batch, state.partitioning, is_arranged
        )
        for partition in written_parts:
            folders[partition] = [*folders.get(partition, []), attempt_dir]
        if to_compact := [
            part for part in written_parts if len(folders[part]) > self.compact_after
        ]:
            compacted_dir, compacted_parts = self._save(
                self._read(folders, to_compact), batch, state.partitioning
            )
            folders = {part: folders[part] for part in folders.keys() - to_compact}
            folders |= {partition: [compacted_dir] for partition in compacted_parts}
        manifest = {
            "partitioning": state.partitioning,
            "folders": list(folders.items()),
        }
        write_line(
            self.spark, f"{self.path}/{attempt_dir}/{_MARKER}", json.dumps(manifest)
        )

    def _state(self, before: int | None) -> _TableState:
        for batch in self._newest_first(before):
            for marker in find_files(
                self.spark, self.path, f"batch={batch}/*/{_MARKER}"
            ):
                manifest = json.loads(read_first_line(self.spark, marker))
                return _TableState(
                    batch, manifest["partitioning"], dict(manifest["folders"])
                )
        return _TableState(-1, self.partitioning, {})

    def _newest_first(self, before: int | None) -> Iterator[int]:
        """Yield candidate batch IDs, trying the previous two first to avoid a directory listing."""
        if before is not None:
            yield from (before - 1, before - 2)
        folders = find_files(self.spark, self.path, "batch=*")
        batches = sorted(
            (int(folder.rpartition("=")[2]) for folder in folders), reverse=True
        )
        yield from (batch for batch in batches if before is None or batch < before)

    def _chains(
        self, folders: Mapping[int, list[str]], partitions: Iterable[int]
    ) -> list[list[str]]:
        return [
            [
                f"{self.path}/{attempt_dir}/part={partition}"
                for attempt_dir in folders[partition]
            ]
            for partition in folders.keys() & partitions
        ]

    def _read(
        self, folders: Mapping[int, list[str]], partitions: Iterable[int]
    ) -> DataFrame:
        part_paths = self._chains(folders, partitions)
        if not self.key:
            return self._scan([path for paths in part_paths for path in paths]).select(
                *self.columns
            )
        df = self._scan([paths[0] for paths in part_paths])
        if delta_paths := [path for paths in part_paths for path in paths[1:]]:
            delta_df = self._scan(delta_paths)
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("batch"))
            )
            latest_df = (
                delta_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
            df = null_safe_join(df, delta_df.select(*self.key), self.key, "anti").union(
                latest_df
            )
        return df.filter(f"NOT {DELETED_COLUMN}").select(*self.columns)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, {DELETED_COLUMN} boolean, batch bigint, attempt string, part bigint"
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _save(
        self, df: DataFrame, batch: int, partitioning: str, is_arranged: bool = False
    ) -> tuple[str, list[int]]:
        """Write ``df`` to a new attempt folder and return its relative path and partition IDs."""
        attempt_dir = f"batch={batch}/attempt={uuid.uuid4().hex}"
        is_deleted = (
            DELETED_COLUMN
            if DELETED_COLUMN in df.columns
            else f"false AS {DELETED_COLUMN}"
        )
        if is_arranged:
            partitioned_df = df.selectExpr(*self.columns, is_deleted, "part")
        else:
            keyed_df = df.selectExpr(
                *self.columns, is_deleted, f"{partitioning} AS part"
            )
            partitioned_df = keyed_df.hint("rebalance", "part")
        sorted_df = partitioned_df.sortWithinPartitions("part", *self.sort_by)
        sorted_df.write.parquet(f"{self.path}/{attempt_dir}", partitionBy="part")
        partition_dirs = find_files(self.spark, self.path, f"{attempt_dir}/part=*")
        return attempt_dir, [
            int(folder.rpartition("=")[2]) for folder in partition_dirs
        ]

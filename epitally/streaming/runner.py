"""Shared streaming utilities for starting queries and deduplicating reports."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from epitally.functions.places import PLACE_COLUMNS
from epitally.operators.balance import repartition_small_scan
from epitally.operators.joins import null_safe_join
from epitally.session import (
    SHUFFLE_SETTING,
    materialize,
    session_settings,
    shuffle_width,
    work_folder,
)
from epitally.sources.partitioned import (
    PartitionedTable,
    partition_by_bucket,
    partition_by_day,
)
from epitally.sources.reports import clean_reports
from epitally.sources.stored import DELETED_COLUMN, StoredTable
from epitally.sources.tables import stream_table

SEEN_SCHEMA = "report_id bigint, published_on date"


@dataclass(frozen=True)
class StreamingJob(ABC):
    """Base class for jobs that maintain tables in ``target`` and resume from a checkpoint there."""

    spark: SparkSession
    target: str

    output_mode: ClassVar[str] = "append"
    compact_after: ClassVar[int] = 16

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to :meth:`apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with an interval such as ``"1 minute"``, or ``availableNow`` if unset."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.target}/checkpoint")
            .foreachBatch(self.apply)
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        # A query copies the session's settings when it starts.
        with session_settings(
            self.spark, {SHUFFLE_SETTING: str(shuffle_width(self.spark))}
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @property
    def seen(self) -> PartitionedTable:
        """The table of processed report IDs, for deduplication across batches."""
        return self.partitioned("seen", SEEN_SCHEMA, partition_by_day("published_on"))

    def table(self, name: str, schema: str) -> StoredTable:
        """Return an unpartitioned job table, for data that is small or fully overwritten."""
        return StoredTable(self.spark, f"{self.target}/{name}", schema)

    def partitioned(
        self, name: str, schema: str, partitioning: str, key: Sequence[str] = ()
    ) -> PartitionedTable:
        """Return a partitioned table for growing data, with files sorted by the last key column."""
        path = f"{self.target}/{name}"
        return PartitionedTable(
            self.spark, path, schema, partitioning, key, key[-1:], self.compact_after
        )

    def by_place(
        self, name: str, schema: str, key: Sequence[str], follow_shuffle: bool = False
    ) -> PartitionedTable:
        """Return a :meth:`partitioned` table bucketed by place."""
        return self.partitioned(
            name,
            schema,
            partition_by_bucket(self.spark, PLACE_COLUMNS, follow_shuffle),
            key,
        )


def run_job_on_reports(
    job_class: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a job from scratch over all of ``case_reports`` and return its final result."""
    stream = stream_table(spark, data_dir, "case_reports")
    return job_class(spark, work_folder(spark, job_class.__name__)).catch_up(stream)


def compute_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the upserts and tombstones that turn ``old`` into ``new``."""
    values = struct(*[name for name in old.columns if name not in key])
    joined = null_safe_join(
        old.select(*key, values.alias("old")),
        new.select(*key, values.alias("new")),
        key,
        "full",
    )
    changed = joined.filter("old IS DISTINCT FROM new")
    return changed.selectExpr(*key, "new.*", f"new IS NULL AS {DELETED_COLUMN}")


def with_publication_day(batch: DataFrame) -> DataFrame:
    """Add ``published_on``. Duplicates share this date, so deduplication can prune partitions."""
    return batch.withColumn("published_on", expr("CAST(published_at AS DATE)"))


def deduplicate_new_reports(
    batch: DataFrame, batch_id: int, *seen_tables: PartitionedTable
) -> DataFrame:
    """Clean and materialize the distinct reports that no earlier batch wrote to ``seen_tables``."""
    batch = with_publication_day(batch)
    new_reports = repartition_small_scan(batch, "report_id").distinct()
    for table in seen_tables:
        new_reports = new_reports.join(
            table.read_near(clean_reports(batch), batch_id), "report_id", "anti"
        )
    return materialize(clean_reports(new_reports))

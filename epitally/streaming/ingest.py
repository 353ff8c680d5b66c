"""Exactly-once ingestion of live reports, and hourly activity metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when, window

from epitally.operators.balance import repartition_small_scan
from epitally.session import materialize
from epitally.sources.partitioned import PartitionedTable, partition_by_day
from epitally.sources.reports import (
    OUTCOME_SCHEMA,
    clean_reports,
    delay_days,
    is_valid,
    with_validation_outcome,
)
from epitally.streaming.runner import (
    StreamingJob,
    deduplicate_new_reports,
    run_job_on_reports,
    with_publication_day,
)

INGESTED_SCHEMA = f"{OUTCOME_SCHEMA}, published_on date"
ACTIVITY_SCHEMA = (
    "feed string, window_start timestamp_ntz, deliveries bigint, reports bigint, "
    "invalid_reports bigint, late_reports bigint, max_delay_days int"
)


def stream_ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the live reports, and quarantine invalid ones."""
    return run_job_on_reports(ReportIngest, spark, data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and distinct, invalid and late reports by feed and publication hour."""
    return run_job_on_reports(HourlyActivity, spark, data_dir)


class ReportIngest(StreamingJob):
    """Appends each report once, to the accepted table or to quarantine with a rejection reason."""

    @property
    def accepted(self) -> PartitionedTable:
        return self.partitioned(
            "accepted", INGESTED_SCHEMA, partition_by_day("published_on")
        )

    @property
    def quarantine(self) -> PartitionedTable:
        return self.partitioned(
            "quarantine", INGESTED_SCHEMA, partition_by_day("published_on")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_reports = with_validation_outcome(
            deduplicate_new_reports(batch, batch_id, self.accepted, self.quarantine)
        )
        self.accepted.write(new_reports.filter("outcome = 'accepted'"), batch_id)
        self.quarantine.write(new_reports.filter("outcome != 'accepted'"), batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read().union(self.quarantine.read()).drop("published_on")


class HourlyActivity(StreamingJob):
    """Merges each batch's counts into the affected hourly aggregates."""

    @property
    def hours(self) -> PartitionedTable:
        key = ("feed", "window_start")
        return self.partitioned(
            "hours", ACTIVITY_SCHEMA, partition_by_day("window_start"), key
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key = list(self.hours.key)
        reports = materialize(
            self._distinct_reports(with_publication_day(batch), batch_id)
        )
        self.seen.write(reports.filter("is_new"), batch_id)
        window_start = window("published_at", "1 hour")["start"].alias("window_start")
        batch_metrics = reports.groupBy("feed", window_start).agg(
            expr("sum(count) AS deliveries"),
            expr("count_if(is_new) AS reports"),
            expr("count_if(is_new AND delay IS NULL) AS invalid_reports"),
            expr("count_if(is_new AND delay > 1) AS late_reports"),
            expr("max(delay) AS max_delay_days"),
        )
        count_columns = ("deliveries", "reports", "invalid_reports", "late_reports")
        totals = (
            batch_metrics.unionByName(
                self.hours.read_near(batch_metrics, batch_id).join(
                    batch_metrics, key, "semi"
                )
            )
            .groupBy(*key)
            .agg(
                *[expr(f"sum({name}) AS {name}") for name in count_columns],
                expr("max(max_delay_days) AS max_delay_days"),
            )
        )
        self.hours.write(totals, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()

    def _distinct_reports(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate reports and add a delivery ``count``; ``delay`` is null for invalid ones."""
        reports = clean_reports(
            repartition_small_scan(batch, "report_id").groupBy(batch.columns).count()
        )
        seen_ids = self.seen.read_near(batch, batch_id).selectExpr(
            "report_id", "true AS is_seen"
        )
        return reports.join(seen_ids, "report_id", "left").select(
            "report_id",
            "published_at",
            "published_on",
            "feed",
            "count",
            expr("is_seen IS NULL AS is_new"),
            when(is_valid(), delay_days()).alias("delay"),
        )

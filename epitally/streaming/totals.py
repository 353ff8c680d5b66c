"""Live totals: per entry and per country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, expr, inline, lit, struct

from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA
from epitally.operators.joins import aggregate_by, null_safe_join
from epitally.session import materialize
from epitally.sources.partitioned import PartitionedTable, partition_by_day
from epitally.sources.reports import ENTRY_KEY, clean_reports, filter_valid_reports
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS
from epitally.streaming.runner import (
    StreamingJob,
    deduplicate_new_reports,
    run_job_on_reports,
)

_REPORT_TYPE = "struct<published_at timestamp_ntz, report_id bigint, total double>"
_FEED_TOTALS = "confirmed double, deaths double, recovered double"
ENTRY_SCHEMA = (
    f"feed string, {PLACE_SCHEMA}, report_date date, "
    f"earliest {_REPORT_TYPE}, latest {_REPORT_TYPE}, versions bigint"
)
PLACE_TOTALS_SCHEMA = f"{PLACE_SCHEMA}, {_FEED_TOTALS}, newest_date date"
_AGGREGATE_FIELDS = f"{_FEED_TOTALS}, places bigint, newest_date date"
COUNTRY_TOTALS_SCHEMA = f"country string, {_AGGREGATE_FIELDS}, subtotals array<struct<bucket bigint, {_AGGREGATE_FIELDS}>>"


def stream_current_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current total for each feed, place and date by upserting corrections."""
    return run_job_on_reports(CurrentTotals, spark, data_dir)


def stream_country_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest confirmed, deaths and recovered totals for each country."""
    return run_job_on_reports(CountryBoard, spark, data_dir)


class CurrentTotals(StreamingJob):
    """Tracks the earliest report, latest report and report count for each entry."""

    @property
    def entries(self) -> PartitionedTable:
        return self.partitioned(
            "entries", ENTRY_SCHEMA, partition_by_day("report_date"), ENTRY_KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_reports = filter_valid_reports(
            deduplicate_new_reports(batch, batch_id, self.seen)
        )
        self.seen.write(new_reports, batch_id)
        report_struct = "struct(published_at, report_id, total)"
        stored = self.entries.read_near(new_reports, batch_id)
        new_entries = new_reports.selectExpr(
            *ENTRY_KEY,
            f"{report_struct} earliest",
            f"{report_struct} latest",
            "1L versions",
        )
        merged = aggregate_by(
            new_entries.unionByName(
                null_safe_join(
                    stored, new_reports.select(*ENTRY_KEY).distinct(), ENTRY_KEY, "semi"
                )
            ),
            ENTRY_KEY,
            "min(earliest) AS earliest",
            "max(latest) AS latest",
            "sum(versions) AS versions",
        )
        self.entries.write(merged, batch_id)

    def result(self) -> DataFrame:
        return self.entries.read().selectExpr(
            "feed",
            *PLACE_COLUMNS,
            "report_date",
            "latest.total",
            "latest.report_id",
            "latest.published_at",
            "earliest.total AS first_total",
            "versions",
        )


class CountryBoard(StreamingJob):
    """Tracks the latest totals for each place and sums them by country.

    The country table stores a subtotal for each bucket of places, and a batch recomputes the
    affected buckets. Nothing is ever subtracted, so an extreme outlier leaves no floating-point
    error once it is corrected.
    """

    output_mode = "update"

    @property
    def standing(self) -> PartitionedTable:
        # Stateful streams run without adaptive query execution, so rows are not rebalanced before
        # the write. Unless buckets match shuffle partitions, every task writes a file per bucket.
        return self.by_place(
            "standing", PLACE_TOTALS_SCHEMA, PLACE_COLUMNS, follow_shuffle=True
        )

    @property
    def board(self) -> StoredTable:
        return self.table("board", COUNTRY_TOTALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_total = "max_by(total, struct(report_date, published_at, report_id))"
        return (
            filter_valid_reports(clean_reports(stream))
            .groupBy(*PLACE_COLUMNS)
            .agg(
                *[
                    expr(f"{latest_total} FILTER (WHERE feed = '{feed}') AS {feed}")
                    for feed in FEEDS
                ],
                expr("max(report_date) AS newest_date"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Consume the batch even when its write is skipped, or the state store will not advance.
        updated = materialize(batch)
        stored = self.standing.read_near(updated, batch_id)
        unchanged = null_safe_join(stored, updated, PLACE_COLUMNS, "anti")
        self.standing.write(updated, batch_id)
        affected = unchanged.union(updated).withColumn("places", lit(1))
        agg_exprs = [
            expr(f"nvl(sum({name}), 0) AS {name}") for name in (*FEEDS, "places")
        ]
        agg_exprs.append(expr("max(newest_date) AS newest_date"))
        bucketed = self.standing.with_partition(affected, "bucket", batch_id + 1)
        new_subtotals = bucketed.groupBy("country", "bucket").agg(*agg_exprs)
        prev_subtotals = self.board.read(batch_id).select(
            "country", inline("subtotals")
        )
        subtotals = new_subtotals.unionByName(
            prev_subtotals.join(new_subtotals, "bucket", "anti")
        )
        subtotals_col = collect_list(struct(*subtotals.columns[1:])).alias("subtotals")
        self.board.replace(
            subtotals.groupBy("country").agg(*agg_exprs, subtotals_col), batch_id
        )

    def result(self) -> DataFrame:
        return self.board.read().drop("subtotals")

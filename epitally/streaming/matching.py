"""Stream-stream join of the confirmed and recovered feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA
from epitally.operators.joins import null_safe_join
from epitally.session import work_folder
from epitally.sources.partitioned import PartitionedTable, partition_by_day
from epitally.sources.reports import filter_valid_reports
from epitally.sources.stored import DELETED_COLUMN
from epitally.sources.tables import stream_table
from epitally.streaming.runner import SEEN_SCHEMA, StreamingJob, deduplicate_new_reports

MATCH_HOURS = 24

REPORT_SCHEMA = (
    f"{SEEN_SCHEMA}, published_at timestamp_ntz, feed string, {PLACE_SCHEMA}, "
    "report_date date, total double"
)
PAIR_SCHEMA = (
    f"confirmed_report_id bigint, recovered_report_id bigint, {PLACE_SCHEMA}, "
    "report_date date, confirmed double, recovered double"
)

_MATCH_KEY = (*PLACE_COLUMNS, "report_date")


def stream_recovered_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join confirmed to recovered reports published at most a day apart, on place and date."""
    confirmed, recovered = (
        stream_table(spark, data_dir, "case_reports").filter(col("feed") == feed)
        for feed in ("confirmed", "recovered")
    )
    job = RecoveredJoin(spark, work_folder(spark, "recovered-join"))
    return job.catch_up(confirmed.union(recovered))


class RecoveredJoin(StreamingJob):
    """Left joins two feeds, passed as one unioned stream, allowing arbitrarily late matches.

    Spark's stream-stream outer join needs a watermark to emit unmatched rows. Here an unmatched
    confirmed report is emitted immediately, and that row is retracted if a match arrives later.
    """

    @property
    def reports(self) -> PartitionedTable:
        return self.partitioned(
            "reports", REPORT_SCHEMA, partition_by_day("report_date")
        )

    @property
    def pairs(self) -> PartitionedTable:
        key = ("confirmed_report_id", "recovered_report_id")
        return self.partitioned(
            "pairs", PAIR_SCHEMA, partition_by_day("report_date"), key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("feed IN ('confirmed', 'recovered')")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_reports = filter_valid_reports(
            deduplicate_new_reports(batch, batch_id, self.reports)
        )
        self.reports.write(new_reports, batch_id)
        existing = self.reports.read_near(new_reports, batch_id)
        new_confirmed = _select_feed(new_reports, "confirmed")
        new_recovered = _select_feed(new_reports, "recovered")
        matches = _join_reports(
            new_confirmed, new_recovered.union(_select_feed(existing, "recovered"))
        )
        late_matches = _join_reports(_select_feed(existing, "confirmed"), new_recovered)
        unmatched = new_confirmed.join(matches, "confirmed_report_id", "anti")
        inserts = matches.union(late_matches).unionByName(
            unmatched, allowMissingColumns=True
        )
        tombstones = late_matches.selectExpr(
            "confirmed_report_id", "report_date", f"true AS {DELETED_COLUMN}"
        ).distinct()
        changes = inserts.withColumn(DELETED_COLUMN, lit(False)).unionByName(
            tombstones, True
        )
        self.pairs.write(changes, batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read()


def _select_feed(reports: DataFrame, feed: str) -> DataFrame:
    return reports.filter(f"feed = '{feed}'").selectExpr(
        *_MATCH_KEY,
        f"report_id AS {feed}_report_id",
        f"published_at AS {feed}_at",
        f"total AS {feed}",
    )


def _join_reports(confirmed: DataFrame, recovered: DataFrame) -> DataFrame:
    """Join reports, binning by publication time to limit skew from frequently corrected entries."""
    period_template = (
        f"({{}}_at - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {MATCH_HOURS} HOURS"
    )
    binned_confirmed = confirmed.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS shift"
    ).withColumn("period", expr(f"{period_template.format('confirmed')} + shift"))
    binned_recovered = recovered.withColumn(
        "period", expr(period_template.format("recovered"))
    )
    time_condition = f"abs(confirmed_at - recovered_at) <= INTERVAL {MATCH_HOURS} HOURS"
    return null_safe_join(
        binned_confirmed, binned_recovered, [*_MATCH_KEY, "period"]
    ).filter(time_condition)

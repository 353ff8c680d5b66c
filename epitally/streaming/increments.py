"""Streaming daily counts.

Each stored row records the previous and next dates in its series. Processing a report therefore
needs only the rows from its date onward plus the preceding row, not the full series history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lag, lead, nvl, struct, when

from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA, is_complete_place
from epitally.operators.balance import repartition_small_scan
from epitally.operators.joins import null_safe_join
from epitally.session import materialize
from epitally.sources.partitioned import PartitionedTable
from epitally.sources.reports import (
    ENTRY_KEY,
    PUBLICATION_ORDER,
    SERIES_KEY,
    clean_reports,
    get_latest_reports,
)
from epitally.streaming.runner import StreamingJob, run_job_on_reports

DAILY_SCHEMA = (
    f"feed string, {PLACE_SCHEMA}, report_date date, total double, previous_date date, "
    "daily_count double, next_date date, published_at timestamp_ntz, report_id bigint"
)


def stream_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts, updating them whenever a late or corrected total arrives."""
    return run_job_on_reports(DailyIncrements, spark, data_dir)


class DailyIncrements(StreamingJob):
    """Upserts new and changed daily rows. Incomplete places keep cumulative counts, as in the panel."""

    @property
    def daily(self) -> PartitionedTable:
        return self.by_place("daily", DAILY_SCHEMA, ENTRY_KEY)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            get_latest_reports(
                clean_reports(repartition_small_scan(batch, "report_id"))
            )
        )
        affected = _find_affected_rows(
            self.daily.read_near(incoming, batch_id), incoming
        )
        self.daily.write(
            _recompute_daily_counts(affected.unionByName(incoming, True)), batch_id
        )

    def result(self) -> DataFrame:
        columns = (
            "feed",
            *PLACE_COLUMNS,
            "report_date",
            "total",
            "previous_date",
            "daily_count",
        )
        return self.daily.read().select(*columns)


def _find_affected_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the rows that may change, with each series' earliest incoming date as ``since``."""
    affected_series = incoming.groupBy(*SERIES_KEY).agg(
        expr("min(report_date) AS since")
    )
    is_last = isnull("next_date")
    next_date = col("next_date")
    candidates = existing.filter(
        is_last | (next_date >= incoming.select(F.min("report_date")).scalar())
    )
    return null_safe_join(candidates, affected_series, SERIES_KEY).filter(
        is_last | (next_date >= col("since"))
    )


def _recompute_daily_counts(reports: DataFrame) -> DataFrame:
    """Recompute counts from the latest report per date and return only new or changed rows."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        "report_date", *PUBLICATION_ORDER
    )
    next_date = lead("report_date").over(series_window)
    latest_reports = reports.withColumn("following", next_date).filter(
        "NOT following <=> report_date"
    )
    increment = when(
        is_complete_place(), col("total") - lag("total").over(series_window)
    )
    previous_date = lag("report_date").over(series_window)
    daily_count = nvl(increment, "total")
    # The row before the first incoming report has no predecessor loaded, so keep its stored values.
    is_lookback_row = expr("report_date < since")
    derived_columns = {
        "previous_date": when(is_lookback_row, col("previous_date")).otherwise(
            previous_date
        ),
        "daily_count": when(is_lookback_row, col("daily_count")).otherwise(daily_count),
        "next_date": next_date,
    }
    recomputed = latest_reports.withColumn(
        "before", struct(*derived_columns)
    ).withColumns(derived_columns)
    return recomputed.filter(struct(*derived_columns) != col("before"))

"""Apply the panel transformations to the long-format log of live reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, transform

from epitally.functions.constants import typed_literal
from epitally.functions.dates import header_label
from epitally.functions.numbers import plain_text
from epitally.functions.places import CSV_PLACE_COLUMNS, PLACE_COLUMNS
from epitally.operators.differences import totals_to_increments, with_differences
from epitally.operators.joins import aggregate_by
from epitally.session import materialize, work_folder
from epitally.sources.reports import (
    ENTRY_KEY,
    PUBLICATION_ORDER,
    SERIES_KEY,
    clean_reports,
    get_latest_reports,
    read_reports,
    filter_valid_reports,
)
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS, read_table

_CLEAN_COLUMNS = ("report_id", "feed", *PLACE_COLUMNS, "report_date", "total")


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date, normalize the country and fill a missing province in every raw report."""
    return clean_reports(read_table(spark, data_dir, "case_reports")).select(
        *_CLEAN_COLUMNS
    )


def grouped_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report with its difference from the previously reported total."""
    return with_corrections(read_reports(spark, data_dir))


def with_corrections(reports: DataFrame) -> DataFrame:
    """Add each report's ``difference`` from the previous report with the same entry key."""
    selected = reports.select(*_CLEAN_COLUMNS, "published_at")
    differences = with_differences(
        selected, ENTRY_KEY, PUBLICATION_ORDER, {"difference": "total"}
    )
    return differences.drop("published_at")


def cumulative_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest totals of all feeds to daily increments with a dense row key."""
    totals = pivot_totals_by_feed(read_reports(spark, data_dir))
    place_key = ("country", "province_state", "latitude", "longitude")
    increments = totals_to_increments(totals, place_key, ["report_date"], FEEDS)
    return increments.select("row_key", *PLACE_COLUMNS, "report_date", *FEEDS)


def pivot_totals_by_feed(reports: DataFrame) -> DataFrame:
    """Pivot to one row per place and date, with the latest total of each feed as a column."""
    latest_total = "max_by(total, struct(published_at, report_id))"
    agg_exprs = [
        f"{latest_total} FILTER (WHERE feed = '{feed}') AS {feed}" for feed in FEEDS
    ]
    return aggregate_by(
        filter_valid_reports(reports), [*PLACE_COLUMNS, "report_date"], *agg_exprs
    )


def reports_to_wide_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the report log back to wide CSV feeds in the main job's input format."""
    series, dates_by_feed = pivot_reports(read_reports(spark, data_dir))
    write_wide_feeds(series, dates_by_feed, work_folder(spark, "wide-feeds"))
    return series


def pivot_reports(reports: DataFrame) -> tuple[DataFrame, dict[str, list[date]]]:
    """Return the latest totals as one array per feed and place, along with each feed's dates."""
    totals_by_date = expr(
        "map_from_entries(collect_list(struct(report_date, total))) AS by_date"
    )
    series = materialize(
        get_latest_reports(reports).groupBy(*SERIES_KEY).agg(totals_by_date)
    )
    date_rows = (
        series.selectExpr("feed", "explode(map_keys(by_date))").distinct().collect()
    )
    dates_by_feed = {
        feed: sorted(day for name, day in date_rows if name == feed) for feed in FEEDS
    }
    feed_dates = typed_literal(dates_by_feed, "map<string, array<date>>")[col("feed")]
    pivoted = series.withColumn("calendar", feed_dates).selectExpr(
        "feed",
        *PLACE_COLUMNS,
        "array_min(calendar) AS first_date",
        "array_max(calendar) AS last_date",
        "transform(calendar, day -> by_date[day]) AS totals",
        "size(by_date) AS filled_days",
    )
    return pivoted, dates_by_feed


def write_wide_feeds(
    series: DataFrame, dates_by_feed: Mapping[str, Sequence[date]], target: str
) -> dict[str, str]:
    """Write one wide CSV table per feed and return each feed's output folder."""
    number_strings = transform(
        expr("concat(array(latitude, longitude), totals)"), plain_text
    )
    formatted = series.withColumn("numbers", number_strings)
    folders = {}
    for feed, dates in dates_by_feed.items():
        header = [*CSV_PLACE_COLUMNS, *map(header_label, dates)]
        fields = [
            "province_state",
            "country",
            *(f"numbers[{i}]" for i in range(len(header) - 2)),
        ]
        schema = ", ".join(f"`{name}` string" for name in header)
        table = StoredTable(
            series.sparkSession, f"{target}/{feed}", schema, file_format="csv"
        )
        table.replace(
            formatted.filter(col("feed") == feed).selectExpr(*fields).toDF(*header)
        )
        folders[feed] = table.live_folders()[0]
    return folders

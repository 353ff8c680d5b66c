"""Parse raw CSV lines into typed, numbered lines and unpivot them into long tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, expr

from epitally.functions.constants import lookup_constant
from epitally.functions.places import PLACE_COLUMNS
from epitally.operators.reshape import unpack
from epitally.session import materialize
from epitally.sources.downloads import FILE_KEY, Downloads, read_newest_download
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS

QUARANTINE_SCHEMA = (
    "snapshot_id bigint, feed string, loc_id bigint, reason string, line_text string"
)


def load_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the confirmed file of the latest usable download as a long table."""
    return _load_single_feed(spark, data_dir, "confirmed")


def load_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deaths file of the latest usable download as a long table."""
    return _load_single_feed(spark, data_dir, "deaths")


def load_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recovered file of the latest usable download as a long table."""
    return _load_single_feed(spark, data_dir, "recovered")


def read_typed_lines(downloads: Downloads, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Number and parse the lines, then apply :func:`flag_malformed_lines`."""
    return flag_malformed_lines(downloads.parse(downloads.numbered_lines(feeds)))


def flag_malformed_lines(lines: DataFrame) -> DataFrame:
    """Flag malformed lines in ``is_damaged`` and set ``line_text`` to null for all other lines."""
    is_malformed = expr("unreadable_fields > 0 OR field_count != header_width")
    flagged = lines.withColumn("is_damaged", is_malformed)
    return flagged.withColumn("line_text", expr("IF(is_damaged, line_text, NULL)"))


def scan_downloads(downloads: Downloads, quarantine_path: str) -> DataFrame:
    """Profile every line of every usable download and copy malformed lines to quarantine."""
    lines = materialize(
        read_typed_lines(downloads.usable())
        .withColumn("known", array_compact("totals"))
        .selectExpr(
            *FILE_KEY,
            "loc_id",
            *PLACE_COLUMNS,
            "field_count",
            "unreadable_fields",
            "size(known) AS filled_totals",
            "IF(size(known) > 0, aggregate(known, 0D, (sum, x) -> sum + x), NULL) AS totals_sum",
            "is_damaged",
            "header_width",
            "line_text",
        )
    )
    quarantine_table(downloads.spark, quarantine_path).replace(
        get_malformed_lines(lines)
    )
    return lines.drop("header_width", "line_text")


def get_malformed_lines(
    lines: DataFrame, key: Sequence[str] = (*FILE_KEY, "loc_id")
) -> DataFrame:
    """Return lines with an unparseable field or the wrong field count, along with the reason."""
    reason_expr = """
        concat_ws(',',
            IF(field_count < header_width, 'short_line', NULL),
            IF(field_count > header_width, 'long_line', NULL),
            IF(unreadable_fields > 0, 'unreadable_field', NULL))
    """
    malformed = lines.filter("is_damaged")
    return malformed.selectExpr(*key, f"{reason_expr} AS reason", "line_text")


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of malformed lines, keyed by file and line position."""
    return StoredTable(spark, path, QUARANTINE_SCHEMA, key=("loc_id", *FILE_KEY))


def load_long_tables(
    downloads: Downloads, target: str, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Publish one long table per feed of the latest usable download and return all their cells."""
    latest = downloads.usable().newest()
    lines = materialize(
        read_typed_lines(latest, feeds).select(
            *FILE_KEY, "loc_id", *PLACE_COLUMNS, "totals"
        )
    )
    cells_by_feed = {feed: unpivot_feed_cells(latest, lines, feed) for feed in feeds}
    for feed, cells in cells_by_feed.items():
        long_table(downloads.spark, target, feed).replace(as_long_table(cells, feed))
    return reduce(DataFrame.union, cells_by_feed.values())


def unpivot_feed_cells(downloads: Downloads, lines: DataFrame, feed: str) -> DataFrame:
    """Unpivot a feed to one row per line and value column, keeping the raw header label."""
    labels = {s.snapshot_id: s.headers[feed].labels for s in downloads.snapshots}
    label = lookup_constant("snapshot_id", labels, "array<string>")[col("column_no")]
    cells = unpack(lines.filter(col("feed") == feed), position="column_no")
    return cells.select(
        "feed",
        "loc_id",
        "column_no",
        *PLACE_COLUMNS,
        label.alias("date_label"),
        "total",
    )


def as_long_table(cells: DataFrame, feed: str) -> DataFrame:
    """Project a feed's cells to the schema of its published long table."""
    return cells.selectExpr(
        "province_state AS `Province/State`",
        "country AS Country",
        "latitude",
        "longitude",
        "loc_id AS Key",
        "date_label AS Date",
        f"total AS {feed.capitalize()}",
        "loc_id",
    )


def long_table(spark: SparkSession, target: str, feed: str) -> StoredTable:
    """Return the published long table for a feed."""
    schema = (
        "`Province/State` string, Country string, latitude double, longitude double, "
        f"Key bigint, Date string, {feed.capitalize()} double, loc_id bigint"
    )
    return StoredTable(spark, f"{target}/{feed}", schema)


def _load_single_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    latest = read_newest_download(spark, data_dir)
    return as_long_table(
        unpivot_feed_cells(latest, read_typed_lines(latest, [feed]), feed), feed
    )

"""Standalone versions of the main job's transformations, for inspecting the output of each step."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from epitally.functions.dates import parse_date_label
from epitally.functions.numbers import finite_or_null
from epitally.functions.places import (
    CSV_PLACE_COLUMNS,
    PLACE_COLUMNS,
    TABLE_PLACE_COLUMNS,
    clean_country,
    clean_province,
    is_complete_place,
)
from epitally.functions.series import increase_over_days
from epitally.operators.balance import estimate_shuffle_partitions
from epitally.operators.joins import join_one_to_one, hint_sort_merge_join
from epitally.operators.ordering import with_position
from epitally.sources.feeds import (
    ID_COLUMNS,
    Feed,
    column_label,
    read_feed,
    read_lines,
    rename_place_columns,
)
from epitally.sources.file_order import read_in_file_order
from epitally.sources.tables import FEEDS, read_table, table_path


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the locations of the confirmed feed, pruning all date columns."""
    return rename_place_columns(
        read_table(spark, data_dir, "confirmed_wide").select(*ID_COLUMNS)
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the place columns from the confirmed feed, leaving ``line_id`` and the date columns."""
    return _read_confirmed_wide(spark, data_dir).drop(*TABLE_PLACE_COLUMNS)


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the confirmed feed's columns to match its CSV header, keeping ``line_id`` first."""
    wide = _read_confirmed_wide(spark, data_dir)
    return wide.toDF(
        "line_id",
        *CSV_PLACE_COLUMNS,
        *map(column_label, wide.columns[len(ID_COLUMNS) :]),
    )


def rename_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the population register's place columns to match the panel."""
    return rename_place_columns(read_table(spark, data_dir, "place_register"))


def source_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every line of the three feeds a ``loc_id``, its zero-based index within its feed."""
    lines = read_lines(spark, data_dir, *FEEDS).select(
        "feed", "line_id", *PLACE_COLUMNS
    )
    return with_position(lines, "loc_id", ["line_id"], ["feed"])


def stored_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file-order position of every line of the three feeds, without sorting."""

    def read_positions(feed: str) -> DataFrame:
        lines = read_in_file_order(
            spark, table_path(data_dir, f"{feed}_wide"), "position"
        )
        return lines.select(lit(feed).alias("feed"), "position", "line_id")

    return reduce(DataFrame.union, map(read_positions, FEEDS))


def dense_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense, zero-based keys to the confirmed cells in line order. Only lines are sorted."""
    cells = _cells_with_row_key(read_feed(spark, data_dir, "confirmed"))
    return cells.select("row_key", "line_id", "report_date", "total")


def dimension_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the deaths totals to their numbered locations, then explode them into cells."""
    feed = read_feed(spark, data_dir, "deaths")
    locations = with_position(
        feed.lines.select("line_id", *PLACE_COLUMNS), "loc_id", ["line_id"]
    )
    facts = hint_sort_merge_join(feed.lines.select("line_id", "totals"))
    cells = replace(feed, lines=locations.join(facts, "line_id")).cells()
    return cells.selectExpr("loc_id", *PLACE_COLUMNS, "report_date", "total AS deaths")


def row_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the confirmed cells one-to-one to their differences on ``row_key``.

    As in the panel, differences are null for a place with a missing country or coordinate.
    """
    cells = _cells_with_row_key(read_feed(spark, data_dir, "confirmed"))
    difference = when(is_complete_place(), increase_over_days(1, "column_no"))
    differences = cells.select("row_key", difference.alias("difference"))
    totals = cells.select("row_key", "line_id", "report_date", "total")
    return join_one_to_one(totals, differences, "row_key")


def fill_from_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases, filling null differences with the cumulative total and flagging them."""
    return row_key_join(spark, data_dir).selectExpr(
        "line_id",
        "report_date",
        "nvl(difference, total) AS new_cases",
        "difference IS NULL AND total IS NOT NULL AS is_cumulative",
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date label in the reports with its row count and parsed date."""
    grouped = read_table(spark, data_dir, "case_reports").groupBy("date_label")
    label_counts = grouped.agg(expr("count(*) AS deliveries"))
    return label_counts.withColumn("report_date", parse_date_label("date_label"))


def replace_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's country before and after normalizing known aliases."""
    return read_lines(spark, data_dir, *FEEDS).select(
        "feed",
        "line_id",
        expr("country AS raw_country"),
        clean_country().alias("country"),
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's province, filling nulls with a default and flagging the filled rows."""
    return read_lines(spark, data_dir, *FEEDS).select(
        "feed",
        "line_id",
        clean_province().alias("province_state"),
        expr("province_state IS NULL AS was_missing"),
    )


def _cells_with_row_key(feed: Feed) -> DataFrame:
    """Explode a feed into cells with a ``row_key``, sizing partitions by the exploded row count."""
    width = len(feed.labels)
    num_partitions = estimate_shuffle_partitions(
        feed.lines.sparkSession, feed.lines.count() * width
    )
    lines = with_position(feed.lines, "loc_id", ["line_id"], tasks=num_partitions)
    cells = replace(feed, lines=lines).cells()
    return cells.withColumn("row_key", expr(f"loc_id * {width} + column_no"))


def _read_confirmed_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide confirmed table with ID columns first, and NaN and infinities set to null."""
    wide = read_table(spark, data_dir, "confirmed_wide")
    columns = [*ID_COLUMNS, *(name for name in wide.columns if name not in ID_COLUMNS)]
    dtypes = dict(wide.dtypes)
    return wide.select(
        *[finite_or_null(c).alias(c) if dtypes[c] == "double" else c for c in columns]
    )

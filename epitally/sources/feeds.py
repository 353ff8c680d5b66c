"""Wide-format feeds of cumulative counts, with one row per place and one column per day."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit, transform

from epitally.functions.constants import typed_literal
from epitally.functions.dates import LABEL_FORMATS
from epitally.functions.numbers import finite_or_null
from epitally.functions.places import PLACE_COLUMNS, TABLE_PLACE_COLUMNS, clean_places
from epitally.operators.balance import repartition_small_scan
from epitally.operators.date_inference import DateFormats, parse_header_dates
from epitally.operators.joins import first_per_key
from epitally.operators.reshape import pack, unpack
from epitally.sources.file_order import read_in_file_order
from epitally.sources.tables import FEEDS, table_path

logger = logging.getLogger(__name__)

ID_COLUMNS = ("line_id", *TABLE_PLACE_COLUMNS)


@dataclass(frozen=True)
class Feed:
    """A feed with its value columns packed into an array.

    ``lines`` contains ``line_id`` (unique, ascending in file order), the raw place columns, and
    ``totals``, whose elements correspond to ``labels``.
    """

    name: str
    lines: DataFrame
    labels: tuple[str, ...]
    date_formats: DateFormats = LABEL_FORMATS

    @classmethod
    def from_wide(
        cls, name: str, wide_df: DataFrame, date_formats: DateFormats = LABEL_FORMATS
    ) -> Feed:
        """Build a feed from a wide table, treating all columns not in ``ID_COLUMNS`` as dates."""
        missing = [column for column in ID_COLUMNS if column not in wide_df.columns]
        if missing:
            raise ValueError(f"The {name} feed lacks the column {', '.join(missing)}")
        date_columns = [
            column for column in wide_df.columns if column not in ID_COLUMNS
        ]
        if not date_columns:
            raise ValueError(f"The {name} feed has no date column")
        labels = tuple(map(column_label, date_columns))
        return cls(
            name, rename_place_columns(pack(wide_df, ID_COLUMNS)), labels, date_formats
        )

    @cached_property
    def dates(self) -> list[date | None]:
        """The date of each value column, or None if its label cannot be parsed."""
        return parse_header_dates(
            self.lines.sparkSession, self.labels, self.date_formats
        )

    def cells(self) -> DataFrame:
        """Unpivot to one row per cell, with ``column_no``, ``report_date`` and ``total``."""
        report_date = typed_literal(self.dates, "array<date>")[col("column_no")]
        return unpack(self.lines, position="column_no").withColumn(
            "report_date", report_date
        )

    def daily(self, calendar: Sequence[date] | None = None) -> DataFrame:
        """Convert the lines to *daily series*, the input format of most jobs.

        Each row has ``feed``, ``line_id``, the raw place columns, ``first_date``, and ``totals``
        with one element per day from that date on. Days without a column are null and are listed
        in ``skipped_dates``. Columns with an invalid or duplicate date are dropped with a warning.
        """
        dates = self.dates
        index_by_date = {day: i for i, day in reversed(list(enumerate(dates))) if day}
        used_indices = set(index_by_date.values())
        if unused := [
            label for i, label in enumerate(self.labels) if i not in used_indices
        ]:
            logger.warning(
                "Columns of %s left out for want of an own date: %s", self.name, unused
            )
        calendar = list(calendar or common_calendar(self))
        lines_df = self.lines
        if calendar != dates:
            column_indices = [index_by_date.get(day, -1) for day in calendar]
            index_array = typed_literal(column_indices, "array<int>")
            aligned_totals = transform(
                array("totals"), lambda t: transform(index_array, lambda i: get(t, i))
            )
            lines_df = lines_df.withColumn("totals", aligned_totals[0])
        skipped = typed_literal(
            [day for day in calendar if day not in index_by_date], "array<date>"
        )
        return lines_df.withColumns(
            {
                "feed": lit(self.name),
                "first_date": lit(calendar[0]),
                "skipped_dates": skipped,
            }
        )


def column_label(name: str) -> str:
    """Convert a date column name to its label, e.g. ``d_11_8_23`` to ``11/8/23``."""
    return name[2:].replace("_", "/") if name.startswith("d_") else name


def rename_place_columns(df: DataFrame) -> DataFrame:
    """Rename input place columns to their output names and set non-finite coordinates to null."""
    cleaned_df = df.withColumns(
        {"lat": finite_or_null("lat"), "lon": finite_or_null("lon")}
    )
    return cleaned_df.withColumnsRenamed(
        dict(zip(TABLE_PLACE_COLUMNS, PLACE_COLUMNS, strict=True))
    )


def common_calendar(*feeds: Feed) -> list[date]:
    """Return every date from the earliest to the latest date column across the feeds."""
    dates = [day for feed in feeds for day in feed.dates if day]
    if not dates:
        raise ValueError(
            f"No column of {', '.join(feed.name for feed in feeds)} names a date"
        )
    start_date = min(dates)
    return [
        start_date + timedelta(offset)
        for offset in range((max(dates) - start_date).days + 1)
    ]


def read_feed(spark: SparkSession, data_dir: str, name: str) -> Feed:
    """Read the table ``<name>_wide``."""
    return read_parquet_feed(spark, name, table_path(data_dir, f"{name}_wide"))


def read_parquet_feed(
    spark: SparkSession, name: str, path: str, date_formats: DateFormats = LABEL_FORMATS
) -> Feed:
    """Read a wide feed from Parquet, generating ``line_id`` in file order if it is missing."""
    wide_df = spark.read.parquet(path)
    if "line_id" not in wide_df.columns:
        wide_df = read_in_file_order(spark, path, "line_id")
    return Feed.from_wide(name, wide_df, date_formats)


def read_feeds(
    spark: SparkSession, data_dir: str, names: Sequence[str] = FEEDS
) -> list[Feed]:
    """Read several wide feeds, by default all three."""
    return [read_feed(spark, data_dir, name) for name in names]


def read_series(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read the daily series (:meth:`Feed.daily`) of the named feeds into one DataFrame."""
    return repartition_small_scan(read_lines(spark, data_dir, *names), "line_id")


def read_lines(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Like :func:`read_series` without repartitioning, for jobs that do little work per row."""
    return reduce(
        DataFrame.union, [feed.daily() for feed in read_feeds(spark, data_dir, names)]
    )


def days(series_df: DataFrame) -> DataFrame:
    """Explode each series to one row per day, with ``day_no``, ``total`` and ``report_date``."""
    return with_report_date(unpack(series_df), "day_no")


def with_report_date(df: DataFrame, day_offset: str) -> DataFrame:
    """Add ``report_date`` from an offset into the series, and drop days with no source column."""
    df = df.withColumn("report_date", expr(f"date_add(first_date, {day_offset})"))
    has_skipped_dates = "skipped_dates" in df.columns
    return (
        df.filter("NOT array_contains(skipped_dates, report_date)")
        if has_skipped_dates
        else df
    )


def deduplicate_places(series_df: DataFrame) -> DataFrame:
    """Clean the place columns and keep the first line for each place and feed."""
    return first_per_key(clean_places(series_df), [*PLACE_COLUMNS, "feed"], ["line_id"])

"""Validate each downloaded file's header and per-line field counts before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size, when

from epitally.functions.csv_text import is_blank, split_fields
from epitally.operators.balance import repartition_small_scan
from epitally.session import work_folder
from epitally.sources.downloads import FILE_KEY, Downloads, read_downloads
from epitally.sources.header_rows import with_date_column_stats
from epitally.sources.stored import StoredTable
from epitally.sources.tables import create_small_df

REPORT_SCHEMA = (
    "snapshot_id bigint, feed string, header_problem string, usable boolean, "
    "value_columns int, undated_columns int, dates_consecutive boolean, "
    "line_count bigint, blank_lines bigint, short_lines bigint, long_lines bigint"
)


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of which downloads are usable, with reasons for any failures."""
    report = StoredTable(spark, work_folder(spark, "file-checks"), REPORT_SCHEMA)
    report.replace(check_files(read_downloads(spark, data_dir)))
    return report.read()


def check_files(downloads: Downloads) -> DataFrame:
    """Return header validation results and line counts for every file, including invalid ones."""
    headers = _validate_headers(downloads)
    field_count = when(~is_blank("line_text"), size(split_fields("line_text")))
    field_count_histogram = (
        repartition_small_scan(downloads.raw_lines, "line_id")
        .groupBy(*FILE_KEY, field_count.alias("fields"))
        .agg(expr("count(*) AS lines"))
    )

    def count_lines(condition: str) -> str:
        return f"nvl(sum(lines) FILTER (WHERE {condition}), 0)"

    return (
        headers.join(field_count_histogram, list(FILE_KEY), "left")
        .groupBy(*headers.columns)
        .agg(
            expr(f"{count_lines('fields IS NOT NULL')} AS line_count"),
            expr(f"{count_lines('fields IS NULL')} AS blank_lines"),
            expr(
                f"IF(width IS NULL, NULL, {count_lines('fields < width')}) AS short_lines"
            ),
            expr(
                f"IF(width IS NULL, NULL, {count_lines('fields > width')}) AS long_lines"
            ),
        )
        .drop("width")
    )


def _validate_headers(downloads: Downloads) -> DataFrame:
    """Return each file's status, ``width`` and date column stats without collecting headers."""
    results = [
        (
            snapshot.snapshot_id,
            feed,
            layout.problem,
            snapshot.problem is None,
            layout.width,
        )
        for snapshot in downloads.snapshots
        for feed, layout in snapshot.layouts.items()
    ]
    schema = "snapshot_id bigint, feed string, header_problem string, usable boolean, width int"
    date_stats = (
        with_date_column_stats(downloads.raw_headers.filter(downloads.in_files()))
        .select(*FILE_KEY, "value_columns", "undated_columns", "dates_consecutive")
        .dropDuplicates(list(FILE_KEY))
    )
    return create_small_df(downloads.spark, results, schema).join(
        date_stats, list(FILE_KEY), "left"
    )

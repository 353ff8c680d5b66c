"""Read and validate the feeds' live report log, which has one cumulative total per report.

A redelivery is an exact duplicate row, and a correction is a later report with the same entry key.
The transformations here support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.functions.dates import parse_date_label
from epitally.functions.numbers import finite_or_null
from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA, clean_places
from epitally.operators.balance import repartition_small_scan
from epitally.operators.joins import last_per_key
from epitally.operators.reshape import computed_once
from epitally.sources.feeds import rename_place_columns
from epitally.sources.tables import FEEDS, read_table

# Place columns come first because sorts are fastest with a high-cardinality leading column.
SERIES_KEY = (*PLACE_COLUMNS, "feed")
ENTRY_KEY = (*SERIES_KEY, "report_date")
PUBLICATION_ORDER = ("published_at", "report_id")

OUTCOME_SCHEMA = (
    f"report_id bigint, published_at timestamp_ntz, feed string, {PLACE_SCHEMA}, "
    "date_label string, report_date date, total double, outcome string"
)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``case_reports`` table."""
    return repartition_small_scan(
        read_table(spark, data_dir, "case_reports"), "report_id"
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw reports and apply :func:`clean_reports`."""
    return clean_reports(read_deliveries(spark, data_dir))


def clean_reports(raw_df: DataFrame) -> DataFrame:
    """Clean the place columns and ``total``, and parse ``date_label`` into ``report_date``."""
    cleaned_df = with_clean_place(raw_df).withColumn("total", finite_or_null("total"))
    return computed_once(cleaned_df, "report_date", parse_date_label("date_label"))


def with_clean_place(raw_df: DataFrame) -> DataFrame:
    """Clean only the place columns, for jobs that do not use the reported date or total."""
    return clean_places(rename_place_columns(raw_df))


def is_valid() -> Column:
    """Return a predicate that checks a cleaned report has a known feed, a date and a total."""
    return expr(f"feed IN {FEEDS} AND total IS NOT NULL AND report_date IS NOT NULL")


def with_validation_outcome(reports_df: DataFrame) -> DataFrame:
    """Add ``outcome``: ``accepted`` for a valid report, otherwise its first validation error."""
    outcome_sql = f"""
        CASE WHEN feed NOT IN {FEEDS} THEN 'unknown_feed'
             WHEN report_date IS NULL THEN 'bad_date'
             WHEN total IS NULL THEN 'no_total'
             ELSE 'accepted' END
    """
    return reports_df.withColumn("outcome", expr(outcome_sql))


def delay_days() -> Column:
    """Return the number of days from the report date to the publication date."""
    return expr("datediff(CAST(published_at AS DATE), report_date)")


def filter_valid_reports(reports_df: DataFrame) -> DataFrame:
    """Keep the cleaned reports that pass validation and drop ``date_label``."""
    return reports_df.filter(is_valid()).drop("date_label")


def get_latest_reports(reports_df: DataFrame) -> DataFrame:
    """Return the most recently published valid report for each feed, place and date."""
    return last_per_key(filter_valid_reports(reports_df), ENTRY_KEY, PUBLICATION_ORDER)

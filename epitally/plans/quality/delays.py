"""Measure the initial publication delay of totals and how often they are revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from epitally.operators.joins import aggregate_by
from epitally.sources.reports import (
    ENTRY_KEY,
    delay_days,
    read_reports,
    filter_valid_reports,
)


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay and revision metrics per feed and country."""
    return summarize_reporting_delays(read_reports(spark, data_dir))


def summarize_reporting_delays(reports: DataFrame) -> DataFrame:
    """Aggregate entry delays and revisions by feed and country.

    The exact 90th percentile is computed from a histogram of delays in whole days, so even the
    largest country needs only one row per distinct delay.
    """
    sort_key = "struct(published_at, report_id)"
    entries = aggregate_by(
        filter_valid_reports(reports),
        ENTRY_KEY,
        "min(published_at) AS published_at",
        f"max_by(total, {sort_key}) - min_by(total, {sort_key}) AS revision",
    )
    histogram = entries.groupBy("feed", "country", delay_days().alias("delay")).agg(
        expr("count(*) AS n"),
        expr("count_if(revision != 0) AS revised"),
        expr("sum(revision) AS revision"),
    )
    window = Window.partitionBy("feed", "country")
    covers_p90 = (
        F.sum("n").over(window.orderBy("delay")) * 10 >= F.sum("n").over(window) * 9
    )
    return (
        histogram.withColumn("covers_p90", covers_p90)
        .groupBy("feed", "country")
        .agg(
            expr("sum(n) AS entries"),
            expr("sum(IF(delay > 1, n, 0)) AS late_entries"),
            expr("sum(revised) AS revised_entries"),
            expr("sum(n * delay) / sum(n) AS mean_delay"),
            expr("min(delay) FILTER (WHERE covers_p90) AS p90_delay"),
            expr("max(delay) AS max_delay"),
            expr("sum(revision) AS net_revision"),
        )
    )

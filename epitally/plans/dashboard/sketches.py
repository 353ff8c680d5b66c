"""Approximate metrics from fixed-size sketches that can be merged across partitions and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.functions.dates import week_start
from epitally.functions.places import PLACE_COLUMNS
from epitally.functions.series import increase_over_days
from epitally.session import work_folder
from epitally.sources.feeds import days, read_series
from epitally.sources.reports import read_deliveries, with_clean_place
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000
# 2^14 registers give a standard error of 0.8%.
PLACE_SKETCH_BITS = 14

DAILY_SUMMARY_SCHEMA = (
    "country string, day date, deliveries bigint, place_sketch binary"
)


def approx_rise_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily counts across locations, per feed and day."""
    return approx_increase_quantiles(read_series(spark, data_dir, *FEEDS))


def approx_increase_quantiles(series: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of daily increases."""
    return (
        days(series)
        .withColumn("rise", increase_over_days(1))
        .filter("rise IS NOT NULL")
        .groupBy("feed", "report_date")
        .agg(
            expr("count(*) AS series_count"),
            expr(
                f"percentile_approx(rise, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS q"
            ),
            expr("max(rise) AS max_rise"),
        )
        .selectExpr(
            "feed",
            "report_date",
            "series_count",
            "q[0] p50",
            "q[1] p90",
            "q[2] p99",
            "max_rise",
        )
    )


def approx_reporting_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting places per day and week from persisted daily sketches."""
    summaries = StoredTable(
        spark, work_folder(spark, "place-sketches"), DAILY_SUMMARY_SCHEMA
    )
    summaries.append(summarize_days(with_clean_place(read_deliveries(spark, data_dir))))
    return count_reporting_places(summaries.read())


def summarize_days(reports: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of places for each country and publication date."""
    # xxhash64 skips nulls, so include null flags to distinguish which column is missing.
    place_hash = (
        f"xxhash64({', '.join(PLACE_COLUMNS)}, country IS NULL, latitude IS NULL)"
    )
    return reports.groupBy("country", expr("CAST(published_at AS DATE) AS day")).agg(
        expr("count(*) AS deliveries"),
        expr(f"hll_sketch_agg({place_hash}, {PLACE_SKETCH_BITS}) AS place_sketch"),
    )


def count_reporting_places(summaries: DataFrame) -> DataFrame:
    """Merge sketches (possibly several per day) by day and week, per country and globally."""
    return (
        summaries.withColumn("week", week_start("day"))
        .selectExpr("*", "stack(2, 'day', day, 'week', week) AS (grain, period_start)")
        .selectExpr(
            "* EXCEPT (country)",
            "stack(2, 'country', country, 'world', NULL) AS (area_level, country)",
        )
        .groupBy("area_level", "country", "grain", "period_start")
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("hll_sketch_estimate(hll_union_agg(place_sketch)) AS places"),
        )
    )

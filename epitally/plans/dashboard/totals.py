"""Counts rolled up by country, period and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr, lag, nvl

from epitally.functions.dates import week_start
from epitally.functions.places import clean_province
from epitally.functions.series import last_known
from epitally.plans.panel.daily import panel_rows
from epitally.sources.feeds import read_feeds, read_series
from epitally.sources.tables import FEEDS, read_table


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's main series from the panel: daily and cumulative counts per country."""
    return sum_by_country(panel_rows(*read_feeds(spark, data_dir)))


def sum_by_country(panel: DataFrame) -> DataFrame:
    """Aggregate the panel by country and day and add cumulative totals, ignoring null dates."""
    daily = (
        panel.filter("report_date IS NOT NULL")
        .groupBy("country", "report_date")
        .agg(
            _count_location_days(panel).alias("locations"),
            *[expr(f"nvl(sum({feed}), 0) AS {feed}") for feed in FEEDS],
        )
    )
    window = Window.partitionBy("country").orderBy("report_date")
    return daily.withColumns(
        {f"{feed}_to_date": F.sum(feed).over(window) for feed in FEEDS}
    )


def location_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the panel to weekly and monthly totals per location."""
    return sum_by_period(panel_rows(*read_feeds(spark, data_dir)))


def sum_by_period(panel: DataFrame) -> DataFrame:
    """Aggregate dated panel rows by location and period, adding the period-over-period change."""
    sum_exprs = [expr(f"sum({feed}) AS {feed}") for feed in FEEDS]
    month_start = expr("trunc(report_date, 'month')")
    # Pre-aggregate by (week, month) so that both grains roll up from the same partial totals.
    partial_totals = (
        panel.filter("report_date IS NOT NULL")
        .groupBy(
            "loc_id",
            week_start("report_date").alias("week"),
            month_start.alias("month"),
        )
        .agg(_count_location_days(panel).alias("days"), *sum_exprs)
    )
    period_totals = (
        partial_totals.repartition("loc_id")
        .selectExpr(
            "*", "stack(2, 'week', week, 'month', month) AS (grain, period_start)"
        )
        .groupBy("loc_id", "grain", "period_start")
        .agg(expr("int(sum(days)) AS days_covered"), *sum_exprs)
    )
    previous_confirmed = lag("confirmed").over(
        Window.partitionBy("loc_id", "grain").orderBy("period_start")
    )
    return period_totals.withColumn(
        "confirmed_change", col("confirmed") - previous_confirmed
    )


def latest_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest global totals, with drill-down to region, country and province."""
    return roll_up_latest(
        read_series(spark, data_dir, *FEEDS),
        read_table(spark, data_dir, "country_names"),
    )


def roll_up_latest(series: DataFrame, country_names: DataFrame) -> DataFrame:
    """Roll up each series' last known total to province, country, region and world level."""
    province_totals = (
        series.withColumn("latest", last_known())
        .groupBy(expr("country AS spelling"), clean_province().alias("province_state"))
        .agg(
            expr("count_if(feed = 'confirmed') AS locations"),
            *[
                expr(f"sum(latest) FILTER (WHERE feed = '{feed}') AS {feed}")
                for feed in FEEDS
            ],
        )
    )
    sum_exprs = [
        expr(f"nvl(sum({name}), 0) AS {name}") for name in ("locations", *FEEDS)
    ]
    area_columns = ["world_region", "country", "province_state"]
    level = expr(
        "array('province', 'country', 'region')[bit_count(grouping_id())] AS rollup_level"
    )
    subtotals = (
        province_totals.join(country_names, "spelling", "left")
        .withColumn("country", nvl("country", "spelling"))
        .groupingSets([area_columns, area_columns[:2], area_columns[:1]], *area_columns)
        .agg(level, *sum_exprs)
    )
    # Unlike a rollup, a global aggregate returns the world row even when the input is empty.
    grand_total = province_totals.agg(expr("'world' AS rollup_level"), *sum_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).selectExpr(
        "rollup_level",
        *area_columns,
        "locations",
        *FEEDS,
        "IF(confirmed > 0, deaths / confirmed, NULL) AS fatality_rate",
    )


def _count_location_days(panel: DataFrame) -> Column:
    """Count distinct location-days; the :func:`panel_rows` flag, if present, avoids a shuffle."""
    if "opens_date" in panel.columns:
        return count_if("opens_date")
    return count_distinct("loc_id", "report_date")

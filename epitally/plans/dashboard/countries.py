"""Comparisons between countries, and between the feeds of one country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nvl

from epitally.functions.places import clean_places
from epitally.functions.series import carried_forward, increase_over_days
from epitally.operators.ordering import with_rank
from epitally.operators.reshape import unpack
from epitally.session import materialize
from epitally.sources.feeds import Feed, common_calendar, days, read_feeds, read_series


def build_country_series(series: DataFrame) -> DataFrame:
    """Sum forward-filled totals into one daily series per feed and normalized country."""
    forward_filled = series.withColumn("totals", carried_forward())
    return _sum_by_country(forward_filled, col("total"))


def aligned_country_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare countries by days since their 100th case instead of by calendar date."""
    return align_countries(read_series(spark, data_dir, "confirmed"))


def align_countries(series: DataFrame, start_total: float = 100) -> DataFrame:
    """Align countries on the day they reached ``start_total`` and rank them for each day since."""
    start_index = f"int(array_position(transform(totals, total -> total >= {start_total}), true)) - 1"
    country_series = materialize(
        build_country_series(series).withColumn("start", expr(start_index))
    )
    curves = (
        days(country_series.filter("start >= 0"))
        .filter("day_no >= start")
        .selectExpr(
            "country",
            "day_no - start AS day_no",
            "report_date",
            "total",
            "total / totals[start] AS multiple_of_start",
        )
    )
    ranked = with_rank(curves, "peer_rank", "total", ["day_no"], ["country"])
    return ranked.withColumn("peer_rank", expr("int(peer_rank)"))


def death_lag_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days between confirmed cases and deaths for each country."""
    return correlate_lags(*read_feeds(spark, data_dir, ["confirmed", "deaths"]))


def correlate_lags(leading: Feed, lagging: Feed, max_lag_days: int = 28) -> DataFrame:
    """Compute the cross-correlation of two feeds' weekly counts for each country and lag."""
    calendar = common_calendar(leading, lagging)
    weekly = _sum_by_country(
        leading.daily(calendar).union(lagging.daily(calendar)), increase_over_days(7)
    )
    countries = weekly.groupBy("country").agg(
        expr(f"any_value(totals) FILTER (WHERE feed = '{leading.name}') AS causes"),
        expr(f"any_value(totals) FILTER (WHERE feed = '{lagging.name}') AS effects"),
    )
    lags = countries.filter("causes IS NOT NULL AND effects IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {max_lag_days})) AS lag_days"
    )
    pairs = unpack(lags, "causes", value="cause").selectExpr(
        "country",
        "lag_days",
        "IF(day_no >= 7, get(effects, day_no + lag_days), NULL) AS y",
        "IF(y IS NULL, NULL, cause) AS x",
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations = pairs.groupBy("country", "lag_days").agg(
        expr("int(count(y)) AS pair_count"),
        expr(
            f"IF(min(x) < max(x) AND min(y) < max(y), {pearson}, NULL) AS correlation"
        ),
    )
    rank_window = "PARTITION BY country ORDER BY round(correlation, 9) DESC, lag_days"
    return correlations.selectExpr(
        "*",
        f"correlation IS NOT NULL AND row_number() OVER ({rank_window}) = 1 AS is_best",
    )


def _sum_by_country(series: DataFrame, value: Column) -> DataFrame:
    """Sum ``value`` by feed, country and day, then collect the sums into arrays ordered by day."""
    keys = ("country", "feed", "first_date")
    daily_totals = (
        unpack(clean_places(series))
        .groupBy(*keys, "day_no")
        .agg(nvl(F.sum(value), lit(0.0)).alias("total"))
    )
    totals_array = expr(
        "sort_array(collect_list(struct(day_no, total))).total AS totals"
    )
    return daily_totals.repartition("country").groupBy(*keys).agg(totals_array)

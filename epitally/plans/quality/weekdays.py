"""Profile day-of-week reporting effects, which make single-day comparisons unreliable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.functions.places import clean_places
from epitally.sources.feeds import read_series
from epitally.sources.tables import FEEDS


def weekday_reporting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which weekdays each country reports counts on and which it skips."""
    return profile_weekdays(read_series(spark, data_dir, *FEEDS))


def profile_weekdays(series: DataFrame) -> DataFrame:
    """Aggregate valid weeks into one row per feed, country and ``weekday`` (Monday is 1).

    A week is valid if all seven daily increments are present, none is negative and at least one
    is positive. ``count_share`` is the weekday's fraction of all counts, and ``silent_share`` is
    the fraction of valid weeks in which the weekday's increment was zero.
    """
    increments = [
        f"get(totals, monday + {day}) - get(totals, monday + {day - 1})"
        for day in range(7)
    ]
    return (
        clean_places(series)
        .selectExpr(
            "*",
            "explode(sequence(-weekday(first_date), size(totals) - 1, 7)) AS monday",
        )
        .withColumn(
            "week_count", expr(" + ".join(f"({increment})" for increment in increments))
        )
        .filter(f"week_count > 0 AND least({', '.join(increments)}) >= 0")
        .selectExpr("*", f"posexplode(array({', '.join(increments)})) AS (day, rise)")
        .groupBy("feed", "country", expr("day + 1 AS weekday"))
        .agg(
            expr("count(*) AS weeks"),
            expr("sum(rise) / sum(week_count) AS count_share"),
            expr("count_if(rise = 0) / count(*) AS silent_share"),
        )
    )

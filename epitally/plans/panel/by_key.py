"""The daily panel with all feeds matched by place."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from epitally.functions.constants import typed_literal
from epitally.functions.places import PLACE_COLUMNS, clean_places
from epitally.functions.series import carried_forward
from epitally.sources.feeds import Feed, common_calendar, read_feeds


def daily_panel_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily panel without the main job's join fan-out and double counting."""
    return build_keyed_panel(read_feeds(spark, data_dir))


def build_keyed_panel(feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per date and cleaned place in any feed, with each feed's total and increment.

    Places are deduplicated by keeping the first line. Increments are relative to the previous
    non-null total, so a place's increments sum to its last total. The feeds are combined in one
    aggregation instead of a chain of outer joins.
    """
    calendar = common_calendar(*feeds)
    feed_dates = {day for feed in feeds for day in feed.dates}
    day_offsets = [offset for offset, day in enumerate(calendar) if day in feed_dates]
    feed_names = [feed.name for feed in feeds]
    series = clean_places(
        reduce(DataFrame.union, [feed.daily(calendar) for feed in feeds])
    )
    places = series.groupBy(*PLACE_COLUMNS, "first_date").agg(
        *[
            expr(f"min_by(totals, line_id) FILTER (WHERE feed = '{n}') AS {n}")
            for n in feed_names
        ]
    )
    return (
        places.withColumns(
            {f"{name}_so_far": carried_forward(name) for name in feed_names}
        )
        .withColumn("day_no", explode(typed_literal(day_offsets, "array<int>")))
        .selectExpr(
            *PLACE_COLUMNS,
            "date_add(first_date, day_no) AS report_date",
            *[f"get({name}, day_no) AS {name}_total" for name in feed_names],
            *[
                f"get({n}, day_no) - nvl(get({n}_so_far, day_no - 1), 0) AS {n}"
                for n in feed_names
            ],
        )
    )

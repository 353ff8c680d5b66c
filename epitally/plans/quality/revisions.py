"""Measure how long totals continue to be revised after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    least,
    nvl,
    sequence,
    try_divide,
    when,
)

from epitally.operators.joins import aggregate_by
from epitally.session import materialize
from epitally.sources.reports import ENTRY_KEY, read_reports, filter_valid_reports


def revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revision metrics by feed and number of days since first publication."""
    return profile_revisions(read_reports(spark, data_dir))


def profile_revisions(reports: DataFrame) -> DataFrame:
    """Compare each entry's end-of-day value with its final total, by age in days.

    An entry contributes only to ages it reached by the last publication date. Each value is valid
    until the next day with reports, and these intervals are aggregated before exploding into ages.
    """
    valid_reports = filter_valid_reports(reports).withColumn(
        "day", expr("CAST(published_at AS DATE)")
    )
    report_struct = "struct(published_at, report_id, total)"
    daily_aggs = (
        f"min({report_struct}).total AS opening",
        f"max({report_struct}).total AS value",
    )
    daily_values = aggregate_by(valid_reports, [*ENTRY_KEY, "day"], *daily_aggs)
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy("day")
    unbounded_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    entry_history = daily_values.withColumns(
        {
            "first_day": first("day").over(unbounded_window),
            "next_day": lead("day").over(entry_window),
            "before": nvl(lag("value").over(entry_window), "opening"),
            "final": last("value").over(unbounded_window),
        }
    )
    metrics = {
        "entries": "count(*)",
        "revised_entries": "count_if(value != before)",
        "pending_entries": "count_if(value != final)",
        "net_pending": "sum(final - value)",
        "abs_pending": "sum(abs(final - value))",
        "final_size": "sum(abs(final))",
    }
    intervals = materialize(
        entry_history.groupBy("feed", "first_day", "day", "next_day").agg(
            *[expr(f"{agg_expr} AS {name}") for name, agg_expr in metrics.items()]
        )
    )
    end_date = nvl(date_sub("next_day", 1), intervals.select(F.max("day")).scalar())
    start_age = datediff("day", "first_day")
    max_age = F.max(start_age).over(Window.partitionBy("feed"))
    return (
        intervals.withColumn(
            "last_age", least(datediff(end_date, "first_day"), max_age)
        )
        .withColumn("age_days", explode(sequence(start_age, "last_age")))
        .withColumn(
            "revised_entries",
            when(start_age == col("age_days"), col("revised_entries")).otherwise(0),
        )
        .groupBy("feed", "age_days")
        .agg(*[F.sum(name).alias(name) for name in metrics])
        .withColumn("pending_share", try_divide("abs_pending", "final_size"))
        .drop("final_size")
    )

"""Repair missing values, decreasing totals, backlogs and missing dates within each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, expr, inline, lead, nvl

from epitally.functions.places import PLACE_COLUMNS
from epitally.functions.series import (
    carried_forward,
    despiked,
    never_falling,
    rises,
    runs_and_gaps,
    spans_between,
    correct_trailing_outlier,
)
from epitally.operators.reshape import computed_once, unpack
from epitally.sources.feeds import with_report_date, days, read_series
from epitally.sources.reports import (
    SERIES_KEY,
    get_latest_reports,
    read_reports,
    filter_valid_reports,
)
from epitally.sources.tables import FEEDS


def fill_missing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps in all series so that differencing does not double-count totals."""
    return fill_gaps(read_series(spark, data_dir, *FEEDS))


def fill_gaps(series: DataFrame) -> DataFrame:
    """Linearly interpolate interior gaps and forward-fill trailing gaps; leading gaps stay null."""
    cells = series.select("*", inline(runs_and_gaps())).selectExpr(
        "*",
        "get(totals, since - 1) AS before",
        "get(totals, until) AS after",
        "explode(sequence(since, until - 1)) AS day_no",
    )
    interpolated_total = (
        "before + (after - before) * (day_no - since + 1) / (until - since + 1)"
    )
    return with_report_date(cells, "day_no").selectExpr(
        "feed",
        "line_id",
        "report_date",
        f"coalesce(totals[day_no], {interpolated_total}, before) AS filled_total",
        """CASE WHEN totals[day_no] IS NOT NULL THEN 'reported'
                WHEN before IS NULL THEN 'unknown'
                WHEN after IS NULL THEN 'carried'
                ELSE 'interpolated' END AS fill_kind""",
    )


def repair_falling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply downward corrections retroactively so that daily cases are never negative."""
    return enforce_monotonic_totals(read_series(spark, data_dir, "confirmed"))


def enforce_monotonic_totals(series: DataFrame) -> DataFrame:
    """Return daily rows with non-decreasing totals and new cases that sum to the latest total."""
    repaired = computed_once(series, "repaired", never_falling())
    repaired = computed_once(repaired, "so_far", carried_forward("repaired"))
    return days(repaired).selectExpr(
        "line_id",
        "report_date",
        "total",
        "get(repaired, day_no) AS repaired_total",
        "get(repaired, day_no) - nvl(get(so_far, day_no - 1), 0) AS new_cases",
    )


def clean_series(series: DataFrame) -> DataFrame:
    """Fill gaps and correct outliers and decreases. Backfill leading gaps with the first total."""
    return (
        computed_once(series, "totals", carried_forward())
        .transform(computed_once, "totals", despiked())
        .transform(computed_once, "totals", correct_trailing_outlier())
        .transform(computed_once, "totals", never_falling())
        .transform(computed_once, "lowest", "array_min(totals)")
        .transform(
            computed_once, "totals", "transform(totals, total -> nvl(total, lowest))"
        )
        .drop("lowest")
    )


def spread_backlogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redistribute backlogs from weekends and reporting pauses over the days with no change."""
    return redistribute_backlogs(read_series(spark, data_dir, "confirmed"))


def redistribute_backlogs(series: DataFrame) -> DataFrame:
    """Split each positive increment evenly over its day and the run of zeros directly before it."""
    # Each span starts with a run of zero increments and extends to the next such run.
    spans = spans_between("rises", "value = 0 AND get(rises, i - 1) IS DISTINCT FROM 0")
    cells = (
        computed_once(series, "rises", rises())
        .select("*", inline(spans))
        .transform(computed_once, "span", "slice(rises, since + 1, until - since)")
        .transform(computed_once, "zeros", "size(span) - size(array_remove(span, 0D))")
        .transform(unpack, "span", "i", "rise")
        .withColumn("in_backlog", expr("i <= zeros AND get(span, zeros) > 0"))
    )
    return with_report_date(cells, "since + i").selectExpr(
        "line_id",
        "report_date",
        "rise",
        "IF(in_backlog, zeros + 1, 1) AS span_days",
        "IF(in_backlog, span[zeros] / (zeros + 1), rise) AS spread_rise",
    )


def fill_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rows for every reporting place, forward-filling totals over missing dates."""
    return forward_fill_reports(read_reports(spark, data_dir))


def forward_fill_reports(reports: DataFrame) -> DataFrame:
    """Forward-fill each current report until the next in its series, or the overall last date."""
    end_date = filter_valid_reports(reports).select(F.max("report_date")).scalar()
    next_date = lead("report_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("report_date")
    )
    fill_end_date = nvl(date_sub(next_date, 1), end_date)
    return (
        get_latest_reports(reports)
        .withColumn("held_until", fill_end_date)
        .selectExpr(
            "*", "explode(sequence(0, datediff(held_until, report_date))) AS age_days"
        )
        .selectExpr(
            "feed",
            *PLACE_COLUMNS,
            "date_add(report_date, age_days) AS report_date",
            "report_date AS source_date",
            "total",
            "age_days",
        )
    )

"""Detect decreases, stale runs and spikes in each series. Rows are processed independently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from epitally.functions.series import carried_forward, rises, spans_between
from epitally.operators.reshape import computed_once, unpack
from epitally.sources.feeds import days, read_series
from epitally.sources.tables import FEEDS


def downward_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in cumulative totals, which cause negative daily counts."""
    return find_decreases(read_series(spark, data_dir, *FEEDS))


def find_decreases(series: DataFrame) -> DataFrame:
    """Return totals below the previous non-null total, with the date that level was regained."""
    decreases = (
        days(computed_once(series, "so_far", carried_forward()))
        .withColumn("previous_total", expr("get(so_far, day_no - 1)"))
        .filter("total < previous_total")
    )
    previous_index = "array_max(transform(totals, (x, i) -> IF(i < day_no AND x IS NOT NULL, i, NULL)))"
    regained_index = """
        array_min(transform(totals, (x, i) -> IF(i > day_no AND x >= previous_total, i, NULL)))
    """
    return decreases.selectExpr(
        "feed",
        "line_id",
        "report_date",
        "total",
        f"date_add(first_date, {previous_index}) AS previous_date",
        "previous_total",
        "previous_total - total AS fall",
        f"date_add(first_date, {regained_index}) AS regained_date",
    )


def stalled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than a week in which a confirmed total was missing or unchanged."""
    return find_stale_runs(read_series(spark, data_dir, "confirmed"))


def find_stale_runs(series: DataFrame, min_days: int = 8) -> DataFrame:
    """Return maximal runs of null or constant positive totals lasting at least ``min_days``."""
    runs = spans_between("totals", "value IS DISTINCT FROM get(totals, i - 1)")
    return (
        series.select("*", inline(runs))
        .withColumn("total", expr("get(totals, since)"))
        .filter(f"until - since >= {min_days} AND (total IS NULL OR total > 0)")
        .selectExpr(
            "line_id",
            "date_add(first_date, since) AS first_date",
            "date_add(first_date, until - 1) AS last_date",
            "until - since AS run_days",
            "IF(total IS NULL, 'missing', 'flat') AS stall_kind",
            "total",
            "until = size(totals) AS is_open",
        )
    )


def spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local outliers in daily case counts, such as data entry errors."""
    return find_spikes(read_series(spark, data_dir, "confirmed"))


def find_spikes(
    series: DataFrame, radius_days: int = 7, threshold: float = 10.0
) -> DataFrame:
    """Return daily increments more than ``threshold`` MADs from the centred rolling median.

    The median absolute deviation (MAD) has a lower bound of 1. More than half of the days in
    the window must have a non-null increment.
    """
    cells = unpack(series.withColumn("rises", rises()), "rises", value="rise")
    window_start = f"greatest(day_no - {radius_days}, 0)"
    window_expr = (
        f"slice(rises, {window_start} + 1, day_no + {radius_days + 1} - {window_start})"
    )
    # An increment this close to all its neighbours is not an outlier, so most rows skip the medians.
    is_candidate = (
        f"greatest(rise - array_min(around), array_max(around) - rise) > {threshold}"
    )
    return (
        cells.transform(computed_once, "around", window_expr)
        .filter(is_candidate)
        .transform(computed_once, "known", "sort_array(array_compact(around))")
        .filter(f"size(known) > {radius_days}")
        .withColumn("local_median", _median("known"))
        .filter(f"abs(rise - local_median) > {threshold}")
        .transform(
            computed_once,
            "gaps",
            "sort_array(transform(known, x -> abs(x - local_median)))",
        )
        .withColumn("local_spread", _median("gaps"))
        .selectExpr(
            "line_id",
            "date_add(first_date, day_no) AS report_date",
            "rise",
            "local_median",
            "local_spread",
            "(rise - local_median) / greatest(local_spread, 1) AS score",
        )
        .filter(f"abs(score) > {threshold}")
    )


def _median(sorted_col: str) -> Column:
    size = f"size({sorted_col})"
    return expr(
        f"(get({sorted_col}, int(({size} - 1) / 2)) + get({sorted_col}, int({size} / 2))) / 2"
    )

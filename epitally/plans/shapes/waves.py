"""Segmentation of each location's daily cases into epidemic waves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.operators.reshape import computed_once
from epitally.plans.repair.totals import clean_series
from epitally.sources.feeds import read_series

# Average daily cases over two full weeks to remove day-of-week seasonality.
SMOOTHING_DAYS = 14


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, peak, end and size of each location's waves of confirmed cases."""
    return find_waves(read_series(spark, data_dir, "confirmed"))


def find_waves(
    series: DataFrame, peak_ratio: float = 2.0, min_daily_cases: float = 1.0
) -> DataFrame:
    """Return one row per series and wave, with waves numbered from 1.

    A trough separates two waves if the moving average of daily cases on both sides reaches
    ``peak_ratio`` times the trough value and exceeds it by at least ``min_daily_cases``. A wave
    spans its first to last day with cases and peaks on the day with the highest average. Waves
    never overlap, and their cases sum to the series' growth after data entry errors and recounts
    are removed. The last wave is flagged ``is_ongoing`` unless the final average is at most its
    peak divided by ``peak_ratio``.
    """
    waves = (
        computed_once(
            _smooth_series(series), "cuts", _find_troughs(peak_ratio, min_daily_cases)
        )
        .selectExpr("*", "posexplode(concat(array(0), cuts)) AS (wave, since)")
        .selectExpr(
            "*",
            "clean[since] AS opening",
            "clean[nvl(get(cuts, wave), last)] AS closing",
        )
        .filter("closing > opening")
        .selectExpr(
            "*",
            "size(filter(clean, total -> total <= opening)) AS start",
            "int(array_position(clean, closing)) - 1 AS finish",
        )
        .selectExpr("*", "slice(average, start + 1, finish - start + 1) AS course")
    )
    return waves.selectExpr(
        "line_id",
        "wave + 1 AS wave_no",
        "date_add(first_date, start) AS start_date",
        "date_add(start_date, int(array_position(course, array_max(course))) - 1) AS peak_date",
        "date_add(first_date, finish) AS end_date",
        "array_max(course) AS peak_daily_cases",
        "closing - opening AS wave_cases",
        f"wave = size(cuts) AND average[last] * {peak_ratio}D > peak_daily_cases AS is_ongoing",
    )


def _smooth_series(series: DataFrame) -> DataFrame:
    """Add ``clean`` totals without gaps, spikes or decreases, and ``average`` daily growth."""
    half_window = SMOOTHING_DAYS // 2
    start = f"greatest(i - {half_window}, 0)"
    end = f"least(i + {half_window}, last)"
    moving_average = f"try_divide(clean[{end}] - clean[{start}], {end} - {start})"
    cleaned = clean_series(series).selectExpr(
        "*", "totals AS clean", "size(totals) - 1 AS last"
    )
    return computed_once(
        cleaned, "average", f"transform(clean, (total, i) -> {moving_average})"
    )


def _find_troughs(peak_ratio: float, min_daily_cases: float) -> Column:
    """Find trough day indices in one pass, tracking the running peak and the minimum after it."""
    threshold = f"greatest(s.low * {peak_ratio}D, s.low + {min_daily_cases}D)"

    def build_state(peak: str, trough: str, trough_day: str, boundaries: str) -> str:
        fields = f"'peak', {peak}, 'low', {trough}, 'low_day', {trough_day}, 'cuts', {boundaries}"
        return f"named_struct({fields})"

    current = "average[day]"
    return expr(f"""
        aggregate(sequence(0, last), {build_state("0D", "0D", "0", "array_repeat(0, 0)")}, (s, day) ->
            CASE WHEN least({current}, s.peak) >= {threshold}
                     THEN {build_state(current, current, "day", "array_append(s.cuts, s.low_day)")}
                 WHEN {current} > s.peak THEN {build_state(current, current, "day", "s.cuts")}
                 WHEN {current} < s.low THEN {build_state("s.peak", current, "day", "s.cuts")}
                 ELSE s END,
            s -> s.cuts)
        """)

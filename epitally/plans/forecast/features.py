"""Feature engineering for the trained models, per series and forecast origin.

Every date is a forecast origin. Features use only data up to their origin. Later totals appear only
in ``future``, which is reserved for labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from epitally.functions.places import clean_country
from epitally.functions.series import (
    MAX_PLAUSIBLE_JUMP,
    carried_forward,
    despiked,
    increase_over_days,
)
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import hint_sort_merge_join, null_safe_join
from epitally.operators.reshape import computed_once
from epitally.plans.forecast.baselines import HORIZON_DAYS
from epitally.session import materialize
from epitally.sources.tables import create_small_df

# Pseudocount added to both sides of a ratio so that small counts do not look like steep growth.
PRIOR_CASES = 3
# Days of history required to compute the features.
LOOKBACK_DAYS = 21

_TRENDS = ("growth", "growth_before", "recent_growth")
FEATURES = (
    *_TRENDS,
    *(f"{trend} * reliability" for trend in _TRENDS),
    *(f"country_{trend}" for trend in _TRENDS),
    "lumpiness",
    "lumpiness_before",
    "log1p(week)",
    f"ln((week + {PRIOR_CASES}) / (greatest(level, 0) + {PRIOR_CASES}))",
    *(f"double(weekday(origin_date) = {weekday})" for weekday in range(6)),
)

# Two-week case count at which a series' own trend has a reliability of 0.5.
_HALF_RELIABLE_CASES = 50
# Weekly log growth beyond this limit is more often a reporting error than a real trend.
_TREND_LIMIT = 0.6
_PRIOR_WEIGHT = 1e-3


def build_origin_features(series: DataFrame) -> DataFrame:
    """Return one row per series and origin, with the columns referenced by :data:`FEATURES`.

    ``age`` is the number of days from the origin to the last date. ``level`` and ``week`` are
    ``origin_total`` and ``week_cases`` with gaps forward-filled and one-day spikes removed.

    Data is shuffled and materialized only at one row per series, joined with its country's trends.
    The exploded per-origin data is many times larger, so it is recomputed on every use.
    """
    smoothed = materialize(_smooth_series(series))
    joined = null_safe_join(
        smoothed, hint_sort_merge_join(_compute_country_trends(smoothed)), ["country"]
    )
    rebalanced = materialize(
        rebalance_before_explode(joined, "line_id", "country", "feed")
    )
    return _compute_origin_signals(
        rebalanced, *(f"{trend}_by_age[age] AS country_{trend}" for trend in _TRENDS)
    )


def log_ratio(numerator: str, denominator: str, limit: float) -> str:
    """Return SQL for the smoothed log ratio of two case counts, clipped to ``[-limit, limit]``."""
    ratio_sql = f"ln(({numerator} + {PRIOR_CASES}) / ({denominator} + {PRIOR_CASES}))"
    return f"least(greatest({ratio_sql}, -{limit}D), {limit}D)"


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble SQL expressions into an MLlib vector column."""
    return array_to_vector(expr(f"array({', '.join(features)})"))


def build_training_set(
    examples: DataFrame, features: Sequence[str], prior: Sequence[float]
) -> DataFrame:
    """Select ``features``, ``label`` and ``weight``, adding a pseudo-example per ``prior`` label.

    The pseudo-examples have a small weight, so they matter only when there is too little history to
    train on.
    """
    prior_rows = [([0.0] * len(features), label, _PRIOR_WEIGHT) for label in prior]
    prior_examples = create_small_df(
        examples.sparkSession,
        prior_rows,
        "x array<double>, label double, weight double",
    )
    return examples.select(
        feature_vector(features).alias("features"), "label", "weight"
    ).union(prior_examples.select(array_to_vector("x"), "label", "weight"))


def _smooth_series(series: DataFrame) -> DataFrame:
    return (
        series.select(
            "feed", "line_id", clean_country().alias("country"), "first_date", "totals"
        )
        .transform(computed_once, "carried", carried_forward())
        .transform(computed_once, "smooth", despiked("carried"))
    )


def _compute_country_trends(lines: DataFrame) -> DataFrame:
    """Return one row per country, with each trend's weighted mean as an array indexed by ``age``."""
    weighted_means = [
        expr(f"sum(trend_weight * {trend}) / (sum(trend_weight) + 1) AS {trend}")
        for trend in _TRENDS
    ]
    return (
        _compute_origin_signals(lines)
        .groupBy("country", "age")
        .agg(*weighted_means)
        .groupBy("country")
        .agg(sort_array(collect_list(struct("age", *_TRENDS))).alias("means"))
        .selectExpr(
            "country", *(f"means.{trend} AS {trend}_by_age" for trend in _TRENDS)
        )
    )


def _compute_origin_signals(lines: DataFrame, *extra_columns: str) -> DataFrame:
    # Spike detection needs the next day's total, so clip the origin's total to a range instead.
    max_level_sql = f"{_total(1)} + {_cases_between(1, 8)} + {MAX_PLAUSIBLE_JUMP}"
    return (
        lines.selectExpr("*", "explode(sequence(0, size(totals) - 1)) AS origin")
        .withColumn("week_cases", increase_over_days(7, "origin"))
        .selectExpr(
            "feed",
            "line_id",
            "country",
            "size(totals) - 1 - origin AS age",
            f"origin >= {LOOKBACK_DAYS} AS has_history",
            "date_add(first_date, origin) AS origin_date",
            "totals[origin] AS origin_total",
            "week_cases",
            f"slice(totals, origin + 2, {HORIZON_DAYS}) AS future",
            f"least(greatest(carried[origin], {_total(1)}), {max_level_sql}) AS level",
            f"{_cases_between(0, 7)} AS week",
            f"{_cases_between(7, 14)} AS week_before",
            f"{log_ratio('week', 'week_before', _TREND_LIMIT)} AS growth",
            f"{log_ratio('week_before', _cases_between(14, 21), _TREND_LIMIT)} AS growth_before",
            f"{log_ratio(_cases_between(0, 3), _cases_between(7, 10), _TREND_LIMIT)} AS recent_growth",
            f"{_peak_day_share('week', 0)} AS lumpiness",
            f"{_peak_day_share('week_before', 7)} AS lumpiness_before",
            f"(week + week_before) / (week + week_before + {_HALF_RELIABLE_CASES}) AS reliability",
            "sqrt(least(week, week_before)) AS trend_weight",
            *extra_columns,
        )
    )


def _total(lag_days: int) -> str:
    return (
        f"nvl(get(smooth, greatest(origin - {lag_days}, 0)), 0)"
        if lag_days
        else "level"
    )


def _cases_between(end_lag_days: int, start_lag_days: int) -> str:
    return f"greatest({_total(end_lag_days)} - {_total(start_lag_days)}, 0)"


def _peak_day_share(week_column: str, lag_days: int) -> str:
    """Return SQL for the peak day's share of weekly cases, which is high after a backlog report."""
    daily_cases_sql = ", ".join(
        _cases_between(day, day + 1) for day in range(lag_days, lag_days + 7)
    )
    return f"least(greatest({daily_cases_sql}), {week_column}) / ({week_column} + {MAX_PLAUSIBLE_JUMP})"

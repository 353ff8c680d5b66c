"""Baseline forecasts, computed independently for each series with no training step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.functions.places import clean_places
from epitally.functions.series import increase_over_days, rises
from epitally.operators.reshape import unpack
from epitally.session import work_folder
from epitally.sources.feeds import read_series
from epitally.sources.stored import publish
from epitally.sources.tables import FEEDS

HORIZON_DAYS = 14

# Exponential smoothing: the trend damping factor and the smoothing factor for each component.
DAMPING = 0.9
LEVEL_GAIN = 0.2
TREND_GAIN = 0.02
WEEKDAY_GAIN = 0.15

# The daily rate that each baseline method assumes, and the horizons at which it is scored.
BASELINE_RATES = {
    "last_day": "last_day",
    "week_mean": "last_week / 7",
    "week_trend": "(2 * last_week - week_before) / 7",
}
BACKTEST_HORIZONS = (1, 7, 14)

_EXPLODE_HORIZONS_SQL = f"explode(sequence(1, {HORIZON_DAYS})) AS horizon"
LAST_DATE_SQL = "date_add(first_date, size(totals) - 1) AS last_date"
_FORECAST_DATE_SQL = "date_add(last_date, horizon) AS forecast_date"


def forecast_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a two-week linear trend forecast of daily counts for each series."""
    forecasts = forecast_linear_trends(read_series(spark, data_dir, *FEEDS))
    return publish(forecasts, work_folder(spark, "linear-forecast"))


def forecast_linear_trends(
    series: DataFrame, fit_days: int = 28, min_points: int = 7
) -> DataFrame:
    """Extrapolate a least-squares fit of recent daily increases, with the last date as day 0."""
    regression_sums_sql = f"""
        aggregate(
            filter(
                transform(sequence({1 - fit_days}, 0), x -> named_struct(
                    'x', x,
                    'y', get(totals, size(totals) - 1 + x) - get(totals, size(totals) - 2 + x))),
                point -> point.y IS NOT NULL),
            named_struct('n', 0, 'x', 0D, 'y', 0D, 'xx', 0D, 'xy', 0D),
            (s, p) -> named_struct(
                'n', s.n + 1, 'x', s.x + p.x, 'y', s.y + p.y,
                'xx', s.xx + p.x * p.x, 'xy', s.xy + p.x * p.y))
    """
    return (
        series.selectExpr(
            "feed", "line_id", LAST_DATE_SQL, f"inline(array({regression_sums_sql}))"
        )
        .filter(f"n >= {min_points}")
        .selectExpr("*", _EXPLODE_HORIZONS_SQL)
        .selectExpr(
            "feed",
            "line_id",
            "horizon",
            _FORECAST_DATE_SQL,
            "n AS points_used",
            "(n * xy - x * y) / (n * xx - x * x) AS slope",
            "(y - slope * x) / n AS intercept",
            "greatest(intercept + slope * horizon, 0) AS forecast",
        )
    )


def forecast_seasonal_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a two-week exponential smoothing forecast of daily cases per location."""
    forecasts = smooth_and_forecast(read_series(spark, data_dir, "confirmed"))
    return publish(forecasts, work_folder(spark, "seasonal-forecast"))


def smooth_and_forecast(series: DataFrame) -> DataFrame:
    """Apply :func:`forecast_daily_increases` to each daily series."""
    return forecast_daily_increases(
        series.withColumn("rises", rises()).selectExpr("*", LAST_DATE_SQL), "line_id"
    )


def forecast_daily_increases(df: DataFrame, *key_columns: str) -> DataFrame:
    """Forecast the daily increases in ``rises`` beyond ``last_date``.

    Uses exponential smoothing with a damped trend and weekly seasonality. A null increase is
    treated as having zero forecast error.
    """
    # Rotate the seven weekday offsets so that index 0 always applies to the next day.
    expected_level_sql = f"s.level + {DAMPING}D * s.trend"
    error_sql = f"nvl(rise - ({expected_level_sql} + s.offsets[0]), 0)"
    state_sql = f"""
        aggregate(
            rises,
            named_struct('level', 0D, 'trend', 0D, 'offsets', array_repeat(0D, 7)),
            (s, rise) -> named_struct(
                'level', {expected_level_sql} + {LEVEL_GAIN}D * {error_sql},
                'trend', {DAMPING}D * s.trend + {TREND_GAIN}D * {error_sql},
                'offsets', array({", ".join(f"s.offsets[{i}]" for i in range(1, 7))},
                                 s.offsets[0] + {WEEKDAY_GAIN}D * {error_sql})))
    """
    damped_horizon_sql = (
        f"{DAMPING}D * (1 - pow({DAMPING}D, horizon)) / (1 - {DAMPING}D)"
    )
    return (
        df.selectExpr(*key_columns, "last_date", f"inline(array({state_sql}))")
        .selectExpr("*", _EXPLODE_HORIZONS_SQL)
        .selectExpr(
            *key_columns,
            "horizon",
            _FORECAST_DATE_SQL,
            f"greatest(level + trend * {damped_horizon_sql} + offsets[(horizon - 1) % 7], 0) AS forecast",
        )
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three baseline methods from every past date, per country and horizon."""
    return score_baselines(read_series(spark, data_dir, "confirmed"))


def score_baselines(series: DataFrame) -> DataFrame:
    """Compute each method's mean absolute and relative error over origins with enough data."""
    lag_features = {
        "last_day": increase_over_days(1),
        "last_week": increase_over_days(7),
        "week_before": increase_over_days(7, "day_no - 7"),
    }
    trials = (
        unpack(clean_places(series))
        .withColumns(lag_features)
        .dropna(subset=list(lag_features))
        .selectExpr("*", f"explode(array{BACKTEST_HORIZONS}) AS horizon")
        .withColumn("actual", expr("get(totals, day_no + horizon) - total"))
        .filter("actual IS NOT NULL")
    )
    error_totals = trials.groupBy("country", "horizon").agg(
        expr("count(*) AS trials"),
        expr("sum(abs(actual)) AS actual"),
        *[
            expr(f"sum(abs(greatest(horizon * ({rate_sql}), 0) - actual)) AS {method}")
            for method, rate_sql in BASELINE_RATES.items()
        ],
    )
    id_columns = ["country", "horizon", "trials", "actual"]
    return error_totals.unpivot(
        id_columns, list(BASELINE_RATES), "method_name", "error"
    ).selectExpr(
        "country",
        "method_name",
        "horizon",
        "trials",
        "error / trials AS mean_abs_error",
        "try_divide(error, actual) AS relative_error",
    )

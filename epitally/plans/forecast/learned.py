"""Forecasts from global models trained across all series.

Each job trains two models on every origin and horizon: a holdout model that forecasts from the test
origin using only data available then, and a full model that forecasts from the last date. It
publishes ``forecasts`` and ``quality`` under its target directory. The latter holds the test
metrics and the path of the saved model.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from epitally.plans.dashboard.countries import build_country_series
from epitally.plans.forecast.baselines import HORIZON_DAYS
from epitally.plans.forecast.features import (
    FEATURES,
    build_origin_features,
    feature_vector,
    log_ratio,
    build_training_set,
)
from epitally.plans.forecast.growth import MODEL_SCHEMA, GrowthModel, fit_growth_models
from epitally.session import work_folder
from epitally.sources.feeds import read_series
from epitally.sources.stored import publish
from epitally.sources.tables import create_small_df

# A surge week has at least this many cases and at least this multiple of the previous week's.
SURGE_CASES = 20
SURGE_FACTOR = 1.5

_SURGE_THRESHOLD_SQL = f"greatest({SURGE_CASES}, {SURGE_FACTOR}D * week_cases)"
_SURGE_FEATURES = (
    *FEATURES,
    log_ratio(_SURGE_THRESHOLD_SQL, "week", limit=5),
    "double(week = 0)",
)
_REGULARIZATION = 1e-4

# Errors grow with the predicted increase: faster than Poisson noise, but slower than linearly.
_ERROR_SCALE_SQL = "pow(gain + 1, 0.75)"


def forecast_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each location's confirmed total two weeks ahead using one global model."""
    series = read_series(spark, data_dir, "confirmed")
    return forecast_series(series, work_folder(spark, "place-forecast"))


def forecast_series(series: DataFrame, target: str) -> DataFrame:
    """Forecast every series from the last date, and from two weeks earlier as a backtest."""
    origins = build_origin_features(series).filter("origin_total IS NOT NULL")
    models = fit_growth_models(origins, [HORIZON_DAYS, 0])
    forecasts = reduce(
        DataFrame.union, [_forecast(model, origins) for model in models]
    ).selectExpr(
        "origin_date",
        "line_id",
        "horizon",
        "date_add(origin_date, horizon) AS forecast_date",
        "origin_total",
        "actual_total",
        "greatest(level + gain, origin_total) AS forecast_total",
        "baseline_total",
    )
    return _publish_forecasts(forecasts, models, target)


def forecast_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's confirmed and death totals two weeks ahead, with 80% intervals."""
    series = read_series(spark, data_dir, "confirmed", "deaths")
    return forecast_country_totals(series, work_folder(spark, "country-forecast"))


def forecast_country_totals(
    series: DataFrame, target: str, coverage: float = 0.8
) -> DataFrame:
    """Forecast totals per feed and country, with prediction intervals based on past errors."""
    origins = build_origin_features(
        build_country_series(series).withColumn("line_id", lit(0))
    )
    models = fit_growth_models(origins, [HORIZON_DAYS, 0])
    forecasts_with_intervals = [
        _forecast(model, origins).join(
            broadcast(_compute_error_intervals(model, origins, coverage)),
            ["feed", "horizon"],
            "left",
        )
        for model in models
    ]
    forecasts = reduce(DataFrame.union, forecasts_with_intervals).selectExpr(
        "feed",
        "country",
        "origin_date",
        "horizon",
        "origin_total",
        "actual_total",
        "level + gain AS forecast_total",
        f"level + greatest(gain + least(band[0], 0) * {_ERROR_SCALE_SQL}, 0) AS lower_total",
        f"level + (gain + greatest(band[1], 0) * {_ERROR_SCALE_SQL}) AS upper_total",
        "baseline_total",
    )
    coverage_sql = (
        "avg(int(actual_total BETWEEN lower_total AND upper_total)) AS coverage"
    )
    return _publish_forecasts(forecasts, models, target, coverage_sql)


def surge_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a case surge next week for each location."""
    series = read_series(spark, data_dir, "confirmed")
    return warn_of_surges(series, work_folder(spark, "surge-warning"))


def warn_of_surges(series: DataFrame, target: str) -> DataFrame:
    """Score every series for surge risk on the last date, and a week earlier as a backtest."""
    origins = (
        build_origin_features(series)
        .filter("week_cases IS NOT NULL")
        .withColumn(
            "surged", expr(f"get(future, 6) - origin_total >= {_SURGE_THRESHOLD_SQL}")
        )
    )
    models = {age: _fit_surge_model(origins, age) for age in (7, 0)}
    with_features = origins.withColumn("features", feature_vector(_SURGE_FEATURES))
    predictions = [
        model.transform(with_features.filter(f"age = {age}"))
        for age, model in models.items()
    ]
    probability = vector_to_array("probability")[1].alias("surge_probability")
    warnings = publish(
        reduce(DataFrame.union, predictions).select(
            "origin_date", "line_id", "week_cases", "surged", probability
        ),
        f"{target}/forecasts",
    )
    models[0].save(model_path := _new_model_path(target))
    _publish_quality(_score_warnings(warnings), model_path, target)
    return warnings


def _fit_surge_model(origins: DataFrame, held_out_days: int) -> LogisticRegressionModel:
    training_origins = origins.filter(
        f"has_history AND age - 7 >= {held_out_days} AND surged IS NOT NULL"
    )
    examples = training_origins.selectExpr(
        "*", "double(surged) AS label", "1D AS weight"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARIZATION, maxIter=15
    )
    return estimator.fit(
        build_training_set(examples, _SURGE_FEATURES, prior=[0.0, 1.0])
    )


def _forecast(model: GrowthModel, origins: DataFrame) -> DataFrame:
    """Forecast from the last date of the model's training period."""
    return model.predict(origins.filter(f"age = {model.held_out_days}"))


def _compute_error_intervals(
    model: GrowthModel, origins: DataFrame, coverage: float
) -> DataFrame:
    """Return the central ``coverage`` interval of scaled in-sample errors per feed and horizon."""
    # Bin errors in steps of 0.001 on an asinh scale, so that bins widen with magnitude and
    # cardinality stays low enough for exact percentiles.
    binned_error_sql = f"sinh(rint(1000 * asinh((actual_total - level - gain) / {_ERROR_SCALE_SQL})) / 1000)"
    quantiles_sql = f"array({(1 - coverage) / 2}, {(1 + coverage) / 2})"
    return (
        model.predict(origins.filter("has_history"))
        .filter(f"age - horizon >= {model.held_out_days}")
        .groupBy("feed", "horizon", expr(f"{binned_error_sql} AS error"))
        .count()
        .groupBy("feed", "horizon")
        .agg(expr(f"percentile(error, {quantiles_sql}, count) AS band"))
    )


def _publish_forecasts(
    forecasts: DataFrame, models: list[GrowthModel], target: str, *extra_metrics: str
) -> DataFrame:
    published = publish(forecasts, f"{target}/forecasts")
    metrics = published.dropna(subset=["actual_total", "baseline_total"]).selectExpr(
        "count(*) AS test_rows",
        "avg(abs(forecast_total - actual_total)) AS mean_abs_error",
        "avg(abs(baseline_total - actual_total)) AS baseline_mean_abs_error",
        *extra_metrics,
    )
    weight_rows = [row for model in models for row in model.rows()]
    model_path = _new_model_path(target)
    create_small_df(forecasts.sparkSession, weight_rows, MODEL_SCHEMA).coalesce(
        1
    ).write.parquet(model_path)
    _publish_quality(metrics, model_path, target)
    return published.drop("baseline_total")


def _new_model_path(target: str) -> str:
    return f"{target}/models/{uuid.uuid4().hex}"


def _publish_quality(metrics: DataFrame, model_path: str, target: str) -> None:
    publish(metrics.withColumn("model_path", lit(model_path)), f"{target}/quality")


def _score_warnings(warnings: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test origin from a 1,000-bin histogram of predicted probabilities."""
    histogram = (
        warnings.filter("surged IS NOT NULL")
        .groupBy("origin_date", expr("floor(surge_probability * 1000) AS step"))
        .agg(
            expr("count_if(surged) AS surges"),
            expr("double(count_if(NOT surged)) AS calm"),
        )
    )
    cumulative_negatives = F.sum("calm").over(
        Window.partitionBy("origin_date").orderBy("step")
    )
    return (
        histogram.withColumn("outranked", cumulative_negatives - col("calm") / 2)
        .groupBy("origin_date")
        .agg(
            expr("bigint(sum(surges + calm)) AS test_rows"),
            expr("sum(surges) AS surges"),
            expr(
                "try_divide(sum(surges * outranked), sum(surges) * sum(calm)) AS roc_area"
            ),
        )
    )

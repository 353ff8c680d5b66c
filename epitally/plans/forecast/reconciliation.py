"""Hierarchical forecast reconciliation across locations, countries, regions and the world.

Each node gets a base forecast from its own daily increases. These are reconciled by weighted least
squares, with variances proportional to the base forecasts. On a tree this takes two passes and no
matrix operations. The bottom-up pass combines each node's forecast with the sum of its children's.
The top-down pass distributes the remaining difference among the children in proportion to their
variances. See Hyndman, Lee and Wang, "Fast Computation of Reconciled Forecasts for Hierarchical and
Grouped Time Series" (2016).
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, nvl

from epitally.functions.series import rises
from epitally.operators.joins import null_safe_join
from epitally.operators.reshape import unpack
from epitally.plans.forecast.baselines import LAST_DATE_SQL, forecast_daily_increases
from epitally.session import materialize, work_folder
from epitally.sources.feeds import read_series
from epitally.sources.stored import publish
from epitally.sources.tables import read_table

# Hierarchy levels from the root down. A node at depth n is keyed by the first n hierarchy columns.
LEVELS = ("world", "region", "country", "location")
_HIERARCHY_COLUMNS = ("world_region", "country", "line_id")
_TOLERANCE = 1e-6


def reconcile_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return reconciled two-week daily case forecasts for every hierarchy level."""
    series = read_series(spark, data_dir, "confirmed")
    forecasts = forecast_hierarchy(series, read_table(spark, data_dir, "country_names"))
    return publish_reconciled(
        reconcile(forecasts), work_folder(spark, "reconciled-forecast")
    )


def forecast_hierarchy(series: DataFrame, country_names: DataFrame) -> DataFrame:
    """Return each node's ``depth`` and exponential smoothing ``base_forecast`` per horizon."""
    locations = (
        series.withColumnRenamed("country", "spelling")
        .join(country_names, "spelling", "left")
        .withColumns({"country": nvl("country", "spelling"), "rises": rises()})
        .selectExpr(
            *_HIERARCHY_COLUMNS,
            LAST_DATE_SQL,
            "rises",
            f"{len(_HIERARCHY_COLUMNS)} AS depth",
        )
    )
    area_columns = _HIERARCHY_COLUMNS[:-1]
    day_columns = ("last_date", "day_no")
    total_increase = expr("sum(rise) AS rise")
    countries = (
        unpack(locations, "rises", value="rise")
        .groupBy(*area_columns, *day_columns)
        .agg(total_increase)
    )
    rollups = (
        countries.groupingSets(
            [[*area_columns[:n], *day_columns] for n in range(len(_HIERARCHY_COLUMNS))],
            *area_columns,
            *day_columns,
        )
        .agg(
            expr(f"{len(area_columns)} - bit_count(grouping_id()) AS depth"),
            total_increase,
        )
        .groupBy(*area_columns, "depth", "last_date")
        .agg(expr("sort_array(collect_list(struct(day_no, rise))).rise AS rises"))
    )
    nodes = locations.unionByName(rollups, allowMissingColumns=True)
    return forecast_daily_increases(
        nodes, "depth", *_HIERARCHY_COLUMNS
    ).withColumnRenamed("forecast", "base_forecast")


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add a reconciled ``forecast`` column in which each parent equals the sum of its children.

    A base forecast of 0 is left unchanged.
    """
    forecasts = materialize(forecasts)
    levels = [forecasts.filter(f"depth = {depth}") for depth in range(len(LEVELS))]
    levels[-1] = levels[-1].selectExpr(
        "*", "base_forecast AS mean", "base_forecast AS variance"
    )
    for depth in reversed(range(len(_HIERARCHY_COLUMNS))):
        join_keys = (*_HIERARCHY_COLUMNS[:depth], "horizon")
        child_totals = (
            levels[depth + 1]
            .groupBy(*join_keys)
            .agg(
                expr("sum(mean) AS mean_below"), expr("sum(variance) AS variance_below")
            )
        )
        child_weight_sql = (
            "nvl(try_divide(base_forecast, base_forecast + variance_below), 0)"
        )
        levels[depth] = materialize(
            null_safe_join(levels[depth], child_totals, join_keys).selectExpr(
                "*",
                f"{child_weight_sql} * (variance_below + mean_below) AS mean",
                f"{child_weight_sql} * variance_below AS variance",
            )
        )
    levels[0] = levels[0].withColumn("forecast", col("mean"))
    for depth in range(len(_HIERARCHY_COLUMNS)):
        join_keys = (*_HIERARCHY_COLUMNS[:depth], "horizon")
        adjustments = levels[depth].selectExpr(
            *join_keys,
            "nvl(try_divide(forecast - mean_below, variance_below), 0) AS shift",
        )
        children = null_safe_join(levels[depth + 1], adjustments, join_keys)
        levels[depth + 1] = children.withColumn(
            "forecast", expr("mean + variance * shift")
        )
    nodes = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), levels)
    return nodes.select(*forecasts.columns, "forecast")


def publish_reconciled(forecasts: DataFrame, target: str) -> DataFrame:
    """Validate and publish the forecasts, replacing ``depth`` with the level name.

    Raises ``ValueError`` if a parent's forecast does not match the sum of its children's.
    """
    forecasts = materialize(forecasts)
    parent_keys = [
        f"IF(depth > {i + 1}, {name}, NULL)"
        for i, name in enumerate(_HIERARCHY_COLUMNS)
    ]
    children = forecasts.filter("depth > 0")
    reconciliation_errors = (
        forecasts.filter(f"depth < {len(_HIERARCHY_COLUMNS)}")
        .select("depth", *_HIERARCHY_COLUMNS, "horizon", "forecast")
        .union(children.selectExpr("depth - 1", *parent_keys, "horizon", "-forecast"))
        .groupBy("depth", *_HIERARCHY_COLUMNS, "horizon")
        .agg(expr("abs(sum(forecast)) / (1 + sum(abs(forecast))) AS error"))
    )
    if mismatch := reconciliation_errors.filter(f"error > {_TOLERANCE}").first():
        raise ValueError(f"A forecast is not the sum of those below it: {mismatch}")
    with_level_names = forecasts.selectExpr(
        f"array{LEVELS}[depth] AS node_level", "*"
    ).drop("depth")
    return publish(with_level_names, target)

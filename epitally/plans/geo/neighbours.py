"""Spatial neighbourhood aggregates and outbreak clusters, regardless of country borders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from epitally.functions.series import latest_increase
from epitally.functions.sphere import (
    EARTH_RADIUS_KM,
    chord_km,
    great_circle_km,
    has_valid_coordinates,
    cartesian_coordinates,
)
from epitally.operators.components import with_component
from epitally.operators.joins import null_safe_join
from epitally.operators.proximity import Ball, link_nearby, summarize_nearby
from epitally.operators.reshape import computed_once
from epitally.session import materialize
from epitally.sources.feeds import read_series

_COORDINATE_COLUMNS = ("latitude", "longitude")
_AXES = ("x", "y", "z")


def neighbourhood_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last week's cases for each location and for its neighbours within 25 km."""
    return summarize_neighbourhoods(read_series(spark, data_dir, "confirmed"))


def summarize_neighbourhoods(series: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Return the neighbour count, recent neighbour cases and nearest neighbour per geocoded series.

    The radius search runs over distinct points, and each series is then subtracted from its
    point's aggregates. Series that share a point are each other's nearest neighbours.
    """
    weekly_cases = materialize(_get_last_week_cases(series))
    points = materialize(
        weekly_cases.groupBy(*_COORDINATE_COLUMNS)
        .agg(
            expr("min(line_id) AS site_id"),
            expr("count(*) AS series"),
            expr("nvl(sum(week_cases), 0) AS cases"),
        )
        .withColumns(cartesian_coordinates())
    )
    probes = points.withColumnRenamed("site_id", "probe_id").drop("series", "cases")
    search_ball = Ball(_AXES, chord_km(radius_km))
    neighbour_stats = summarize_nearby(
        probes, points, search_ball, ["series", "cases"], skip_own=True
    )
    nearest = points.selectExpr(
        "site_id AS nearest_id", "struct(latitude, longitude) AS nearest"
    )
    second_line_ids = (
        null_safe_join(weekly_cases, probes, _COORDINATE_COLUMNS)
        .filter("line_id != probe_id")
        .groupBy("probe_id")
        .agg(expr("min(line_id) AS second_id"))
    )
    summaries = (
        probes.join(neighbour_stats, "probe_id")
        .join(second_line_ids, "probe_id", "left")
        .join(nearest, "nearest_id", "left")
        .withColumn(
            "nearest_km", great_circle_km("nearest.latitude", "nearest.longitude")
        )
    )
    return null_safe_join(weekly_cases, summaries, _COORDINATE_COLUMNS).selectExpr(
        "line_id",
        "week_cases",
        "series - 1 AS neighbours",
        "cases - nvl(week_cases, 0) AS neighbour_cases",
        """CASE WHEN second_id IS NULL THEN nearest_id
                WHEN line_id = probe_id THEN second_id
                ELSE probe_id END AS nearest_line_id""",
        "IF(second_id IS NULL, nearest_km, 0) AS nearest_km",
    )


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring locations with high recent case counts into outbreak areas."""
    return cluster_outbreaks(read_series(spark, data_dir, "confirmed"))


def cluster_outbreaks(
    series: DataFrame, min_week_cases: float = 50, radius_km: float = 25.0
) -> DataFrame:
    """Group hotspots into connected components, linking those at most ``radius_km`` apart.

    A hotspot is a series with at least ``min_week_cases`` in the last week. All points in a grid
    cell with a side of half the radius are within range of each other, so the graph has one node
    per occupied cell and stays small regardless of the number of series.
    """
    search_ball = Ball(_AXES, chord_km(radius_km))
    cell_size = search_ball.radius / 2
    cells_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / cell_size) + 1
    cell_id_sql = " + ".join(
        f"floor({a} / {cell_size!r}D) * {cells_per_axis**i}L"
        for i, a in enumerate(_AXES)
    )
    hotspots = materialize(
        _get_last_week_cases(series)
        .filter(col("week_cases") >= min_week_cases)
        .withColumns(cartesian_coordinates())
        .withColumn("site_id", expr(cell_id_sql))
    )
    edges = link_nearby(
        materialize(hotspots.select("site_id", *_AXES).distinct()), search_ball
    )
    members = with_component(hotspots, "site_id", edges, "area")
    cluster_stats = members.groupBy("area").agg(
        expr("min(line_id) AS cluster_id"),
        expr("count(*) AS cluster_size"),
        expr("sum(week_cases) AS cluster_cases"),
    )
    return null_safe_join(members, cluster_stats, ["area"]).select(
        "line_id", "week_cases", "cluster_id", "cluster_size", "cluster_cases"
    )


def _get_last_week_cases(series: DataFrame) -> DataFrame:
    # Normalize longitude: points at the poles or on the antimeridian have several representations.
    longitude_sql = (
        "CASE WHEN abs(latitude) = 90 OR longitude = -180 THEN 180 ELSE longitude END"
    )
    geocoded = computed_once(
        series.filter(has_valid_coordinates()), "week_cases", latest_increase(7)
    )
    return geocoded.selectExpr(
        "line_id", "latitude", f"{longitude_sql} AS longitude", "week_cases"
    )

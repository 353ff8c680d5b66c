"""Stable ids and entity resolution for locations across downloads and feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from epitally.functions.places import (
    PLACE_COLUMNS,
    PLACE_SCHEMA,
    UNKNOWN_PROVINCE,
    clean_places,
)
from epitally.operators.components import with_component
from epitally.operators.joins import first_per_key, null_safe_join
from epitally.operators.ordering import with_position
from epitally.plans.history.arrivals import ProcessedDownloadLog
from epitally.session import materialize, work_folder
from epitally.sources.downloads import Downloads, read_downloads
from epitally.sources.stored import StoredTable

ID_REGISTRY_SCHEMA = f"stable_id bigint, {PLACE_SCHEMA}, first_snapshot_id bigint"


def stable_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each place a surrogate key that, unlike line position, is stable across downloads."""
    return assign_stable_ids(
        read_downloads(spark, data_dir), work_folder(spark, "place-ids")
    )


def assign_stable_ids(downloads: Downloads, target: str) -> DataFrame:
    """Update the id registry, then return every confirmed line with its place's id."""
    registry = register_places(downloads, target)
    usable = downloads.usable()
    lines = clean_places(usable.parse(usable.numbered_lines(["confirmed"])))
    return null_safe_join(lines, registry, PLACE_COLUMNS).select(
        "snapshot_id", "loc_id", "stable_id", *PLACE_COLUMNS, "first_snapshot_id"
    )


def register_places(downloads: Downloads, target: str) -> DataFrame:
    """Append new places from each unprocessed usable download to the registry, and return it.

    Ids continue from the registry's row count in order of first appearance, so existing ids never
    change. A download that arrives after a newer one is skipped with a warning.
    """
    registry = id_registry_table(downloads.spark, target)
    order_by = ["snapshot_id", "line_id"]
    for _, batch in ProcessedDownloadLog(
        downloads.usable(), f"{target}/arrivals"
    ).pending():
        existing = registry.read()
        places = clean_places(batch.parsed(["confirmed"])).select(
            *PLACE_COLUMNS, *order_by
        )
        new_places = null_safe_join(
            first_per_key(places, PLACE_COLUMNS, order_by),
            existing,
            PLACE_COLUMNS,
            "anti",
        )
        entries = with_position(new_places, "rank", order_by).selectExpr(
            f"{existing.count()} + rank AS stable_id",
            *PLACE_COLUMNS,
            "snapshot_id AS first_snapshot_id",
        )
        registry.append(entries, batch.ids[-1])
    return registry.read()


def id_registry_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table that maps places to their stable ids."""
    return StoredTable(spark, target, ID_REGISTRY_SCHEMA)


def place_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group variants of a location transitively across renames, coordinate changes and rounding."""
    return group_places(read_downloads(spark, data_dir).usable().parsed())


def group_places(lines: DataFrame) -> DataFrame:
    """Return one row per distinct cleaned place, with its connected component's id and size.

    Two places in the same country are linked if they share a known province or non-null
    coordinates other than (0, 0).
    """
    places = materialize(
        clean_places(lines)
        .groupBy(*PLACE_COLUMNS)
        .agg(expr("min(line_id) AS first_line_id"))
    )
    with_country = places.filter("country IS NOT NULL")
    with_province = with_country.filter(col("province_state") != UNKNOWN_PROVINCE)
    with_coordinates = with_country.filter("abs(latitude) + abs(longitude) > 0")
    edges = _build_star_edges(with_province, ["province_state", "country"]).union(
        _build_star_edges(with_coordinates, ["latitude", "longitude", "country"])
    )
    grouped = with_component(places, "first_line_id", edges, "group_id")
    group_sizes = grouped.groupBy("group_id").agg(expr("count(*) AS group_size"))
    return null_safe_join(grouped, group_sizes, ["group_id"])


def _build_star_edges(places: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Link each place to the first one with the same ``join_keys``, avoiding all-pairs edges."""
    hubs = places.groupBy(*join_keys).agg(expr("min(first_line_id) AS hub"))
    return null_safe_join(places, hubs, join_keys).select("first_line_id", "hub")

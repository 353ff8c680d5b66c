"""Resolve country names and match places that are inconsistent across feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.functions.places import PLACE_COLUMNS, clean_places, normalise_name
from epitally.operators.joins import null_safe_join
from epitally.operators.proximity import Square, summarize_nearby
from epitally.session import materialize, work_folder
from epitally.sources.feeds import Feed, read_feeds, read_lines
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS, read_table

UNKNOWN_SPELLINGS_SCHEMA = "raw_country string, row_count bigint"


def resolve_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every line to its canonical country name, and write out the unmatched spellings."""
    resolved = resolve_countries(
        read_lines(spark, data_dir, *FEEDS),
        read_table(spark, data_dir, "country_names"),
    )
    unmatched_table = StoredTable(
        spark, work_folder(spark, "unknown-spellings"), UNKNOWN_SPELLINGS_SCHEMA
    )
    unmatched_table.replace(unknown_spellings(resolved))
    return resolved


def resolve_countries(series: DataFrame, country_names: DataFrame) -> DataFrame:
    """Look up countries by exact spelling, falling back to a trimmed, case-insensitive match."""
    exact_lookup = country_names.selectExpr(
        "spelling", "struct(country, world_region) AS exact"
    )
    normalized_lookup = exact_lookup.groupBy(
        normalise_name("spelling").alias("loose_spelling")
    ).agg(expr("min_by(exact, spelling) AS loose"))
    lines = series.select(
        "feed",
        "line_id",
        expr("country AS spelling"),
        normalise_name("country").alias("loose_spelling"),
    )
    return (
        lines.join(exact_lookup, "spelling", "left")
        .transform(null_safe_join, normalized_lookup, ["loose_spelling"], "left")
        .selectExpr(
            "feed",
            "line_id",
            "spelling AS raw_country",
            "coalesce(exact.country, loose.country, spelling) AS country",
            "nvl(exact, loose).world_region AS world_region",
            """CASE WHEN exact IS NOT NULL THEN 'exact'
                    WHEN loose IS NOT NULL THEN 'loose'
                    ELSE 'none' END AS match_kind""",
        )
    )


def unknown_spellings(resolved: DataFrame) -> DataFrame:
    """Count the lines for each unmatched country spelling."""
    unmatched = resolved.filter("match_kind = 'none' AND raw_country IS NOT NULL")
    return unmatched.groupBy("raw_country").agg(expr("count(*) AS row_count"))


def match_recovered_loosely(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each location to its recovered line, tolerating coordinate rounding, case and padding."""
    return fuzzy_match_places(*read_feeds(spark, data_dir, ["confirmed", "recovered"]))


def fuzzy_match_places(
    confirmed: Feed, recovered: Feed, tolerance: float = 0.01
) -> DataFrame:
    """For each confirmed line, count the candidate recovered lines and select the nearest.

    Candidates have the same normalized names, and coordinates that each differ by at most
    ``tolerance`` degrees or are both null. Locations are deduplicated before the search.
    """
    blocking_key = ("loose_province", "loose_country", "has_latitude", "has_longitude")
    location_key = (*blocking_key, "y", "x")
    confirmed_places = _normalize_places(confirmed)
    recovered_places = _normalize_places(recovered)
    probes = materialize(
        confirmed_places.groupBy(*location_key).agg(expr("min(line_id) AS probe_id"))
    )
    sites = materialize(
        recovered_places.groupBy(*location_key).agg(
            expr("min(line_id) AS site_id"), expr("count(*) AS candidates")
        )
    )
    nearby = summarize_nearby(
        probes, sites, Square(("y", "x"), tolerance), ["candidates"], blocking_key
    )
    best_matches = probes.join(nearby, "probe_id").join(
        recovered_places.selectExpr("line_id AS nearest_id", "place AS other_place"),
        "nearest_id",
    )
    return null_safe_join(
        confirmed_places, best_matches, location_key, "left"
    ).selectExpr(
        "line_id AS confirmed_line_id",
        "nearest_id AS recovered_line_id",
        "nvl(candidates, 0) AS candidates",
        """CASE WHEN nearest_id IS NULL THEN 'none'
                WHEN place = other_place THEN 'exact'
                ELSE 'loose' END AS match_kind""",
    )


def _normalize_places(feed: Feed) -> DataFrame:
    name_cols = {
        "loose_province": normalise_name("province_state"),
        "loose_country": normalise_name("country"),
    }
    return (
        clean_places(feed.lines)
        .withColumns(name_cols)
        .selectExpr(
            "line_id",
            f"struct({', '.join(PLACE_COLUMNS)}) AS place",
            *name_cols,
            "latitude IS NOT NULL AS has_latitude",
            "longitude IS NOT NULL AS has_longitude",
            "nvl(latitude, 0) AS y",
            "nvl(longitude, 0) AS x",
        )
    )

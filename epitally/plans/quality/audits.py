"""Audit the errors introduced by the main job's joins and differencing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, nvl

from epitally.functions.places import PLACE_COLUMNS, clean_places, is_complete_place
from epitally.functions.series import last_known, runs_and_gaps
from epitally.operators.joins import hint_sort_merge_join, null_safe_join
from epitally.operators.ordering import with_position
from epitally.plans.panel.daily import panel_rows
from epitally.sources.feeds import Feed, read_feeds


def deaths_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines where the positional join matches another place's deaths or has no match."""
    return audit_alignment(*read_feeds(spark, data_dir, ["confirmed", "deaths"]))


def audit_alignment(confirmed: Feed, deaths: Feed) -> DataFrame:
    """Return one row per position where the feeds are misaligned, with the correct deaths line."""
    lines = _union_places(confirmed, deaths)
    place_struct = f"struct({', '.join(PLACE_COLUMNS)})"
    mismatches = (
        with_position(lines, "loc_id", ["line_id"], ["is_confirmed"])
        .groupBy("loc_id")
        .agg(
            expr("min(line_id) FILTER (WHERE is_confirmed) AS confirmed_line_id"),
            expr("min(line_id) FILTER (WHERE NOT is_confirmed) AS deaths_line_id"),
            expr(f"min({place_struct}) FILTER (WHERE is_confirmed) AS own"),
            expr(f"min({place_struct}) FILTER (WHERE NOT is_confirmed) AS other"),
        )
        .filter("own IS DISTINCT FROM other")
        .withColumn("shown", nvl("own", "other"))
        .select("loc_id", "confirmed_line_id", "deaths_line_id", "shown.*")
    )
    deaths_lookup = (
        lines.filter("NOT is_confirmed")
        .groupBy(*PLACE_COLUMNS)
        .agg(expr("min(line_id) AS first_line_id"))
    )
    return null_safe_join(mismatches, deaths_lookup, PLACE_COLUMNS, "left").selectExpr(
        "loc_id",
        """CASE WHEN confirmed_line_id IS NULL THEN 'no_confirmed_row'
                WHEN deaths_line_id IS NULL THEN 'no_deaths_row'
                ELSE 'other_place' END AS problem""",
        "confirmed_line_id",
        "deaths_line_id",
        *PLACE_COLUMNS,
        "IF(confirmed_line_id IS NULL, NULL, first_line_id) AS right_deaths_line_id",
    )


def recovered_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which places the join to the recovered feed leaves unmatched, drops or duplicates."""
    return audit_matches(*read_feeds(spark, data_dir, ["confirmed", "recovered"]))


def audit_matches(confirmed: Feed, recovered: Feed) -> DataFrame:
    """Return one row per cleaned place, with its line count in each feed and its match status."""
    return (
        _union_places(confirmed, recovered)
        .groupBy(*PLACE_COLUMNS)
        .agg(
            expr("count_if(is_confirmed) AS confirmed_rows"),
            expr("count_if(NOT is_confirmed) AS recovered_rows"),
        )
        .selectExpr(
            "*",
            """CASE WHEN confirmed_rows = 0 THEN 'dropped'
                    WHEN recovered_rows = 0 THEN 'unmatched'
                    WHEN recovered_rows > 1 THEN 'multiplied'
                    WHEN confirmed_rows > 1 THEN 'shared'
                    ELSE 'matched' END AS match_status""",
            "confirmed_rows * greatest(recovered_rows, 1) AS rows_per_date",
        )
    )


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each location's published daily cases with its source total; explain mismatches."""
    return reconcile_panel(*read_feeds(spark, data_dir))


def reconcile_panel(confirmed: Feed, deaths: Feed, recovered: Feed) -> DataFrame:
    """Sum the panel's actual rows per confirmed line and compare with the line's last total."""
    panel_totals = (
        panel_rows(confirmed, deaths, recovered)
        .groupBy("line_id", "loc_id")
        .agg(expr("sum(confirmed) AS panel_sum"))
    )
    source_totals = confirmed.lines.withColumns(
        {
            "last_total": last_known(),
            "is_complete": is_complete_place(),
            "runs": runs_and_gaps(),
        }
    ).selectExpr(
        "line_id",
        "last_total",
        """CASE WHEN NOT is_complete THEN 'null_key'
                WHEN exists(runs, run -> totals[run.since] IS NULL
                                         AND run.since > 0 AND run.until < size(totals)) THEN 'gap'
                ELSE 'none' END AS cause""",
    )
    return panel_totals.join(hint_sort_merge_join(source_totals), "line_id").selectExpr(
        "loc_id",
        "line_id",
        "panel_sum",
        "last_total",
        "panel_sum - last_total AS excess",
        "cause",
    )


def _union_places(confirmed: Feed, other: Feed) -> DataFrame:
    confirmed_places = confirmed.lines.selectExpr(
        "true AS is_confirmed", "line_id", *PLACE_COLUMNS
    )
    return clean_places(
        confirmed_places.union(
            other.lines.selectExpr("false", "line_id", *PLACE_COLUMNS)
        )
    )

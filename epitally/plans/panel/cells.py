"""Cell-level transformations of the wide feeds: unpivot, star schema and cross-feed joins."""

from __future__ import annotations

from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, lit, when

from epitally.functions.constants import typed_literal
from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA, clean_places
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import salted_left_join
from epitally.operators.ordering import with_position
from epitally.operators.reshape import rechunk_arrays, unpivot
from epitally.plans.panel.layout import COLUMN_MATCH_TYPE, ColumnMatch, match_columns
from epitally.session import work_folder
from epitally.sources.feeds import (
    ID_COLUMNS,
    Feed,
    column_label,
    read_feed,
    read_feeds,
    rename_place_columns,
)
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS, read_table


def unpivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the three wide tables to one row per cell, preserving nulls and column order."""

    def unpivot_feed(feed: str) -> DataFrame:
        wide = read_table(spark, data_dir, f"{feed}_wide")
        labels = [column_label(name) for name in wide.columns if name not in ID_COLUMNS]
        return rename_place_columns(unpivot(wide, ID_COLUMNS, labels)).selectExpr(
            f"'{feed}' AS feed",
            "line_id",
            "column_no",
            *PLACE_COLUMNS,
            "date_label",
            "total",
        )

    return reduce(DataFrame.union, map(unpivot_feed, FEEDS))


def location_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the confirmed feed as a star schema, and return the facts joined to their locations."""
    target = work_folder(spark, "star-schema")
    write_star_schema(read_feed(spark, data_dir, "confirmed"), target)
    locations, facts = star_tables(spark, target, "confirmed")
    return (
        facts.read()
        .join(locations.read(), "loc_id")
        .select("loc_id", "report_date", *PLACE_COLUMNS, "confirmed")
    )


def write_star_schema(feed: Feed, target: str) -> None:
    """Write a location dimension numbered in file order, and a fact table that references it."""
    numbered = with_position(feed.lines, "loc_id", ["line_id"])
    locations, facts = star_tables(numbered.sparkSession, target, feed.name)
    locations.replace(numbered)
    cells = replace(feed, lines=numbered).cells()
    facts.replace(cells.withColumnRenamed("total", feed.name))


def star_tables(
    spark: SparkSession, target: str, measure: str
) -> tuple[StoredTable, StoredTable]:
    """Return the location dimension and the fact table under ``target``."""
    return (
        StoredTable(spark, f"{target}/locations", f"loc_id bigint, {PLACE_SCHEMA}"),
        StoredTable(
            spark,
            f"{target}/facts",
            f"loc_id bigint, report_date date, {measure} double",
        ),
    )


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join confirmed and deaths cells by position, as the main job does."""
    return join_cells_by_position(*read_feeds(spark, data_dir, ["confirmed", "deaths"]))


def join_cells_by_position(left: Feed, right: Feed) -> DataFrame:
    """Join two feeds' cells by position, ignoring place and padding the shorter feed with nulls."""
    width = len(left.labels)
    combined = left.lines.selectExpr("true AS is_left", "line_id", "totals").union(
        right.lines.selectExpr("false", "line_id", "totals")
    )
    numbered = with_position(combined, "line_no", ["line_id"], ["is_left"])
    # Rechunking can move right-side cells to other rows, so tag each with its source line id.
    right_lines = (
        numbered.filter("NOT is_left")
        .withColumn("line_id", expr("array_repeat(line_id, size(totals))"))
        .selectExpr("line_no", "arrays_zip(line_id, totals) AS cells")
    )
    if len(right.labels) != width:
        right_lines = rechunk_arrays(right_lines, "line_no", "cells", lit(width))
    lines = numbered.filter("is_left").join(right_lines, "line_no", "full")
    cells = lines.selectExpr(
        "*", f"explode(sequence(0, IF(line_id IS NULL, size(cells), {width}) - 1)) AS i"
    ).selectExpr("*", f"line_no * {width} + i AS cell_no", "get(cells, i) AS other")
    return cells.select(
        "cell_no",
        *_cell_columns(left, "line_id", "get(totals, i)"),
        *_cell_columns(right, "other.line_id", "other.totals"),
    )


def null_safe_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join confirmed totals with recovered totals on place and date, using null-safe keys."""
    return join_cells_by_place(*read_feeds(spark, data_dir, ["confirmed", "recovered"]))


def join_cells_by_place(left: Feed, right: Feed) -> DataFrame:
    """Left join the cells of two feeds on cleaned place and date.

    An unmatched cell produces exactly one row, even if ``right`` has the place but not the date.
    """
    mappings = match_columns(left.dates, right.dates)
    left_lines = clean_places(left.lines)
    right_lines = clean_places(right.lines).selectExpr(
        *PLACE_COLUMNS, "line_id other_id", "totals other_totals"
    )

    def explode_cells(
        lines: DataFrame, selected: list[ColumnMatch], right_id: str, right_total: str
    ) -> DataFrame:
        columns = typed_literal(
            list(map(asdict, selected)), f"array<{COLUMN_MATCH_TYPE}>"
        )
        return lines.select("*", inline(columns)).selectExpr(
            f"line_id AS {left.name}_line_id",
            "report_date",
            f"{right_id} AS {right.name}_line_id",
            *PLACE_COLUMNS,
            f"totals[column_no] AS {left.name}",
            f"{right_total} AS {right.name}",
        )

    lines = rebalance_before_explode(
        salted_left_join(left_lines, right_lines, PLACE_COLUMNS, "other_id"),
        "line_id",
        "other_id",
    )
    cells = explode_cells(
        lines,
        [m for m in mappings if m.matches],
        "other_id",
        "get(other_totals, source)",
    )
    unmatched = [mapping for mapping in mappings if not mapping.matches]
    return (
        cells.union(explode_cells(left_lines, unmatched, "NULL", "NULL"))
        if unmatched
        else cells
    )


def _cell_columns(feed: Feed, line_id: str, total: str) -> list[Column]:
    day = typed_literal(feed.dates, "array<date>")[
        expr(f"int(cell_no % {len(feed.labels)})")
    ]
    return [
        expr(line_id).alias(f"{feed.name}_line_id"),
        when(expr(line_id).isNotNull(), day).alias(f"{feed.name}_date"),
        expr(total).alias(feed.name),
    ]

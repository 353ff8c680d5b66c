"""Parse and validate the headers of downloaded files as a DataFrame.

A feed gains one column per day, so an archive's total header size grows quadratically. Headers are
therefore validated on the executors. Each row has ``snapshot_id``, ``feed``, ``fetched_at``, the
column ``names`` (null if the download failed) and ``parts_agree`` (whether all parts of the file
have the same header).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_size,
    col,
    expr,
    lit,
    size,
    when,
)

from epitally.functions.csv_text import is_blank, split_fields
from epitally.functions.dates import LABEL_FORMATS, parse_date_label_sql
from epitally.functions.places import CSV_PLACE_COLUMNS
from epitally.operators.reshape import computed_once
from epitally.sources.tables import FEEDS

NO_HEADER = "no_header"


def unpivot_headers(downloads_df: DataFrame) -> DataFrame:
    """Unpivot header lines from one row per download to one row per file."""
    stack_args = ", ".join(f"'{feed}', {feed}_header" for feed in FEEDS)
    files_df = downloads_df.selectExpr(
        "snapshot_id",
        f"stack({len(FEEDS)}, {stack_args}) AS (feed, header)",
        "fetched_at",
    )
    names = when(~is_blank("header"), split_fields("header"))
    return files_df.withColumns({"names": names, "parts_agree": lit(True)}).drop(
        "header"
    )


def header_problem(names: Column, parts_agree: Column | bool = True) -> Column:
    """Return the first validation error for a file's column names, or null if they are valid."""
    place_columns = array_intersect(names, lit(list(CSV_PLACE_COLUMNS)))
    return (
        when(names.isNull(), NO_HEADER)
        .when(size(place_columns) < len(CSV_PLACE_COLUMNS), "missing_place_column")
        .when(size(array_distinct(names)) < size(names), "repeated_column")
        .when(~lit(parts_agree), "differing_parts")
        .when(size(names) == len(CSV_PLACE_COLUMNS), "no_value_column")
    )


def with_layout(headers_df: DataFrame) -> DataFrame:
    """Add each file's ``problem``, ``width`` and ``place_at`` (the place column indices).

    These are sufficient to parse the file's lines, and their size is independent of its width.
    """
    place_indices = [
        (array_position("names", name) - 1).cast("int") for name in CSV_PLACE_COLUMNS
    ]
    return headers_df.withColumns(
        {
            "problem": header_problem(col("names"), col("parts_agree")),
            "width": array_size("names"),
            "place_at": array(*place_indices),
        }
    )


def with_date_column_stats(headers_df: DataFrame) -> DataFrame:
    """Add the ``value_columns`` and ``undated_columns`` counts and the ``dates_consecutive`` flag.

    All three are null for a file without a header.
    """
    labels = F.filter("names", lambda name: ~name.isin(*CSV_PLACE_COLUMNS))
    dates_sql = f"array_compact(transform(labels, label -> {parse_date_label_sql('label', LABEL_FORMATS)}))"
    out_of_sequence_sql = "filter(days, (day, at) -> datediff(day, get(days, 0)) != at)"
    stats = {
        "value_columns": array_size("labels"),
        "undated_columns": array_size("labels") - array_size("days"),
        "dates_consecutive": expr(f"array_size({out_of_sequence_sql}) = 0"),
    }
    parsed_df = computed_once(
        headers_df.withColumn("labels", labels), "days", expr(dates_sql)
    )
    return parsed_df.withColumns(stats).drop("labels", "days")

"""Infer CSV column types from every field, without sampling.

Types widen in the order ``bigint`` < ``double`` < ``string``, and each column gets the narrowest
type that fits all its fields. A missing field requires at least ``double``. A column's *profile*
counts its fields by kind, so profiles can be merged in any order: across tasks, file splits or
downloads.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr, posexplode, posexplode_outer

from epitally.functions.csv_text import NULL_MARKERS, split_fields
from epitally.operators.reshape import computed_once, quoted

TYPES = ("bigint", "double", "string")
COUNT_COLUMNS = ("missing_fields", "integer_fields", "float_fields", "text_fields")

_INFERRED_TYPE_SQL = f"""
    CASE WHEN text_fields > 0 OR {" + ".join(COUNT_COLUMNS)} = 0 THEN 'string'
         WHEN float_fields + missing_fields > 0 THEN 'double'
         ELSE 'bigint' END AS column_type
"""


class NumberFormat(NamedTuple):
    """Regex patterns that match integer fields and numeric fields of any kind."""

    integer: str
    number: str


# The feeds use plain decimal notation, so anything else is a data quality issue worth reporting.
PLAIN_NUMBER_FORMAT = NumberFormat(r"-?[0-9]++", r"-?[0-9]++(?:\.[0-9]++)?")
# Other producers also write padding, plus signs, bare decimal points, exponents and infinities.
GENERAL_NUMBER_FORMAT = NumberFormat(
    r" *+[+-]?[0-9]++ *+",
    r"(?i) *+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf(?:inity)?) *+",
)


def profile_columns(
    lines: DataFrame,
    headers: DataFrame,
    keys: Sequence[str],
    number_format: NumberFormat = PLAIN_NUMBER_FORMAT,
) -> DataFrame:
    """Profile every column of every file in a single pass over the lines.

    ``keys`` identify a file. ``lines`` must contain the keys, ``line_id`` and ``line_text``, and
    ``headers`` the keys and ``names``. Each output row contains the keys, ``column_no``,
    ``column_name``, ``column_type``, the four counts, and the text field with the lowest line id,
    if any. Fields absent from short lines count as missing, and extra fields are ignored. Columns
    of a file with no data lines are typed as strings.
    """
    # Most fields are integers, so aggregate only the other fields and an end-of-line sentinel.
    fields = lines.select(
        *keys,
        "line_id",
        posexplode_outer(array_append(split_fields("line_text"), None)).alias(
            "at", "field"
        ),
    )
    field_counts = (
        fields.withColumn("kind", _classify_field(number_format))
        .filter("kind != 'integer'")
        .groupBy(*keys, col("at").alias("column_no"))
        .agg(
            *[
                expr(f"count_if(kind = '{kind}') AS {kind}s")
                for kind in ("end", "float", "text")
            ],
            expr("count_if(kind = 'missing') AS marks"),
            expr("min(struct(line_id, field)) FILTER (WHERE kind = 'text') AS first"),
        )
    )
    columns = headers.select(
        *keys, posexplode("names").alias("column_no", "column_name")
    )
    file_window = Window.partitionBy(*keys)
    line_counts = {
        "lines": F.sum("ends").over(file_window),
        "absent": F.sum("ends").over(file_window.orderBy("column_no")),
    }
    return (
        columns.join(field_counts, [*keys, "column_no"], "full")
        .fillna(0, ["ends", "floats", "texts", "marks"])
        .withColumns(line_counts)
        .filter("column_name IS NOT NULL")
        .selectExpr(
            "*",
            "marks + absent AS missing_fields",
            "lines - marks - absent - floats - texts AS integer_fields",
            "floats AS float_fields",
            "texts AS text_fields",
        )
        .selectExpr(
            *keys,
            "column_no",
            "column_name",
            _INFERRED_TYPE_SQL,
            *COUNT_COLUMNS,
            "first.field AS first_text",
            "first.line_id AS first_text_line_id",
        )
    )


def merge_profiles(
    profiles: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Merge profiles by ``keys`` as if their lines were read together, adding ``extra_aggs``."""
    sort_key = "struct(first_text_line_id, first_text)"
    merged = profiles.groupBy(*keys).agg(
        *[F.sum(count_col).alias(count_col) for count_col in COUNT_COLUMNS],
        expr(
            f"min_by(first_text, {sort_key}) FILTER (WHERE text_fields > 0) AS first_text"
        ),
        expr("min(first_text_line_id) AS first_text_line_id"),
        *map(expr, extra_aggs),
    )
    return merged.selectExpr(*keys, _INFERRED_TYPE_SQL, *merged.columns[len(keys) :])


def parse_typed_fields(
    lines: DataFrame, columns: Sequence[tuple[str, str]], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse one file's lines into the given (name, type) columns, with missing fields as null."""
    names = deduplicate_column_names([*keep_cols, *(name for name, _ in columns)])[
        len(keep_cols) :
    ]
    casts = [
        f"""CAST(IF(get(_fields, {i}) IN {NULL_MARKERS}, NULL, get(_fields, {i}))
                 AS {data_type}) AS {quoted(names[i])}"""
        for i, (_, data_type) in enumerate(columns)
    ]
    return computed_once(lines, "_fields", split_fields("line_text")).selectExpr(
        *keep_cols, *casts
    )


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Suffix duplicate column names with ``.1``, ``.2`` and so on, skipping names already in use.

    Names are compared case-insensitively, as in Spark. An empty name becomes
    ``Unnamed: <n>``.
    """
    names = [name or f"Unnamed: {i}" for i, name in enumerate(names)]
    existing_names = set(map(str.lower, names))
    suffixes = Counter()
    unique_names = []
    for name in names:
        stem = name.lower()
        while suffixes[stem] and f"{stem}.{suffixes[stem]}" in existing_names:
            suffixes[stem] += 1
        unique_names.append(f"{name}.{suffixes[stem]}" if suffixes[stem] else name)
        suffixes[stem] += 1
    return unique_names


def _classify_field(number_format: NumberFormat) -> Column:
    return expr(rf"""
        CASE WHEN field IS NULL THEN 'end'
             WHEN field RLIKE r'\A{number_format.integer}\z'
                  AND try_cast(field AS BIGINT) IS NOT NULL THEN 'integer'
             WHEN field IN {NULL_MARKERS} THEN 'missing'
             WHEN field RLIKE r'\A{number_format.number}\z' THEN 'float'
             ELSE 'text' END
        """)

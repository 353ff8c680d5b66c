"""Reshape wide tables with one column per day into array columns and long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr

from epitally.functions.constants import typed_literal


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def pack(
    wide_df: DataFrame, id_columns: Sequence[str], values: str = "totals"
) -> DataFrame:
    """Pack all columns except ``id_columns`` into an array, replacing NaN and ±inf with null."""
    elements = [
        quoted(name) if data_type == "double" else f"double({quoted(name)})"
        for name, data_type in wide_df.dtypes
        if name not in id_columns
    ]
    if not elements:
        raise ValueError("The table has no column besides its identifiers")
    quoted_ids = list(map(quoted, id_columns))
    # A finite range implies all elements are finite, and is much cheaper than a per-element lambda.
    return wide_df.selectExpr(
        *quoted_ids, f"array({', '.join(elements)}) AS {values}"
    ).selectExpr(
        *quoted_ids,
        f"""IF(array_max({values}) - array_min({values}) < double('inf'), {values},
               transform({values}, x -> IF(abs(x) < double('inf'), x, NULL))) AS {values}""",
    )


def computed_once(rows: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add an expensive Column or SQL expression, ensuring it is evaluated only once per row.

    Spark inlines a regular column's expression into the filters and lambdas that reference it,
    where it may run once per array element. Generator output is never inlined.
    """
    return rows.withColumn(
        name, explode(array(expr(value) if isinstance(value, str) else value))
    )


def unpack(
    rows: DataFrame,
    values: str = "totals",
    position: str = "day_no",
    value: str = "total",
) -> DataFrame:
    """Explode a non-empty array into rows with a zero-based position, keeping null elements.

    The array column is retained so that each row can look up other days without a window function.
    """
    # The outer variant stops Spark from re-evaluating the array to check that it is non-empty.
    return rows.selectExpr("*", f"posexplode_outer({values}) AS ({position}, {value})")


def unpivot(
    wide_df: DataFrame, id_columns: Sequence[str], labels: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot ``wide_df`` to long format, preserving null values and column order.

    All columns other than ``id_columns`` are value columns. The result contains ``id_columns``,
    ``column_no``, ``date_label`` (the column's name, or its entry in ``labels``) and ``total``.
    """
    long_df = unpack(pack(wide_df, id_columns, "_values"), "_values", "column_no")
    labels = labels or [name for name in wide_df.columns if name not in id_columns]
    label = typed_literal(labels, "array<string>")[col("column_no")]
    return long_df.select(
        *map(quoted, id_columns), "column_no", label.alias("date_label"), "total"
    )


def rechunk_arrays(
    rows: DataFrame,
    index_column: str,
    values: str,
    chunk_size: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Concatenate equal-length arrays and split them into arrays of ``chunk_size`` elements.

    ``index_column`` is each array's zero-based index in its group, in both input and output. Only
    the last chunk can be shorter. This aligns two tables element-wise by shuffling whole slices.
    """
    chunk_indices = (
        f"sequence(_start DIV _width, (_start + size({values}) - 1) DIV _width)"
    )
    slices = (
        rows.withColumns(
            {"_width": chunk_size, "_start": expr(f"{index_column} * size({values})")}
        )
        .selectExpr("*", f"explode({chunk_indices}) AS _to")
        .selectExpr(
            *group_by,
            values,
            "_start",
            f"_to AS {index_column}",
            "int(greatest(_to * _width - _start, 0)) AS _since",
            f"int(least((_to + 1) * _width - _start, size({values}))) AS _until",
        )
    )
    slice_expr = f"struct(_start, slice({values}, _since + 1, _until - _since) AS part)"
    return slices.groupBy(index_column, *group_by).agg(
        expr(f"flatten(sort_array(collect_list({slice_expr})).part) AS {values}")
    )

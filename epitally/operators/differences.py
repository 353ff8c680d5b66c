"""Differences between consecutive rows of a group, for long-format tables of running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, nvl

from epitally.operators.ordering import OrderedRows


def with_differences(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    """Add each measure's difference from the previous row in its group.

    ``measures`` maps output column names to measure columns. Duplicate rows count once. A row with
    a null in ``group_by`` belongs to no group, so its differences are null.
    """
    ordered = OrderedRows.by(df, order_by, within=group_by, distinct=True)
    return (
        ordered.with_previous(measures, group_by)
        .result()
        .withColumns(
            {
                name: _difference(measure, name, group_by)
                for name, measure in measures.items()
            }
        )
    )


def totals_to_increments(
    totals: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    index_col: str = "row_key",
) -> DataFrame:
    """Convert running totals to increments and add a global zero-based row index.

    The index is ordered by ``group_by``, then ``order_by``. Where :func:`with_differences` would
    return null, the increment falls back to the total.
    """
    lag_cols = {f"_previous_{measure}": measure for measure in measures}
    ordered = OrderedRows.by(totals, [*group_by, *order_by])
    lagged = ordered.with_previous(lag_cols, group_by).with_position(index_col).result()
    increments = {
        measure: nvl(_difference(measure, lag_col, group_by), measure)
        for lag_col, measure in lag_cols.items()
    }
    return lagged.withColumns(increments).drop(*lag_cols)


def _difference(measure: str, lag_col: str, group_by: Sequence[str]) -> Column:
    keys_not_null = " AND ".join(
        ["true", *(f"`{key}` IS NOT NULL" for key in group_by)]
    )
    return expr(f"IF({keys_not_null}, `{measure}` - `{lag_col}`, NULL)")

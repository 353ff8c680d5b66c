"""Column expressions for normalising and formatting numeric feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, substring_index, when

# Enough optional decimal places to represent the smallest double.
_PLAIN_PATTERN = "0." + "#" * 340


def finite_or_null(column: str) -> Column:
    """Cast the column to double, converting NaN and infinities to null and -0.0 to 0.0."""
    value = f"CAST(`{column}` AS DOUBLE)"
    return expr(f"IF(abs({value}) < double('inf'), {value} + 0D, NULL)")


def plain_text(number: Column) -> Column:
    """Format a double without the scientific notation a cast uses for large and small values."""
    text = number.cast("string")
    decimal_text = call_function("format_number", number, lit(_PLAIN_PATTERN))
    return (
        when(text.contains("E"), decimal_text)
        .when(text.endswith(".0"), substring_index(text, ".", 1))
        .otherwise(text)
    )

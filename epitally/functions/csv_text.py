"""Column expressions for parsing raw CSV lines.

Spark's CSV reader applies one schema to all files and does not expose a line's field count. The
number of columns varies between feed files and malformed lines must be reported, so lines are read
as text and split here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, transform, trim, when

# Field values treated as null in every column.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# More than 308 digits before the decimal point could overflow a double to infinity.
_NUMBER = r"\A-?[0-9]{1,308}+(?:\.[0-9]++)?\z"
_SCIENTIFIC = r"\A-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"
_QUOTED_TEXT = '(?:[^"]++|"")*+'
_COMMA_AND_FIELD = f',((?:"{_QUOTED_TEXT}"?)?[^,]*+)'
_OUTER_QUOTES = f'^"({_QUOTED_TEXT})"?'


def split_fields(column: str) -> Column:
    """Split a CSV line into fields. An unterminated quoted field extends to the end of the line."""
    return expr(f"""
        IF(contains(`{column}`, '"'),
           transform(regexp_extract_all(',' || `{column}`, '{_COMMA_AND_FIELD}', 1), field ->
               IF(startswith(field, '"'),
                  replace(regexp_extract(field, '{_OUTER_QUOTES}', 1), '""', '"')
                      || regexp_replace(field, '{_OUTER_QUOTES}', ''),
                  field)),
           split(`{column}`, ','))
        """)


def is_blank(column: str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(column) == ""


def field_text(field: Column) -> Column:
    """Return the field's text, or null if it is a null marker."""
    return when(~field.isin(*NULL_MARKERS), field)


def field_number(field: Column) -> Column:
    """Parse a plain decimal field as a double, returning null for anything else."""
    return when(field.rlike(_NUMBER), field.cast("double"))


def field_scientific(field: Column) -> Column:
    """Parse a field like :func:`field_number`, also accepting scientific notation (``1.5E7``)."""
    value = field.cast("double")
    return when(field.rlike(_SCIENTIFIC), when(F.abs(value) < float("inf"), value))


def parse_numeric_fields(fields: str) -> Column:
    """Apply :func:`field_number` to each element of an array column.

    Most lines contain only digits, so a fast path casts the whole array with the same result.
    """
    is_all_digits = array_join(fields, ",").rlike(r"\A(?:[0-9]{0,18}+(?:,|\z))*+\z")
    cast_array = col(fields).try_cast("array<double>")
    return when(is_all_digits, cast_array).otherwise(transform(fields, field_number))

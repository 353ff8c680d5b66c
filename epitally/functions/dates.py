"""Parse and format the date labels used in feed headers and live reports.

A label is parsed with the first format that matches it fully and yields a valid date. Formats use
the tokens ``d``, ``dd``, ``M``, ``MM``, ``MMM``, ``MMMM``, ``yy`` and ``yyyy``; ``yy`` means 20yy
and month names are in English. Formats are matched with regular expressions because Spark's date
parser depends on session settings and incurs the cost of an exception on every failed parse.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

LABEL_FORMATS = ("M/d/yy", "M/d/yyyy", "yyyy-MM-dd", "d/M/yy")
MONTHS = tuple(
    "January February March April May June July August September October November December".split()
)

_MONTH_NAMES = {"MMM": tuple(name[:3] for name in MONTHS), "MMMM": MONTHS}
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(("yy", "MM", "dd"), "[0-9]{2}"),
    **dict.fromkeys(("M", "d"), "[0-9]{1,2}"),
    **{field: "|".join(names) for field, names in _MONTH_NAMES.items()},
}


class _CompiledFormat(NamedTuple):
    pattern: str
    # Capture group numbers for the year, month and day.
    groups: tuple[int, ...]
    century: str
    month_names: tuple[str, ...]


def parse_date_label(column: str, formats: Sequence[str] = LABEL_FORMATS) -> Column:
    """Parse the label in ``column`` as a date, returning null if it is invalid."""
    return expr(parse_date_label_sql(f"`{column}`", formats))


def parse_date_label_sql(label_sql: str, formats: Sequence[str]) -> str:
    """Build the SQL equivalent of :func:`parse_date_label` for the expression ``label_sql``."""
    parse_exprs = []
    for pattern, (year, month, day), century, month_names in map(
        _compile_format, formats
    ):
        anchored_pattern = rf"r'\A{pattern}\z'"
        iso_text = f"regexp_replace({label_sql}, {anchored_pattern}, '{century}${year}-${month}-${day}')"
        for month_no, name in enumerate(month_names, start=1):
            iso_text = f"replace({iso_text}, '{name}', '{month_no}')"
        parse_exprs.append(
            f"IF({label_sql} RLIKE {anchored_pattern}, try_cast({iso_text} AS DATE), NULL)"
        )
    return f"coalesce({', '.join(parse_exprs)})"


def parse_header_date(
    label: str, formats: Sequence[str] = LABEL_FORMATS
) -> date | None:
    """Parse a single column name in Python, using the same rules as :func:`parse_date_label`."""
    for pattern, groups, century, month_names in map(_compile_format, formats):
        if match := re.fullmatch(pattern, label):
            year, month, day = match.group(*groups)
            month_no = month_names.index(month) + 1 if month_names else int(month)
            with suppress(ValueError):
                return date(int(century + year), month_no, int(day))
    return None


def header_label(day: date) -> str:
    """Format a date as ``M/d/yy``, using a four-digit year outside 2000-2099."""
    year = f"{day.year % 100:02d}" if 2000 <= day.year <= 2099 else f"{day.year:04d}"
    return f"{day.month}/{day.day}/{year}"


def positions_by_date(dates: Sequence[date | None]) -> dict[date | None, list[int]]:
    """Map each header date to its column positions, in ascending order."""
    positions: dict[date | None, list[int]] = {}
    for position, day in enumerate(dates):
        positions.setdefault(day, []).append(position)
    return positions


def week_start(column: str) -> Column:
    """Return the Monday on or before the date in ``column``."""
    return expr(f"date_sub(`{column}`, weekday(`{column}`))")


@cache
def _compile_format(date_format: str) -> _CompiledFormat:
    tokens = re.split("(y+|M+|d+)", date_format)
    fields = tokens[1::2]
    field_types = [field[0] for field in fields]
    if (
        sorted(field_types) != sorted("yMd")
        or not _FIELD_PATTERNS.keys() >= set(fields)
        or "'" in date_format
    ):
        raise ValueError(
            f"{date_format!r} is no date format with one year, month and day"
        )
    tokens[::2], tokens[1::2] = map(re.escape, tokens[::2]), [
        f"({_FIELD_PATTERNS[f]})" for f in fields
    ]
    return _CompiledFormat(
        "".join(tokens),
        tuple(field_types.index(field_type) + 1 for field_type in "yMd"),
        "20" if "yy" in fields else "",
        _MONTH_NAMES.get(fields[field_types.index("M")], ()),
    )

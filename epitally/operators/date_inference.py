"""Parse date labels that have no declared format.

After its weekday, time of day and ordinal suffixes are stripped, a label must consist of a year, a
month and a day, either all numeric or with an English month name. The year can come first only if
it has four digits, and a two-digit year means 20yy. The only remaining ambiguity is whether a label
such as ``05/03/24`` is month-first or day-first.

Labels from the same source with the same pattern of fields and separators share a *shape*.
Unambiguous labels, such as ``13/03/24``, decide by majority vote how the ambiguous labels of their
shape are parsed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    regexp_replace,
    when,
)

from epitally.functions.constants import typed_literal
from epitally.functions.dates import MONTHS, parse_header_date, parse_date_label
from epitally.operators.joins import null_safe_join
from epitally.operators.reshape import computed_once
from epitally.sources.tables import create_small_df


class DateInference(Enum):
    """Strategy for parsing a label that is valid both month-first and day-first."""

    MONTH_FIRST = "month-first"
    BY_VOTE = "vote"


DateFormats = Sequence[str] | DateInference

_MONTH_NUMBERS = {
    spelling.lower(): str(number)
    for number, name in enumerate(MONTHS, start=1)
    for spelling in (name, name[:3])
} | {"sept": "9"}

_WEEKDAY_PATTERN = (
    "(?:mon|tues|wednes|thurs|fri|satur|sun)day|mon|tues?|wed|thu(?:rs?)?|fri|sat|sun"
)
_TIME_PATTERN = (
    r"[ t](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
    r"(?: ?[ap]m)? ?(?:z|utc|gmt)?(?:[+-][0-9]{2}(?::?[0-9]{2})?)?\s*\z"
)
# Applied in order to a lowercased label, leaving three fields and their separators.
_NORMALIZATION_RULES = (
    (_TIME_PATTERN, ""),
    (rf"\b(?:{_WEEKDAY_PATTERN}|of)\b", ""),
    (r"(?<=[0-9])(?:st|nd|rd|th)\b", ""),
    (r"\s+", " "),
    (r"\A[ ,.]+|[ ,.]+\z", ""),
    (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
)
_FIELD_PATTERN = "(?:[a-z]++|[0-9]++)"
_THREE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:[ ,./_'-]*+{_FIELD_PATTERN}){{2}}\z"
_SHAPE_RULES = (("[a-z]+", "MMM"), ("[0-9]{4}", "yyyy"), ("[0-9]+", "n"))


def with_dates(
    labels: DataFrame, formats: DateFormats, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``date_label`` into ``report_date`` by format or inference, with null if invalid."""
    if formats is DateInference.BY_VOTE:
        return infer_dates_by_majority(labels, source_cols).select(
            *labels.columns, "report_date"
        )
    if formats is DateInference.MONTH_FIRST:
        report_date = expr("nvl(month_first, day_first) AS report_date")
        return with_candidate_dates(labels).select(*labels.columns, report_date)
    return labels.withColumn("report_date", parse_date_label("date_label", formats))


def parse_header_dates(
    spark: SparkSession, labels: Sequence[str], formats: DateFormats
) -> list[date | None]:
    """Parse the labels of a single header using the same rules as :func:`with_dates`."""
    if not isinstance(formats, DateInference):
        return [parse_header_date(label, formats) for label in labels]
    labels_df = create_small_df(
        spark, [(label,) for label in set(labels)], "date_label string"
    )
    dates_by_label = dict(with_dates(labels_df, formats).collect())
    return [dates_by_label[label] for label in labels]


def infer_dates_by_majority(
    labels: DataFrame, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse each ``date_label`` using the majority field order for its source and shape.

    Adds ``shape``, that shape's ``month_first_votes`` and ``day_first_votes``, ``is_ambiguous``
    and ``report_date``. Ties resolve to month-first. A label that is valid only in the minority
    order is still parsed in that order. Unparseable labels get a null shape and null vote counts.
    """
    keys = [*source_cols, "shape"]
    candidates = with_candidate_dates(labels)
    votes = (
        candidates.filter("shape IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("count_if(day_first IS NULL) AS month_first_votes"),
            expr("count_if(month_first IS NULL) AS day_first_votes"),
        )
    )
    report_date_sql = """
        IF(day_first_votes > month_first_votes,
           nvl(day_first, month_first), nvl(month_first, day_first)) AS report_date
    """
    return null_safe_join(candidates, votes, keys, "left").select(
        *labels.columns,
        "shape",
        "month_first_votes",
        "day_first_votes",
        expr("nvl(month_first != day_first, false) AS is_ambiguous"),
        expr(report_date_sql),
    )


def with_candidate_dates(labels: DataFrame) -> DataFrame:
    """Add each label's ``shape`` and its ``month_first`` and ``day_first`` dates (null if invalid).

    The two dates are equal when the year comes first or the month is given by name.
    """
    normalized = _apply_replacements(lower("date_label"), _NORMALIZATION_RULES)
    fields = regexp_extract_all("_bare", lit(_FIELD_PATTERN), 0)
    tokenized = computed_once(
        computed_once(labels, "_bare", normalized),
        "_fields",
        when(col("_bare").rlike(_THREE_FIELDS_PATTERN), fields),
    )
    first, second, third = (get("_fields", i) for i in range(3))
    unambiguous_ymd = (
        when(first.rlike(r"\A[0-9]{4}\z"), array(first, second, third))
        .when(first.rlike("[a-z]"), array(third, first, second))
        .when(second.rlike("[a-z]"), array(third, second, first))
    )
    ymd_candidates = {
        "month_first": nvl(unambiguous_ymd, array(third, first, second)),
        "day_first": nvl(unambiguous_ymd, array(third, second, first)),
    }
    is_date = coalesce(*ymd_candidates).isNotNull()
    return (
        tokenized.withColumns(ymd_candidates)
        .withColumns({name: _try_make_date(col(name)) for name in ymd_candidates})
        .withColumn(
            "shape", when(is_date, _apply_replacements(col("_bare"), _SHAPE_RULES))
        )
        .drop("_bare", "_fields")
    )


def _apply_replacements(
    text: Column, replacements: Sequence[tuple[str, str]]
) -> Column:
    for pattern, replacement in replacements:
        text = regexp_replace(text, pattern, replacement)
    return text


def _try_make_date(fields: Column) -> Column:
    """Build a date from a [year, month, day] array, returning null if it is invalid."""
    year, month, day = (get(fields, i) for i in range(3))
    full_year = when(length(year) == 2, concat(lit("20"), year)).otherwise(year)
    month_no = nvl(typed_literal(_MONTH_NUMBERS, "map<string, string>")[month], month)
    text = concat_ws("-", full_year, month_no, day)
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}(?:-[0-9]{1,2}){2}\z"), text.try_cast("date")
    )

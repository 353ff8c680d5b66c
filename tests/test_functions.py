from __future__ import annotations

import csv
import itertools
import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from epitally.functions.csv_text import field_number, field_text, split_fields
from epitally.functions.dates import parse_header_date, header_label, parse_date_label
from epitally.functions.numbers import finite_or_null, plain_text
from epitally.functions.places import clean_places
from epitally.functions.series import (
    carried_forward,
    despiked,
    last_known,
    never_falling,
)
from epitally.sources.tables import create_small_df

LABELS = {
    "3/5/24": date(2024, 3, 5),
    "03/05/2024": date(2024, 3, 5),
    "2024-03-05": date(2024, 3, 5),
    "13/3/24": date(2024, 3, 13),
    "2/29/24": date(2024, 2, 29),
    "1/1/99": date(2099, 1, 1),
    "1/1/0024": date(24, 1, 1),
    **dict.fromkeys(
        ["2/29/23", "13/13/24", "13/3/2024", "2024-3-5", "0000-01-01", "0/1/24"]
    ),
    **dict.fromkeys(["", "3/5", "45352", " 3/5/24", "3/5/24\n", "3/5/024", "٣/٥/٢٤"]),
}


def evaluate(spark, values, data_type, expression):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_row_and_header_date_parsers_agree(spark):
    assert evaluate(spark, [*LABELS, None], "string", parse_date_label("x")) == [
        *LABELS.values(),
        None,
    ]
    assert {label: parse_header_date(label) for label in LABELS} == LABELS


def test_custom_date_formats_are_tried_in_order(spark):
    formats = [
        "d.M.yyyy",
        "MMM d, yyyy",
        "d MMMM yyyy",
        "dd-MMM-yy",
        "d/M/yy",
        "M/d/yy",
    ]
    labels = {
        **dict.fromkeys(
            ["5.3.2024", "Mar 5, 2024", "5 March 2024", "05-Mar-24"], date(2024, 3, 5)
        ),
        "5/3/24": date(2024, 3, 5),
        "5/13/24": date(2024, 5, 13),
        **dict.fromkeys(["5x3x2024", "Feb 30, 2024", "5 Mar 2024", "2024-03-05"]),
    }
    assert evaluate(spark, labels, "string", parse_date_label("x", formats)) == list(
        labels.values()
    )
    assert {label: parse_header_date(label, formats) for label in labels} == labels
    with pytest.raises(ValueError, match="no date format"):
        parse_header_date("3/24", ["M/yy"])


@settings(database=None)
@given(st.dates())
def test_header_label_round_trips(day):
    assert parse_header_date(header_label(day)) == day


def test_split_fields_matches_stdlib_csv_reader(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a,"', repeat=n)
    ]
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, lines, "string", split_fields("x")) == expected


def test_split_fields_handles_very_long_quoted_field(spark):
    name = 'x,"' * 50_000
    line = '"' + name.replace('"', '""') + '",1'
    assert evaluate(spark, [line], "string", split_fields("x")) == [[name, "1"]]


def test_field_number_parses_only_plain_decimals(spark):
    invalid_values = [
        "1e3",
        "+1",
        " 1",
        "1.",
        ".5",
        "1,204",
        "NaN",
        "Infinity",
        "1d",
        "",
        "9" * 400,
    ]
    numbers = evaluate(
        spark, ["12", "-12.50", *invalid_values], "string", field_number(col("x"))
    )
    assert numbers == [12, -12.5] + [None] * len(invalid_values)


def test_null_markers_require_exact_match(spark):
    texts = evaluate(
        spark, ["NA", "null", "", "na", " NA", " "], "string", field_text(col("x"))
    )
    assert texts == [None, None, None, "na", " NA", " "]


def test_numbers_round_trip_as_plain_decimals(spark):
    numbers = [0.0, 12.0, -0.5, 1e7, 123456789.125, 1e-7, 1e22, 1 / 3e9]
    texts = evaluate(spark, numbers, "double", plain_text(col("x")))
    assert texts[:4] == ["0", "12", "-0.5", "10000000"]
    assert evaluate(spark, texts, "string", field_number(col("x"))) == numbers


def test_nan_and_infinity_become_null(spark):
    assert evaluate(
        spark, [math.nan, -math.inf, 2.5], "double", finite_or_null("x")
    ) == [None, None, 2.5]


def test_clean_places_replaces_only_exact_alias_and_is_idempotent(spark):
    places = [(None, " Azerbaijan"), ("", "  Azerbaijan"), (" x ", None)]
    cleaned_df = clean_places(
        create_small_df(spark, places, "province_state string, country string")
    )
    assert cleaned_df.collect() == [("Not defined", "Azerbaijan"), *places[1:]]
    assert clean_places(cleaned_df).collect() == cleaned_df.collect()


@pytest.mark.parametrize(
    ("function", "totals", "expected"),
    [
        (carried_forward, [None, 4, None, None, 9, None], [None, 4, 4, 4, 9, 9]),
        (carried_forward, [None, None], [None, None]),
        (never_falling, [1, 8, None, 5, 6], [1, 5, None, 5, 6]),
        (despiked, [None, 1, 2, 30, 4, 0, 6], [None, 1, 2, 4, 4, 4, 6]),
        (last_known, [3, 2, None], 2),
        (last_known, [None], None),
    ],
)
def test_series_functions(spark, function, totals, expected):
    assert evaluate(spark, [totals], "array<double>", function("x")) == [expected]

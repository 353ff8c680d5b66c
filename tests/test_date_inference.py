from __future__ import annotations

from datetime import date, timedelta

import pytest

from epitally.catalog import jobs
from epitally.cli import main
from epitally.functions.dates import parse_header_date
from epitally.operators.date_inference import (
    DateInference,
    parse_header_dates,
    infer_dates_by_majority,
)
from epitally.session import session_settings
from epitally.sources.csv_files import read_csv_feed
from epitally.sources.stored import read_published
from epitally.sources.tables import create_small_df
from epitally.statements import load_statement
from tests.support import (
    PLACE_HEADER,
    assert_same_rows,
    connect,
    make_input_table,
    timestamp_at,
    collect_sorted,
    write_tables,
)

MARCH_FIFTH_LABELS = [
    "3/5/24",
    "03/05/2024",
    "03-05-2024",
    "3.5.24",
    "2024-03-05",
    "2024/3/5",
    "2024.03.05",
    "20240305",
    "2024-03-05 00:00:00",
    "2024-03-05T23:59:59.999+09:00",
    "3/5/24 1:05 PM",
    "March 5th, 2024",
    "Mar 5, 2024",
    "MAR. 5 2024",
    "5 March 2024",
    "05-Mar-24",
    "5Mar2024",
    "Tue 5 Mar 2024",
    "Tuesday, 5th of March 2024",
    "2024 Mar 5",
    "Mar 5 '24",
    " 3/5/24\n",
    "Tue, 05 Mar 2024 10:00:00 GMT",
]
INVALID_DATE_LABELS = [
    "",
    "notes",
    "12",
    "2024",
    "March 2024",
    "3/5",
    "13/13/24",
    "2/30/24",
    "Feb 29, 2023",
    "0000-01-01",
    "2024-13-01",
    "20241301",
    "3/5/24/1",
    "Mars 5, 2024",
    "May June 2024",
    "3+5+24",
    "3/5/24 25:00",
    "3/5/24.1",
    "total 3/5/24",
    "1/5/024",
    "٣/٥/٢٤",
]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_parses_common_date_formats(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = parse_header_dates(
            spark, MARCH_FIFTH_LABELS + INVALID_DATE_LABELS, DateInference.MONTH_FIRST
        )
    expected = dict.fromkeys(MARCH_FIFTH_LABELS, date(2024, 3, 5)) | dict.fromkeys(
        INVALID_DATE_LABELS
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_every_date_in_leap_year_round_trips(spark):
    formats = (
        "%m/%d/%y",
        "%Y%m%d",
        "%a %d %b %Y",
        "%A, %B %d, %Y",
        "%d-%b-%y",
        "%Y-%m-%d %H:%M",
    )
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    dates_by_label = {day.strftime(fmt): day for day in days for fmt in formats}
    dates_by_label |= {
        f"{day:%d/%m/%y}": parse_header_date(f"{day:%d/%m/%y}") for day in days
    }
    assert parse_header_dates(
        spark, list(dates_by_label), DateInference.MONTH_FIRST
    ) == list(dates_by_label.values())
    assert (
        parse_header_dates(
            spark, [f"{day:%d.%m.%Y}" for day in days], DateInference.BY_VOTE
        )
        == days
    )


def test_infers_date_order_by_majority_per_source_and_pattern(spark):
    sources = {
        "day first": ["13/03/24", "14/03/24", "03/15/24"],
        "month first": ["03/13/24"],
        "tie": ["13/03/24", "03/13/24"],
        "no votes": ["01/03/24", "notes"],
        "other shape": ["13.03.24", "13/03/2024", "13 Mar 24"],
        None: ["31/1/24"],
    }
    rows = [
        (source, label)
        for source, labels in sources.items()
        for label in [*labels, "05/03/24"]
    ]
    inferred_df = infer_dates_by_majority(
        create_small_df(spark, rows, "file string, date_label string"), ["file"]
    )
    actual = {(row.file, row.date_label): row for row in inferred_df.collect()}
    months = {
        source: actual[source, "05/03/24"].report_date.month for source in sources
    }
    assert months == dict.fromkeys(sources, 5) | {"day first": 3, None: 3}
    assert actual["day first", "03/15/24"][2:] == (
        "n/n/n",
        1,
        2,
        False,
        date(2024, 3, 15),
    )
    assert actual["no votes", "01/03/24"][2:] == ("n/n/n", 0, 0, True, date(2024, 1, 3))
    assert actual["no votes", "notes"][2:] == (None, None, None, False, None)


def test_date_inference_matches_reference_sql_for_all_formats(spark, tmp_path):
    labels = [
        *MARCH_FIFTH_LABELS,
        *INVALID_DATE_LABELS,
        None,
        "Sept 1 2024",
        "25/3/24",
        "26/3/24",
    ]
    reports = [
        (n, timestamp_at(n), "deaths", "P", "C", 1, 1, label, 1)
        for n, label in enumerate(labels)
    ]
    data_dir = write_tables(
        tmp_path, {"case_reports": make_input_table("case_reports", reports)}
    )
    expected = connect(data_dir).sql(load_statement("infer_report_dates"))
    assert_same_rows(jobs()["infer_report_dates"](spark, data_dir), expected)


def test_monthly_archive_loads_without_explicit_date_formats(spark, tmp_path, target):
    formats = (
        "%Y/%m/%d",
        '"%b %d, %Y"',
        "%d %B %Y",
        "%d-%b-%y",
        "%m/%d/%y",
        "%d/%m/%y",
    )
    (tmp_path / "old" / "deaths").mkdir(parents=True)
    expected = []
    for month, fmt in enumerate(formats, start=1):
        days = [date(2024, month, day) for day in range(1, 29)]
        header = ",".join(
            ["line_id", PLACE_HEADER, *(day.strftime(fmt) for day in days)]
        )
        line = ",".join(["7,P,C,1,1", *(str(day.toordinal()) for day in days)])
        (tmp_path / "old" / "deaths" / f"{month}.csv").write_text(f"{header}\n{line}\n")
        expected += [(day, day.toordinal()) for day in days]
    main(
        ["load", "archive", str(tmp_path / "old"), target, "--ambiguous-dates", "vote"]
    )
    assert (
        collect_sorted(read_published(spark, f"{target}/cells"), "report_date", "total")
        == expected
    )


def test_csv_feed_loads_without_explicit_date_formats(spark, tmp_path):
    labels = "4 Mar 2024,03.05.2024,13.03.2024"
    (tmp_path / "a.csv").write_text(f"{PLACE_HEADER},{labels}\nP,C,1,1,1,2,3")
    feed = read_csv_feed(spark, "deaths", str(tmp_path))
    assert feed.dates == [date(2024, 3, day) for day in (4, 5, 13)]

"""Test multiline CSV parsing against Python's CSV reader. Names and bad records are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from epitally.cli import main
from epitally.functions.csv_text import split_fields
from epitally.operators import joins
from epitally.plans.panel.archive import load_archive
from epitally.plans.panel.loading import read_typed_lines
from epitally.plans.panel.publishing import refresh_panel
from epitally.session import session_settings
from epitally.sources.csv_files import read_feed_folder
from epitally.sources.csv_records import CsvRecords
from epitally.sources.quote_state import find_record_bounds
from epitally.sources.stored import read_published
from epitally.sources.tables import FEEDS
from tests.support import (
    PLACE_HEADER,
    assert_scalable_plan,
    get_physical_plan,
    collect_sorted,
    write_download,
)

FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"?)?[^,\n]*'
# Raw CSV fields. Several look like complete records if parsing starts mid-field.
EDGE_CASE_FIELDS = [
    "plain",
    "",
    '""',
    '5" disk',
    '"Рим\n世界"',
    '"\n"',
    '"\n\n  \n"',
    '"a\r\nb\rc"',
    '"x\n1,2,3\n4,5,6\ny"',
    '"say ""when"",\n""then"""',
    '",\n,"',
    '"' + "a long story\n" * 60 + '"',
]


def split_size_config(size: int) -> dict[str, str]:
    return {"spark.sql.files.maxPartitionBytes": str(size)}


def collect_records(records: CsvRecords) -> list[list[str]]:
    df = records.rows(records.files().select("uri"))
    numbered = collect_sorted(df.select("uri", "record_no", split_fields("line_text")))
    assert [row[1] for row in numbered] == list(range(len(numbered)))
    return [row[2] for row in numbered]


@settings(max_examples=2000, deadline=None)
@given(st.text('"",\n a\r', max_size=30), st.booleans())
def test_prefix_scan_matches_field_by_field_parsing(text, starts_in_quotes):
    prefix = '"x' if starts_in_quotes else ""
    records = re.findall(
        rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*)(?:\n|\Z)", prefix + text
    )
    expected = [record for record in records if record.strip(" \r")]
    bounds, ends_in_quotes = find_record_bounds(f"{text}\n".encode())[starts_in_quotes]
    actual = [text[start:end] for start, end in bounds]
    assert [prefix + first for first in actual[:1]] + actual[1:] == expected
    records_with_sentinel = re.findall(
        rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*)(?:\n|\Z)", f"{prefix}{text}\nnext"
    )
    assert ends_in_quotes == ("next" not in records_with_sentinel)


@pytest.mark.parametrize(
    ("split_bytes", "chunk_bytes", "broadcast_bytes"),
    [(1 << 20, 1 << 20, 1 << 20), (1 << 20, 1, 1 << 20), (211, 64, 0)],
)
def test_records_and_numbering_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, chunk_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    lines = [",".join(rng.choices(EDGE_CASE_FIELDS, k=3)) for _ in range(45)]
    text = '\n \n"two\nlines",b,c\r\n' + "".join(
        line + rng.choice(["\n", "\r\n", "\n\r\n"]) for line in lines
    )
    (tmp_path / "hard.csv").write_bytes(text.rstrip().encode("utf-8-sig"))
    with session_settings(spark, split_size_config(split_bytes)):
        records = CsvRecords.scan(spark, [str(tmp_path)], chunk_bytes)
    _, header, *expected = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert collect_records(records) == expected
    assert collect_sorted(records.files(), "data_records", "names") == [(45, header)]
    assert (records.splits.filter("state = 1").count() > 10) == (split_bytes < 1000)


def test_only_chunk_boundary_records_are_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\n" + '"two\nlines",1\n' * 20_000)
    with session_settings(spark, split_size_config(50_000)):
        records = CsvRecords.scan(spark, [str(tmp_path)])
    df = records.rows(records.files().select("uri"))
    assert_scalable_plan(df)
    assert "- Exchange " not in get_physical_plan(df)
    assert (df.count(), records.edge_records.count() <= 12) == (20_000, True)


def test_stored_chunks_are_split_into_records_without_python_udfs(spark, tmp_path):
    text = "name,n\n" + "".join(f'"Рим\n世界 {n}",{n}\n' for n in range(500))
    (tmp_path / "a.csv").write_text(text, encoding="utf-8")
    with session_settings(spark, split_size_config(2_000)):
        records = CsvRecords.scan(spark, [str(tmp_path)], chunk_bytes=300)
    df = records.rows(records.files().select("uri"))
    assert not re.search("Python|Arrow", get_physical_plan(df))
    expected = [(n, f'"Рим\n世界 {n}",{n}') for n in range(500)]
    assert collect_sorted(df, "record_no", "line_text") == expected


def test_unclosed_quote_reads_to_eof_within_record_size_limit(spark, tmp_path):
    (tmp_path / "open.csv").write_text('a,b\n1,2\n3,"4\n' + "5,6\n" * 500)
    with session_settings(spark, split_size_config(300)):
        actual = collect_records(CsvRecords.scan(spark, [str(tmp_path)]))
        assert actual == [["1", "2"], ["3", "4" + "\n5,6" * 500]]
        with pytest.raises(PySparkException, match="open.csv exceeds 1000 bytes"):
            CsvRecords.scan(spark, [str(tmp_path)], max_record_bytes=1000)


def test_record_numbering_continues_across_part_files(spark, tmp_path):
    header = f"{PLACE_HEADER},1/1/24\n"
    lines = [f'"North\n{number}",C,1,1,{number}\n' for number in range(200)]
    feed_dir = tmp_path / "my feeds" / "1" / "confirmed"
    feed_dir.mkdir(parents=True)
    (feed_dir / "a b.csv").write_text(header + "".join(lines[:150]))
    (feed_dir / "a!.csv").write_text(header + "".join(lines[150:160]))
    (feed_dir / "b.csv").write_text(header)
    (feed_dir / "c.csv.gz").write_bytes(
        gzip.compress((header + "".join(lines[160:])).encode())
    )
    with session_settings(spark, split_size_config(400)):
        downloads = read_feed_folder(spark, str(tmp_path / "my feeds"), multiline=True)
    actual = collect_sorted(
        read_typed_lines(downloads), "loc_id", "province_state", "totals"
    )
    assert actual == [(number, f"North\n{number}", [number]) for number in range(200)]


def test_refresh_reads_multiline_place_names(spark, tmp_path, target):
    files = dict.fromkeys(
        FEEDS, f'{PLACE_HEADER},1/1/24,1/2/24\n"New\nTown",C,1,1,2,5\n'
    )
    panel = refresh_panel(
        spark, write_download(tmp_path / "in", 1, files), target, multiline=True
    )
    assert collect_sorted(panel, "province_state", "recovered") == [
        ("New\nTown", 2),
        ("New\nTown", 3),
    ]


def test_spreadsheet_load_quarantines_bad_rows_and_rejects_invalid_feeds(
    spark, tmp_path, target
):
    header = f'{PLACE_HEADER},"March 5th,\n2024",05.03.2024,notes'
    lines = [header, '"a\nb",NA,1,,1,2,3', "c,C,1,1,?"]
    files = {"confirmed": "\n".join(lines), "deaths": "no,place"}
    main(
        [
            "load",
            "spreadsheets",
            f"{write_download(tmp_path / 'in', 1, files)}/1",
            target,
        ]
    )
    cells = read_published(spark, f"{target}/cells")
    assert collect_sorted(
        cells, "loc_id", "column_no", "province_state", "report_date", "total"
    ) == [
        (0, 0, "a\nb", date(2024, 3, 5), 1),
        (0, 1, "a\nb", date(2024, 5, 3), 2),
        (0, 2, "a\nb", None, 3),
        (1, 0, "c", date(2024, 3, 5), None),
        (1, 1, "c", date(2024, 5, 3), None),
        (1, 2, "c", None, None),
    ]
    quarantined = collect_sorted(read_published(spark, f"{target}/quarantine"))
    assert quarantined == [("confirmed", 1, "short_line,unreadable_field", lines[2])]
    rejected = collect_sorted(read_published(spark, f"{target}/refused"))
    assert rejected == [("deaths", "missing_place_column"), ("recovered", "no_header")]


def test_archive_load_quarantines_non_numeric_values(spark, tmp_path, target):
    totals = ["12", "1.5E3", "NA", '"1,204"', "pending", "5d", "1e999"]
    lines = [f"{number},P,C,1,1,{total}" for number, total in enumerate(totals)]
    (tmp_path / "old" / "deaths").mkdir(parents=True)
    text = "\n".join([f"line_id,{PLACE_HEADER},3/5/24", *lines, "x,P,C,1,1,3", "8,P"])
    (tmp_path / "old" / "deaths" / "march.csv").write_text(text)
    cells = load_archive(spark, str(tmp_path / "old"), target)
    assert collect_sorted(cells.dropna(), "line_id", "total") == [(0, 12), (1, 1500)]
    quarantined = collect_sorted(
        read_published(spark, f"{target}/quarantine"), "record_no", "reason"
    )
    assert quarantined == [
        *((n, "unreadable_field") for n in range(3, 8)),
        (8, "short_line"),
    ]

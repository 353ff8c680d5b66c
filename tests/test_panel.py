from __future__ import annotations

import csv
import gzip
import json
from datetime import date
from pathlib import Path

import pytest

from epitally.catalog import jobs
from epitally.cli import main
from epitally.operators import ordering
from epitally.plans.dashboard.totals import sum_by_country, sum_by_period
from epitally.plans.panel import daily
from epitally.plans.panel.archive import load_archive
from epitally.plans.panel.cells import join_cells_by_place
from epitally.plans.panel.daily import PANEL_SCHEMA, build_panel, daily_panel
from epitally.plans.panel.exports import (
    PUBLISHED_FIELDS,
    export_csv,
    export_json,
    read_csv_export,
    read_json_export,
)
from epitally.plans.panel.from_reports import pivot_reports, write_wide_feeds
from epitally.plans.panel.loading import (
    load_long_tables,
    long_table,
    quarantine_table,
    scan_downloads,
    read_typed_lines,
)
from epitally.plans.panel.publishing import (
    UnusableSnapshotError,
    backfill_archive,
    live_panel,
    find_latest_usable_download,
    panel_archive,
    refresh_panel,
    skipped_table,
)
from epitally.session import materialize, session_settings
from epitally.sources.csv_files import read_csv_feed, read_feed_folder
from epitally.sources.downloads import read_downloads
from epitally.sources.feeds import Feed
from epitally.sources.reports import read_reports
from epitally.sources.stored import publish, read_published
from epitally.sources.tables import FEEDS, create_small_df
from epitally.statements import load_statement
from tests.support import (
    PLACE_HEADER,
    assert_same_rows,
    connect,
    make_input_table,
    make_feed,
    timestamp_at,
    get_physical_plan,
    collect_sorted,
    make_wide_table,
    write_download,
    write_tables,
)
from tests.worked_examples import (
    ALIGNED_DATES_CSVS,
    DUPLICATE_RECOVERED_CSVS,
    MISMATCHED_DATE_COLUMNS_CSVS,
)

# Synthetic names that exercise quoting, escaping and encoding in the CSV and JSON writers.
EDGE_CASE_NAMES = [
    "",
    None,
    " a ",
    "NA",
    '"',
    'a,"b"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    "#",
    "Рим\t/",
]

PER_CELL_JOBS = (
    "active_cases_and_rates",
    "daily_panel_by_key",
    "dense_row_key",
    "dimension_join",
    "fill_from_column",
    "fill_missing_totals",
    "null_safe_left_join",
    "repair_falling_totals",
    "rolling_growth",
    "row_key_join",
    "spread_backlogs",
)


def expected_panel(spark, example):
    parsers = [
        str,
        str,
        float,
        float,
        date.fromisoformat,
        int,
        int,
        float,
        float,
        float,
    ]
    rows = [
        [
            parse(field) if field else None
            for parse, field in zip(parsers, fields, strict=True)
        ]
        for fields in csv.reader(example["panel"].splitlines())
    ]
    return create_small_df(spark, rows, PANEL_SCHEMA)


def list_part_files(folder: str) -> list[Path]:
    return sorted(Path(folder.removeprefix("file:")).glob("part-*"))


@pytest.fixture
def hard_panel(spark):
    rows = [
        (name, name, 1 / 3, None, date(2020, 2, 8), None, key, 1e10, -1.0, None)
        for key, name in enumerate(EDGE_CASE_NAMES)
    ]
    return create_small_df(spark, rows, PANEL_SCHEMA)


def test_each_refresh_replaces_panel_with_expected_rows(spark, tmp_path, target):
    for snapshot_id, example in enumerate(
        [ALIGNED_DATES_CSVS, MISMATCHED_DATE_COLUMNS_CSVS, DUPLICATE_RECOVERED_CSVS],
        start=8,
    ):
        folder = write_download(tmp_path / "feeds", snapshot_id, example)
        assert_same_rows(
            refresh_panel(spark, folder, target), expected_panel(spark, example)
        )


def test_convert_command_accepts_arbitrary_file_names(spark, tmp_path, target):
    paths = [tmp_path / f"latest {feed} totals.txt" for feed in FEEDS]
    for feed, path in zip(FEEDS, paths, strict=True):
        path.write_text(MISMATCHED_DATE_COLUMNS_CSVS[feed], encoding="utf-8")
    main(["convert", "csv", *map(str, paths), target])
    assert_same_rows(
        read_csv_export(spark, target),
        expected_panel(spark, MISMATCHED_DATE_COLUMNS_CSVS),
    )


def test_daily_series_is_ordered_by_date_not_column_position(spark, tmp_path, caplog):
    path = tmp_path / "cases.csv"
    path.write_text(f"{PLACE_HEADER},3/4/20,notes,2020-03-01,3/2/20\n,A,1,1,9,0,2,5\n")
    series = read_csv_feed(spark, "confirmed", str(path)).daily()
    assert collect_sorted(series, "first_date", "totals") == [
        (date(2020, 3, 1), [2, 5, None, 9])
    ]
    assert "left out for want of an own date: ['notes']" in caplog.text


@pytest.mark.parametrize(
    ("text", "problem"), [("", "no_header"), ("a,b", "missing_place_column")]
)
def test_csv_feed_with_invalid_header_is_rejected(spark, tmp_path, text, problem):
    (tmp_path / "cases.csv").write_text(text)
    with pytest.raises(ValueError, match=problem):
        read_csv_feed(spark, "confirmed", str(tmp_path / "cases.csv"))


def test_unusable_snapshot_is_rejected_with_reason(spark, tmp_path, target, caplog):
    folder = write_download(
        tmp_path / "feeds", 2, {**ALIGNED_DATES_CSVS, "deaths": PLACE_HEADER}
    )
    assert refresh_panel(spark, folder, target).collect() == []
    assert "Snapshot 2 refused: deaths: no_value_column" in caplog.text
    write_download(tmp_path / "feeds", 1, ALIGNED_DATES_CSVS)
    refresh_panel(spark, folder, target)
    with pytest.raises(UnusableSnapshotError, match="no_value_column"):
        refresh_panel(spark, folder, target, snapshot_id=2)
    assert_same_rows(
        live_panel(spark, target).read(), expected_panel(spark, ALIGNED_DATES_CSVS)
    )


def test_extra_deaths_rows_join_recovered_rows_on_null_place_and_date(
    spark, tmp_path, target
):
    files = {
        "confirmed": f"{PLACE_HEADER},3/1/20\n,A,1,1,5\n",
        "deaths": f"{PLACE_HEADER},3/1/20,3/2/20,3/3/20\n,A,1,1,1,2,3\n",
        "recovered": f"{PLACE_HEADER},notes\n,,,,7\n,,,,8\n",
    }
    panel = refresh_panel(spark, write_download(tmp_path / "feeds", 1, files), target)
    expected = [(0, 1, None), (1, 2, 7), (2, 2, 8), (3, 3, 7), (4, 3, 8)]
    assert collect_sorted(panel, "row_key", "deaths", "recovered") == expected


@pytest.mark.parametrize("name", ["daily_panel", "positional_join"])
def test_wide_feeds_can_have_different_column_counts(spark, tmp_path, name):
    tables = {
        f"{feed}_wide": make_wide_table(
            [(("P", "C", i, 1), range(i, i + width)) for i in range(4)]
        )
        for feed, width in zip(FEEDS, (3, 5, 2), strict=True)
    }
    data_dir = write_tables(tmp_path, tables)
    result = jobs()[name](spark, data_dir)
    key_column = "row_key" if name == "daily_panel" else "cell_no"
    deaths = [total for _, total in collect_sorted(result, key_column, "deaths")]
    assert deaths[12:] == [4, 5, 6, 3, 4, 5, 6, 7]
    assert deaths[:6] == (
        [0, 1, 1, 3, 1, -3] if name == "daily_panel" else [0, 1, 2, 3, 4, 1]
    )


def test_date_missing_from_recovered_yields_one_unmatched_row(spark):
    place = ("P", "C", 1, 1)
    confirmed = spark.createDataFrame(make_wide_table([(place, [1, 2, 3, 4])])).drop(
        "d_1_3_24"
    )
    recovered = make_feed(spark, "recovered", [(place, [7]), (place, [8])])
    cells = join_cells_by_place(Feed.from_wide("confirmed", confirmed), recovered)
    expected = [(1, 0, 7), (1, 10, 8), (2, None, None), (4, None, None)]
    assert (
        collect_sorted(cells, "confirmed", "recovered_line_id", "recovered") == expected
    )


@pytest.mark.parametrize("name", PER_CELL_JOBS)
def test_date_missing_from_header_is_omitted_from_output(spark, tmp_path, name):
    table = make_wide_table([(("P", "C", i, 1), [1, 2, 3, 4]) for i in range(2)]).drop(
        "d_1_3_24"
    )
    data_dir = write_tables(tmp_path, {f"{feed}_wide": table for feed in FEEDS})
    rows_per_date = 2 * len(FEEDS) if name == "fill_missing_totals" else 2
    expected = [
        (date(2024, 1, day),) for day in (1, 2, 4) for _ in range(rows_per_date)
    ]
    assert collect_sorted(jobs()[name](spark, data_dir), "report_date") == expected


def test_filled_differences_match_panel_confirmed_counts(spark, tmp_path):
    _, *rows = csv.reader(ALIGNED_DATES_CSVS["confirmed"].splitlines())
    typed_rows = [
        (*row[:2], *(float(x) if x else None for x in row[2:])) for row in rows
    ]
    table = make_wide_table([(row[:4], row[4:]) for row in typed_rows])
    filled = jobs()["fill_from_column"](
        spark, write_tables(tmp_path, {"confirmed_wide": table})
    )
    expected = collect_sorted(
        expected_panel(spark, ALIGNED_DATES_CSVS), "row_key", "confirmed"
    )
    assert [row[2] for row in collect_sorted(filled)] == [
        count for _, count in expected
    ]


@pytest.mark.parametrize(
    ("roll_up", "name"),
    [
        (sum_by_country, "country_daily_totals"),
        (sum_by_period, "location_period_totals"),
    ],
)
def test_rollups_accept_published_panel(spark, awkward_dir, target, roll_up, name):
    published = publish(daily_panel(spark, awkward_dir), target)
    assert_same_rows(roll_up(published), connect(awkward_dir).sql(load_statement(name)))


def test_panel_shuffle_count_is_bounded(spark, sample_dir, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    for module in (daily, ordering):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    plans.append(get_physical_plan(daily_panel(spark, sample_dir)))
    assert "".join(plans).count("- Exchange ") <= 12


def test_panel_matches_sql_when_skewed_recovered_key_is_chunked(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ordering, "_has_large_group", lambda df, group_by: True)
    monkeypatch.setattr(daily, "COPIES_PER_CHUNK", 2)
    expected = connect(awkward_dir).sql(load_statement("daily_panel"))
    assert_same_rows(daily_panel(spark, awkward_dir), expected)


def test_panel_has_no_shuffle_after_explode(spark):
    feeds = [make_feed(spark, name, [(("P", "C", 1, 1), [1, 2])]) for name in FEEDS]
    plan_after_explode, _ = get_physical_plan(build_panel(*feeds)).split(
        "Generate inline"
    )
    assert "Exchange" not in plan_after_explode


@pytest.mark.parametrize(
    ("dropped", "message"),
    [("lat", "lacks the column lat"), ("d_1_1_24", "has no date column")],
)
def test_feed_missing_place_or_date_columns_is_rejected(spark, dropped, message):
    wide_df = spark.createDataFrame(make_wide_table([(("P", "C", 1, 1), [1])]))
    with pytest.raises(ValueError, match=f"The deaths feed {message}"):
        Feed.from_wide("deaths", wide_df.drop(dropped))


def test_line_order_is_preserved_across_splits_and_part_files(spark, tmp_path):
    header = f"{PLACE_HEADER},1/1/24\r\n"
    lines = [f"P,C,1,1,{i}\r\n" + "\r\n" * (i % 3) for i in range(600)]
    feed_dir = tmp_path / "my feeds" / "1" / "confirmed"
    feed_dir.mkdir(parents=True)
    (feed_dir / "a.csv").write_bytes((header + "".join(lines[:50])).encode("utf-8-sig"))
    (feed_dir / "b.csv").write_bytes((header + "".join(lines[50:500])).encode())
    (feed_dir / "c.csv.gz").write_bytes(
        gzip.compress((header + "".join(lines[500:])).encode())
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_typed_lines(
            read_feed_folder(spark, str(tmp_path / "my feeds")), ["confirmed"]
        )
        assert collect_sorted(lines_df, "loc_id", "totals") == [
            (i, [i]) for i in range(600)
        ]


def test_latest_download_headers_and_lines_are_read_in_one_scan(spark, tmp_path):
    # Synthetic input: blank, duplicate, all-null and malformed lines, plus a header-only feed.
    header = f"\n{PLACE_HEADER},1/1/24\n"
    text = header + "".join(
        f"P,C,1,1,{i}\n" * 2 + '\n,,,,\n"cut,off\n' for i in range(50)
    )
    folder = write_download(
        tmp_path, 1, {**dict.fromkeys(FEEDS, text), "deaths": header}
    )
    write_download(tmp_path, 2, {"confirmed": text})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        expected = materialize(read_typed_lines(read_feed_folder(spark, folder, [1])))
        latest = find_latest_usable_download(spark, folder)
    for file in tmp_path.glob("*/*.csv"):
        file.unlink()
    assert latest.ids == [1]
    assert_same_rows(read_typed_lines(latest), expected)
    assert collect_sorted(read_typed_lines(latest, ["recovered"]), "loc_id") == [
        (i,) for i in range(200)
    ]


@pytest.mark.parametrize("second", [f"{PLACE_HEADER},1/2/24\nQ,C,1,1,2", "Q,C,1,1,2"])
def test_part_file_with_mismatched_or_missing_header_is_rejected(
    spark, tmp_path, second
):
    (tmp_path / "a.csv").write_text(f"{PLACE_HEADER},1/1/24\nP,C,1,1,1")
    (tmp_path / "b.csv").write_text(second)
    with pytest.raises(ValueError, match="differing_parts"):
        read_csv_feed(spark, "confirmed", str(tmp_path))


def test_blank_lines_before_header_are_skipped(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "  \n" * 99 + f'{PLACE_HEADER},"Mar 5, 2024"\nP,C,1,1,7'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        cells = read_csv_feed(spark, "deaths", str(tmp_path), ["MMM d, yyyy"]).cells()
    assert collect_sorted(cells, "report_date", "total") == [(date(2024, 3, 5), 7)]


def test_refresh_does_not_read_older_snapshots(spark, tmp_path, target):
    write_download(tmp_path / "feeds", 1, {})
    # This file is corrupt on purpose: reading it would fail the test.
    (tmp_path / "feeds" / "1" / "confirmed.csv.gz").write_text("not compressed")
    panel = refresh_panel(
        spark, write_download(tmp_path / "feeds", 2, ALIGNED_DATES_CSVS), target
    )
    assert_same_rows(panel, expected_panel(spark, ALIGNED_DATES_CSVS))


def test_load_archive_skips_and_records_invalid_files(spark, tmp_path, target):
    files = {
        "march": f'\n\nline_id,{PLACE_HEADER},5 March 2024,notes\n\n7," P, ""x""",NA,1,2,1e3,9',
        "april": f"4/1/24,{PLACE_HEADER},line_id\n,P,C,1,2,7",
        "headless": "7,P,C,1,2,3",
        "undated": f"line_id,{PLACE_HEADER},2024/05/01\n7,P,C,1,2,3",
    }
    (tmp_path / "old" / "deaths").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "old" / "deaths" / f"{name}.csv").write_text(text)
    cells = load_archive(
        spark, str(tmp_path / "old"), target, ["d MMMM yyyy", "M/d/yy"]
    )
    assert collect_sorted(
        cells, "report_date", "line_id", "province_state", "country", "total"
    ) == [
        (None, 7, ' P, "x"', None, 9),
        (date(2024, 3, 5), 7, ' P, "x"', None, 1000),
        (date(2024, 4, 1), 7, "P", "C", None),
    ]
    rejected_files = collect_sorted(read_published(spark, f"{target}/refused"))
    assert {Path(uri).stem: reason for uri, reason in rejected_files} == {
        "headless": "missing_place_column",
        "undated": "no_date_column",
    }


def test_malformed_lines_are_retained_and_quarantined(spark, tmp_path, target):
    # The malformed lines are synthetic.
    lines = ["P,C,1,1,5,NA", "P,C,1", "P,C,north,1,5,6,7", 'P,C,1,1,"1,204",2']
    text = "\n".join([f"{PLACE_HEADER},1/1/24,1/2/24", *lines])
    folder = write_download(
        tmp_path / "feeds", 1, {**ALIGNED_DATES_CSVS, "deaths": text}
    )
    scanned = scan_downloads(read_feed_folder(spark, folder), target).filter(
        "feed = 'deaths'"
    )
    assert collect_sorted(scanned, "loc_id", "totals_sum") == [
        (0, 5),
        (1, None),
        (2, 11),
        (3, 2),
    ]
    assert collect_sorted(quarantine_table(spark, target).read()) == [
        (1, "deaths", 1, "short_line", lines[1]),
        (1, "deaths", 2, "long_line,unreadable_field", lines[2]),
        (1, "deaths", 3, "unreadable_field", lines[3]),
    ]


def test_load_long_tables_loads_only_selected_feed(spark, tmp_path, target):
    folder = write_download(tmp_path / "feeds", 1, MISMATCHED_DATE_COLUMNS_CSVS)
    load_long_tables(read_feed_folder(spark, folder), target, ["recovered"])
    expected = [
        (None, "A", 1, 1, 0, "3/2/20", 5, 0),
        (None, "B", 2, 2, 1, "3/2/20", 7, 1),
    ]
    assert collect_sorted(long_table(spark, target, "recovered").read()) == expected
    assert long_table(spark, target, "deaths").last_batch() is None


@pytest.mark.parametrize("feed", FEEDS)
def test_loader_collects_only_headers_of_latest_usable_download(
    spark, tmp_path, monkeypatch, feed
):
    valid = f"{PLACE_HEADER},1/1/24"
    invalid = [
        None,
        " ",
        PLACE_HEADER,
        f'{valid},"1/1/24"',
        valid.replace("Lat", "lat"),
    ]
    snapshots = [(i, timestamp_at(0), valid, valid, valid) for i in range(500)]
    snapshots += [
        (500 + i, timestamp_at(0), valid, valid, header)
        for i, header in enumerate(invalid)
    ]
    lines = [(i, i, feed, f"P,C,1,1,{i}") for i in range(505)]
    tables = {"feed_snapshots": snapshots, "feed_lines": lines}
    data_dir = write_tables(
        tmp_path, {name: make_input_table(name, rows) for name, rows in tables.items()}
    )

    dataframe_cls = type(spark.range(0))
    collected = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    loaded = jobs()[f"load_{feed}"](spark, data_dir)
    assert [[row.snapshot_id for row in rows] for rows in collected] == [[499]]
    assert collect_sorted(loaded, feed) == [(499,)]


def test_backfill_resumes_without_reprocessing_snapshots(spark, awkward_dir, target):
    downloads = read_downloads(spark, awkward_dir)
    backfill_archive(downloads.only([5]), target)
    (committed_folder,) = panel_archive(spark, target).live_folders()
    archive = backfill_archive(downloads, target)
    assert_same_rows(
        archive, connect(awkward_dir).sql(load_statement("snapshot_backfill"))
    )
    assert committed_folder in panel_archive(spark, target).live_folders()
    assert dict(skipped_table(spark, target).read().collect()) == {
        3: "confirmed: repeated_column; deaths: no_value_column; recovered: no_header",
        9: "confirmed: missing_place_column; deaths: no_header",
    }


def test_csv_export_overwrites_previous_export_and_round_trips(
    spark, target, hard_panel
):
    export_csv(expected_panel(spark, ALIGNED_DATES_CSVS), target)
    files = list_part_files(export_csv(hard_panel, target))
    assert_same_rows(read_csv_export(spark, target), hard_panel)
    names = []
    for path in files:
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == list(PUBLISHED_FIELDS)
        names += [record[0] for record in records]
    assert names == [name or "" for name in EDGE_CASE_NAMES]


def test_json_records_contain_all_fields_in_order(spark, target, hard_panel):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        export_json(hard_panel, target)
        rows = read_json_export(spark, target).orderBy("row_key").collect()
    for key, (name, row) in enumerate(zip(EDGE_CASE_NAMES, rows, strict=True)):
        expected = (
            name,
            name,
            0.3333333333,
            None,
            1581120000000,
            None,
            key,
            1e10,
            -1.0,
            None,
        )
        record = json.loads(row.json_record)
        assert list(record) == list(PUBLISHED_FIELDS)
        assert repr(tuple(record.values())) == repr(row[:-1]) == repr(expected)


def test_published_json_lines_are_gzip_compressed(spark, sample_dir):
    published = jobs()["daily_panel_json"](spark, sample_dir)
    contents = [
        Path(uri.removeprefix("file:")).read_bytes() for uri in published.inputFiles()
    ]
    records = [record for (record,) in collect_sorted(published, "json_record")]
    assert sum(map(len, contents)) < sum(map(len, records)) / 5
    lines = [
        line.decode()
        for data in contents
        for line in gzip.decompress(data).splitlines()
    ]
    assert sorted(lines) == records
    assert sorted(json.loads(line)["Key"] for line in lines) == list(range(len(lines)))


def test_wide_feeds_from_reports_round_trip(spark, awkward_dir, tmp_path, target):
    series, dates_by_feed = pivot_reports(read_reports(spark, awkward_dir))
    download_dir = tmp_path / "feeds" / "1"
    download_dir.mkdir(parents=True)
    for feed, folder in write_wide_feeds(series, dates_by_feed, target).items():
        (download_dir / feed).symlink_to(folder.removeprefix("file:"))
    loaded = read_feed_folder(spark, str(download_dir.parent))
    assert {
        feed: header.dates for feed, header in loaded.snapshots[0].headers.items()
    } == dates_by_feed
    columns = ["feed", "latitude", "longitude", "string(totals)"]
    assert_same_rows(loaded.parsed().selectExpr(columns), series.selectExpr(columns))


def test_columns_are_dropped_and_renamed_without_losing_rows(spark, awkward_dir):
    dropped, renamed_by_position, renamed_by_name = (
        jobs()[name](spark, awkward_dir)
        for name in ("drop_columns", "rename_by_position", "rename_by_name")
    )
    assert dropped.columns[:2] == ["line_id", "d_1_1_24"]
    assert renamed_by_position.columns[:6] == [
        "line_id",
        *PLACE_HEADER.split(","),
        "1/1/24",
    ]
    assert collect_sorted(
        renamed_by_position.drop(*PLACE_HEADER.split(","))
    ) == collect_sorted(dropped)
    assert renamed_by_name.columns[2:5] == ["country", "latitude", "longitude"]

"""Tests that jobs over a large download archive collect only the headers they need."""

from __future__ import annotations

import pytest

from epitally.functions.dates import header_label
from epitally.plans.history.identity import group_places
from epitally.plans.history.versions import apply_snapshots
from epitally.plans.quality.files import check_files
from epitally.sources.csv_files import read_feed_folder
from epitally.sources.downloads import (
    SNAPSHOTS_PER_PAGE,
    list_downloads,
    read_downloads,
)
from epitally.sources.tables import FEEDS, SCHEMAS, create_small_df
from epitally.statements import load_statement
from tests.awkward import make_minimal_tables
from tests.support import (
    assert_same_rows,
    connect,
    day,
    make_input_table,
    timestamp_at,
    collect_sorted,
    write_download,
    write_tables,
)

PLACE_HEADER = "Province/State,Country/Region,Lat,Long"
SNAPSHOT_IDS = range(1, 3 * SNAPSHOTS_PER_PAGE + 5)
FAILED_SNAPSHOT_ID = 7


def make_header(snapshot_id):
    """Build a CSV header with one more date column than the previous snapshot."""
    return ",".join(
        [PLACE_HEADER, *(header_label(day(n)) for n in range(1, snapshot_id + 1))]
    )


def make_line(snapshot_id):
    return ",".join(["North,Aland,1,2", *map(str, range(1, snapshot_id + 1))])


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    snapshots = [
        (n, timestamp_at(n), *[None if n == FAILED_SNAPSHOT_ID else make_header(n)] * 3)
        for n in SNAPSHOT_IDS
    ]
    lines = [
        (3 * n + i, n, feed, make_line(n))
        for n in SNAPSHOT_IDS
        for i, feed in enumerate(FEEDS)
    ]
    archive = {
        "feed_snapshots": make_input_table("feed_snapshots", snapshots),
        "feed_lines": make_input_table("feed_lines", lines),
    }
    return write_tables(
        tmp_path_factory.mktemp("archive"), make_minimal_tables(seed=9) | archive
    )


@pytest.fixture
def fetches(spark, monkeypatch):
    """Record the snapshot IDs of each collect() call that brings headers to the driver."""
    header_fetches = []
    df_class = type(spark.range(0))
    original_collect = df_class.collect

    def collect_spy(df):
        rows = original_collect(df)
        if snapshot_ids := [
            row.snapshot_id for row in rows if "Country/Region" in repr(row)
        ]:
            header_fetches.append(sorted(snapshot_ids))
        return rows

    monkeypatch.setattr(df_class, "collect", collect_spy)
    return header_fetches


def test_all_files_are_validated_without_fetching_headers(spark, archive_dir, fetches):
    report_df = check_files(read_downloads(spark, archive_dir))
    assert_same_rows(
        report_df, connect(archive_dir).sql(load_statement("validate_feed_files"))
    )
    assert fetches == []


def test_all_lines_are_parsed_without_fetching_headers(spark, archive_dir, fetches):
    lines_df = read_downloads(spark, archive_dir).usable().parsed(["deaths"])
    totals = {row.snapshot_id: row.totals for row in lines_df.collect()}
    assert totals == {
        n: list(range(1, n + 1)) for n in SNAPSHOT_IDS if n != FAILED_SNAPSHOT_ID
    }
    assert collect_sorted(group_places(lines_df), "country", "group_size") == [
        ("Aland", 1)
    ]
    assert fetches == []


def test_new_download_fetches_only_last_page(spark, archive_dir, fetches, target):
    log_df = apply_snapshots(
        read_downloads(spark, archive_dir).only(SNAPSHOT_IDS[-2:]), target
    )
    assert collect_sorted(log_df, "report_date", "new_total") == [
        (day(SNAPSHOT_IDS[-1]), SNAPSHOT_IDS[-1])
    ] * len(FEEDS)
    assert fetches == [list(SNAPSHOT_IDS[-4:])]


def test_iterating_archive_fetches_each_page_once(spark, archive_dir, fetches):
    downloads = read_downloads(spark, archive_dir).usable()
    for job in downloads.in_jobs():
        for feed in FEEDS:
            last_dates = [
                snapshot.headers[feed].dates[-1] for snapshot in job.snapshots
            ]
            assert last_dates == list(map(day, job.ids))
    assert sum(fetches, []) == [n for n in SNAPSHOT_IDS if n != FAILED_SNAPSHOT_ID]
    assert max(map(len, fetches)) == SNAPSHOTS_PER_PAGE

    assert downloads.snapshots[0].headers["deaths"].dates == [day(1)]
    assert fetches[-1] == fetches[0], "The first page should have been let go by now"


@pytest.mark.parametrize("multiline", [False, True])
def test_large_feed_folder_headers_are_paginated(spark, tmp_path, fetches, multiline):
    ids = SNAPSHOT_IDS[: SNAPSHOTS_PER_PAGE + 2]
    for n in ids:
        feeds = FEEDS if n == ids[-1] else FEEDS[:1]
        write_download(
            tmp_path, n, dict.fromkeys(feeds, f"{make_header(n)}\n{make_line(n)}\n")
        )
    downloads = read_feed_folder(spark, str(tmp_path), multiline=multiline)
    assert downloads.snapshots[0].problem == "deaths: no_header; recovered: no_header"
    assert downloads.usable().ids == [ids[-1]]
    totals = {
        row.snapshot_id: row.totals for row in downloads.parsed(["confirmed"]).collect()
    }
    assert totals == {n: list(range(1, n + 1)) for n in ids}
    assert fetches == []

    assert downloads.snapshots[-1].headers["deaths"].dates[-1] == day(ids[-1])
    assert fetches == [list(ids[-2:])]


def test_duplicate_snapshot_records_keep_latest_fetch(spark):
    snapshots = [
        (1, timestamp_at(2), *[make_header(2)] * 3),
        (1, timestamp_at(1), *[None] * 3),
    ] * 2
    downloads = list_downloads(
        create_small_df(spark, snapshots, SCHEMAS["feed_snapshots"]),
        create_small_df(spark, [(0, 1, "deaths", make_line(2))], SCHEMAS["feed_lines"]),
    )
    (snapshot,) = downloads.snapshots
    assert (snapshot.problem, snapshot.fetched_at) == (None, timestamp_at(2))
    assert snapshot.headers["deaths"].dates == [day(1), day(2)]
    assert [row.totals for row in downloads.parsed().collect()] == [[1, 2]]

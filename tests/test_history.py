"""Tests that incrementally built tables match a full rebuild."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import udf

from epitally.operators.ordering import count_by_bucket, repartition_unless_skewed
from epitally.plans.history import merging, versions
from epitally.plans.history.arrivals import ProcessedDownloadLog
from epitally.plans.history.identity import assign_stable_ids, id_registry_table
from epitally.plans.history.merging import (
    invalid_reports,
    merge_reports,
    initialize_from_feeds,
)
from epitally.plans.history.versions import (
    apply_snapshots,
    extend_history,
    totals_table,
)
from epitally.sources.downloads import read_downloads
from epitally.sources.feeds import read_series
from epitally.sources.partitioned import partition_by_day
from epitally.sources.reports import (
    SERIES_KEY,
    clean_reports,
    get_latest_reports,
    read_reports,
)
from epitally.sources.tables import FEEDS
from epitally.statements import load_statement
from tests.support import (
    assert_same_rows,
    connect,
    day,
    make_input_table,
    make_feed,
    timestamp_at,
    get_physical_plan,
    collect_sorted,
    stored_rows_read,
    written_plans,
)


@pytest.fixture
def downloads(spark, awkward_dir):
    return read_downloads(spark, awkward_dir)


@pytest.fixture
def stated(awkward_dir):
    database = connect(awkward_dir)
    return lambda name: database.sql(load_statement(name))


def test_incremental_history_matches_full_rebuild(downloads, target, stated):
    for snapshot_count in (1, 2, 4, 6, 6):
        history_df = extend_history(
            downloads.only(downloads.ids[:snapshot_count]), target
        )
    assert_same_rows(history_df, stated("total_history"))


def test_history_is_shuffled_once_and_partitioned_by_week(downloads, target):
    with written_plans() as plans:
        history_df = extend_history(downloads, target)
    assert [plan.count("- Exchange ") for plan in plans] == [1]
    weeks = {
        report_date.isocalendar()[:2]
        for (report_date,) in collect_sorted(history_df, "report_date")
    }
    assert len(list(Path(target).glob("history/*/*/part=*"))) == len(weeks)


def test_history_partitioned_by_day_can_be_extended(
    downloads, target, stated, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(versions, "_BY_WEEK", partition_by_day("report_date"))
        extend_history(downloads.only(downloads.ids[:2]), target)
    assert_same_rows(extend_history(downloads, target), stated("total_history"))


def test_recovers_from_crash_between_change_log_and_totals_writes(
    spark, downloads, target, stated
):
    apply_snapshots(downloads.only([-1, 2]), target)
    shutil.rmtree(f"{target}/totals/batch=2")
    Path(target, "arrivals", "ids=-1_2").unlink()
    apply_snapshots(downloads, target)
    assert_same_rows(apply_snapshots(downloads, target), stated("snapshot_changes"))
    totals_df = totals_table(spark, target).read()
    expected = (
        stated("total_history")
        .filter("to_snapshot_id IS NULL")
        .select(*totals_df.columns)
    )
    assert_same_rows(totals_df, expected)


def test_raises_if_last_applied_snapshot_is_missing(downloads, target):
    extend_history(downloads.only([2]), target)
    with pytest.raises(ValueError, match="Snapshot 2 was applied last"):
        extend_history(downloads.only([5]), target)


def test_late_snapshot_is_skipped_and_logged(downloads, target, caplog):
    assert [
        job.ids
        for _, job in ProcessedDownloadLog(downloads.only([-1, 5]), target).pending()
    ] == [[-1, 5]]
    download_log = ProcessedDownloadLog(downloads.usable(), target)
    assert [(number, job.ids) for number, job in download_log.pending()] == [(1, [8])]
    assert download_log.late_ids == [2]
    assert "Snapshot 2 skipped: it came after 5" in caplog.text


def test_id_registry_is_append_only(spark, downloads, target, stated):
    assign_stable_ids(downloads.only([-1]), target)
    assign_stable_ids(downloads, target)
    assert_same_rows(
        assign_stable_ids(downloads, target), stated("stable_location_ids")
    )
    assert id_registry_table(spark, target).batch_numbers() == [-1, 8]


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, target, stated):
    reports_df = read_reports(spark, awkward_dir)
    newer_df, older_df = (
        reports_df.filter(f"published_at {op} '2024-03-10'") for op in (">=", "<")
    )
    for batch_df in (newer_df, older_df, newer_df):
        initialize_from_feeds(read_series(spark, awkward_dir, *FEEDS), target)
        merged_df = merge_reports(batch_df, target)
    assert_same_rows(merged_df, stated("merge_reports_into_feeds"))
    expected_invalid = stated("stream_ingest_reports").filter("outcome != 'accepted'")
    assert_same_rows(invalid_reports(spark, target).read(), expected_invalid)


def test_merge_shuffles_once_on_write_and_once_on_read(spark, awkward_dir, target):
    initialize_from_feeds(read_series(spark, awkward_dir, *FEEDS), target)
    with written_plans() as plans:
        merged_df = merge_reports(read_reports(spark, awkward_dir), target)
    assert [
        plan.count("- Exchange ") for plan in (*plans, get_physical_plan(merged_df))
    ] == [1, 1]


@pytest.mark.parametrize(("places", "shuffles"), [(1_000, 1), (1, 2)])
def test_reports_are_repartitioned_by_series_unless_skewed(spark, places, shuffles):
    rows = [
        (n, timestamp_at(n), "deaths", "P", "C", 1, n % places, "1/1/24", n)
        for n in range(2_000)
    ]
    reports_df = clean_reports(
        spark.createDataFrame(make_input_table("case_reports", rows))
    )
    latest_df = (
        get_latest_reports(repartition_unless_skewed(reports_df, SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .sum("total")
    )
    assert get_physical_plan(latest_df).count("- Exchange ") == shuffles
    assert collect_sorted(latest_df, "sum(total)") == [
        (n,) for n in range(2_000 - places, 2_000)
    ]


@pytest.mark.parametrize(("places", "is_gathered"), [(1_000, True), (1, False)])
def test_skew_is_detected_from_precomputed_counts(spark, places, is_gathered):
    df = spark.range(2_000).selectExpr(f"id % {places} AS place")
    result_df = repartition_unless_skewed(df, ["place"], count_by_bucket(df, ["place"]))
    assert ("Exchange " in get_physical_plan(result_df)) == is_gathered


def test_merge_scans_reports_twice(spark, awkward_dir, target):
    reports_df = read_reports(spark, awkward_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_scanned.add(1)
        return True

    merge_reports(
        reports_df.filter(count_row.asNondeterministic()("report_id")), target
    )
    assert rows_scanned.value == 2 * reports_df.count()


def test_edge_case_and_duplicate_reports_are_merged_or_quarantined_once(spark, target):
    place, null_place = ("P", "C", 1, 2), (None,) * 4
    # These reports, including the malformed date label, are synthetic.
    rows = [
        (1, timestamp_at(0), "deaths", *null_place, "1/1/24", 3),
        (2, None, "deaths", *null_place, None, None),
        (3, timestamp_at(0), "tests", *place, "1/1/24", 4),
        (4, timestamp_at(0), "deaths", *place, "1/1/24", float("nan")),
        (4, timestamp_at(0), "deaths", *place, "1/x/24", 5),
        (5, timestamp_at(0), None, *place, "1/1/24", 6),
        (6, timestamp_at(0), None, *place, "", 7),
        (7, timestamp_at(0), "deaths", "P", "C", 0.0, 2, "1/1/24", None),
        (7, timestamp_at(0), "deaths", "P", "C", -0.0, 2, "1/1/24", None),
    ]
    reports_df = clean_reports(
        spark.createDataFrame(make_input_table("case_reports", rows * 2))
    )
    assert merge_reports(reports_df.limit(0), target).isEmpty()
    assert invalid_reports(spark, target).read().isEmpty()
    merged_df = merge_reports(reports_df, target)
    assert collect_sorted(merged_df, "country", "total", "merge_action") == [
        (None, 3, "inserted")
    ]
    assert collect_sorted(
        invalid_reports(spark, target).read(), "report_id", "outcome"
    ) == [
        (2, "bad_date"),
        (3, "unknown_feed"),
        (4, "bad_date"),
        (4, "no_total"),
        (6, "bad_date"),
        (7, "no_total"),
    ]


@pytest.mark.parametrize("days", [20, 300])
def test_merging_new_day_reads_one_row_per_place_regardless_of_history(
    spark, target, monkeypatch, days
):
    places = [("P", "C", 1, longitude) for longitude in range(20)]
    feed = make_feed(
        spark, "confirmed", [(place, [4] + [None] * (days - 1)) for place in places]
    )
    initialize_from_feeds(feed.daily(), target)
    rows = [
        (n, timestamp_at(0), "confirmed", *place, str(day(days)), 9)
        for n, place in enumerate(places)
    ]
    reports_df = clean_reports(
        spark.createDataFrame(make_input_table("case_reports", rows))
    )
    with stored_rows_read() as row_counts, monkeypatch.context() as patch:
        patch.setattr(merging, "merged_totals", lambda *_: None)
        merge_reports(reports_df, target)
    assert sum(row_counts) == len(places)
    daily_counts = collect_sorted(
        merging.merged_totals(spark, target).dropna(), "report_date", "daily_count"
    )
    assert daily_counts == [(day(0), 4)] * len(places) + [(day(days), 5)] * len(places)

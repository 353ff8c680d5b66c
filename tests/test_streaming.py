"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from epitally.functions.places import PLACE_COLUMNS
from epitally.sources.partitioned import PartitionedTable
from epitally.sources.tables import read_table, stream_table
from epitally.statements import load_statement
from epitally.streaming.incidence import IncidenceAlerts
from epitally.streaming.increments import DailyIncrements
from epitally.streaming.ingest import HourlyActivity, ReportIngest
from epitally.streaming.matching import RecoveredJoin
from epitally.streaming.refresh import PanelRefresh
from epitally.streaming.runner import StreamingJob
from epitally.streaming.silence import SilentPlaces
from epitally.streaming.totals import PLACE_TOTALS_SCHEMA, CountryBoard, CurrentTotals
from tests.support import (
    assert_same_rows,
    connect,
    day,
    make_input_table,
    timestamp_at,
    collect_sorted,
    stored_rows_read,
)

REPORT_JOBS = {
    "stream_ingest_reports": ReportIngest,
    "stream_current_totals": CurrentTotals,
    "stream_daily_increments": DailyIncrements,
    "stream_country_board": CountryBoard,
    "stream_recovered_join": RecoveredJoin,
    "stream_hourly_activity": HourlyActivity,
    "stream_silent_places": SilentPlaces,
    "stream_incidence_alerts": IncidenceAlerts,
}


def make_job(name, spark, target, data_dir):
    if REPORT_JOBS[name] is IncidenceAlerts:
        return IncidenceAlerts(
            spark, target, read_table(spark, data_dir, "place_register")
        )
    return REPORT_JOBS[name](spark, target)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends one Parquet file per batch to an input table and streams it."""

    def append_batches(table_name, *batches):
        table_dir = tmp_path / "input" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        for batch in batches:
            pq.write_table(
                batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
            )
        return stream_table(spark, str(table_dir.parent), table_name, files_per_batch=1)

    return append_batches


def simulate_crash_before_commit(
    target: str, batch_id: int, lose_last_write: bool
) -> None:
    """Remove a batch's checkpoint commit and, optionally, the markers of its last write."""
    for commit in Path(target, "checkpoint", "commits").glob(f"*{batch_id}*"):
        commit.unlink()
    if lose_last_write:
        markers = Path(target).glob(f"*/batch={batch_id}/*/_[AW]*")
        latest_marker = max(markers, key=lambda marker: marker.stat().st_mtime_ns)
        latest_marker.unlink()
        latest_marker.parent.with_name("_CLAIM").unlink(missing_ok=True)


def reports(*entries):
    rows = [
        (hour, timestamp_at(hour), "confirmed", "P", "C", 1, 1, *entry)
        for hour, *entry in entries
    ]
    return make_input_table("case_reports", rows)


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_result_matches_sql_across_batches_and_restarts(
    spark, awkward_dir, target, deliver, name
):
    case_reports = pq.read_table(f"{awkward_dir}/case_reports.parquet")
    job = make_job(name, spark, target, awkward_dir)
    job.catch_up(deliver("case_reports", case_reports[:300]))
    simulate_crash_before_commit(target, 0, lose_last_write=False)
    job.catch_up(deliver("case_reports", case_reports[300:550]))
    simulate_crash_before_commit(target, 1, lose_last_write=True)
    result_df = job.catch_up(deliver("case_reports", case_reports[550:]))
    assert_same_rows(result_df, connect(awkward_dir).sql(load_statement(name)))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_single_report_scans_one_partition_per_table_even_after_compaction(
    spark, awkward_dir, target, deliver, monkeypatch, name
):
    scanned_partitions = set()
    original_scan = PartitionedTable._scan

    def scan_spy(table, paths):
        scanned_partitions.update(
            (table.path, path.rpartition("/")[2]) for path in paths
        )
        return original_scan(table, paths)

    monkeypatch.setattr(PartitionedTable, "_scan", scan_spy)
    monkeypatch.setattr(StreamingJob, "compact_after", 1)
    backlog = [
        (
            1000 + 30 * n + i,
            timestamp_at(24 * n),
            "confirmed",
            "P",
            "C",
            1,
            i,
            f"1/{n + 1}/24",
            n,
        )
        for n in range(9)
        for i in range(30)
    ]
    job = make_job(name, spark, target, awkward_dir)
    job.start(
        deliver("case_reports", make_input_table("case_reports", backlog))
    ).awaitTermination()
    corrections = reports((50, "1/3/24", 7)), reports((51, "1/3/24", 8))
    job.start(deliver("case_reports", *corrections)).awaitTermination()
    assert (
        0
        < len(scanned_partitions)
        == len({table_path for table_path, _ in scanned_partitions})
    )


def test_inactivity_alert_fires_when_other_places_advance_event_time(
    spark, target, deliver
):
    def make_other_place_report(hour):
        return make_input_table(
            "case_reports",
            [(hour, timestamp_at(hour), "x", "Q", "C", 1, 1, None, None)],
        )

    job = SilentPlaces(spark, target)
    job.catch_up(deliver("case_reports", reports((0, None, None))))
    assert (
        job.catch_up(deliver("case_reports", make_other_place_report(72))).collect()
        == []
    )
    alerts_df = job.catch_up(deliver("case_reports", make_other_place_report(80)))
    assert collect_sorted(
        alerts_df, "province_state", "resumed_at", "silent_hours"
    ) == [("P", None, 80)]


def test_correction_merges_two_incidence_alerts(spark, target, deliver):
    register_df = spark.createDataFrame(
        make_input_table("place_register", [(1, "P", "C", 1, 1, 100_000)])
    )
    job = IncidenceAlerts(spark, target, register_df)
    totals = [0] * 7 + [100, 49, 150, 50]
    alerts_df = job.catch_up(
        deliver(
            "case_reports",
            reports(*[(n, str(day(n)), total) for n, total in enumerate(totals)]),
        )
    )
    columns = ("opened_on", "closed_on", "peak_incidence")
    assert collect_sorted(alerts_df, *columns) == [
        (day(7), day(8), 100),
        (day(9), None, 150),
    ]
    alerts_df = job.catch_up(deliver("case_reports", reports((99, str(day(8)), 50))))
    assert collect_sorted(alerts_df, *columns) == [(day(7), None, 150)]


def test_rows_read_per_daily_batch_stay_bounded_as_history_grows(spark, target):
    places = [("P", "C", 1, i) for i in range(20)]
    register_rows = [(i, *place, 100_000) for i, place in enumerate(places)]
    register_df = spark.createDataFrame(
        make_input_table("place_register", register_rows)
    )
    job = IncidenceAlerts(spark, target, register_df)
    rows_read = []
    for batch_id, days in enumerate([range(20), [20], range(21, 104), [104]]):
        rows = [
            (n, timestamp_at(n), "confirmed", *p, str(day(n)), n * n)
            for n in days
            for p in places
        ]
        with stored_rows_read() as row_counts:
            job.apply(
                spark.createDataFrame(make_input_table("case_reports", rows)), batch_id
            )
        rows_read.append(sum(row_counts))
    assert 0 < rows_read[3] < 1.25 * rows_read[1]
    alerts = collect_sorted(job.result(), "opened_on", "closed_on", "peak_date")
    assert alerts == [(day(11), None, day(104))] * len(places)


def test_corrected_outlier_causes_no_precision_loss_in_country_totals(
    spark, target, deliver
):
    baseline = make_input_table(
        "case_reports", [(9, timestamp_at(0), "confirmed", "Q", "C", 1, 1, "1/1/24", 5)]
    )
    batches = [baseline, reports((1, "1/1/24", 1e18)), reports((2, "1/1/24", 1000))]
    totals_df = CountryBoard(spark, target).catch_up(deliver("case_reports", *batches))
    assert collect_sorted(totals_df, "confirmed", "places") == [(1005, 2)]


def test_country_totals_writes_one_file_per_place_bucket(spark, target, deliver):
    places = [
        (None if n % 3 else "", None if n % 2 else "C", None, n or None)
        for n in range(200)
    ]
    rows = [
        (n, timestamp_at(0), "deaths", *place, "1/1/24", 2)
        for n, place in enumerate(places)
    ]
    job = CountryBoard(spark, target)
    totals_df = job.catch_up(
        deliver("case_reports", make_input_table("case_reports", rows * 2))
    )
    assert collect_sorted(totals_df, "country", "deaths", "places") == [
        (None, 200, 100),
        ("C", 200, 100),
    ]
    buckets = Path(job.standing.path).glob("*/*/part=*")
    assert [len(list(bucket.glob("*.parquet"))) for bucket in buckets] == [1] * 8


def test_country_totals_resumes_after_bucketing_change(
    spark, awkward_dir, target, deliver
):
    class CustomBucketedTotals(CountryBoard):
        @property
        def standing(self):
            return self.by_place("standing", PLACE_TOTALS_SCHEMA, PLACE_COLUMNS)

    case_reports = pq.read_table(f"{awkward_dir}/case_reports.parquet")
    CustomBucketedTotals(spark, target).catch_up(
        deliver("case_reports", case_reports[:400])
    )
    totals_df = CountryBoard(spark, target).catch_up(
        deliver("case_reports", case_reports[400:])
    )
    assert_same_rows(
        totals_df, connect(awkward_dir).sql(load_statement("stream_country_board"))
    )


def test_late_total_rewrites_only_its_own_and_adjacent_dates(spark, target, deliver):
    on_time_reports = reports(*[(n, f"1/{n}/24", 10 * n) for n in (1, 2, 3, 5, 6)])
    job = DailyIncrements(spark, target)
    job.catch_up(deliver("case_reports", on_time_reports))
    job.catch_up(deliver("case_reports", reports((9, "1/4/24", 37))))
    rewritten_df = spark.read.parquet(f"{job.daily.path}/batch=1")
    expected = [(day(2), 10), (day(3), 7), (day(4), 13)]
    assert collect_sorted(rewritten_df, "report_date", "daily_count") == expected


def test_late_report_splits_inactivity_period(spark, target, deliver):
    job = SilentPlaces(spark, target)
    alerts_df = job.catch_up(
        deliver("case_reports", reports((0, None, None), (145, None, None)))
    )
    assert collect_sorted(alerts_df, "silent_since", "silent_hours") == [
        (timestamp_at(0), 145)
    ]
    alerts_df = job.catch_up(deliver("case_reports", reports((72, None, None))))
    assert collect_sorted(alerts_df, "silent_since", "silent_hours") == [
        (timestamp_at(72), 73)
    ]


def test_invalid_snapshots_are_logged_but_not_published(
    spark, awkward_dir, target, deliver
):
    snapshots = make_input_table(
        "feed_snapshots", [(5, timestamp_at(0), None, None, None)]
    )
    job = PanelRefresh(
        spark, target, partial(read_table, spark, awkward_dir, "feed_lines")
    )
    log_df = job.catch_up(deliver("feed_snapshots", snapshots))
    assert log_df.collect() == [(5, False, *[None] * 6, False)]
    assert job.live.last_batch() is None


def test_older_snapshot_does_not_overwrite_newer_panel(
    spark, awkward_dir, target, deliver
):
    snapshots = pq.read_table(f"{awkward_dir}/feed_snapshots.parquet").sort_by(
        "snapshot_id"
    )
    job = PanelRefresh(
        spark, target, partial(read_table, spark, awkward_dir, "feed_lines")
    )
    job.catch_up(deliver("feed_snapshots", snapshots.take([0, 2])))
    job.catch_up(deliver("feed_snapshots", snapshots.take([4, 5])))
    simulate_crash_before_commit(target, 1, lose_last_write=True)
    log_df = job.catch_up(deliver("feed_snapshots", snapshots.take([1, 3, 0])))
    connection = connect(awkward_dir)
    assert_same_rows(log_df, connection.sql(load_statement("stream_snapshot_refresh")))
    latest_panel = connection.sql(load_statement("snapshot_backfill")).filter(
        "snapshot_id = 8"
    )
    assert_same_rows(job.live.read(), latest_panel.select(*job.live.columns))

"""Check jobs against hand-computed results and invariants, independently of the SQL statements."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from epitally.catalog import jobs
from epitally.plans.dashboard.transmission import estimate_reproduction
from epitally.plans.panel.exports import to_json_records
from epitally.plans.quality.gate import (
    accepted_table,
    validate_downloads,
    missing_items_table,
)
from epitally.plans.repair import names
from epitally.sources.downloads import read_downloads
from epitally.sources.stored import StoredTable, read_published
from tests.small_world import NORTH, make_sample_tables
from tests.support import (
    assert_same_rows,
    day,
    make_series,
    timestamp_at,
    collect_sorted,
    write_tables,
)

ALL = "true"
CONFIRMED = "feed = 'confirmed'"
LAST_DAY = f"report_date = '{day(15)}'"

# Job name -> (row filter, columns to select, expected rows).
EXPECTED_RESULTS = {
    "deaths_alignment_audit": (
        ALL,
        "loc_id problem right_deaths_line_id",
        [(1, "other_place", None), (2, "no_deaths_row", 10)],
    ),
    "recovered_match_audit": (
        "lower(country) = 'a'",
        "province_state match_status rows_per_date",
        [("North", "matched", 1), ("South", "unmatched", 1), ("south ", "dropped", 0)],
    ),
    "panel_reconciliation": (
        ALL,
        "excess cause",
        [(0, "none"), (2, "null_key"), (4, "gap")],
    ),
    "panel_lineage": (
        LAST_DAY,
        "row_key deaths_line_id recovered_line_id confirmed_total confirmed_diff",
        [(15, 0, 0, 250, 10), (31, 10, None, 118, 100), (47, None, None, 5, None)],
    ),
    "downward_corrections": (
        ALL,
        "report_date fall regained_date",
        [(day(6), 4, day(7))],
    ),
    "stalled_series": (
        ALL,
        "line_id run_days stall_kind",
        [(10, 8, "flat"), (20, 14, "missing")],
    ),
    "spike_outliers": (ALL, "line_id report_date score", [(10, day(15), 100)]),
    "weekday_reporting_profile": (
        f"{CONFIRMED} AND weekday = 1",
        "count_share",
        [(16 / 76,)],
    ),
    "reporting_delays": (
        CONFIRMED,
        "entries late_entries revised_entries mean_delay net_revision",
        [(2, 1, 1, 1.5, 3)],
    ),
    "revision_profile": (
        CONFIRMED,
        "age_days entries revised_entries pending_entries pending_share",
        [(0, 2, 0, 1, 3 / 20), (1, 1, 1, 0, 0)],
    ),
    "validate_feed_files": (
        f"{CONFIRMED} AND snapshot_id IN (2, 3, 5)",
        "snapshot_id header_problem dates_consecutive short_lines",
        [(2, None, True, 2), (3, None, False, 0), (5, "no_header", None, None)],
    ),
    "gate_feed_downloads": (
        CONFIRMED,
        "snapshot_id baseline_snapshot_id places lost_places lost_dates verdict",
        [
            (1, None, 4, 0, 0, "accepted"),
            (2, 1, 2, 2, 0, "missing_places"),
            (3, 1, 4, 0, 1, "missing_dates"),
            (4, 1, 4, 1, 0, "accepted"),
            (5, 4, None, None, None, "bad_header"),
            (6, 4, 0, 4, 0, "empty"),
        ],
    ),
    "resolve_country_names": (
        "feed = 'recovered'",
        "country match_kind",
        [("Aland", "exact"), ("Aland", "loose"), ("Zed", "none")],
    ),
    "match_recovered_loosely": (
        ALL,
        "confirmed_line_id recovered_line_id match_kind",
        [(0, 0, "exact"), (10, 10, "loose"), (20, None, "none")],
    ),
    "fill_missing_totals": (
        "fill_kind = 'interpolated'",
        "line_id filled_total",
        [(10, 7)],
    ),
    "fill_report_calendar": (CONFIRMED, "total age_days", [(8, 0), (8, 1), (12, 0)]),
    "repair_falling_totals": (
        "total != repaired_total",
        "repaired_total new_cases",
        [(12, 2)],
    ),
    "spread_backlogs": ("span_days = 3", "rise spread_rise", [(0, 2), (0, 2), (6, 2)]),
    "country_daily_totals": (
        LAST_DAY,
        "country locations confirmed confirmed_to_date",
        [(" b", 1, 5, 7), ("A", 2, 110, 372)],
    ),
    "location_period_totals": (
        "loc_id = 0 AND grain = 'week'",
        "period_start days_covered confirmed confirmed_change",
        [(day(0), 7, 160, None), (day(7), 7, 70, -90), (day(14), 2, 20, -50)],
    ),
    "latest_totals_rollup": (
        "rollup_level IN ('region', 'world')",
        "confirmed deaths recovered world_region",
        [(5, 9, 1, None), (368, 15, 30, "West"), (373, 24, 31, None)],
    ),
    "active_cases_and_rates": (
        LAST_DAY,
        "line_id active_cases is_impossible",
        [(0, 205, False), (10, None, False), (20, None, True)],
    ),
    "rolling_growth": (
        LAST_DAY,
        "week_cases growth_factor",
        [(None, None), (70, 1), (100, None)],
    ),
    "top_places_per_day": (
        f"{LAST_DAY} AND country = 'A'",
        "place_rank line_id country_share",
        [(1, 10, 100 / 110), (2, 0, 10 / 110)],
    ),
    "incidence_per_100k": (
        f"report_date = '{day(14)}'",
        "line_id incidence world_rank",
        [(0, 7000, 2), (10, 14_000, 1), (20, None, None)],
    ),
    "outbreak_milestones": (
        ALL,
        "first_case_date date_100 peak_date",
        [(day(0), day(0), day(7)), (day(0), day(15), day(15)), (day(14), None, None)],
    ),
    "aligned_country_curves": ("day_no < 2", "country total", [("A", 104), ("A", 114)]),
    "death_lag_by_country": (
        "lag_days = 2",
        "pair_count correlation",
        [(7, None), (7, None)],
    ),
    "map_grid_weekly": (
        "square_degrees = 4",
        "week_start grid_row new_cases locations",
        [(day(0), 2, 62, 2), (day(7), 2, 76, 2), (day(14), 2, 120, 2)],
    ),
    "neighbourhood_cases": (ALL, "line_id neighbour_cases", [(0, 100), (10, 70)]),
    "outbreak_clusters": (
        ALL,
        "line_id cluster_id cluster_cases",
        [(0, 0, 170), (10, 0, 170)],
    ),
    "forecast_linear_trend": (
        f"{CONFIRMED} AND line_id = 0 AND horizon = 14",
        "points_used slope forecast",
        [(15, 0, 10)],
    ),
    "forecast_backtest": (ALL, "horizon trials mean_abs_error", [(1, 2, 50)] * 3),
    "totals_as_known": (
        CONFIRMED,
        "known_on total",
        [(day(0), 5), (day(1), 8), (day(2), 8), (day(5), 12)],
    ),
    "stable_location_ids": (
        "snapshot_id = 4",
        "loc_id stable_id",
        [(0, 3), (1, 2), (2, 1), (3, 4), (4, 1)],
    ),
    "place_identity_groups": (
        "group_size > 1",
        "province_state",
        [("P1",), ("Renamed",)],
    ),
    "merge_reports_into_feeds": (
        "merge_action != 'kept'",
        "feed total daily_count",
        [("confirmed", 8, 8), ("confirmed", 12, -98), ("recovered", 1, 1)],
    ),
    "grouped_diff": ("difference IS NOT NULL", "report_id difference", [(2, 3)]),
    "cumulative_to_daily": (
        ALL,
        "row_key confirmed recovered",
        [(0, 8, 1), (1, 4, None)],
    ),
    "rename_by_name": (
        "place_id = 2",
        "province_state country latitude longitude population",
        [(*NORTH, 2000)],
    ),
    "stream_ingest_reports": (
        "outcome != 'accepted'",
        "report_id outcome",
        [(5, "bad_date")],
    ),
    "stream_current_totals": (
        CONFIRMED,
        "total first_total versions",
        [(8, 5, 2), (12, 12, 1)],
    ),
    "stream_country_board": (ALL, "confirmed deaths recovered places", [(12, 0, 1, 1)]),
    "stream_recovered_join": (
        ALL,
        "confirmed_report_id recovered_report_id",
        [(1, None), (2, 4), (3, None)],
    ),
    "stream_hourly_activity": (
        "deliveries > 1",
        "window_start deliveries reports invalid_reports",
        [(timestamp_at(10), 3, 2, 1)],
    ),
}

# Job name -> (grouping columns, condition that must hold in every group for any input).
INVARIANTS = {
    "panel_reconciliation": (
        "cause",
        "every(cause != 'none' OR nvl(abs(excess), 0) < 1e-6)",
    ),
    "panel_lineage": (
        "",
        "count(DISTINCT row_key) = count(*) AND max(row_key) + 1 = count(*)",
    ),
    "stalled_series": (
        "line_id",
        "sum(run_days) <= datediff(max(last_date), min(first_date)) + 1",
    ),
    "repair_falling_totals": (
        "line_id",
        """nvl(abs(sum(new_cases) - max_by(total, report_date) FILTER (WHERE total IS NOT NULL)), 0)
               < 1e-6""",
    ),
    "spread_backlogs": ("line_id", "nvl(abs(sum(spread_rise) - sum(rise)), 0) < 1e-3"),
    "fill_report_calendar": ("", "count(total) = count(*)"),
    "latest_totals_rollup": (
        "",
        "abs(sum(IF(rollup_level = 'world', -3, 1) * confirmed)) < 1e-3",
    ),
    "map_grid_weekly": (
        "week_start",
        "abs(sum(IF(square_degrees = 1, -2, 1) * new_cases)) < 1e-3",
    ),
    "neighbourhood_cases": ("", "sum(neighbours) % 2 = 0"),
    "reconcile_forecasts": (
        "horizon",
        "abs(sum(IF(node_level = 'world', -3, 1) * forecast)) < 1e-3",
    ),
}


@pytest.fixture(scope="module")
def world_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("world"), make_sample_tables())


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, world_dir, name):
    row_filter, columns, expected = EXPECTED_RESULTS[name]
    assert (
        collect_sorted(
            jobs()[name](spark, world_dir).filter(row_filter), *columns.split()
        )
        == expected
    )


@pytest.mark.parametrize("name", INVARIANTS)
def test_invariants_hold_on_edge_case_tables(spark, awkward_dir, name):
    group_cols, invariant = INVARIANTS[name]
    checks_df = (
        jobs()[name](spark, awkward_dir)
        .groupBy(*group_cols.split())
        .agg(expr(invariant))
    )
    assert {row[-1] for row in checks_df.collect()} == {True}


def test_unmatched_country_names_are_published(spark, world_dir, target, monkeypatch):
    monkeypatch.setattr(names, "work_folder", lambda *_: target)
    names.resolve_country_names(spark, world_dir)
    assert collect_sorted(read_published(spark, target)) == [("Zed", 1)]


def test_panel_row_serializes_to_json(spark, world_dir):
    records = to_json_records(jobs()["daily_panel"](spark, world_dir))
    assert records.filter("row_key = 17").first().json_record == (
        '{"Province/State":"South","Country":"A","latitude":10.1,"longitude":10.0,'
        '"Date":1704153600000,"loc_id":1,"Key":17,"Confirmed":null,"Deaths":0.0,"Recovered":null}'
    )


def test_download_validation_resumes_from_stored_baseline(
    spark, world_dir, target, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    downloads = read_downloads(spark, world_dir)
    published = accepted_table(spark, target, "deaths")
    validate_downloads(downloads.only([1, 2]), target)
    assert collect_sorted(published.read().groupBy("snapshot_id").count()) == [(1, 8)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", raise_interrupted)
        validate_downloads(downloads.only([3, 4]), target)

    single_run_df = jobs()["gate_feed_downloads"](spark, world_dir)
    assert_same_rows(validate_downloads(downloads, target), single_run_df)
    assert collect_sorted(published.read().groupBy("snapshot_id").count()) == [(4, 10)]
    missing_df = (
        missing_items_table(spark, target)
        .read()
        .filter("feed = 'deaths' AND snapshot_id < 6")
    )
    assert collect_sorted(
        missing_df, "snapshot_id", "province_state", "report_date"
    ) == [
        (2, "P3", None),
        (2, "P4", None),
        (3, None, day(0)),
    ]


def reproduction_numbers(spark, totals):
    estimates = estimate_reproduction(make_series(spark, list(totals)))
    return [value for (value,) in collect_sorted(estimates, "reproduction_number")]


def test_reproduction_number_matches_known_growth_rate(spark):
    lags = np.arange(1, 15)
    density = lags**3 * np.exp(-lags / 1.25)
    expected = density.sum() / (density * np.exp(-0.08 * lags)).sum()
    actual = reproduction_numbers(spark, 1e5 * np.exp(0.08 * np.arange(40)))
    assert actual == pytest.approx([expected] * 19, rel=1e-3)


@pytest.mark.parametrize(
    ("typo_day", "factor"), [(30, 10), (30, 0.1), (49, 10), (49, 0.1)]
)
def test_steady_state_reproduction_number_is_robust_to_outlier(spark, typo_day, factor):
    totals = 100.0 * np.arange(50)
    totals[typo_day] *= factor
    assert reproduction_numbers(spark, totals) == pytest.approx([1] * 29, abs=0.3)

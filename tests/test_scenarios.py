from __future__ import annotations

import pytest

from epitally.plans.forecast.scenarios import RATES, estimate_rates, project_totals
from epitally.sources.feeds import rename_place_columns
from epitally.sources.tables import FEEDS
from tests.support import (
    assert_scalable_plan,
    make_input_table,
    make_feed,
    collect_sorted,
)

# Place name -> (confirmed totals, death totals, recovered totals, population).
PLACES = {
    "steady": ([100, 110, 120], [0, 2, 4], [0, 8, 16], 1000),
    "all end at once": ([10, 100, 200], [0, 30, 60], [0, 60, 120], 210),
    "recounted": ([100, 90, 80], [5, 4, 3], [0, 0, 0], 1000),
    "gap": ([100, None, 120], [0, 2, 4], [0, 8, 16], 1000),
    "none active at the end": ([100, 110, 120], [0, 2, 4], [0, 8, 116], 1000),
    "all infected": ([100, 110, 120], [0, 2, 4], [0, 8, 16], 120),
    "no population": ([100, 110, 120], [0, 2, 4], [0, 8, 16], None),
}


@pytest.fixture(scope="module")
def rates(spark):
    feeds = [
        make_feed(
            spark,
            feed,
            [((name, "C", 1, 1), values[i]) for name, values in PLACES.items()],
        )
        for i, feed in enumerate(FEEDS)
    ]
    entries = [
        (i, name, "C", 1, 1, values[3])
        for i, (name, values) in enumerate(PLACES.items())
    ]
    register = rename_place_columns(
        spark.createDataFrame(make_input_table("place_register", entries))
    )
    return estimate_rates(*feeds, register, min_days=2)


def test_rates_match_hand_calculated_values(rates):
    steady, all_resolved, recounted = collect_sorted(rates, "line_id", *RATES)
    assert steady == pytest.approx((0, 20 / (90 + 89), 0.02, 0.08))
    assert all_resolved[2:] == pytest.approx((1 / 3, 2 / 3))
    assert recounted == (20, 0, 0, 0)


def test_projections_match_hand_calculated_values_and_are_capped_at_population(rates):
    projected = project_totals(rates, contact_cuts=[0, 50, 100], horizon_days=60)
    assert_scalable_plan(projected)
    rows = {row[:3]: row[6:] for row in projected.collect()}
    new_cases = 880 * 0.5 * 20 / 179 * 100 / 1000
    assert rows[0, 50, 1] == pytest.approx((120 + new_cases, 6, 24, 90 + new_cases))
    assert rows[0, 100, 60][3] == pytest.approx(100 * 0.9**60)
    assert rows[0, 0, 60][0] > rows[0, 50, 60][0] > rows[0, 100, 60][0] == 120
    assert (len(rows), rows[10, 0, 60][0]) == (3 * 3 * 60, 210)

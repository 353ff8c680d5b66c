"""Synthetic dataset of three places and sixteen days, small enough to verify every job by hand."""

from __future__ import annotations

import pyarrow as pa

from epitally.sources.tables import FEEDS
from tests.support import PLACE_HEADER, make_input_table, timestamp_at, make_wide_table

# North and South are 11 km apart. Day 0 is a Monday.
NORTH = ("North", "A", 10.0, 10.0)
SOUTH = ("South", "A", 10.1, 10.0)
INCOMPLETE_PLACE = (None, " b", None, None)

# Covers a missing value, a reporting backlog, a downward revision, a stale total and a spike.
DIRTY_TOTALS = [4, None, 10, 10, 10, 16, 12, *[18] * 8, 118]

# Header date labels and place lines for each snapshot, identical across all three feeds.
_PLACES = [f"P{i},A,{i},1" for i in range(1, 5)]
DOWNLOADS = {
    1: ("1/1/24,1/2/24", _PLACES),
    2: ("1/1/24,1/2/24,1/3/24", _PLACES[:2]),
    3: ("1/2/24,1/4/24", _PLACES),
    4: ("2024-01-01,2024-01-02", [*_PLACES[:0:-1], "Renamed,A,1,1", _PLACES[1]]),
    5: (None, []),
    6: ("1/1/24,1/2/24", []),
}


def make_sample_tables() -> dict[str, pa.Table]:
    reports = [
        (1, 10, "confirmed", "1/1/24", 5),
        (1, 10, "confirmed", "1/1/24", 5),
        (2, 30, "confirmed", "2024-01-01", 8),
        (3, 130, "confirmed", "1/3/24", 12),
        (4, 50, "recovered", "1/1/24", 1),
        (5, 10, "confirmed", "soon", 3),
    ]
    lines = [
        (snapshot_id, feed, f"{place},1,2")
        for snapshot_id, (_, places) in DOWNLOADS.items()
        for feed in FEEDS
        for place in places
    ]
    rows_by_table = {
        "case_reports": [
            (report_id, timestamp_at(hours), feed, *NORTH, *values)
            for report_id, hours, feed, *values in reports
        ],
        "country_names": [("A", "Aland", "West"), ("B", "Beeland", None)],
        "place_register": [
            (1, *NORTH, 1000),
            (2, *NORTH, 2000),
            (3, *NORTH, 0),
            (4, *SOUTH, 100),
        ],
        "feed_snapshots": [
            (
                snapshot_id,
                timestamp_at(snapshot_id),
                *[labels and f"{PLACE_HEADER},{labels}"] * 3,
            )
            for snapshot_id, (labels, _) in DOWNLOADS.items()
        ],
        "feed_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
    }
    wide_rows_by_feed = {
        "confirmed": [
            (NORTH, range(100, 260, 10)),
            (SOUTH, DIRTY_TOTALS),
            (INCOMPLETE_PLACE, [*[None] * 14, 2, 5]),
        ],
        "deaths": [(NORTH, range(16)), (INCOMPLETE_PLACE, [*[0] * 15, 9])],
        "recovered": [
            (NORTH, range(0, 32, 2)),
            (("south ", "a", 10.104, 10.0), [1] * 16),
            (("X", "Zed", 1.0, 1.0), [0] * 16),
        ],
    }
    return {
        **{name: make_input_table(name, rows) for name, rows in rows_by_table.items()},
        **{
            f"{feed}_wide": make_wide_table(rows)
            for feed, rows in wide_rows_by_feed.items()
        },
    }

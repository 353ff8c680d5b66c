"""Generators for a small edge-case dataset. All names and malformed lines are synthetic."""

from __future__ import annotations

import math
import random
from itertools import count

import pyarrow as pa

from epitally.functions.dates import header_label
from epitally.sources.tables import FEEDS
from tests.support import (
    PLACE_HEADER,
    day,
    make_input_table,
    timestamp_at,
    make_wide_table,
)

DAYS = 45

SKEWED_PLACE = ("Hub", "Aland", 10.0, 10.0)
PLACES = [
    SKEWED_PLACE,
    (None, None, None, None),
    ("Not defined", None, None, None),
    (None, " Azerbaijan", 40.0, 47.0),
    ("Not defined", "Azerbaijan", 40.0, 47.0),
    (None, "  Azerbaijan", 40.0, 47.0),
    ("", "", 0.0, 0.0),
    ("", "", -0.0, 0.0),
    ("Hub", "Aland", math.nan, 10.0),
    ("Hub", "Aland", None, 10.0),
    ("Hub", "Aland", 10.0, math.inf),
    (" hub ", "ALAND", 10.004, 9.995),
    ("Hub", "Aland", 10.01, 10.0),
    ("Hub", "Aland", 10.02, 10.0),
    ("West", "Aland", 10.0, 9.875),
    ("East", "Aland", 10.0, 10.125),
    ("Far East", "Aland", 10.0, 10.3),
    ("Renamed", "Aland", 10.0, 10.3),
    ('Say "when", then', "Île Été", -16.0, 179.95),
    ("Рим", "ÎLE ÉTÉ", -16.0, -179.95),
    ("NA", "\U0001d4b5", 89.95, 0.0),
    ("Pole", "ｚ", 89.95, 180.0),
    ("Off the map", "Zed", 95.0, 200.0),
]

_EDGE_CASE_LABELS = [
    None,
    "",
    "notes",
    "13/13/24",
    "2/30/24",
    " 1/5/24",
    "1/5/24\n",
    "1/5/024",
    "2024-1-5",
]
_EDGE_CASE_FIELDS = [
    "",
    "NA",
    "nan",
    "12.0",
    '"1,204"',
    "pending",
    "1e3",
    " 7",
    "-3",
    '"5"',
    "4.",
    "-0",
]


def make_edge_case_tables(seed: int) -> dict[str, pa.Table]:
    """Generate all eight input tables with edge-case data."""
    rng = random.Random(seed)
    row_counts = rng.sample([36, 39, 42], 3)
    tables = {
        f"{feed}_wide": make_wide_table(
            [(_random_place(rng), _random_totals(rng)) for _ in range(n_rows)]
        )
        for feed, n_rows in zip(FEEDS, row_counts, strict=True)
    }
    register = [
        (i, *_random_place(rng), rng.choice([None, 0, -5, 1000, 2500]))
        for i in range(60)
    ]
    country_names = [
        ("Aland", "Åland", "North"),
        ("aland ", "Little Åland", None),
        ("Île Été", "Summer Isle", "South"),
        ("Azerbaijan", "Azerbaijan", None),
    ]
    return tables | {
        "case_reports": make_input_table("case_reports", make_edge_case_reports(rng)),
        "place_register": make_input_table("place_register", register),
        "country_names": make_input_table("country_names", country_names),
        **_downloads(rng),
    }


def make_minimal_tables(seed: int) -> dict[str, pa.Table]:
    """Trim edge-case tables to ten days, one confirmed row, no recovered rows and one report."""
    tables = make_edge_case_tables(seed)
    for feed, n_rows in zip(FEEDS, (1, 20, 0), strict=True):
        tables[f"{feed}_wide"] = tables[f"{feed}_wide"].select(range(15))[:n_rows]
    return tables | {name: tables[name][:1] for name in ("case_reports", "feed_lines")}


def make_edge_case_reports(rng: random.Random, size: int = 500) -> list[tuple]:
    """Generate shuffled reports with duplicates, often published a whole number of days apart."""
    reports = [
        (
            report_id,
            timestamp_at(
                24 * rng.randint(60, 80) + rng.choice([0, 0, 0, 2.5, 1 / 3600, 23.99])
            ),
            rng.choice([*FEEDS, *FEEDS, "confirmed", "Confirmed"]),
            *_random_place(rng),
            (
                rng.choice(_EDGE_CASE_LABELS)
                if rng.random() < 0.1
                else _random_date_label(rng, _random_report_day(rng))
            ),
            rng.choice([None, math.nan, -1.0, 0.5, 2e7, *range(12)]),
        )
        for report_id in rng.sample(range(-size, size), size)
    ]
    deliveries = reports + rng.choices(reports, k=size // 5)
    return rng.sample(deliveries, len(deliveries))


def _random_place(rng: random.Random) -> tuple:
    return SKEWED_PLACE if rng.random() < 0.25 else rng.choice(PLACES)


def _random_report_day(rng: random.Random) -> int:
    return rng.choice(
        [rng.randint(-2, 3), rng.randint(DAYS - 5, DAYS + 2), rng.randint(68, 73)]
    )


def _random_date_label(rng: random.Random, day_offset: int) -> str:
    date = day(day_offset)
    return rng.choice(
        [header_label(date), f"{date:%m/%d/%Y}", f"{date}", f"{date:%d/%m/%y}"]
    )


def _random_totals(rng: random.Random) -> list[float | None]:
    totals: list[float | None] = []
    running_total = rng.choice([0, 0, 90])
    while len(totals) < DAYS:
        draw = rng.random()
        if draw < 0.06:
            totals += [rng.choice([None, math.nan, -math.inf])] * rng.choice(
                [1, 1, 2, 8, DAYS]
            )
        elif draw < 0.12:
            totals += [running_total] * rng.choice([2, 7, 9])
        elif draw < 0.15:
            totals.append(running_total * 10)
        else:
            running_total += rng.choice([-30, 0, 0.5, 4, 20, 20, 45])
            totals.append(running_total)
    return totals[:DAYS]


def _downloads(rng: random.Random) -> dict[str, pa.Table]:
    valid_header = f"{PLACE_HEADER},1/1/24,1/2/24,1/3/24"
    headers = {
        -1: (valid_header, valid_header, valid_header),
        2: (
            f"{valid_header},notes,2024-01-02",
            f"{PLACE_HEADER},1/1/24",
            f'{valid_header},"a,b",01/02/2024,notes',
        ),
        3: (f"{valid_header},1/3/24", PLACE_HEADER, "  "),
        5: (
            valid_header,
            f"{valid_header},1/5/24,1/4/24",
            "1/2/24,Long,Lat,notes,Country/Region,Province/State,x",
        ),
        8: (f"{valid_header},1/4/24", valid_header, f"{valid_header},"),
        9: (valid_header.replace("Lat", "lat"), None, valid_header),
    }
    snapshots = [
        (snapshot_id, timestamp_at(24 * snapshot_id + 0.5), *feed_headers)
        for snapshot_id, feed_headers in headers.items()
    ]
    line_ids = count(-40, 3)
    lines = [
        (
            next(line_ids),
            snapshot_id,
            feed,
            _random_csv_line(rng, header or valid_header),
        )
        for _ in range(25)
        for snapshot_id, feed_headers in [*headers.items(), (77, (valid_header,) * 3)]
        for feed, header in zip(
            [*FEEDS, "tests"], [*feed_headers, valid_header], strict=True
        )
    ]
    return {
        "feed_snapshots": make_input_table("feed_snapshots", reversed(snapshots)),
        "feed_lines": make_input_table("feed_lines", rng.sample(lines, len(lines))),
    }


def _random_csv_line(rng: random.Random, header: str) -> str:
    place = dict(
        zip(
            PLACE_HEADER.split(","),
            map(_format_csv_field, _random_place(rng)),
            strict=True,
        )
    )
    fields = [
        place.get(
            name,
            (
                rng.choice(_EDGE_CASE_FIELDS)
                if rng.random() < 0.3
                else str(rng.randint(11, 12))
            ),
        )
        for name in header.replace('"a,b"', "ab").split(",")
    ]
    line = ",".join(fields)
    malformed = [
        "",
        "   ",
        ",",
        header,
        f"{line},9",
        line[: rng.randint(0, len(line))],
        f'"{line}',
    ]
    return rng.choice(malformed) if rng.random() < 0.25 else line


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if "," in text else text

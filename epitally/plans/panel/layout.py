"""Precompute the mapping from confirmed columns to recovered columns using the feed headers.

A confirmed cell produces one panel row per recovered cell with the same place and date, or one row
if there is no match. The date mapping is the same for every line, so it is computed once here and
the job only has to join on place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from epitally.functions.constants import lookup_constant
from epitally.functions.dates import positions_by_date

Dates = Sequence[date | None]


@dataclass(frozen=True)
class ColumnMatch:
    """A confirmed column paired with one recovered column of the same date, if any."""

    column_no: int
    report_date: date | None
    is_new_date: bool
    # Number of recovered columns with this date, this match's rank, and its column index.
    matches: int
    match_no: int
    source: int | None
    # Index of the preceding recovered column: within the same date, and for the previous date.
    prior_source: int | None
    prior_date_source: int | None
    # Running counts over the earlier confirmed columns: unmatched columns, and total matches.
    unmatched_before: int
    matches_before: int


COLUMN_MATCH_TYPE = (
    "struct<column_no int, report_date date, is_new_date boolean, matches int, match_no int, "
    "source int, prior_source int, prior_date_source int, unmatched_before int, matches_before int>"
)


def match_columns(confirmed_dates: Dates, recovered_dates: Dates) -> list[ColumnMatch]:
    """Return the column matches for one line in panel order. Null dates match each other."""
    indices_by_date = positions_by_date(recovered_dates)
    column_matches: list[ColumnMatch] = []
    seen_dates: set[date | None] = set()
    unmatched_before = matches_before = 0
    for column_no, day in enumerate(confirmed_dates):
        match_count = len(indices_by_date.get(day, []))
        source_indices = indices_by_date.get(day, [None])
        prior_date_source = column_matches[-1].source if column_matches else None
        column_matches += [
            ColumnMatch(
                column_no=column_no,
                report_date=day,
                is_new_date=day not in seen_dates,
                matches=match_count,
                match_no=match_no,
                source=source_index,
                prior_source=source_indices[match_no - 1],
                prior_date_source=prior_date_source,
                unmatched_before=unmatched_before,
                matches_before=matches_before,
            )
            for match_no, source_index in enumerate(source_indices)
        ]
        seen_dates.add(day)
        unmatched_before += match_count == 0
        matches_before += match_count
    return column_matches


class HeaderLayouts:
    """Header metadata for a set of snapshots, exposed as expressions over ``snapshot_id``.

    Surplus lines hold the deaths cells beyond the end of the confirmed feed. They have no dates, so
    they use separate column matches, selected by the ``is_surplus`` column.
    """

    def __init__(self, dates_by_snapshot: Mapping[int, Mapping[str, Dates]]) -> None:
        self._calendars = dates_by_snapshot
        self._located = {
            snapshot_id: match_columns(dates["confirmed"], dates["recovered"])
            for snapshot_id, dates in dates_by_snapshot.items()
        }
        self._surplus = {
            snapshot_id: match_columns(
                [None] * len(dates["confirmed"]), dates["recovered"]
            )
            for snapshot_id, dates in dates_by_snapshot.items()
        }

    @property
    def snapshot_ids(self) -> list[int]:
        return list(self._calendars)

    @property
    def deaths_match_in_width(self) -> bool:
        return all(
            len(d["deaths"]) == len(d["confirmed"]) for d in self._calendars.values()
        )

    def width(self, feed: str) -> Column:
        """Return the number of value columns in a feed."""
        widths = {
            snapshot_id: len(dates[feed])
            for snapshot_id, dates in self._calendars.items()
        }
        return lookup_constant("snapshot_id", widths, "bigint")

    def slots(self) -> Column:
        """Return a line's column matches as an array of structs."""
        return self._per_line(
            lambda layout: list(map(asdict, layout)), f"array<{COLUMN_MATCH_TYPE}>"
        )

    def rows_per_line(self, count_column: str) -> Column:
        """Count a line's panel rows, given its place's recovered line count in ``count_column``."""
        matched = self._per_line(
            lambda layout: sum(m.matches > 0 for m in layout), "bigint"
        )
        unmatched = self._per_line(
            lambda layout: sum(m.matches == 0 for m in layout), "bigint"
        )
        count = col(count_column)
        return when(count == 0, self.width("confirmed")).otherwise(
            unmatched + count * matched
        )

    def _per_line(self, value_fn, data_type: str) -> Column:
        surplus_value, confirmed_value = (
            lookup_constant(
                "snapshot_id",
                {key: value_fn(layout) for key, layout in layouts.items()},
                data_type,
            )
            for layouts in (self._surplus, self._located)
        )
        return when(col("is_surplus"), surplus_value).otherwise(confirmed_value)

"""Archived downloads of the three CSV feeds, and parsing of their raw lines.

The three headers of a download define its schemas and are validated before any job is planned.
Validation runs in Spark and returns compact layout metadata per file, which is enough to parse all
files in one pass. Column names are fetched lazily, a page at a time, and only for downloads whose
dates a job needs, so appending a download to a large archive does not fetch all the other headers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, lru_cache, partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    expr,
    forall,
    size,
    sort_array,
    struct,
)

from epitally.functions.csv_text import (
    field_number,
    parse_numeric_fields,
    field_text,
    is_blank,
    split_fields,
)
from epitally.functions.dates import parse_header_date, positions_by_date
from epitally.functions.places import CSV_PLACE_COLUMNS, PLACE_COLUMNS
from epitally.operators.balance import repartition_small_scan
from epitally.operators.ordering import with_position
from epitally.operators.reshape import computed_once
from epitally.sources.header_rows import (
    NO_HEADER,
    header_problem,
    unpivot_headers,
    with_layout,
)
from epitally.sources.tables import FEEDS, read_table, create_small_df

FILE_KEY = ("snapshot_id", "feed")

# Downloads processed per Spark job. This limits the number of headers embedded in the query plan.
SNAPSHOTS_PER_JOB = 8
# Downloads whose headers are fetched together. A job may span two pages.
SNAPSHOTS_PER_PAGE = 32
_MAX_CACHED_PAGES = 2


class Layout(NamedTuple):
    """A file's validation error, or its field count and place column positions."""

    problem: str | None = NO_HEADER
    width: int | None = None
    place_at: Sequence[int] = ()


@dataclass(frozen=True)
class Header:
    """The column names of one file; empty if its download failed."""

    names: tuple[str, ...] = ()
    problem: str | None = NO_HEADER

    @cached_property
    def value_positions(self) -> list[int]:
        """The positions of the totals columns, i.e. all non-place columns."""
        return [i for i, name in enumerate(self.names) if name not in CSV_PLACE_COLUMNS]

    @cached_property
    def labels(self) -> tuple[str, ...]:
        return tuple(self.names[i] for i in self.value_positions)

    @cached_property
    def dates(self) -> list[date | None]:
        return [parse_header_date(label) for label in self.labels]

    @cached_property
    def columns_by_date(self) -> dict[date | None, list[int]]:
        return positions_by_date(self.dates)


@dataclass(frozen=True)
class Snapshot:
    """One download of the three feeds."""

    snapshot_id: int
    fetched_at: datetime | None
    layouts: Mapping[str, Layout]
    fetch_headers: Callable[[], Mapping[str, Header]]

    @property
    def headers(self) -> Mapping[str, Header]:
        """The header of each feed. Unlike layouts, headers may be fetched lazily."""
        return self.fetch_headers()

    @property
    def problem(self) -> str | None:
        """The combined header validation errors, or None if the snapshot is valid."""
        errors = [
            f"{feed}: {layout.problem}"
            for feed, layout in self.layouts.items()
            if layout.problem
        ]
        return "; ".join(errors) or None


@dataclass(frozen=True)
class Downloads:
    """Snapshots, oldest first, with DataFrames of their headers and raw lines.

    Lines have ``line_id`` and ``line_text``, keyed by file. Both DataFrames may also contain rows
    from other snapshots.
    """

    snapshots: tuple[Snapshot, ...]
    raw_headers: DataFrame
    raw_lines: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.raw_lines.sparkSession

    @property
    def ids(self) -> list[int]:
        return [snapshot.snapshot_id for snapshot in self.snapshots]

    def only(self, ids: Iterable[int]) -> Downloads:
        """Select the snapshots with the given ids."""
        id_set = set(ids)
        return replace(
            self, snapshots=tuple(s for s in self.snapshots if s.snapshot_id in id_set)
        )

    def usable(self) -> Downloads:
        """Select the snapshots whose three headers are all valid."""
        return self.only(s.snapshot_id for s in self.snapshots if s.problem is None)

    def newest(self) -> Downloads:
        """Select only the latest snapshot, if any."""
        return self.only(self.ids[-1:])

    def after(self, snapshot_id: int | None) -> Downloads:
        """Select the snapshots newer than ``snapshot_id``, or all of them if it is None."""
        return self.only(
            key for key in self.ids if snapshot_id is None or key > snapshot_id
        )

    def in_jobs(self, batch_size: int = SNAPSHOTS_PER_JOB) -> Iterator[Downloads]:
        """Yield consecutive batches of snapshots, each small enough for one job."""
        for start in range(0, len(self.snapshots), batch_size):
            yield replace(self, snapshots=self.snapshots[start : start + batch_size])

    def in_files(self, feeds: Sequence[str] = FEEDS) -> Column:
        """Return a predicate matching lines from these snapshots and feeds."""
        return col("snapshot_id").isin(self.ids) & col("feed").isin(*feeds)

    def data_lines(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Return the non-blank raw lines of these snapshots and feeds."""
        lines = self.raw_lines.filter(self.in_files(feeds) & ~is_blank("line_text"))
        return repartition_small_scan(lines, "line_id")

    def numbered_lines(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Return :meth:`data_lines` with ``loc_id``, the zero-based position within each file."""
        return with_position(self.data_lines(feeds), "loc_id", ["line_id"], FILE_KEY)

    def parsed(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Apply :meth:`parse` to the data lines of these snapshots and feeds."""
        return self.parse(self.data_lines(feeds))

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add place, ``totals`` and data quality columns to raw lines of files with valid headers.

        Missing-value markers, absent fields and unparseable numbers become null; extra fields are
        ignored. Malformed lines have a nonzero ``unreadable_fields`` or a ``field_count`` that
        differs from ``header_width``.
        """
        layouts = [
            (snapshot.snapshot_id, feed, layout.width, layout.place_at)
            for snapshot in self.snapshots
            for feed, layout in snapshot.layouts.items()
            if layout.problem is None
        ]
        schema = (
            "snapshot_id bigint, feed string, header_width int, place_at array<int>"
        )
        joined = lines.join(
            create_small_df(self.spark, layouts, schema), list(FILE_KEY)
        )
        return _parse_fields(computed_once(joined, "fields", split_fields("line_text")))


def fetch_snapshots(
    headers: DataFrame, ids: Iterable[int] = ()
) -> tuple[Snapshot, ...]:
    """Collect a small header DataFrame into snapshots, oldest first, with all column names.

    Snapshots in ``ids`` are included even if they have no header row.
    """

    def to_snapshot(snapshot_id: int, files: Sequence[Row]) -> Snapshot:
        file_headers = {
            file.feed: Header(tuple(file.names or ()), file.problem) for file in files
        }
        headers_by_feed = dict.fromkeys(FEEDS, Header()) | file_headers
        return _build_snapshot(snapshot_id, files, lambda: headers_by_feed)

    return tuple(
        to_snapshot(*item) for item in _files_by_snapshot(headers, ids, "names").items()
    )


def list_snapshots(headers: DataFrame, ids: Iterable[int] = ()) -> tuple[Snapshot, ...]:
    """Like :func:`fetch_snapshots`, but fetch column names lazily by page, for large archives."""
    files = _files_by_snapshot(headers, ids)

    @lru_cache(_MAX_CACHED_PAGES)
    def fetch_page(page: tuple[int, ...]) -> dict[int, Snapshot]:
        rows = headers.filter(col("snapshot_id").between(page[0], page[-1]))
        return {
            snapshot.snapshot_id: snapshot for snapshot in fetch_snapshots(rows, page)
        }

    def fetch_headers(page: tuple[int, ...], snapshot_id: int) -> Mapping[str, Header]:
        return fetch_page(page)[snapshot_id].headers

    return tuple(
        _build_snapshot(
            snapshot_id, files[snapshot_id], partial(fetch_headers, page, snapshot_id)
        )
        for page in batched(files, SNAPSHOTS_PER_PAGE)
        for snapshot_id in page
    )


def list_downloads(snapshots_df: DataFrame, raw_lines: DataFrame) -> Downloads:
    """List the downloads in a DataFrame with one row of header lines per snapshot."""
    headers = unpivot_headers(snapshots_df)
    return Downloads(list_snapshots(headers), headers, raw_lines)


def read_downloads(spark: SparkSession, data_dir: str) -> Downloads:
    """Read the downloads archived in the ``feed_snapshots`` and ``feed_lines`` tables."""
    snapshots_df = read_table(spark, data_dir, "feed_snapshots")
    return list_downloads(snapshots_df, read_table(spark, data_dir, "feed_lines"))


def read_newest_download(spark: SparkSession, data_dir: str) -> Downloads:
    """Read the latest valid archived download, if any, fetching only its three headers."""
    snapshots_df = read_table(spark, data_dir, "feed_snapshots")
    for feed in FEEDS:
        header = array(split_fields(f"{feed}_header"))
        snapshots_df = snapshots_df.filter(
            forall(header, lambda names: header_problem(names).isNull())
        )
    headers = unpivot_headers(snapshots_df.orderBy(desc("snapshot_id")).limit(1))
    return Downloads(
        fetch_snapshots(headers), headers, read_table(spark, data_dir, "feed_lines")
    )


def _files_by_snapshot(
    headers: DataFrame, ids: Iterable[int], *extra_cols: str
) -> dict[int, list[Row]]:
    """Collect file layouts and ``extra_cols`` by snapshot, with snapshots and files ascending."""
    file = struct("feed", "fetched_at", *Layout._fields, *extra_cols)
    grouped = (
        with_layout(headers).groupBy("snapshot_id").agg(sort_array(collect_set(file)))
    )
    files = {snapshot_id: [] for snapshot_id in ids} | dict(grouped.collect())
    return {snapshot_id: files[snapshot_id] for snapshot_id in sorted(files)}


def _build_snapshot(
    snapshot_id: int,
    files: Sequence[Row],
    fetch_headers: Callable[[], Mapping[str, Header]],
) -> Snapshot:
    """Build a snapshot from its file rows, keeping the latest fetch of any duplicate file."""
    layouts = {
        file.feed: Layout(file.problem, file.width, file.place_at) for file in files
    }
    fetched_at = max(filter(None, (file.fetched_at for file in files)), default=None)
    return Snapshot(
        snapshot_id, fetched_at, dict.fromkeys(FEEDS, Layout()) | layouts, fetch_headers
    )


def _parse_fields(lines: DataFrame) -> DataFrame:
    province, country, latitude, longitude = (
        expr(f"get(fields, place_at[{i}])") for i in range(len(PLACE_COLUMNS))
    )
    place_columns_first = f"array_max(place_at) < {len(PLACE_COLUMNS)}"
    value_positions = f"""
        IF({place_columns_first},
           sequence({len(PLACE_COLUMNS)}, header_width - 1),
           array_except(sequence(0, header_width - 1), place_at))
    """
    value_fields = f"""
        IF({place_columns_first} AND size(fields) >= header_width,
           slice(fields, {len(PLACE_COLUMNS) + 1}, header_width - {len(PLACE_COLUMNS)}),
           transform({value_positions}, at -> get(fields, at)))
    """
    parsed_columns = {
        "province_state": field_text(province),
        "country": field_text(country),
        "latitude": field_number(latitude),
        "longitude": field_number(longitude),
        "totals": parse_numeric_fields("value_fields"),
        "field_count": size("fields"),
    }
    unparsed_fields = expr(f"""
        array_compact(zip_with(concat(slice(place_at, 3, 2), {value_positions}),
                               concat(array(latitude, longitude), totals),
                               (at, number) -> IF(number IS NULL, get(fields, at), NULL)))
        """)
    invalid_count = size(
        F.filter(unparsed_fields, lambda field: field_text(field).isNotNull())
    )
    return (
        lines.withColumn("value_fields", expr(value_fields))
        .withColumns(parsed_columns)
        .withColumn("unreadable_fields", invalid_count)
        .drop("fields", "value_fields", "place_at", "values_at")
    )

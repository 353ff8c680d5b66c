"""Readers for downloads stored as CSV files.

The directory layout is ``<snapshot id>/<feed>.csv`` or, with Hive-style partitioning,
``snapshot_id=<id>/feed=<feed>``. A feed is a single file or a directory of part files ordered by
name. The first non-blank line of every part must be the feed's header, or the feed is rejected.

Each line of a download is one record, so a line truncated inside quotes cannot corrupt others.
With ``multiline``, quoted fields may span lines instead, as in spreadsheet exports.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftleft,
)

from epitally.functions.constants import lookup_constant
from epitally.functions.csv_text import is_blank, split_fields
from epitally.functions.places import PLACE_COLUMNS
from epitally.operators.balance import repartition_small_scan
from epitally.operators.date_inference import DateFormats, DateInference
from epitally.session import materialize
from epitally.sources.csv_records import CsvRecords
from epitally.sources.downloads import (
    FILE_KEY,
    SNAPSHOTS_PER_PAGE,
    Downloads,
    Snapshot,
    fetch_snapshots,
    list_snapshots,
)
from epitally.sources.feeds import Feed
from epitally.sources.file_order import with_row_offsets
from epitally.sources.files import find_files
from epitally.sources.tables import FEEDS

_SNAPSHOT_FOLDER = r".*/(?:snapshot_id=)?(-?[0-9]{1,18})"
_FEED_FILE = rf"/(?:feed=)?({'|'.join(FEEDS)})(?:\.csv(?:\.gz|\.bz2)?)?(?:/|$)"
# A line id packs the line's position into this many low bits, with the file number above them.
_POSITION_BITS = 40


@dataclass(frozen=True)
class FileDownloads(Downloads):
    """Downloads whose lines are read lazily from files by :func:`scan_text`."""

    def data_lines(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        return self.numbered_lines(feeds).drop("loc_id")

    def numbered_lines(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        """Read the files of these snapshots and feeds, and number their lines without a sort.

        Lines get a counter as each file split is scanned, and are checkpointed to keep it stable.
        Each split's starting offset is then computed from one summary row per split.
        """
        scanned = self._counted_lines(feeds)
        split_key = [*FILE_KEY, "uri", "split_start"]
        file_window = Window.partitionBy(*FILE_KEY).orderBy("uri", "split_start")
        header_lines = (~lag("uri").over(file_window).eqNullSafe(col("uri"))).cast(
            "int"
        )
        data_line_count = expr("lines - header_lines")
        split_offsets = (
            scanned.groupBy(*split_key)
            .agg(expr("count(*) AS lines"), expr("min(counter) AS first_counter"))
            .withColumn("header_lines", header_lines)
            .select(
                *split_key,
                expr("first_counter + header_lines AS first_counter"),
                (F.sum(data_line_count).over(file_window) - data_line_count).alias(
                    "lines_before"
                ),
            )
        )
        numbered = (
            repartition_small_scan(scanned, "counter")
            .join(split_offsets, split_key)
            .filter("counter >= first_counter")
            .selectExpr(
                *FILE_KEY,
                "lines_before + counter - first_counter AS loc_id",
                "line_text",
            )
        )
        return self._with_line_ids(numbered)

    def _counted_lines(self, feeds: Sequence[str]) -> DataFrame:
        lines = self.raw_lines.filter(self.in_files(feeds))
        return _materialize_with_counter(
            lines.select(*FILE_KEY, "uri", "split_start", "line_text")
        )

    def _with_line_ids(self, numbered: DataFrame) -> DataFrame:
        offsets = {
            snapshot_id: len(FEEDS) * rank for rank, snapshot_id in enumerate(self.ids)
        }
        feed_no = expr(f"array_position(array{FEEDS}, feed)")
        file_no = lookup_constant("snapshot_id", offsets, "bigint") + feed_no
        line_id = shiftleft(file_no, _POSITION_BITS) + col("loc_id")
        return numbered.withColumn("line_id", line_id)


@dataclass(frozen=True)
class StoredDownloads(FileDownloads):
    """Downloads whose lines and headers come from a checkpoint that includes line counters."""

    def _counted_lines(self, feeds: Sequence[str]) -> DataFrame:
        return self.raw_lines.filter(self.in_files(feeds))


@dataclass(frozen=True)
class MultilineDownloads(FileDownloads):
    """Downloads whose lines are complete CSV records, already numbered by the multiline reader."""

    def numbered_lines(self, feeds: Sequence[str] = FEEDS) -> DataFrame:
        return self._with_line_ids(self.raw_lines.filter(self.in_files(feeds)))


def read_feed_folder(
    spark: SparkSession,
    folder: str,
    ids: Iterable[int] | None = None,
    multiline: bool = False,
) -> FileDownloads:
    """Read all downloads in a folder, or only ``ids``, without listing or opening other files."""
    folders = _list_snapshot_folders(spark, folder)
    selected_ids = folders.keys() if ids is None else folders.keys() & ids
    return _open_folders(spark, {key: folders[key] for key in selected_ids}, multiline)


def iter_downloads_newest_first(
    spark: SparkSession, folder: str, multiline: bool = False
) -> Iterator[FileDownloads]:
    """Lazily open and yield each download in a folder, newest first.

    Unless ``multiline`` is set, a single file scan provides both the headers and the lines.
    """
    folders = _list_snapshot_folders(spark, folder)
    for snapshot_id in sorted(folders, reverse=True):
        yield _open_folders(
            spark, {snapshot_id: folders[snapshot_id]}, multiline, store=True
        )


def read_download(
    spark: SparkSession, folder: str, multiline: bool = True
) -> FileDownloads:
    """Read the feeds directly under a folder as a single download with snapshot id 0."""
    entries = find_files(spark, folder, "*")
    paths = [path for path in entries if re.fullmatch(f".*{_FEED_FILE}", path)]
    file_key = {
        "snapshot_id": expr("0L"),
        "feed": regexp_extract("uri", f".*{_FEED_FILE}", 1),
    }
    return _open(spark, paths, file_key, [0], multiline)


def read_csv_feed(
    spark: SparkSession,
    name: str,
    path: str,
    date_formats: DateFormats = DateInference.MONTH_FIRST,
    multiline: bool = True,
) -> Feed:
    """Read a confirmed, deaths or recovered feed from a CSV of any name, width and date format."""
    files = _open(
        spark, [path], {"snapshot_id": expr("0L"), "feed": lit(name)}, [0], multiline
    )
    header = files.snapshots[0].headers[name]
    if header.problem:
        raise ValueError(f"The {name} feed at {path} cannot be read: {header.problem}")
    lines = files.parsed([name]).select("line_id", *PLACE_COLUMNS, "totals")
    return Feed(name, lines, header.labels, date_formats)


def scan_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the non-blank lines of all files under ``paths``, with file and split metadata."""
    lines = spark.read.text(list(paths), recursiveFileLookup=True).selectExpr(
        "value AS line_text",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_modification_time AS modified_at",
    )
    return lines.filter(~is_blank("line_text"))


def extract_headers(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the first line of each file from :func:`scan_text` into column ``names``."""
    with_counter = lines.withColumn("counter", monotonically_increasing_id())
    first_lines = with_counter.groupBy("uri", *extra_cols).agg(
        expr("min_by(line_text, struct(split_start, counter)) AS header")
    )
    return first_lines.withColumn("names", split_fields("header"))


def _materialize_with_counter(lines: DataFrame) -> DataFrame:
    return materialize(lines.withColumn("counter", monotonically_increasing_id()))


def _list_snapshot_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    matches = (
        re.fullmatch(_SNAPSHOT_FOLDER, path) for path in find_files(spark, folder, "*")
    )
    return {int(match[1]): match[0] for match in matches if match}


def _open_folders(
    spark: SparkSession,
    folders: Mapping[int, str],
    multiline: bool,
    store: bool = False,
) -> FileDownloads:
    snapshot_id, feed = (
        regexp_extract("uri", _SNAPSHOT_FOLDER + _FEED_FILE, n) for n in (1, 2)
    )
    file_key = {"snapshot_id": snapshot_id.try_cast("bigint"), "feed": feed}
    return _open(
        spark, list(folders.values()), file_key, sorted(folders), multiline, store
    )


def _open(
    spark: SparkSession,
    paths: Sequence[str],
    file_key: dict[str, Column],
    ids: list[int],
    multiline: bool,
    store: bool = False,
) -> FileDownloads:
    is_selected = col("snapshot_id").isin(ids)
    if not multiline:
        lines = scan_text(spark, paths).withColumns(file_key)
        if store:
            lines = _materialize_with_counter(lines.filter(is_selected))
        parts = extract_headers(lines.filter(is_selected), *FILE_KEY, "modified_at")
        downloads_cls = StoredDownloads if store else FileDownloads
        return downloads_cls(*_resolve_snapshots_and_headers(parts, ids), lines)
    records = CsvRecords.scan(spark, paths)
    parts = records.files().withColumns(file_key).filter(is_selected)
    parts = materialize(with_row_offsets(parts, "data_records", FILE_KEY))
    lines = records.rows(parts.select("uri", *FILE_KEY, "rows_before"))
    numbered = lines.selectExpr(
        *FILE_KEY, "rows_before + record_no AS loc_id", "line_text"
    )
    return MultilineDownloads(*_resolve_snapshots_and_headers(parts, ids), numbered)


def _resolve_snapshots_and_headers(
    parts: DataFrame, ids: Sequence[int]
) -> tuple[tuple[Snapshot, ...], DataFrame]:
    """Compare part file headers on the executors and keep one per snapshot and feed.

    Headers spanning multiple pages are checkpointed so fetching a page does not rescan the files.
    """
    headers = parts.groupBy(*FILE_KEY).agg(
        expr("min_by(names, uri) AS names"),
        expr("min(names) = max(names) AS parts_agree"),
        expr(
            "convert_timezone('UTC', CAST(max(modified_at) AS TIMESTAMP_NTZ)) AS fetched_at"
        ),
    )
    if len(ids) <= SNAPSHOTS_PER_PAGE:
        return fetch_snapshots(headers, ids), headers
    checkpointed = materialize(headers)
    return list_snapshots(checkpointed, ids), checkpointed

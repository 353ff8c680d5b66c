"""Quality gate that checks a file's place and date coverage against the last accepted file."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from epitally.functions.constants import lookup_constant
from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA, clean_places
from epitally.operators.reshape import unpack
from epitally.plans.history.arrivals import ProcessedDownloadLog
from epitally.session import materialize, work_folder
from epitally.sources.downloads import FILE_KEY, Downloads, read_downloads
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS, create_small_df

# Maximum fraction of the baseline's places that may be missing from a file.
MAX_MISSING_FRACTION = 0.25

VALIDATION_RESULT_SCHEMA = (
    "snapshot_id bigint, feed string, baseline_snapshot_id bigint, "
    "places bigint, lost_places bigint, lost_dates int, verdict string"
)
MISSING_ITEM_SCHEMA = (
    f"snapshot_id bigint, feed string, {PLACE_SCHEMA}, report_date date"
)
CELL_SCHEMA = f"{MISSING_ITEM_SCHEMA}, line_id bigint, column_no int, total double"

# An item is either a place or a date in a file; the columns that do not apply are null.
_ITEM_KEY = (*PLACE_COLUMNS, "report_date")


class ValidationResult(NamedTuple):
    """One row of the validation results table."""

    snapshot_id: int
    feed: str
    baseline_snapshot_id: int | None
    places: int | None
    lost_places: int | None
    lost_dates: int | None
    verdict: str


def gate_feed_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded file against the last accepted one to reject truncated files."""
    return validate_downloads(
        read_downloads(spark, data_dir), work_folder(spark, "gate")
    )


def validate_downloads(downloads: Downloads, output_dir: str) -> DataFrame:
    """Validate downloads not yet recorded in ``output_dir`` and return all results to date.

    Each feed's latest accepted file overwrites its :func:`accepted_table`, which is the baseline
    for later runs. Items missing from rejected files are appended to :func:`missing_items_table`.
    """
    spark = downloads.spark
    results_table = StoredTable(
        spark, f"{output_dir}/verdicts", VALIDATION_RESULT_SCHEMA
    )
    for batch_id, batch in ProcessedDownloadLog(
        downloads, f"{output_dir}/arrivals"
    ).pending():
        parsed = clean_places(batch.parsed())
        lines = materialize(
            parsed.select(*FILE_KEY, *PLACE_COLUMNS, "line_id", "totals")
        )
        item_files = materialize(_files_by_item(batch, lines, output_dir, batch_id))
        results = list(_validate_files(batch, item_files))
        latest_accepted = {
            row.feed: row.snapshot_id for row in results if row.verdict == "accepted"
        }
        for feed, snapshot_id in latest_accepted.items():
            cells = _extract_cells(batch.only([snapshot_id]), lines, feed)
            accepted_table(spark, output_dir, feed).replace(cells, batch_id)
        results_df = create_small_df(spark, results, VALIDATION_RESULT_SCHEMA)
        rejected_files = results_df.filter("verdict NOT IN ('accepted', 'bad_header')")
        missing_items = item_files.join(rejected_files, "feed").filter(
            "array_contains(files, baseline_snapshot_id) AND NOT array_contains(files, snapshot_id)"
        )
        missing_items_table(spark, output_dir).append(missing_items, batch_id)
        results_table.append(results_df.coalesce(1), batch_id)
    return results_table.read()


def accepted_table(spark: SparkSession, output_dir: str, feed: str) -> StoredTable:
    """Return the table of cells from a feed's latest accepted file, with cleaned places."""
    return StoredTable(spark, f"{output_dir}/{feed}", CELL_SCHEMA)


def missing_items_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the table with one row per baseline place or date missing from a rejected file."""
    return StoredTable(spark, f"{output_dir}/losses", MISSING_ITEM_SCHEMA)


def _files_by_item(
    batch: Downloads, lines: DataFrame, output_dir: str, batch_id: int
) -> DataFrame:
    """Map each feed's items to the batch and stored baseline ``files`` that contain them."""
    date_rows = [
        (snapshot.snapshot_id, feed, *[None] * len(PLACE_COLUMNS), day)
        for snapshot in batch.snapshots
        for feed, header in snapshot.headers.items()
        for day in set(header.dates) - {None}
    ]
    items = create_small_df(batch.spark, date_rows, MISSING_ITEM_SCHEMA)
    items = items.unionByName(lines.select(*FILE_KEY, *PLACE_COLUMNS), True)
    for feed in FEEDS:
        baseline = accepted_table(batch.spark, output_dir, feed).read(before=batch_id)
        items = items.unionByName(
            baseline.filter("column_no = 0").select(*FILE_KEY, *PLACE_COLUMNS), True
        )
        items = items.unionByName(
            baseline.select(*FILE_KEY, "report_date").dropna().distinct(), True
        )
    files_agg = expr("sort_array(collect_set(snapshot_id)) AS files")
    return items.groupBy("feed", *_ITEM_KEY).agg(files_agg)


def _validate_files(
    batch: Downloads, item_files: DataFrame
) -> Iterator[ValidationResult]:
    """Validate files in order. A batch has few files, so there are few combinations to collect."""
    combinations = item_files.groupBy("feed", isnull("report_date"), "files").count()
    item_counts = defaultdict(dict)
    for feed, is_place, snapshot_ids, count in combinations.collect():
        item_counts[feed, is_place][frozenset(snapshot_ids)] = count
    for feed in FEEDS:
        place_counts, date_counts = item_counts[feed, True], item_counts[feed, False]
        baseline_id = max(
            frozenset().union(*place_counts).difference(batch.ids), default=None
        )
        for snapshot in batch.snapshots:
            id_fields = (snapshot.snapshot_id, feed, baseline_id)
            if snapshot.headers[feed].problem:
                yield ValidationResult(*id_fields, None, None, None, "bad_header")
                continue
            num_places = _count(place_counts, snapshot.snapshot_id)
            num_missing = [
                _count(counts, baseline_id, snapshot.snapshot_id)
                for counts in (place_counts, date_counts)
            ]
            if not num_places:
                verdict = "empty"
            elif num_missing[0] > MAX_MISSING_FRACTION * _count(
                place_counts, baseline_id
            ):
                verdict = "missing_places"
            elif num_missing[1]:
                verdict = "missing_dates"
            else:
                verdict, baseline_id = "accepted", snapshot.snapshot_id
            yield ValidationResult(*id_fields, num_places, *num_missing, verdict)


def _count(
    counts: Mapping[frozenset, int],
    present_in: int | None,
    absent_from: int | None = None,
) -> int:
    return sum(
        count
        for ids, count in counts.items()
        if present_in in ids and absent_from not in ids
    )


def _extract_cells(download: Downloads, lines: DataFrame, feed: str) -> DataFrame:
    dates = {
        snapshot.snapshot_id: snapshot.headers[feed].dates
        for snapshot in download.snapshots
    }
    cells = unpack(lines.filter(download.in_files([feed])), position="column_no")
    report_date = lookup_constant("snapshot_id", dates, "array<date>")[col("column_no")]
    return cells.withColumn("report_date", report_date)

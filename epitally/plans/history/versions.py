"""Change data capture across downloads, stored as a change log and an SCD Type 2 history.

Each download is deduplicated to one value per feed, cleaned place and date: the first non-null
total by line, then by column. Downloads are compared series by series, and only changed cells
produce rows. A download that arrives after a newer one is skipped with a warning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lead, nvl, posexplode

from epitally.functions.constants import typed_literal, lookup_constant
from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA, clean_places
from epitally.operators.balance import estimate_shuffle_partitions
from epitally.operators.joins import (
    broadcast_if_small,
    last_per_key,
    hint_sort_merge_join,
    null_safe_join,
)
from epitally.operators.reshape import unpack
from epitally.plans.history.arrivals import ProcessedDownloadLog
from epitally.session import materialize, work_folder
from epitally.sources.downloads import FILE_KEY, Downloads, read_downloads
from epitally.sources.partitioned import (
    LAYOUT_COLUMNS,
    PartitionedTable,
    period_index_sql,
)
from epitally.sources.reports import ENTRY_KEY, SERIES_KEY
from epitally.sources.stored import DELETED_COLUMN, StoredTable
from epitally.sources.tables import create_small_df

_ENTRY_SCHEMA = f"feed string, {PLACE_SCHEMA}, report_date date"
TOTALS_SCHEMA = f"{_ENTRY_SCHEMA}, total double"
CHANGE_SCHEMA = (
    f"snapshot_id bigint, previous_snapshot_id bigint, {_ENTRY_SCHEMA}, "
    "change_kind string, old_total double, new_total double"
)
HISTORY_SCHEMA = (
    f"{_ENTRY_SCHEMA}, version_no int, total double, from_snapshot_id bigint, "
    "to_snapshot_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)

# Weekly partitions keep a series' days adjacent, so its place is stored only once per partition.
_BY_WEEK = period_index_sql("report_date", 7)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the totals table from successive downloads, and return the change log."""
    return apply_snapshots(
        read_downloads(spark, data_dir), work_folder(spark, "snapshot-changes")
    )


def apply_snapshots(downloads: Downloads, target: str) -> DataFrame:
    """Apply each new usable download to the stored totals, and return the full change log."""
    totals = totals_table(downloads.spark, target)
    change_log = StoredTable(downloads.spark, f"{target}/changes", CHANGE_SCHEMA)
    for batch_id, batch, changes in iter_pending_changes(downloads, target):
        change_log.append(changes.filter("previous_snapshot_id IS NOT NULL"), batch_id)
        updates = changes.selectExpr(
            "*", "new_total AS total", f"new_total IS NULL AS {DELETED_COLUMN}"
        )
        for snapshot_id in batch.ids:
            totals.upsert(
                updates.filter(col("snapshot_id") == snapshot_id), snapshot_id
            )
    return change_log.read()


def totals_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of totals as of the last applied download."""
    return StoredTable(spark, f"{target}/totals", TOTALS_SCHEMA, ENTRY_KEY)


def total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each published total, with its validity interval."""
    return extend_history(
        read_downloads(spark, data_dir), work_folder(spark, "total-history")
    )


def extend_history(downloads: Downloads, target: str) -> DataFrame:
    """Close and open versions for each new usable download, and return the full history."""
    path = f"{target}/history"
    key = (*ENTRY_KEY, "version_no")
    history = PartitionedTable(downloads.spark, path, HISTORY_SCHEMA, _BY_WEEK, key)
    for batch_id, batch, changes in iter_pending_changes(downloads, target):
        fetch_times = {
            snapshot.snapshot_id: snapshot.fetched_at for snapshot in batch.snapshots
        }
        events = changes.select(
            *ENTRY_KEY,
            expr("new_total AS total"),
            expr("snapshot_id AS from_snapshot_id"),
            lookup_constant("snapshot_id", fetch_times, "string")
            .cast("timestamp_ntz")
            .alias("valid_from"),
        )
        entries = _with_latest_versions(events, history.read_near(events, batch_id))
        partitioned = history.arrange(
            entries,
            SERIES_KEY,
            estimate_shuffle_partitions(history.spark, events.count()),
        )
        history.write(_build_versions(partitioned), batch_id, is_arranged=True)
    return history.read()


def iter_pending_changes(
    downloads: Downloads, target: str
) -> Iterator[tuple[int, Downloads, DataFrame]]:
    """Yield ``(batch_id, batch, changes)`` for usable downloads not yet applied to ``target``.

    The very first download has no predecessor, so all its values are inserts.
    """
    usable = downloads.usable()
    processed_log = ProcessedDownloadLog(usable, f"{target}/arrivals")
    for batch_id, batch in processed_log.pending():
        ids = [processed_log.last_id, *batch.ids]
        if ids[0] is not None and ids[0] not in usable.ids:
            raise ValueError(
                f"Snapshot {ids[0]} was applied last and is needed for comparison"
            )
        yield batch_id, batch, _diff_snapshots(usable.only(ids), list(pairwise(ids)))


def _diff_snapshots(
    downloads: Downloads, steps: Sequence[tuple[int | None, int]]
) -> DataFrame:
    headers = [
        header
        for snapshot in downloads.snapshots
        for header in snapshot.headers.values()
    ]
    calendar = sorted({day for header in headers for day in header.dates if day})
    by_snapshot = expr(
        "map_from_entries(collect_list(struct(snapshot_id, totals))) AS versions"
    )
    series = _values(downloads, calendar).groupBy(*SERIES_KEY).agg(by_snapshot)
    snapshot_pairs = typed_literal(
        [
            {"previous_snapshot_id": old_id, "snapshot_id": new_id}
            for old_id, new_id in steps
        ],
        "array<struct<snapshot_id bigint, previous_snapshot_id bigint>>",
    )
    changed_series = materialize(
        series.select("*", inline(snapshot_pairs))
        .selectExpr(
            "*", "versions[previous_snapshot_id] AS old", "versions[snapshot_id] AS new"
        )
        .filter("old IS DISTINCT FROM new")
        .drop("versions")
    )
    exploded_dates = posexplode(typed_literal(calendar, "array<date>")).alias(
        "i", "report_date"
    )
    return (
        changed_series.select("*", exploded_dates)
        .filter("old[i] IS DISTINCT FROM new[i]")
        .selectExpr(
            "snapshot_id",
            "previous_snapshot_id",
            "feed",
            *PLACE_COLUMNS,
            "report_date",
            """CASE WHEN old[i] IS NULL THEN 'insert'
                    WHEN new[i] IS NULL THEN 'delete'
                    ELSE 'update' END AS change_kind""",
            "old[i] AS old_total",
            "new[i] AS new_total",
        )
    )


def _values(downloads: Downloads, calendar: Sequence[date]) -> DataFrame:
    """Deduplicate to one row per snapshot, feed and cleaned place, with totals by calendar day."""
    key = (*SERIES_KEY, "snapshot_id")
    lines = materialize(
        _align_to_calendar(downloads, calendar).select(*key, "line_id", "totals")
    )
    duplicate_keys = broadcast_if_small(
        materialize(lines.groupBy(*key).count().filter("count > 1"))
    )
    merged = (
        unpack(null_safe_join(lines, duplicate_keys, key, "semi"))
        .groupBy(*key, "day_no")
        .agg(expr("min_by(total, line_id) FILTER (WHERE total IS NOT NULL) AS total"))
        .groupBy(*key)
        .agg(expr("sort_array(collect_list(struct(day_no, total))).total AS totals"))
    )
    return (
        null_safe_join(lines, duplicate_keys, key, "anti").drop("line_id").union(merged)
    )


def _align_to_calendar(downloads: Downloads, calendar: Sequence[date]) -> DataFrame:
    """Return the cleaned lines with the leftmost non-null total for each calendar day."""
    layouts = [
        (
            snapshot.snapshot_id,
            feed,
            [header.columns_by_date.get(day, []) for day in calendar],
        )
        for snapshot in downloads.snapshots
        for feed, header in snapshot.headers.items()
    ]
    schema = "snapshot_id bigint, feed string, columns array<array<int>>"
    aligned_totals_sql = """
        transform(array(totals), line -> transform(columns, at ->
            IF(size(at) = 1, line[at[0]], get(array_compact(transform(at, i -> line[i])), 0))))[0]
    """
    lines = downloads.parsed().join(
        create_small_df(downloads.spark, layouts, schema), list(FILE_KEY)
    )
    return clean_places(lines).withColumn("totals", expr(aligned_totals_sql))


def _with_latest_versions(events: DataFrame, history: DataFrame) -> DataFrame:
    """Union the events with the latest stored version of each affected entry."""
    affected = null_safe_join(history, hint_sort_merge_join(events), ENTRY_KEY, "semi")
    latest = last_per_key(affected, ENTRY_KEY, ["version_no"])
    return latest.unionByName(events, allowMissingColumns=True)


def _build_versions(partitioned: DataFrame) -> DataFrame:
    """Build the versions that events open or close. An event with a null total only closes one."""
    entry_window = Window.partitionBy(*LAYOUT_COLUMNS, "report_date", *SERIES_KEY)
    window = entry_window.orderBy("from_snapshot_id")
    version_increment = expr("nvl(version_no, IF(total IS NULL, 0, 1))")
    versions = partitioned.withColumns(
        {
            "version_no": F.sum(version_increment).over(window).cast("int"),
            "to_snapshot_id": nvl(
                "to_snapshot_id", lead("from_snapshot_id").over(window)
            ),
            "valid_to": nvl("valid_to", lead("valid_from").over(window)),
        }
    )
    return versions.filter("total IS NOT NULL")

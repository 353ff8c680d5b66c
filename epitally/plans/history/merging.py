"""Upsert live reports into the stored totals of the wide feeds.

The table has one logical row per feed, place and date. Each stored row covers an eight-week period
of a series and holds arrays of dates, totals and daily counts, plus the initial totals and the
merged reports. A merge reads only the periods and buckets in the incoming batch, rewrites only
changed rows, and never shuffles individual cells. The one daily count per period that depends on
earlier periods is finalized at read time, so a merge never has to read other periods.

Rows are repartitioned before their dates, totals and counts are computed, and are then written
without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, last, struct, when

from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA
from epitally.functions.series import carried_forward, last_known
from epitally.operators.balance import estimate_shuffle_partitions
from epitally.operators.joins import aggregate_by
from epitally.operators.ordering import count_by_bucket, repartition_unless_skewed
from epitally.operators.reshape import computed_once, unpack
from epitally.session import materialize, work_folder
from epitally.sources.feeds import deduplicate_places, read_series
from epitally.sources.partitioned import (
    LAYOUT_COLUMNS,
    GROUP_COLUMN,
    PartitionedTable,
    partition_by_period_and_bucket,
    period_index_sql,
    period_start,
)
from epitally.sources.reports import (
    OUTCOME_SCHEMA,
    SERIES_KEY,
    get_latest_reports,
    is_valid,
    read_reports,
    with_validation_outcome,
)
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS

_REPORTS_TYPE = "array<struct<report_date date, published_at timestamp_ntz, report_id bigint, total double>>"
_SCHEMA = (
    f"feed string, {PLACE_SCHEMA}, period bigint, dates array<date>, totals array<double>, "
    f"daily_counts array<double>, first_date date, start_totals array<double>, reports {_REPORTS_TYPE}"
)
_PERIOD_DAYS = 56
# A period's arrays take a few kilobytes.
_PERIODS_PER_TASK = 50_000
_ROW_KEY = (*SERIES_KEY, "period")
_SOURCE_COLUMNS = ("first_date", "start_totals", "reports")
_START_DATES_SQL = "transform(start_totals, (total, i) -> date_add(first_date, i))"


def merge_reports_into_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert live reports into the feeds' totals and recompute the daily counts they affect."""
    target = work_folder(spark, "merged-totals")
    initialize_from_feeds(read_series(spark, data_dir, *FEEDS), target)
    return merge_reports(read_reports(spark, data_dir), target)


def initialize_from_feeds(series: DataFrame, target: str) -> None:
    """Initialize the table from the first line of each feed and place, unless it already exists."""
    date_bounds = ("first_date", "first_date + size(totals) - 1")
    first_period, last_period = (
        period_index_sql(day, _PERIOD_DAYS) for day in date_bounds
    )
    initial_periods = (
        deduplicate_places(series)
        .selectExpr("*", f"explode(sequence({first_period}, {last_period})) AS period")
        .selectExpr(
            "*",
            f"datediff({period_start('period', _PERIOD_DAYS)}, first_date) AS since",
        )
        .selectExpr(
            *_ROW_KEY,
            "first_date + greatest(since, 0) AS first_date",
            f"slice(totals, greatest(since, 0) + 1, {_PERIOD_DAYS} + least(since, 0)) AS totals",
        )
    )
    table = _series_table(series.sparkSession, target)
    num_periods = series.selectExpr(
        f"nvl(sum({last_period} - {first_period} + 1), 0)"
    ).first()[0]
    rows = (
        _arrange_for_write(table, initial_periods, num_periods)
        .selectExpr(
            "*",
            "totals AS start_totals",
            f"CAST(array() AS {_REPORTS_TYPE}) AS reports",
        )
        .withColumn("dates", expr(_START_DATES_SQL))
    )
    table.write(_with_daily_counts(rows), batch=0, is_arranged=True)


def merge_reports(reports: DataFrame, target: str) -> DataFrame:
    """Merge one batch of cleaned reports into the stored table, and return the table.

    Invalid reports are quarantined in ``<target>/invalid``. An older report never overwrites a
    newer one, so merges are idempotent and batches may arrive in any order.
    """
    spark = reports.sparkSession
    invalid, counts = _validate_and_count_reports(reports)
    invalid_reports(spark, target).upsert(with_validation_outcome(invalid))
    table = _series_table(spark, target)
    collect_sql = (
        "collect_list(struct(report_date, published_at, report_id, total)) AS incoming"
    )
    period = expr(period_index_sql("report_date", _PERIOD_DAYS))
    latest = get_latest_reports(
        repartition_unless_skewed(reports, SERIES_KEY, counts)
    ).withColumn("period", period)
    incoming = materialize(aggregate_by(latest, _ROW_KEY, collect_sql))
    table.write(
        _with_daily_counts(
            _apply_latest_reports(_join_stored_periods(incoming, table))
        ),
        is_arranged=True,
    )
    return merged_totals(spark, target)


def merged_totals(spark: SparkSession, target: str) -> DataFrame:
    """Read the merged totals, each marked as inserted, updated or kept since the initial load."""
    series_window = Window.partitionBy(GROUP_COLUMN, *SERIES_KEY).orderBy("period")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_columns = {
        "brought_forward": last(last_known(), ignorenulls=True).over(preceding_window),
        "first_known": expr(
            "array_position(transform(totals, x -> x IS NOT NULL), true) - 1"
        ),
    }
    periods = _series_table(spark, target).read_grouped(SERIES_KEY, _PERIODS_PER_TASK)
    cells = unpack(periods.withColumns(carryover_columns), position="i")
    return cells.selectExpr(
        "*", "datediff(dates[i], first_date) AS start_no"
    ).selectExpr(
        "feed",
        *PLACE_COLUMNS,
        "dates[i] AS report_date",
        "total",
        "daily_counts[i] - IF(i = first_known, nvl(brought_forward, 0), 0) AS daily_count",
        """CASE WHEN (start_no BETWEEN 0 AND size(start_totals) - 1) IS NOT TRUE THEN 'inserted'
                WHEN total <=> get(start_totals, start_no) THEN 'kept'
                ELSE 'updated' END AS merge_action""",
    )


def invalid_reports(spark: SparkSession, target: str) -> StoredTable:
    """Return the quarantine table of invalid reports and their rejection reasons."""
    return StoredTable(spark, f"{target}/invalid", OUTCOME_SCHEMA, ["report_id"])


def _validate_and_count_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct invalid reports and valid report counts per series bucket, in one pass."""
    flagged = reports.withColumn("invalid", when(~is_valid(), struct("*")))
    counts = materialize(count_by_bucket(flagged, SERIES_KEY, "invalid"))
    return counts.filter("invalid IS NOT NULL").select("invalid.*"), counts.filter(
        "invalid IS NULL"
    )


def _arrange_for_write(
    table: PartitionedTable, rows: DataFrame, num_periods: int
) -> DataFrame:
    return table.arrange(
        rows,
        SERIES_KEY,
        estimate_shuffle_partitions(table.spark, num_periods, _PERIODS_PER_TASK),
    )


def _join_stored_periods(incoming: DataFrame, table: PartitionedTable) -> DataFrame:
    """Combine each incoming period with its stored row, if any, partitioned for writing."""
    stored = table.read_near(incoming).select(*_ROW_KEY, *_SOURCE_COLUMNS)
    combined = incoming.unionByName(stored, allowMissingColumns=True)
    agg_exprs = [
        f"first({name}, true) AS {name}" for name in ("incoming", *_SOURCE_COLUMNS)
    ]
    partitioned = _arrange_for_write(table, combined, combined.count())
    return aggregate_by(partitioned, [*LAYOUT_COLUMNS, *_ROW_KEY], *agg_exprs).filter(
        "incoming IS NOT NULL"
    )


def _apply_latest_reports(series: DataFrame) -> DataFrame:
    """Keep the latest report per date and recompute totals, dropping rows with unchanged reports."""
    latest_sql = (
        "filter(pooled, (r, i) -> NOT r.report_date <=> get(pooled, i + 1).report_date)"
    )
    dates_sql = f"sort_array(array_union(nvl({_START_DATES_SQL}, array()), reports.report_date))"
    total_sql = "nvl(reported[day], get(start_totals, datediff(day, first_date)))"
    return (
        computed_once(
            series, "pooled", "sort_array(concat(incoming, nvl(reports, array())))"
        )
        .transform(computed_once, "winners", latest_sql)
        .filter("winners IS DISTINCT FROM reports")
        .selectExpr(
            "part", *_ROW_KEY, "first_date", "start_totals", "winners AS reports"
        )
        .transform(
            computed_once,
            "reported",
            "map_from_arrays(reports.report_date, reports.total)",
        )
        .transform(computed_once, "dates", dates_sql)
        .transform(computed_once, "totals", f"transform(dates, day -> {total_sql})")
    )


def _with_daily_counts(series: DataFrame) -> DataFrame:
    counts_sql = "transform(totals, (total, i) -> total - nvl(get(so_far, i - 1), 0))"
    forward_filled = computed_once(series, "so_far", carried_forward())
    return forward_filled.withColumn("daily_counts", expr(counts_sql))


def _series_table(spark: SparkSession, target: str) -> PartitionedTable:
    partitioning = partition_by_period_and_bucket(spark, PLACE_COLUMNS)
    return PartitionedTable(spark, f"{target}/totals", _SCHEMA, partitioning, _ROW_KEY)

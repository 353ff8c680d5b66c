"""Main job: transform three wide feeds of cumulative counts into one table of daily increments.

The panel preserves the behavior that its consumers expect, including these known quirks:

* deaths cells are joined to confirmed cells by position, regardless of place or date;
* recovered totals are joined on place and date, so multiple matches fan out into multiple rows;
* a total stays cumulative after a gap, and wherever the country or a coordinate is missing.

:mod:`epitally.plans.panel.by_key` builds a panel without these quirks.

All joins operate on whole feed lines, with the totals packed in arrays. Lines are exploded into
cells only in the last step, where each row's key and increment are computed arithmetically, so
individual cells are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    first,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from epitally.functions.places import (
    PLACE_COLUMNS,
    PLACE_SCHEMA,
    clean_places,
    clean_province,
    is_complete_place,
)
from epitally.operators.balance import rebalance_before_explode
from epitally.operators.joins import hint_sort_merge_join, null_safe_join
from epitally.operators.ordering import OrderedRows
from epitally.operators.reshape import rechunk_arrays
from epitally.plans.panel.layout import HeaderLayouts
from epitally.session import materialize
from epitally.sources.downloads import Downloads
from epitally.sources.feeds import Feed, read_feeds
from epitally.sources.tables import FEEDS, create_small_df

PANEL_COLUMNS = (*PLACE_COLUMNS, "report_date", "loc_id", "row_key", *FEEDS)
PANEL_SCHEMA = (
    f"{PLACE_SCHEMA}, report_date date, loc_id bigint, row_key bigint, "
    "confirmed double, deaths double, recovered double"
)

# Join the recovered lines of a place in chunks, so that a skewed key is spread across tasks.
COPIES_PER_CHUNK = 256

_PLACE_KEY = (*PLACE_COLUMNS, "snapshot_id")
_LINE_KEY = ["line_id", "snapshot_id"]


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three wide feeds and build one indexed table of daily increments per location."""
    return build_panel(*read_feeds(spark, data_dir))


def build_panel(confirmed: Feed, deaths: Feed, recovered: Feed) -> DataFrame:
    """Build the panel from three feeds, each with any number of date columns.

    ``loc_id`` is the zero-based index of the confirmed line, and ``row_key`` that of the panel row.
    """
    return panel_rows(confirmed, deaths, recovered).select(*PANEL_COLUMNS)


def panel_rows(
    confirmed: Feed, deaths: Feed, recovered: Feed, is_reused: bool = False
) -> DataFrame:
    """Build the panel with lineage columns, materializing the joined lines if ``is_reused``.

    The extra columns are the confirmed ``line_id``, ``opens_date`` (true on one row per line and
    date), and each feed's ``_line_id``, ``_total`` and ``_diff``.
    """
    feeds = dict(zip(FEEDS, (confirmed, deaths, recovered), strict=True))
    lines = {
        name: feed.lines.selectExpr("0L AS snapshot_id", "*")
        for name, feed in feeds.items()
    }
    layouts = HeaderLayouts({0: {name: feed.dates for name, feed in feeds.items()}})
    return _explode_to_panel_rows(_join_lines(lines, layouts, is_reused), layouts).drop(
        "snapshot_id"
    )


def build_snapshot_panels(
    downloads: Downloads, parsed_lines: DataFrame | None = None, is_reused: bool = True
) -> DataFrame:
    """Build one panel per usable download, identified by ``snapshot_id``.

    All snapshots are joined in one job. If ``is_reused`` is set, the joined lines are materialized
    so that reading a single panel is cheap. Pass ``parsed_lines`` if they are already materialized.
    """
    columns = (*_LINE_KEY, *PLACE_COLUMNS, "totals")
    if parsed_lines is None:
        parsed_lines = materialize(downloads.parsed().select("feed", *columns))
    lines = {
        feed: parsed_lines.filter(f"feed = '{feed}'").select(*columns) for feed in FEEDS
    }
    layouts = HeaderLayouts(
        {
            snapshot.snapshot_id: {
                feed: header.dates for feed, header in snapshot.headers.items()
            }
            for snapshot in downloads.snapshots
        }
    )
    joined = _join_lines(lines, layouts, is_reused)
    return _explode_to_panel_rows(joined, layouts).select("snapshot_id", *PANEL_COLUMNS)


def _join_lines(
    lines: Mapping[str, DataFrame], layouts: HeaderLayouts, store: bool
) -> DataFrame:
    confirmed = clean_places(lines["confirmed"])
    recovered = clean_places(lines["recovered"])
    line_index = _build_line_index(confirmed, lines["deaths"], recovered, layouts)
    paired = _join_by_position(confirmed, lines["deaths"], line_index, layouts)
    joined = _join_recovered(paired, recovered)
    return materialize(joined) if store else joined


def _build_line_index(
    confirmed: DataFrame,
    deaths: DataFrame,
    recovered: DataFrame,
    layouts: HeaderLayouts,
) -> DataFrame:
    """Assign line numbers to the confirmed and deaths lines without shuffling their totals.

    Each confirmed line also gets the key of its first panel row and ``copies``, the number of
    recovered lines with the same place. A sentinel row with no place follows each confirmed feed
    and holds these values for the first surplus line.
    """
    sentinels = create_small_df(
        confirmed.sparkSession,
        [(snapshot_id, True) for snapshot_id in layouts.snapshot_ids],
        "snapshot_id bigint, is_surplus boolean",
    )
    places = (
        confirmed.selectExpr(*_PLACE_KEY, "line_id", "false AS is_surplus")
        .unionByName(sentinels, allowMissingColumns=True)
        .withColumn("province_state", clean_province())
    )
    recovered_counts = recovered.groupBy(*_PLACE_KEY).agg(expr("count(*) AS copies"))
    entries = null_safe_join(places, recovered_counts, _PLACE_KEY, "left").selectExpr(
        *_LINE_KEY, "'confirmed' AS feed", "is_surplus", "nvl(copies, 0) AS copies"
    )
    entries = entries.unionByName(
        deaths.selectExpr(*_LINE_KEY, "'deaths' AS feed"), allowMissingColumns=True
    )
    ordered = OrderedRows.by(entries, ["snapshot_id", "feed", "is_surplus", "line_id"])
    weights = {"line_no": lit(1), "first_key": layouts.rows_per_line("copies")}
    return materialize(
        ordered.with_sums_before(weights, ["snapshot_id", "feed"]).result()
    )


def _join_by_position(
    confirmed: DataFrame,
    deaths: DataFrame,
    line_index: DataFrame,
    layouts: HeaderLayouts,
) -> DataFrame:
    """Align deaths cells with confirmed cells by position, in arrays of the confirmed width."""
    combined = confirmed.selectExpr("'confirmed' AS feed", "*").unionByName(
        deaths.selectExpr("'deaths' AS feed", *_LINE_KEY, "totals"),
        allowMissingColumns=True,
    )
    numbered = hint_sort_merge_join(combined).join(line_index, [*_LINE_KEY, "feed"])
    confirmed_struct = struct(
        *PLACE_COLUMNS,
        "line_id",
        "copies",
        "first_key",
        col("totals").alias("confirmed"),
    )
    is_confirmed = col("feed") == "confirmed"
    join_key = ["line_no", "snapshot_id"]
    if layouts.deaths_match_in_width:
        paired = numbered.groupBy(*join_key).agg(
            first(when(is_confirmed, confirmed_struct), True).alias("own"),
            first(when(~is_confirmed, col("totals")), True).alias("deaths"),
            first(when(~is_confirmed, array("line_id")), True).alias("deaths_ids"),
        )
    else:
        # Rechunking moves deaths cells across lines, so tag each cell with its source line ID.
        cells_expr = "transform(totals, total -> named_struct('id', line_id, 'total', total)) AS cells"
        rechunked_deaths = rechunk_arrays(
            numbered.filter(~is_confirmed).selectExpr(*join_key, cells_expr),
            "line_no",
            "cells",
            layouts.width("confirmed"),
            ["snapshot_id"],
        ).selectExpr(*join_key, "cells.total AS deaths", "cells.id AS deaths_ids")
        confirmed_lines = numbered.filter(is_confirmed).select(
            *join_key, confirmed_struct.alias("own")
        )
        paired = confirmed_lines.join(rechunked_deaths, join_key, "full")
    # Keys of surplus lines continue from the confirmed feed's sentinel row (one per snapshot).
    sentinels = line_index.filter("is_surplus").select(
        "snapshot_id",
        "is_surplus",
        expr("struct(line_no, first_key, copies) AS tail"),
        layouts.rows_per_line("copies").alias("tail_rows"),
    )
    return (
        paired.select("*", "own.*")
        .withColumns(
            {"is_surplus": isnull("line_id"), "province_state": clean_province()}
        )
        .join(broadcast(sentinels), ["snapshot_id", "is_surplus"], "left")
        .selectExpr(
            *_PLACE_KEY,
            "line_id",
            "line_no",
            "confirmed",
            "deaths",
            "deaths_ids",
            "is_surplus",
            "nvl(copies, tail.copies) AS copies",
            "nvl(first_key, tail.first_key + (line_no - tail.line_no) * tail_rows) AS first_key",
        )
    )


def _join_recovered(paired: DataFrame, recovered: DataFrame) -> DataFrame:
    """Left join the recovered lines on place, producing one row per line and match.

    The panel lists all matches within each date, so a match's increment is relative to the previous
    match, and the first wraps around to the last. ``prior_copy`` holds those previous totals, or
    null if they equal the current ones.
    """
    recovered_lines = (
        OrderedRows.by(recovered, ["line_id"], within=_PLACE_KEY)
        .with_position("copy_no", _PLACE_KEY)
        .with_previous({"prior_copy": "totals"}, _PLACE_KEY, wrap=True)
        .result()
        .selectExpr(
            *_PLACE_KEY,
            f"copy_no DIV {COPIES_PER_CHUNK} AS chunk",
            "copy_no",
            "line_id AS recovered_id",
            "totals AS recovered",
            "nullif(prior_copy, totals) AS prior_copy",
        )
    )
    chunk_ids = expr(
        f"explode(sequence(0L, greatest(copies - 1, 0) DIV {COPIES_PER_CHUNK}))"
    )
    joined = null_safe_join(
        paired.withColumn("chunk", chunk_ids),
        hint_sort_merge_join(recovered_lines),
        [*_PLACE_KEY, "chunk"],
        "left",
    )
    return rebalance_before_explode(joined.fillna({"copy_no": 0}), "line_no", "copy_no")


def _explode_to_panel_rows(lines: DataFrame, layouts: HeaderLayouts) -> DataFrame:
    """Explode joined lines into panel rows.

    The rows of a confirmed cell are ordered by recovered line, then by recovered column. Only the
    first row subtracts the previous confirmed and deaths totals; later rows subtract their own.
    """
    cells = (
        lines.withColumn("prior_copy", expr("nvl(prior_copy, recovered)"))
        .select("*", is_complete_place().alias("is_complete"), inline(layouts.slots()))
        .withColumn("opens_cell", expr("copy_no = 0 AND match_no = 0"))
        .filter("opens_cell OR (copies > 0 AND matches > 0)")
        .filter("NOT is_surplus OR column_no < size(deaths)")
    )
    prior_column = "column_no - IF(opens_cell, 1, 0)"
    prior_recovered = """
        CASE WHEN opens_cell THEN get(prior_copy, prior_date_source)
             WHEN match_no = 0 THEN get(prior_copy, prior_source)
             ELSE get(recovered, prior_source) END
    """
    return cells.selectExpr(
        *_PLACE_KEY,
        "report_date",
        "IF(is_surplus, NULL, line_no) AS loc_id",
        """first_key + IF(copies = 0, column_no,
               unmatched_before + copies * matches_before + copy_no * matches + match_no
           ) AS row_key""",
        *_measure_expressions(
            "confirmed", "column_no", f"get(confirmed, {prior_column})"
        ),
        *_measure_expressions("deaths", "column_no", f"get(deaths, {prior_column})"),
        *_measure_expressions("recovered", "source", prior_recovered),
        "line_id",
        "opens_cell AND is_new_date AS opens_date",
        "line_id AS confirmed_line_id",
        # A deaths line that was not rechunked stores a single ID for all of its cells.
        """IF(column_no < size(deaths), nvl(get(deaths_ids, column_no), deaths_ids[0]), NULL)
               AS deaths_line_id""",
        "IF(matches > 0, recovered_id, NULL) AS recovered_line_id",
    )


def _measure_expressions(feed: str, position: str, prior_total: str) -> list[str]:
    total = f"get({feed}, {position})"
    return [
        f"{total} - IF(is_complete, nvl({prior_total}, 0), 0) AS {feed}",
        f"{total} AS {feed}_total",
        f"{total} - IF(is_complete, {prior_total}, NULL) AS {feed}_diff",
    ]

"""Skew-resistant row numbers, running sums, ranks and lags.

A window function processes each group in a single task, and an unpartitioned window moves all rows
to one task. This module instead range-partitions rows into evenly sized, sorted blocks. Each block
is processed independently, then adjusted using a small carry-over row from the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    nvl,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from epitally.operators.balance import estimate_shuffle_partitions
from epitally.operators.joins import null_safe_join
from epitally.session import materialize, shuffle_width

_BLOCK_COL = "_block"
_ROW_IN_BLOCK_COL = "_row_in_block"
# A materialized constant column that lets an ungrouped table be treated as a single group.
_WHOLE = "_whole"
_PROBE_BUCKETS_PER_PARTITION = 16

# Groups with at most this many rows are never worth splitting.
SMALL_GROUP_MAX_ROWS = 500


@dataclass(frozen=True)
class OrderedRows:
    """A totally ordered DataFrame that supports adding order-dependent columns.

    Every ``group_by`` must be a prefix of the sort columns. Sorting is ascending with nulls first,
    and grouping is null-safe.
    """

    rows: DataFrame
    sort_columns: tuple[str, ...]
    blocks: DataFrame | None

    @classmethod
    def by(
        cls,
        rows: DataFrame,
        order_by: Sequence[str],
        within: Sequence[str] = (),
        distinct: bool = False,
    ) -> OrderedRows:
        """Order ``rows`` by ``within`` and then ``order_by``, deduplicating if ``distinct`` is set.

        Subsequent calls must group by at least ``within``. If those groups are not skewed, regular
        window functions are used, which need only a single shuffle.
        """
        columns = (*within, *order_by)
        if within and not _has_large_group(rows, within):
            return cls(
                rows.repartition(*within).distinct() if distinct else rows,
                columns,
                None,
            )
        blocks = _materialize_sorted_blocks(
            rows.distinct() if distinct else rows, columns
        )
        return cls(
            blocks.repartitionById(shuffle_width(rows.sparkSession), _BLOCK_COL),
            columns,
            blocks,
        )

    def with_position(self, name: str, group_by: Sequence[str] = ()) -> OrderedRows:
        """Add a consecutive, zero-based row number within each group."""
        if self.blocks is None or group_by:
            return self.with_sums_before({name: lit(1)}, group_by)
        return replace(self, rows=_with_row_numbers(self.rows, self.blocks, name, ()))

    def with_sums_before(
        self, weights: Mapping[str, Column], group_by: Sequence[str] = ()
    ) -> OrderedRows:
        """Add a per-group running sum of each named weight, excluding the current row."""
        preceding_rows = self._window(group_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        zero = lit(0)
        sums = {
            name: F.sum(weight).over(preceding_rows) for name, weight in weights.items()
        }
        rows = self.rows.withColumns(
            {name: nvl(total, zero) for name, total in sums.items()}
        )
        if self.blocks is None:
            return replace(self, rows=rows)
        preceding_blocks = _cross_block_window(group_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_exprs = {
            name: F.sum(F.sum(weight)).over(preceding_blocks)
            for name, weight in weights.items()
        }
        corrections = {
            name: col(name) + nvl(_carry_column_name(name), zero) for name in weights
        }
        return self._correct(rows, group_by, carry_exprs, corrections)

    def with_previous(
        self,
        columns: Mapping[str, str],
        group_by: Sequence[str] = (),
        wrap: bool = False,
    ) -> OrderedRows:
        """Add columns lagged by one row per group; ``columns`` maps output to source names.

        The first row of a group gets null or, with ``wrap``, the value from the group's last row.
        """
        window = self._window(group_by)
        lagged = {
            name: _lag(col(column), window, wrap) for name, column in columns.items()
        }
        if self.blocks is None:
            return replace(self, rows=self.rows.withColumns(lagged))
        sort_key = struct(*self.sort_columns[len(group_by) :])
        carry_exprs = {
            name: _lag(max_by(column, sort_key), _cross_block_window(group_by), wrap)
            for name, column in columns.items()
        }
        rows = self.rows.withColumns(
            {**lagged, "_opens": F.row_number().over(window) == 1}
        )
        corrections = {
            name: expr(
                f"IF(_opens AND _pieces > 1, `{_carry_column_name(name)}`, `{name}`)"
            )
            for name in columns
        }
        return self._correct(rows, group_by, carry_exprs, corrections)

    def result(self) -> DataFrame:
        """Return the DataFrame with all added columns, dropping internal helper columns."""
        return self.rows.drop(_BLOCK_COL, _ROW_IN_BLOCK_COL, _WHOLE)

    def _window(self, group_by: Sequence[str]) -> WindowSpec:
        if tuple(group_by) != self.sort_columns[: len(group_by)]:
            raise ValueError(
                f"{list(group_by)} is no prefix of the order {list(self.sort_columns)}"
            )
        block_columns = () if self.blocks is None else (_BLOCK_COL,)
        return Window.partitionBy(*block_columns, *group_by).orderBy(
            *self.sort_columns[len(group_by) :]
        )

    def _correct(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        carry_exprs: Mapping[str, Column],
        corrections: Mapping[str, Column],
    ) -> OrderedRows:
        """Adjust block-local results using each group's carry-over from preceding blocks."""
        keys = (_BLOCK_COL, _WHOLE, *group_by)
        # A group can only span blocks if it starts one, so each block has at most two carry rows.
        candidates = self.blocks
        if group_by:
            leading_groups = self.blocks.filter(f"{_ROW_IN_BLOCK_COL} = 0").select(
                *group_by
            )
            candidates = null_safe_join(
                candidates, broadcast(leading_groups), group_by, "semi"
            )
        carry_rows = (
            candidates.groupBy(*keys)
            .agg(
                count("*")
                .over(_unbounded_window(_cross_block_window(group_by)))
                .alias("_pieces"),
                *[
                    value.alias(_carry_column_name(name))
                    for name, value in carry_exprs.items()
                ],
            )
            .filter("_pieces > 1")
        )
        joined = null_safe_join(rows, broadcast(carry_rows), keys, "left").withColumns(
            corrections
        )
        return replace(
            self,
            rows=joined.drop(
                "_opens", "_pieces", *map(_carry_column_name, carry_exprs)
            ),
        )


def with_position(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers, globally or within a few groups such as files.

    This needs one shuffle: rows are numbered within each sorted block, then shifted by an offset
    per block and group. For high-cardinality groups, use :class:`OrderedRows`.

    ``tasks`` sets the number of sort and output partitions (default: the session's shuffle width).
    """
    blocks = _materialize_sorted_blocks(rows, (*group_by, *order_by), tasks)
    return _with_row_numbers(blocks, blocks, name, group_by).drop(
        _BLOCK_COL, _ROW_IN_BLOCK_COL, _WHOLE
    )


def with_rank(
    rows: DataFrame,
    name: str,
    value: str,
    group_by: Sequence[str],
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add the SQL ``RANK`` by descending ``value`` within each group; nulls get a null rank.

    ``tiebreakers`` lets a frequent value be split across blocks. Tied rows still share a rank.
    """
    tie_keys = (*group_by, "_descending")
    ordered = OrderedRows.by(
        rows.withColumn("_descending", expr(f"nvl(-`{value}`, double('nan'))")),
        ["_descending", *tiebreakers],
        within=group_by,
    )
    ranked = (
        ordered.with_position("_in_group", group_by)
        .with_position("_in_tie", tie_keys)
        .result()
    )
    rank = expr(f"IF(`{value}` IS NULL, NULL, _in_group - _in_tie + 1)")
    return ranked.withColumn(name, rank).drop("_descending", "_in_group", "_in_tie")


def repartition_unless_skewed(
    rows: DataFrame, group_by: Sequence[str], counts: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``group_by`` so that aggregations within those groups share one shuffle.

    If the groups may be skewed, return the input unchanged so it can be aggregated map-side first.
    Detecting skew requires a scan, unless ``counts`` holds the result of :func:`count_by_bucket`.
    """
    sizes = _collect_bucket_sizes(rows, group_by, counts)
    num_partitions = estimate_shuffle_partitions(rows.sparkSession, sum(sizes))
    is_balanced = not _is_skewed(sizes, shuffle_width(rows.sparkSession))
    return rows.repartition(num_partitions, *group_by) if is_balanced else rows


def count_by_bucket(
    rows: DataFrame, group_by: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Count rows per hash bucket of ``group_by``, additionally grouping by ``extra_keys``."""
    num_partitions = shuffle_width(rows.sparkSession)
    bucket = pmod(
        xxhash64(*group_by), lit(num_partitions * _PROBE_BUCKETS_PER_PARTITION)
    )
    return rows.groupBy(bucket, *extra_keys).count()


def _materialize_sorted_blocks(
    rows: DataFrame, columns: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Range-partition into sorted blocks, materializing them because the boundaries are sampled."""
    partitioned = rows.repartitionByRange(
        tasks or shuffle_width(rows.sparkSession), *columns
    )
    # The lower 33 bits of this ID hold the row number within the partition.
    row_number = monotonically_increasing_id() % 2**33
    helper_columns = {
        _BLOCK_COL: spark_partition_id(),
        _ROW_IN_BLOCK_COL: row_number,
        _WHOLE: lit(0),
    }
    return materialize(
        partitioned.sortWithinPartitions(*columns).withColumns(helper_columns)
    )


def _with_row_numbers(
    rows: DataFrame, blocks: DataFrame, name: str, group_by: Sequence[str]
) -> DataFrame:
    """Convert block-local row numbers to per-group ones using an offset per block and group."""
    keys = (_BLOCK_COL, _WHOLE, *group_by)
    preceding_count = F.sum(count("*")).over(_cross_block_window(group_by)) - count("*")
    offsets = blocks.groupBy(*keys).agg(
        (preceding_count - F.min(_ROW_IN_BLOCK_COL)).alias("_offset")
    )
    joined = null_safe_join(rows, broadcast(offsets), keys)
    return joined.withColumn(name, expr(f"{_ROW_IN_BLOCK_COL} + _offset")).drop(
        "_offset"
    )


def _lag(value: Column, window: WindowSpec, wrap: bool) -> Column:
    previous = lag(value).over(window)
    if not wrap:
        return previous
    is_first = F.row_number().over(window) == 1
    return when(is_first, last(value).over(_unbounded_window(window))).otherwise(
        previous
    )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _cross_block_window(group_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_WHOLE, *group_by).orderBy(_BLOCK_COL)


def _has_large_group(rows: DataFrame, group_by: Sequence[str]) -> bool:
    """Return whether hash bucket sizes suggest that a group exceeds the average partition size."""
    return _is_skewed(
        _collect_bucket_sizes(rows, group_by), shuffle_width(rows.sparkSession)
    )


def _collect_bucket_sizes(
    rows: DataFrame, group_by: Sequence[str], counts: DataFrame | None = None
) -> list[int]:
    counts = count_by_bucket(rows, group_by) if counts is None else counts
    return [bucket["count"] for bucket in counts.collect()]


def _is_skewed(sizes: Sequence[int], tasks: int) -> bool:
    return max(sizes, default=0) > max(sum(sizes) / tasks, SMALL_GROUP_MAX_ROWS)

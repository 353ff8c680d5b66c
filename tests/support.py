"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from functools import cache
from itertools import accumulate
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from epitally.functions.dates import header_label
from epitally.sources.feeds import Feed
from epitally.sources.partitioned import PartitionedTable
from epitally.sources.tables import FEEDS

FIRST_DAY = date(2024, 1, 1)
PLACE_HEADER = "Province/State,Country/Region,Lat,Long"

_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_PLACE_COLUMNS = {
    "province_state": _TEXT,
    "country_region": _TEXT,
    "lat": _NUMBER,
    "lon": _NUMBER,
}
_TABLE_COLUMNS = {
    "feed_snapshots": {
        "snapshot_id": _ID,
        "fetched_at": _TIME,
        "confirmed_header": _TEXT,
        "deaths_header": _TEXT,
        "recovered_header": _TEXT,
    },
    "feed_lines": {
        "line_id": _ID,
        "snapshot_id": _ID,
        "feed": _TEXT,
        "line_text": _TEXT,
    },
    "case_reports": {
        "report_id": _ID,
        "published_at": _TIME,
        "feed": _TEXT,
        **_PLACE_COLUMNS,
        "date_label": _TEXT,
        "total": _NUMBER,
    },
    "place_register": {"place_id": _ID, **_PLACE_COLUMNS, "population": _ID},
    "country_names": {"spelling": _TEXT, "country": _TEXT, "world_region": _TEXT},
}


def day(number: int) -> date:
    """Return the date ``number`` days after ``FIRST_DAY`` (day 0 of the test tables)."""
    return FIRST_DAY + timedelta(number)


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of day 0."""
    return datetime.combine(FIRST_DAY, datetime.min.time()) + timedelta(hours=hours)


def make_input_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build the named input table using its fixed schema."""
    return _table(_TABLE_COLUMNS[name], rows)


def make_wide_table(
    lines: Sequence[tuple[Sequence, Sequence]], num_days: int | None = None
) -> pa.Table:
    """Build a wide feed table from ``(place, totals)`` lines, in reverse line order, starting at day 0."""
    labels = [header_label(day(i)) for i in range(num_days or len(lines[0][1]))]
    date_columns = {"d_" + label.replace("/", "_"): _NUMBER for label in labels}
    rows = [(10 * i, *place, *totals) for i, (place, totals) in enumerate(lines)]
    return _table({"line_id": _ID, **_PLACE_COLUMNS, **date_columns}, reversed(rows))


def make_feed(
    spark: SparkSession, name: str, lines: Sequence[tuple[Sequence, Sequence]]
) -> Feed:
    """Build a feed from ``(place, totals)`` lines, with line IDs 0, 10, 20 and so on."""
    return Feed.from_wide(name, spark.createDataFrame(make_wide_table(lines)))


def make_series(spark: SparkSession, *totals: Sequence) -> DataFrame:
    """Build one daily confirmed series per sequence of totals, all for the same place."""
    return make_feed(
        spark, "confirmed", [(("P", "C", 1, 1), series) for series in totals]
    ).daily()


def write_tables(data_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_download(
    feed_dir: Path, snapshot_id: int, csv_by_feed: dict[str, str]
) -> str:
    """Write the given feed CSVs as one snapshot under ``feed_dir`` and return ``feed_dir``."""
    (feed_dir / str(snapshot_id)).mkdir(parents=True)
    for feed in csv_by_feed.keys() & FEEDS:
        (feed_dir / str(snapshot_id) / f"{feed}.csv").write_text(
            csv_by_feed[feed], encoding="utf-8"
        )
    return str(feed_dir)


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def collect_sorted(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    return _sorted_rows((result.select(*columns) if columns else result).toArrow())


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | duckdb.DuckDBPyRelation
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding error."""
    left = actual.toArrow()
    right = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else expected.to_arrow_table()
    )
    assert left.column_names == right.column_names, (
        left.column_names,
        right.column_names,
    )
    assert left.schema.types == right.schema.types, (
        left.schema.types,
        right.schema.types,
    )
    assert left.num_rows == right.num_rows, (left.num_rows, right.num_rows)
    for left_row, right_row in zip(
        _sorted_rows(left), _sorted_rows(right), strict=True
    ):
        assert left_row == right_row or all(map(_approx_equal, left_row, right_row)), (
            left_row,
            right_row,
        )


@contextmanager
def stored_rows_read() -> Iterator[list[int]]:
    """Capture the row count of every partitioned table file scanned within the context."""
    row_counts = []
    original_scan = PartitionedTable._scan

    def spy_scan(table: PartitionedTable, paths: list[str]) -> DataFrame:
        files = (file for path in paths for file in Path(path).glob("*.parquet"))
        row_counts.extend(pq.read_metadata(file).num_rows for file in files)
        return original_scan(table, paths)

    with mock.patch.object(PartitionedTable, "_scan", spy_scan):
        yield row_counts


def largest_partition(result: DataFrame) -> int:
    """Return the row count of the largest partition, forcing evaluation of all columns."""
    hashes_df = result.selectExpr(
        "spark_partition_id() AS task", "xxhash64(*) AS digest"
    )
    partition_sizes_df = hashes_df.groupBy("task").agg({"*": "count", "digest": "max"})
    return max(row["count(1)"] for row in partition_sizes_df.collect())


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain()
    return buffer.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every ``DataFrameWriter.parquet`` write within the context."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str, **options: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        yield plans


def assert_scalable_plan(result: DataFrame) -> None:
    """Assert that the physical plan avoids operations that scale poorly.

    Rejects cross joins, row-at-a-time Python UDFs, single-partition sorts, and series
    arrays that are broadcast or recomputed for each day.
    """
    plan = get_physical_plan(result)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan), plan
    for body in _lambda_bodies(plan):
        assert not re.search(
            r"array\(d_|array_max\(totals|split\(|flatten\(", body
        ), body
    for branch in _broadcast_branches(plan):
        assert "array(d_" not in branch, branch


def _broadcast_branches(plan: str) -> Iterator[str]:
    for match in re.finditer(r"^([ :+-]*)BroadcastExchange.*\n", plan, re.MULTILINE):
        subtree_pattern = rf"(?:[ :+-]{{{len(match[1]) + 1},}}.*\n)*"
        yield re.match(subtree_pattern, plan[match.end() :])[0]


def _lambda_bodies(plan: str) -> Iterator[str]:
    for match in re.finditer(r"lambdafunction(?=\()", plan):
        rest_of_line = plan[match.end() :].partition("\n")[0]
        depths = accumulate({"(": 1, ")": -1}.get(char, 0) for char in rest_of_line)
        yield rest_of_line[
            : next((i for i, depth in enumerate(depths) if depth == 0), None)
        ]


def _table(columns: Mapping[str, pa.DataType], rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(columns))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_keys = [
        (field.name, "ascending")
        for field in table.schema
        if not pa.types.is_nested(field.type)
    ]
    sorted_table = table.sort_by(sort_keys, null_placement="at_start")
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def _approx_equal(own: object, other: object) -> bool:
    if isinstance(own, float) and isinstance(other, float):
        return math.isclose(own, other, rel_tol=1e-9, abs_tol=1e-9)
    return own == other

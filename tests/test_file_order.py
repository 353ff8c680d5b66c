from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.catalog import jobs
from epitally.operators import joins
from epitally.session import session_settings
from epitally.sources import file_order
from epitally.sources.file_order import read_in_file_order
from epitally.sources.tables import FEEDS
from tests.support import get_physical_plan, collect_sorted, make_wide_table

# File name -> row range (end exclusive), in name order. Spark reads the largest file first.
FILES = {
    "a b": (0, 7),
    "a!": (7, 3000),
    "a+": (3000, 3000),
    "b": (3000, 3500),
    "é": (3500, 3501),
}


@pytest.fixture
def folder(tmp_path) -> str:
    for name, (start, end) in FILES.items():
        numbers = pa.array(range(start, end), pa.int64())
        table = pa.table({"n": numbers, "uri": numbers, "row": numbers})
        pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=300)
    return str(tmp_path)


def test_rows_are_numbered_in_file_order_without_a_sort_or_shuffle(spark, folder):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        numbered_df = read_in_file_order(spark, folder, "position")
        assert collect_sorted(numbered_df) == [(number,) * 4 for number in range(3501)]
    assert not re.search(r"\bSort|- Exchange |Window", get_physical_plan(numbered_df))
    assert collect_sorted(numbered_df.filter("n IN (2999, 3200)"), "position") == [
        (2999,),
        (3200,),
    ]


def test_falls_back_to_block_join_above_broadcast_threshold(spark, folder, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(file_order, "BLOCK_ROWS", 128)
    numbered_df = read_in_file_order(spark, folder, "position")
    assert "Broadcast" not in get_physical_plan(numbered_df)
    assert collect_sorted(numbered_df, "position", "n") == [
        (number, number) for number in range(3501)
    ]


def test_existing_column_is_not_overwritten(spark, folder):
    with pytest.raises(ValueError, match="has a column N already"):
        read_in_file_order(spark, folder, "N")


def test_feeds_without_line_ids_are_numbered_in_file_order(spark, tmp_path):
    lines = make_wide_table(
        [((f"P{number}", "C", 1, 1), [number]) for number in range(9)]
    )
    for feed in FEEDS:
        (tmp_path / f"{feed}_wide.parquet").mkdir()
        for part, table in enumerate([lines[:2], lines[2:8], lines[8:]]):
            pq.write_table(
                table.drop("line_id"), tmp_path / f"{feed}_wide.parquet/{part}.parquet"
            )
    expected = [(number, f"P{8 - number}") for number in range(9)]
    ids = jobs()["source_row_id"](spark, str(tmp_path)).filter("feed = 'deaths'")
    assert collect_sorted(ids, "loc_id", "province_state") == expected
    panel = jobs()["daily_panel"](spark, str(tmp_path))
    assert collect_sorted(panel, "loc_id", "province_state") == expected

"""Test individual steps of the panel job on inputs that exceed the per-task row limit."""

from __future__ import annotations

from unittest import mock

from epitally.operators.balance import ROWS_PER_TASK
from epitally.operators.joins import join_one_to_one
from epitally.plans.panel import lineage, steps
from epitally.plans.panel.steps import row_key_join
from epitally.session import session_settings
from epitally.sources import stored
from epitally.sources.tables import FEEDS
from tests.support import (
    assert_same_rows,
    largest_partition,
    make_wide_table,
    write_tables,
)


def test_row_key_join_output_partition_size_is_bounded(spark, tmp_path):
    lines = [(("P", "C", 1, 1), range(100))] * 3_000
    data_dir = write_tables(tmp_path, {"confirmed_wide": make_wide_table(lines)})
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        joined = row_key_join(spark, data_dir)
        assert largest_partition(joined) <= 250_000
    is_correct = "total = row_key % 100 AND difference <=> IF(total = 0, NULL, 1)"
    assert joined.filter(is_correct).count() == 300_000


def test_row_key_join_input_partition_size_is_bounded(spark, tmp_path):
    lines = [(("P", "C", 1, 1), range(100))] * 6_000
    data_dir = write_tables(tmp_path, {"confirmed_wide": make_wide_table(lines)})
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        mock.patch.object(steps, "join_one_to_one", wraps=join_one_to_one) as join_spy,
    ):
        joined = row_key_join(spark, data_dir)
        assert max(map(largest_partition, join_spy.call_args.args[:2])) <= ROWS_PER_TASK
    is_correct = (
        "row_key = line_id * 10 + total AND difference <=> IF(total = 0, NULL, 1)"
    )
    assert joined.filter(is_correct).count() == 600_000


def test_lineage_join_input_partition_size_is_bounded(spark, tmp_path):
    table = make_wide_table([(("P", "C", i, 1), range(10)) for i in range(400)])
    data_dir = write_tables(tmp_path, {f"{feed}_wide": table for feed in FEEDS})
    with (
        mock.patch.object(stored, "ROWS_PER_TASK", 100),
        mock.patch.object(
            lineage, "join_one_to_one", wraps=join_one_to_one
        ) as join_spy,
    ):
        lineage_df = lineage.panel_lineage(spark, data_dir)
    assert max(map(largest_partition, join_spy.call_args.args[:2])) <= 200
    assert lineage_df.count() == 4_000
    assert_same_rows(lineage_df, lineage.panel_lineage(spark, data_dir))

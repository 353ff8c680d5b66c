"""Test that each job with a reference SQL statement returns exactly the same rows as that SQL."""

from __future__ import annotations

import pytest

from epitally.catalog import jobs
from epitally.session import session_settings
from epitally.sources.feeds import read_feed
from epitally.statements import load_statement, statement_files
from tests.support import assert_same_rows, assert_scalable_plan, connect

JOBS_WITH_SQL = sorted(jobs().keys() & statement_files().keys())

# Use a time zone with a DST transition in the edge-case reports, and plan joins as at scale.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, name):
    result = jobs()[name](spark, sample_dir)
    assert_scalable_plan(result)
    assert_same_rows(result, connect(sample_dir).sql(load_statement(name)))


def test_scalable_plan_check_rejects_broadcast_of_series(spark, sample_dir):
    lines = read_feed(spark, sample_dir, "confirmed").lines
    with pytest.raises(AssertionError):
        assert_scalable_plan(
            spark.range(9).toDF("line_id").join(lines, "line_id", "left")
        )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        result = jobs()[name](spark, awkward_dir)
        assert_scalable_plan(result)
        assert_same_rows(result, connect(awkward_dir).sql(load_statement(name)))


@pytest.mark.parametrize(
    "name", sorted(jobs().keys() - set(JOBS_WITH_SQL) | {"daily_panel"})
)
def test_job_returns_no_rows_on_empty_tables(spark, empty_dir, name):
    assert jobs()[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["daily_panel", "snapshot_backfill", "validate_feed_files", "death_lag_by_country"],
)
def test_job_matches_sql_on_tiny_tables(spark, tiny_dir, name):
    assert_same_rows(
        jobs()[name](spark, tiny_dir), connect(tiny_dir).sql(load_statement(name))
    )

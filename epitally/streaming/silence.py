"""Alerts on places that stop publishing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, lit

from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA
from epitally.operators.joins import null_safe_join
from epitally.session import materialize
from epitally.sources.partitioned import PartitionedTable, partition_by_day
from epitally.sources.reports import with_clean_place
from epitally.sources.stored import DELETED_COLUMN
from epitally.sources.tables import create_small_df
from epitally.streaming.runner import StreamingJob, compute_changes, run_job_on_reports

INACTIVITY_HOURS = 72

INACTIVITY_SCHEMA = (
    f"{PLACE_SCHEMA}, silent_since timestamp_ntz, resumed_at timestamp_ntz"
)
SESSION_SCHEMA = f"{INACTIVITY_SCHEMA}, first_at timestamp_ntz"

_KEY = (*PLACE_COLUMNS, "silent_since")
_INACTIVITY_INTERVAL = f"INTERVAL {INACTIVITY_HOURS} HOURS"
_CLOCK_SCHEMA = "now timestamp_ntz"


def stream_silent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on places inactive for over three days, closing each alert when reports resume."""
    return run_job_on_reports(SilentPlaces, spark, data_dir)


class SilentPlaces(StreamingJob):
    """Sessionizes each place's reports and raises alerts for the gaps after the sessions.

    The event-time clock is the latest publication time seen so far. A batch reprocesses only the
    places it contains, and those whose last session ended on a day that the inactivity cutoff
    (the clock minus three days) has just passed through.
    """

    @property
    def spells(self) -> PartitionedTable:
        return self.by_place("spells", SESSION_SCHEMA, _KEY)

    @property
    def silences(self) -> PartitionedTable:
        return self.partitioned(
            "silences", INACTIVITY_SCHEMA, partition_by_day("silent_since"), _KEY
        )

    @property
    def alerts(self) -> PartitionedTable:
        return self.partitioned(
            "alerts", INACTIVITY_SCHEMA, partition_by_day("silent_since"), _KEY
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A day is shorter than the timeout, so only its first and last publication times matter.
        daily_activity = materialize(
            with_clean_place(batch)
            .groupBy(*PLACE_COLUMNS, expr("CAST(published_at AS DATE) AS day"))
            .agg(
                expr("min(published_at) AS first_at"),
                expr("max(published_at) AS silent_since"),
            )
            .drop("day")
        )
        prev_clock = self._clock(batch_id)
        clock = max(
            filter(
                None, [prev_clock, daily_activity.agg(F.max("silent_since")).first()[0]]
            ),
            default=None,
        )
        if clock is None:
            return
        stored_sessions = null_safe_join(
            self.spells.read_near(daily_activity, batch_id),
            daily_activity,
            PLACE_COLUMNS,
            "semi",
        )
        changes = materialize(
            compute_changes(
                stored_sessions,
                _merge_sessions(daily_activity.unionByName(stored_sessions, True)),
                _KEY,
            )
        )
        self.spells.write(changes, batch_id)
        self.silences.write(changes, batch_id)

        alerts = changes.withColumn(
            DELETED_COLUMN,
            expr(f"{DELETED_COLUMN} OR NOT {_exceeds_timeout_sql(clock)}"),
        )
        if prev_clock and prev_clock < clock:
            days = range(_cutoff_epoch_day(prev_clock), _cutoff_epoch_day(clock) + 1)
            expired = self.silences.read(batch_id, days).filter(
                f"{_exceeds_timeout_sql(clock)} AND NOT {_exceeds_timeout_sql(prev_clock)}"
            )
            unchanged = null_safe_join(expired, changes.select(*_KEY), _KEY, "anti")
            alerts = alerts.unionByName(
                unchanged.withColumn(DELETED_COLUMN, lit(False)), True
            )
        self.alerts.write(alerts, batch_id)
        clock_df = create_small_df(self.spark, [(clock,)], _CLOCK_SCHEMA)
        self.table("clock", _CLOCK_SCHEMA).replace(clock_df, batch_id)

    def result(self) -> DataFrame:
        hours = expr(
            f"{_inactivity_duration_sql(self._clock() or datetime.min)} DIV INTERVAL 1 HOUR"
        )
        return self.alerts.read().withColumn("silent_hours", hours)

    def _clock(self, before_batch_id: int | None = None) -> datetime | None:
        return (
            self.table("clock", _CLOCK_SCHEMA)
            .read(before_batch_id)
            .agg(F.max("now"))
            .first()[0]
        )


def _merge_sessions(periods: DataFrame) -> DataFrame:
    """Merge each place's activity periods into sessions, splitting at gaps over the timeout."""
    place_window = Window.partitionBy(*PLACE_COLUMNS).orderBy(
        "first_at", "silent_since"
    )
    prev_max_end = F.max("silent_since").over(
        place_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_id = count_if(
        col("first_at") - col("heard_until") > expr(_INACTIVITY_INTERVAL)
    ).over(place_window)
    return (
        periods.withColumn("heard_until", prev_max_end)
        .withColumn("spell", session_id)
        .groupBy(*PLACE_COLUMNS, "spell")
        .agg(
            expr("min(first_at) AS first_at"), expr("max(silent_since) AS silent_since")
        )
        .withColumn("resumed_at", lead("first_at").over(place_window))
    )


def _inactivity_duration_sql(clock: datetime) -> str:
    return f"(nvl(resumed_at, TIMESTAMP_NTZ '{clock}') - silent_since)"


def _exceeds_timeout_sql(clock: datetime) -> str:
    return f"({_inactivity_duration_sql(clock)} > {_INACTIVITY_INTERVAL})"


def _cutoff_epoch_day(clock: datetime) -> int:
    return (clock - timedelta(hours=INACTIVITY_HOURS) - datetime(1970, 1, 1)).days

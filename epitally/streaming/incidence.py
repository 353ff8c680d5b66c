"""Streaming alerts for places with high case incidence.

Totals are partitioned into 14-day periods, each stored with the preceding week, so a period's
incidence can be computed from its own partition. Incidence is stored only as runs of high or low
values with their peaks (the ``stretches`` column). Each batch recomputes the runs of the affected
periods and merges each place's few runs into alerts. The cost of a new day is thus independent of
history length, and a late or corrected report can still move, merge, split or retract any alert.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    inline,
    lag,
    struct,
    unix_date,
)

from epitally.functions.places import PLACE_COLUMNS, PLACE_SCHEMA
from epitally.operators.balance import repartition_small_scan
from epitally.operators.joins import last_per_key, null_safe_join
from epitally.plans.dashboard.locations import get_latest_populations
from epitally.session import materialize, work_folder
from epitally.sources.feeds import rename_place_columns
from epitally.sources.partitioned import (
    PartitionedTable,
    partition_by_period_and_bucket,
    period_index_sql,
)
from epitally.sources.reports import (
    PUBLICATION_ORDER,
    clean_reports,
    get_latest_reports,
)
from epitally.sources.tables import read_table, stream_table
from epitally.streaming.runner import StreamingJob, compute_changes

# Thresholds for opening and closing an alert, in weekly cases per 100,000 people.
ALERT_OPEN_THRESHOLD = 100
ALERT_CLOSE_THRESHOLD = 50

TOTAL_SCHEMA = (
    f"{PLACE_SCHEMA}, period bigint, report_date date, "
    "published_at timestamp_ntz, report_id bigint, total double"
)
INCIDENCE_HISTORY_SCHEMA = (
    f"{PLACE_SCHEMA}, stretches array<struct<period bigint, population bigint, is_high boolean, "
    "since date, peak_date date, peak_incidence double>>"
)
ALERT_SCHEMA = (
    f"{PLACE_SCHEMA}, opened_on date, closed_on date, population bigint, "
    "peak_date date, peak_incidence double"
)

_PERIOD_DAYS = 14
_PERIOD_KEY = (*PLACE_COLUMNS, "period")
_RUN_COLUMNS = (
    "period",
    "population",
    "is_high",
    "since",
    "peak_date",
    "peak_incidence",
)


def stream_incidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a place's weekly cases reach 100 per 100,000, and close it below 50."""
    register = read_table(spark, data_dir, "place_register")
    job = IncidenceAlerts(spark, work_folder(spark, "incidence-alerts"), register)
    return job.catch_up(stream_table(spark, data_dir, "case_reports"))


@dataclass(frozen=True)
class IncidenceAlerts(StreamingJob):
    """Maintains the latest confirmed totals, each place's incidence runs, and the alerts."""

    register: DataFrame

    @property
    def totals(self) -> PartitionedTable:
        partitioning = partition_by_period_and_bucket(self.spark, PLACE_COLUMNS)
        return self.partitioned(
            "totals", TOTAL_SCHEMA, partitioning, (*_PERIOD_KEY, "report_date")
        )

    @property
    def courses(self) -> PartitionedTable:
        return self.by_place("courses", INCIDENCE_HISTORY_SCHEMA, PLACE_COLUMNS)

    @property
    def alerts(self) -> PartitionedTable:
        return self.by_place("alerts", ALERT_SCHEMA, (*PLACE_COLUMNS, "opened_on"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("feed = 'confirmed'")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = self._merge_totals(batch, batch_id)
        affected_keys, places = (
            totals.select(*key).distinct() for key in (_PERIOD_KEY, PLACE_COLUMNS)
        )
        history = null_safe_join(
            self.courses.read_near(places, batch_id), places, PLACE_COLUMNS, "semi"
        )
        old_runs = history.select(*PLACE_COLUMNS, inline("stretches"))
        recomputed_runs = find_incidence_runs(
            totals, get_latest_populations(rename_place_columns(self.register))
        )
        new_runs = materialize(
            null_safe_join(old_runs, affected_keys, _PERIOD_KEY, "anti").unionByName(
                recomputed_runs
            )
        )

        runs_by_place = new_runs.groupBy(*PLACE_COLUMNS).agg(
            collect_list(struct(*_RUN_COLUMNS)).alias("stretches")
        )
        self.courses.write(
            null_safe_join(places, runs_by_place, PLACE_COLUMNS, "left"), batch_id
        )
        changes = compute_changes(
            find_alerts(old_runs), find_alerts(new_runs), self.alerts.key
        )
        self.alerts.write(changes, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _merge_totals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the batch's totals and return all totals for the affected periods and places."""
        first_period, last_period = (
            period_index_sql(f"report_date + {days}", _PERIOD_DAYS) for days in (0, 7)
        )
        incoming = materialize(
            get_latest_reports(
                clean_reports(repartition_small_scan(batch, "report_id"))
            )
            .withColumn(
                "period", expr(f"explode(sequence({first_period}, {last_period}))")
            )
            .selectExpr(*self.totals.columns, "true AS is_new")
        )
        affected_keys = incoming.select(*_PERIOD_KEY).distinct()
        existing = self.totals.read_near(affected_keys, batch_id)
        combined = incoming.unionByName(
            null_safe_join(existing, affected_keys, _PERIOD_KEY, "semi"), True
        )
        latest_totals = materialize(
            last_per_key(combined, self.totals.key, PUBLICATION_ORDER)
        )
        self.totals.write(latest_totals.filter("is_new"), batch_id)
        return latest_totals


def find_incidence_runs(totals: DataFrame, population_by_place: DataFrame) -> DataFrame:
    """Find runs of high or low incidence per period, skipping days between the two thresholds."""
    date_window = Window.partitionBy(*_PERIOD_KEY).orderBy(unix_date("report_date"))
    weekly_cases = col("total") - F.max("total").over(date_window.rangeBetween(-7, -7))
    is_high = expr(
        f"CASE WHEN incidence >= {ALERT_OPEN_THRESHOLD} THEN true"
        f" WHEN incidence < {ALERT_CLOSE_THRESHOLD} THEN false END"
    )
    return (
        null_safe_join(totals, population_by_place, PLACE_COLUMNS)
        .withColumn("incidence", weekly_cases * 100000 / col("population"))
        .withColumn("is_high", is_high)
        .filter("is_high IS NOT NULL")
        .withColumn("turns", col("is_high") != lag("is_high").over(date_window))
        .withColumn("stretch_no", count_if("turns").over(date_window))
        .groupBy(*_PERIOD_KEY, "stretch_no", "population", "is_high")
        .agg(
            expr("min(report_date) AS since"),
            expr("min_by(report_date, struct(-incidence, report_date)) AS peak_date"),
            expr("max(incidence) AS peak_incidence"),
        )
        .select(*PLACE_COLUMNS, *_RUN_COLUMNS)
    )


def find_alerts(runs: DataFrame) -> DataFrame:
    """Merge consecutive high-incidence runs into alerts, each closed by the next low run."""
    date_window = Window.partitionBy(*PLACE_COLUMNS).orderBy("since")
    opens_alert = col("is_high") & ~lag("is_high", 1, False).over(date_window)
    return (
        runs.withColumn("opens", opens_alert)
        .withColumn("alert_no", count_if("opens").over(date_window))
        .filter("alert_no > 0")
        .groupBy(*PLACE_COLUMNS, "alert_no")
        .agg(
            expr("min(since) AS opened_on"),
            expr("min(since) FILTER (WHERE NOT is_high) AS closed_on"),
            expr("min_by(population, since) AS population"),
            expr("min_by(peak_date, struct(-peak_incidence, since)) AS peak_date"),
            expr("max(peak_incidence) AS peak_incidence"),
        )
        .drop("alert_no")
    )

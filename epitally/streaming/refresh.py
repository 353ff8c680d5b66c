"""Streaming refresh of the published panel as downloads arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from epitally.plans.panel.daily import build_snapshot_panels
from epitally.plans.panel.publishing import live_panel
from epitally.session import work_folder
from epitally.sources.downloads import Downloads, list_downloads
from epitally.sources.stored import StoredTable
from epitally.sources.tables import FEEDS, read_table, create_small_df, stream_table
from epitally.streaming.runner import StreamingJob

RUN_LOG_SCHEMA = (
    "snapshot_id bigint, usable boolean, panel_rows bigint, located_rows bigint, last_date date, "
    "confirmed double, deaths double, recovered double"
)


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the panel for each newer usable download and return the run log."""
    read_lines = partial(read_table, spark, data_dir, "feed_lines")
    job = PanelRefresh(spark, work_folder(spark, "live-panel"), read_lines)
    return job.catch_up(stream_table(spark, data_dir, "feed_snapshots"))


@dataclass(frozen=True)
class PanelRefresh(StreamingJob):
    """Consumes download notifications. ``read_lines`` returns the feed lines stored at call time.

    The run log is written after the live table, and a logged snapshot is never reprocessed.
    """

    read_lines: Callable[[], DataFrame]

    @property
    def live(self) -> StoredTable:
        return live_panel(self.spark, self.target)

    @property
    def log(self) -> StoredTable:
        return self.table("runs", RUN_LOG_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_snapshots = batch.join(self.log.read(), "snapshot_id", "anti")
        downloads = list_downloads(new_snapshots, self.read_lines())
        ids_to_publish = downloads.usable().after(self._live_id()).newest().ids
        for chunk in downloads.in_jobs():
            panels = build_snapshot_panels(chunk.usable())
            if chunk.only(ids_to_publish).snapshots:
                (latest_id,) = ids_to_publish
                self.live.replace(
                    panels.filter(col("snapshot_id") == latest_id), version=latest_id
                )
            self.log.append(self._describe(chunk, panels))

    def result(self) -> DataFrame:
        return self.log.read().withColumn(
            "is_live", col("snapshot_id").eqNullSafe(self._live_id())
        )

    def _live_id(self) -> int | None:
        return self.log.read().filter("usable").select(F.max("snapshot_id")).first()[0]

    def _describe(self, downloads: Downloads, panels: DataFrame) -> DataFrame:
        metric_exprs = {
            "panel_rows": "count(*)",
            "located_rows": "count(loc_id)",
            **{feed: f"sum({feed})" for feed in FEEDS},
        }
        metrics = panels.groupBy("snapshot_id").agg(
            F.expr("max(report_date) AS last_date"),
            *[F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()],
        )
        runs = [
            (snapshot.snapshot_id, not snapshot.problem)
            for snapshot in downloads.snapshots
        ]
        return (
            create_small_df(self.spark, runs, "snapshot_id bigint, usable boolean")
            .join(metrics, "snapshot_id", "left")
            .withColumns(
                {
                    name: F.expr(f"IF(usable, nvl({name}, 0), NULL)")
                    for name in metric_exprs
                }
            )
        )

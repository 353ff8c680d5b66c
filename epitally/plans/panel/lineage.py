"""Row-level lineage for the published daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.joins import join_one_to_one
from epitally.plans.panel.daily import panel_rows
from epitally.session import work_folder
from epitally.sources.feeds import Feed, read_feeds
from epitally.sources.stored import publish_and_rebalance
from epitally.sources.tables import FEEDS


def panel_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source line, cumulative total and difference of each measure per panel row."""
    return publish_panel_lineage(
        *read_feeds(spark, data_dir), work_folder(spark, "lineage")
    )


def publish_panel_lineage(
    confirmed: Feed, deaths: Feed, recovered: Feed, target: str
) -> DataFrame:
    """Publish the ``totals`` and ``differences`` lineage tables and join them on ``row_key``.

    A published count equals its difference, falling back to its total if the difference is null.
    """
    panel = panel_rows(confirmed, deaths, recovered, is_reused=True)
    source_columns = [
        f"{feed}_{suffix}" for suffix in ("line_id", "total") for feed in FEEDS
    ]
    totals = panel.select("row_key", "loc_id", "report_date", *source_columns)
    differences = panel.select("row_key", *[f"{feed}_diff" for feed in FEEDS])
    return join_one_to_one(
        publish_and_rebalance(totals, f"{target}/totals"),
        publish_and_rebalance(differences, f"{target}/differences"),
        "row_key",
    )

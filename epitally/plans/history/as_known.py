"""Point-in-time reconstruction of the live tracker's daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lead

from epitally.session import materialize
from epitally.sources.reports import SERIES_KEY, read_reports, filter_valid_reports


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country totals that the tracker would have shown at the end of each past day."""
    return replay_totals(read_reports(spark, data_dir))


def replay_totals(reports: DataFrame) -> DataFrame:
    """Sum the reports in effect per feed and country, as of each publication date.

    A report stays in effect until its series publishes again. These validity intervals are
    aggregated per country before being exploded into days, which avoids joining individual reports
    to the calendar.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy("since")
    effective_reports = (
        filter_valid_reports(reports)
        .groupBy(*SERIES_KEY, expr("CAST(published_at AS DATE) AS since"))
        .agg(expr("max(struct(report_date, published_at, report_id, total)) AS report"))
        .withColumns(
            {
                "report": F.max("report").over(window),
                "until": lead("since").over(window),
            }
        )
    )
    intervals = materialize(
        effective_reports.groupBy("feed", "country", "since", "until").agg(
            expr("count(*) AS places"),
            expr("sum(report.total) AS total"),
            expr("min(report.report_date) AS oldest_date"),
        )
    )
    effective_dates_sql = (
        "filter(calendar, day -> day >= since AND (until IS NULL OR day < until))"
    )
    return (
        intervals.withColumn(
            "calendar", intervals.select(collect_set("since")).scalar()
        )
        .withColumn("known_on", expr(f"explode({effective_dates_sql})"))
        .groupBy("known_on", "feed", "country")
        .agg(
            expr("sum(places) AS places"),
            expr("sum(total) AS total"),
            expr("min(oldest_date) AS oldest_date"),
        )
    )

"""Infer the date format used by each source of live reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from epitally.operators.date_inference import infer_dates_by_majority
from epitally.session import materialize
from epitally.sources.tables import read_table


def infer_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each country's date labels using inferred formats, and flag ambiguous labels."""
    return build_date_label_lookup(
        read_table(spark, data_dir, "case_reports"), ["country_region"]
    )


def build_date_label_lookup(
    reports: DataFrame, source_cols: Sequence[str]
) -> DataFrame:
    """Return one row per source and ``date_label``, with its ``deliveries`` count and parsed date.

    Labels are aggregated first, so each is parsed once and gets one vote, however often a source
    repeats it. See :func:`~epitally.operators.date_inference.infer_dates_by_majority`.
    """
    label_counts = reports.groupBy(*source_cols, "date_label").agg(
        expr("count(*) AS deliveries")
    )
    return infer_dates_by_majority(materialize(label_counts), source_cols)

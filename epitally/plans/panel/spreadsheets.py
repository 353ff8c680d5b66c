"""Load feeds exported from spreadsheets.

These files can contain line breaks inside quoted names, and their date headers can use a different
format in each column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from epitally.functions.constants import typed_literal
from epitally.functions.places import PLACE_COLUMNS
from epitally.operators.date_inference import (
    DateFormats,
    DateInference,
    parse_header_dates,
)
from epitally.plans.panel.loading import (
    get_malformed_lines,
    unpivot_feed_cells,
    read_typed_lines,
)
from epitally.session import materialize
from epitally.sources.csv_files import read_download
from epitally.sources.stored import publish
from epitally.sources.tables import create_small_df


def load_exports(
    spark: SparkSession,
    folder: str,
    target: str,
    date_formats: DateFormats = DateInference.MONTH_FIRST,
) -> DataFrame:
    """Publish the three feeds in a folder as one long table in ``<target>/cells``, and return it.

    ``loc_id`` is a record's zero-based index within its feed, in file order. Cells whose label is
    not a valid date are kept with a null ``report_date``. Malformed records are parsed best-effort
    and copied to ``<target>/quarantine``. A feed that is missing or has no usable header is
    recorded with the reason in ``<target>/refused``; the remaining feeds are still loaded.
    """
    download = read_download(spark, folder)
    headers = download.snapshots[0].headers
    rejected = [
        (feed, header.problem) for feed, header in headers.items() if header.problem
    ]
    publish(
        create_small_df(spark, rejected, "feed string, reason string"),
        f"{target}/refused",
    )
    lines = materialize(read_typed_lines(download))
    publish(get_malformed_lines(lines).drop("snapshot_id"), f"{target}/quarantine")

    def unpivot_with_dates(feed: str) -> DataFrame:
        dates = typed_literal(
            parse_header_dates(spark, headers[feed].labels, date_formats), "array<date>"
        )
        cells = unpivot_feed_cells(download, lines, feed)
        return cells.withColumn("report_date", get(dates, "column_no"))

    cells = reduce(DataFrame.union, map(unpivot_with_dates, headers))
    columns = (
        "feed",
        "loc_id",
        "column_no",
        *PLACE_COLUMNS,
        "date_label",
        "report_date",
        "total",
    )
    return publish(cells.select(*columns), f"{target}/cells")

"""Load an archive of CSV files with varying date columns and date formats.

The archive has a folder per feed, named ``<feed>`` or ``feed=<feed>``, with any number of files at
any depth. Each file has ``line_id``, the four place columns, and one column per date. Headers are
processed as DataFrame rows, so the number of files is not limited by driver memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    expr,
    posexplode,
    regexp_extract,
    size,
    transform,
    when,
)

from epitally.functions.csv_text import field_scientific, field_text, split_fields
from epitally.functions.dates import LABEL_FORMATS
from epitally.functions.places import CSV_PLACE_COLUMNS, PLACE_COLUMNS
from epitally.operators.date_inference import DateFormats, with_dates
from epitally.operators.reshape import computed_once, unpack
from epitally.plans.panel.loading import get_malformed_lines, flag_malformed_lines
from epitally.session import materialize
from epitally.sources.csv_records import CsvRecords
from epitally.sources.stored import publish
from epitally.sources.tables import FEEDS

ID_COLUMNS = ("line_id", *CSV_PLACE_COLUMNS)


def load_archive(
    spark: SparkSession,
    folder: str,
    target: str,
    date_formats: DateFormats = LABEL_FORMATS,
) -> DataFrame:
    """Publish all cells of the archive as a long-format table in ``<target>/cells``, and return it.

    Blank lines are skipped, even before a header, and quoted fields may span lines. Date formats
    are tried in order on each label; with ``Inferred.BY_VOTE`` the format is instead inferred from
    each file's labels. Cells under an unparseable label are kept with a null date.

    Files without a valid header are listed with a reason in ``<target>/refused`` and do not fail
    the load. Unparseable numeric fields are read as null. Records with such fields, or with the
    wrong field count, are copied to ``<target>/quarantine``.
    """
    records = CsvRecords.scan(spark, [folder])
    layouts = materialize(
        _detect_file_layouts(materialize(records.files()), date_formats)
    )
    publish(
        layouts.filter("reason IS NOT NULL").select("uri", "reason"),
        f"{target}/refused",
    )

    lines = _parse_records(
        records.rows(layouts.filter("reason IS NULL").drop("reason"))
    )
    publish(
        get_malformed_lines(flag_malformed_lines(lines), ["uri", "record_no"]),
        f"{target}/quarantine",
    )
    cells = unpack(lines, position="column_no").selectExpr(
        "feed",
        "line_id",
        *PLACE_COLUMNS,
        "columns[column_no].date_label AS date_label",
        "columns[column_no].report_date AS report_date",
        "total",
    )
    return publish(cells, f"{target}/cells")


def _detect_file_layouts(files: DataFrame, date_formats: DateFormats) -> DataFrame:
    """Return each file's feed, column positions and rejection ``reason``, if any."""
    labels = files.select("uri", posexplode("names").alias("at", "date_label"))
    date_columns = (
        with_dates(
            labels.filter(f"date_label NOT IN {ID_COLUMNS}"), date_formats, ["uri"]
        )
        .groupBy("uri")
        .agg(
            expr(
                "sort_array(collect_list(struct(at, date_label, report_date))) AS columns"
            )
        )
    )
    positions_sql = (
        f"transform(array{ID_COLUMNS}, name -> int(array_position(names, name)) - 1)"
    )
    reason_sql = """
        CASE WHEN feed = '' THEN 'unknown_feed'
             WHEN array_contains(identifiers_at, -1) THEN 'missing_place_column'
             WHEN size(array_distinct(names)) < size(names) THEN 'repeated_column'
             WHEN array_max(columns.report_date) IS NULL THEN 'no_date_column' END AS reason
    """
    feed = regexp_extract("uri", f".*/(?:feed=)?({'|'.join(FEEDS)})/", 1)
    return (
        files.join(date_columns, "uri", "left")
        .withColumns({"feed": feed, "identifiers_at": expr(positions_sql)})
        .selectExpr(
            "uri",
            "feed",
            "identifiers_at",
            "columns",
            "size(names) header_width",
            reason_sql,
        )
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Parse ``line_id``, the place and ``totals``, adding counts that identify malformed records."""
    line_id, province, country, latitude, longitude = (
        expr(f"get(fields, identifiers_at[{index}])")
        for index in range(len(ID_COLUMNS))
    )
    value_fields = expr("transform(columns.at, at -> get(fields, at))")
    typed_columns = {
        "line_id": when(line_id.rlike(r"\A-?[0-9]+\z"), line_id.try_cast("bigint")),
        "province_state": field_text(province),
        "country": field_text(country),
        "latitude": field_scientific(latitude),
        "longitude": field_scientific(longitude),
        "totals": transform(value_fields, field_scientific),
        "field_count": size("fields"),
    }
    raw = transform(
        concat(array(line_id, latitude, longitude), value_fields), field_text
    )
    parsed = expr("concat(array(double(line_id), latitude, longitude), totals)")
    return (
        computed_once(records, "fields", split_fields("line_text"))
        .withColumns(typed_columns)
        .withColumn("unreadable_fields", _count_non_null(raw) - _count_non_null(parsed))
    )


def _count_non_null(values: Column) -> Column:
    return size(array_compact(values))

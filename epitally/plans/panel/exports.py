"""Export the panel as JSON records or a single JSON array for dashboards, or as CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, struct, to_json

from epitally.plans.panel.daily import PANEL_COLUMNS, daily_panel
from epitally.session import work_folder
from epitally.sources.json_document import JsonDocument
from epitally.sources.stored import JSON_WITH_NULLS, StoredTable

# Published name and data type of each panel column, in column order.
PUBLISHED_FIELDS = {
    "Province/State": "string",
    "Country": "string",
    "latitude": "double",
    "longitude": "double",
    "Date": "date",
    "loc_id": "bigint",
    "Key": "bigint",
    "Confirmed": "double",
    "Deaths": "double",
    "Recovered": "double",
}
JSON_DECIMALS = 10

_MILLISECONDS_PER_DAY = 86_400_000
_CSV_SCHEMA = ", ".join(
    f"`{name}` {data_type}" for name, data_type in PUBLISHED_FIELDS.items()
)
_JSON_SCHEMA = _CSV_SCHEMA.replace(" date", " bigint")
_PARSED_NAMES = [
    "date_ms" if column == "report_date" else column for column in PANEL_COLUMNS
]


def daily_panel_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily panel as gzipped JSON records and read them back."""
    folder = work_folder(spark, "panel-json")
    export_json(daily_panel(spark, data_dir), folder, compression="gzip")
    return read_json_export(spark, folder)


def daily_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily panel as CSV files and read them back."""
    folder = work_folder(spark, "panel-csv")
    export_csv(daily_panel(spark, data_dir), folder)
    return read_csv_export(spark, folder)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel as keyed JSON records for a message queue or key-value store."""
    return to_json_records(daily_panel(spark, data_dir))


def to_json_records(panel: DataFrame) -> DataFrame:
    """Return ``row_key`` and ``json_record``, with dates in epoch ms (UTC) and explicit nulls."""
    record = to_json(struct(*_json_members()), JSON_WITH_NULLS)
    return panel.select("row_key", record.alias("json_record"))


def export_json(panel: DataFrame, folder: str, compression: str | None = None) -> str:
    """Overwrite the JSON export in ``folder`` and return the folder containing the new files.

    Every record repeats the field names and place values, so a ``compression`` codec such as
    ``gzip`` saves most of the space. :func:`read_json_export` reads compressed and plain exports.
    """
    table = _json_export(panel.sparkSession, folder, compression)
    table.replace(panel.select(*_json_members()))
    return table.live_folders()[0]


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON export, returning each record's parsed fields followed by its raw JSON."""
    records = spark.read.text(_json_export(spark, folder).live_folders()).toDF(
        "json_record"
    )
    parsed = records.select(
        from_json("json_record", _JSON_SCHEMA).alias("members"), "json_record"
    )
    return parsed.select("members.*", "json_record").toDF(*_PARSED_NAMES, "json_record")


def export_document(panel: DataFrame, folder: str, version: int | None = None) -> str:
    """Overwrite the JSON array in ``folder``, unless it has a higher ``version`` at commit time.

    Records are sorted by ``row_key``. Returns the folder of the published part files, which can be
    concatenated into one file with ``cat part-*``.
    """
    document = panel_document(panel.sparkSession, folder)
    document.replace(panel.select(*_json_members()), "Key", version)
    return document.table.live_folders()[0]


def read_document_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, byte offset, parsed fields and raw JSON of each stored array element."""
    elements = panel_document(spark, folder).elements()
    return elements.toDF("element_no", "byte_offset", *_PARSED_NAMES, "json_record")


def panel_document(spark: SparkSession, folder: str) -> JsonDocument:
    """Return the panel's JSON array document in ``folder``."""
    return JsonDocument(spark, folder, _JSON_SCHEMA)


def export_csv(panel: DataFrame, folder: str) -> str:
    """Overwrite the CSV export in ``folder`` and return the folder containing the new files."""
    table = _csv_export(panel.sparkSession, folder)
    table.replace(panel.select(*PANEL_COLUMNS).toDF(*PUBLISHED_FIELDS))
    return table.live_folders()[0]


def read_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the panel from the CSV export. Every column round-trips unchanged."""
    return _csv_export(spark, folder).read().toDF(*PANEL_COLUMNS)


def _json_members() -> list[Column]:
    return [
        expr(f"{_json_value(column, data_type)} AS `{name}`")
        for column, (name, data_type) in zip(
            PANEL_COLUMNS, PUBLISHED_FIELDS.items(), strict=True
        )
    ]


def _json_value(column: str, data_type: str) -> str:
    if data_type == "date":
        return f"unix_date({column}) * {_MILLISECONDS_PER_DAY}L"
    if data_type == "double":
        # Skip the slow decimal arithmetic for values that need no rounding.
        is_rounded = (
            f"{column} = rint({column} * 1e{JSON_DECIMALS}) / 1e{JSON_DECIMALS}"
        )
        return f"IF({is_rounded}, {column}, round({column}, {JSON_DECIMALS}))"
    return column


def _json_export(
    spark: SparkSession, folder: str, compression: str | None = None
) -> StoredTable:
    return StoredTable(
        spark, folder, _JSON_SCHEMA, file_format="json", compression=compression
    )


def _csv_export(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, _CSV_SCHEMA, file_format="csv")

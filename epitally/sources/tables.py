"""Readers for the input tables in a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FEEDS = ("confirmed", "deaths", "recovered")

# Tables with a fixed schema. The wide feeds gain a column each day, so their schemas are inferred.
SCHEMAS = {
    "feed_snapshots": (
        "snapshot_id bigint, fetched_at timestamp_ntz, "
        "confirmed_header string, deaths_header string, recovered_header string"
    ),
    "feed_lines": "line_id bigint, snapshot_id bigint, feed string, line_text string",
    "case_reports": (
        "report_id bigint, published_at timestamp_ntz, feed string, province_state string, "
        "country_region string, lat double, lon double, date_label string, total double"
    ),
    "place_register": (
        "place_id bigint, province_state string, country_region string, lat double, lon double, "
        "population bigint"
    ),
    "country_names": "spelling string, country string, world_region string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a folder, while a glob pattern also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of headers or model weights, without running a Spark job."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

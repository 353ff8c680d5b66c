"""Load CSV files with inferred schemas and track type drift over time."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from epitally.functions.csv_text import is_blank
from epitally.operators.balance import repartition_small_scan
from epitally.operators.column_types import (
    GENERAL_NUMBER_FORMAT,
    TYPES,
    NumberFormat,
    merge_profiles,
    profile_columns,
    parse_typed_fields,
)
from epitally.session import materialize, work_folder
from epitally.sources.csv_records import CsvRecords
from epitally.sources.downloads import FILE_KEY
from epitally.sources.file_order import with_row_offsets
from epitally.sources.files import scratch_folder
from epitally.sources.header_rows import unpivot_headers
from epitally.sources.stored import publish
from epitally.sources.tables import FEEDS, read_table

# Maximum number of concurrent writes. Each table has its own schema, so it needs a separate write.
MAX_CONCURRENT_TABLES = 8


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every downloaded file as a typed table, and report why columns were inferred as text."""
    lines, headers = _read_archived_files(spark, data_dir)
    return store_typed_tables(
        lines, headers, FILE_KEY, work_folder(spark, "typed-files")
    )


def feed_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed column's widest type across downloads and when it first appeared."""
    return compute_type_drift(
        profile_columns(*_read_archived_files(spark, data_dir), FILE_KEY)
    )


def compute_type_drift(profiles: DataFrame) -> DataFrame:
    """Merge the profiles of downloads, such as a stored schema report, by feed and column name.

    ``narrowest_type`` is the column's narrowest type in any download, and ``widened_in`` is the
    first download with its widest type. Files without lines have no type information and are ignored.
    """
    type_rank = f"array_position(array{TYPES}, column_type)"
    return merge_profiles(
        profiles.filter(
            "missing_fields + integer_fields + float_fields + text_fields > 0"
        ),
        ["feed", "column_name"],
        "count(DISTINCT snapshot_id) AS downloads",
        f"min_by(column_type, {type_rank}) AS narrowest_type",
        f"min_by(snapshot_id, struct(-{type_rank}, snapshot_id)) AS widened_in",
    )


def store_typed_tables(
    lines: DataFrame, headers: DataFrame, key_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish each file to ``<output_dir>/tables/<key>``, then the report to ``<output_dir>/schemas``.

    See :func:`~epitally.operators.column_types.profile_columns` for the inputs and the returned
    report. Lines are first staged in one partition per file, so each write scans only its own
    partition. Schemas are fetched to the driver in small batches.
    """
    spark = lines.sparkSession
    table_name = concat_ws("/", *key_cols).alias("table")
    report = materialize(profile_columns(lines, headers, key_cols))
    schemas = report.groupBy(table_name).agg(
        expr(
            "sort_array(collect_list(struct(column_no, column_name, column_type))) AS columns"
        )
    )
    with scratch_folder(spark, "lines") as staging_dir, ThreadPoolExecutor(
        MAX_CONCURRENT_TABLES
    ) as pool:
        lines.select("line_text", table_name).write.parquet(
            staging_dir, partitionBy="table"
        )
        staged_lines = spark.read.schema("line_text string, table string").parquet(
            staging_dir
        )

        def write_table(schema: Row) -> None:
            table_lines = staged_lines.filter(col("table") == schema.table)
            columns = [
                (column.column_name, column.column_type) for column in schema.columns
            ]
            publish(
                parse_typed_fields(table_lines, columns),
                f"{output_dir}/tables/{schema.table}",
            )

        for batch in batched(schemas.toLocalIterator(), 4 * MAX_CONCURRENT_TABLES):
            list(pool.map(write_table, batch))
    return publish(report, f"{output_dir}/schemas")


def read_typed_csv(
    spark: SparkSession, path: str, number_format: NumberFormat = GENERAL_NUMBER_FORMAT
) -> DataFrame:
    """Read a CSV file or directory of part files, inferring types from all records.

    Part files must have the same header. The first column is ``line_id``, the zero-based record
    index. Quoted fields may span lines. By default ``1.5E7``, ``+3``, ``.5`` and ``-inf`` are
    parsed as numbers, even with surrounding spaces.
    """
    records = CsvRecords.scan(spark, [path])
    part_files = records.files().withColumn("path", lit(path))
    part_files = materialize(with_row_offsets(part_files, "data_records"))
    headers = part_files.select("path", "names").distinct()
    if (count := headers.count()) != 1:
        raise ValueError(
            f"The files at {path} have {count} different headers instead of one"
        )
    lines = records.rows(part_files.select("uri", "path", "rows_before"))
    lines = lines.withColumn("line_id", expr("rows_before + record_no"))
    profile = profile_columns(lines, headers, ["path"], number_format).orderBy(
        "column_no"
    )
    return parse_typed_fields(
        lines, profile.select("column_name", "column_type").collect(), ["line_id"]
    )


def _read_archived_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the non-blank lines and non-null headers of the archived files."""
    files = unpivot_headers(read_table(spark, data_dir, "feed_snapshots"))
    headers = files.filter("names IS NOT NULL").select(*FILE_KEY, "names")
    lines = read_table(spark, data_dir, "feed_lines").filter(~is_blank("line_text"))
    return repartition_small_scan(lines, "line_id"), headers

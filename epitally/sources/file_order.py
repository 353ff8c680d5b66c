"""Assign row numbers in file order without sorting the data.

The reader provides each row's index within its file. Adding the row counts of all files that sort
earlier by name gives the global index, which only needs a running sum over per-file counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from epitally.operators.joins import broadcast_if_small
from epitally.operators.reshape import quoted
from epitally.session import materialize

# Join offsets in blocks of this many rows so that a very large file does not skew the join.
BLOCK_ROWS = 1 << 22


def read_in_file_order(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table and prepend a column ``name`` with consecutive row numbers from 0.

    Files are ordered by path. Row numbers are independent of input splits and downstream filters.
    Schemas are merged, so a column is null for rows from files that lack it.
    """
    df = spark.read.option("mergeSchema", True).parquet(path)
    if name.lower() in map(str.lower, df.columns):
        raise ValueError(f"The table at {path} has a column {name} already")
    indexed_df = df.selectExpr(
        "_metadata.file_path AS uri",
        f"_metadata.row_index DIV {BLOCK_ROWS} AS block",
        f"_metadata.row_index % {BLOCK_ROWS} AS row_in_block",
        "struct(*) AS row",
    )
    blocks_df = with_row_offsets(
        indexed_df.groupBy("uri", "block").count(), "count", then_by=["block"]
    )
    offsets_df = broadcast_if_small(materialize(blocks_df.drop("count")))
    row_number_sql = f"rows_before + row_in_block AS {quoted(name)}"
    return indexed_df.join(offsets_df, ["uri", "block"]).selectExpr(
        row_number_sql, "row.*"
    )


def with_row_offsets(
    files_df: DataFrame,
    size: str,
    group_by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``rows_before``, the sum of ``size`` over the group's preceding files in path order."""
    window = Window.partitionBy(lit(0), *group_by).orderBy(
        expr(uri_to_path_sql("uri")), *then_by
    )
    return files_df.withColumn("rows_before", F.sum(size).over(window) - col(size))


def uri_to_path_sql(uri: str) -> str:
    """Return SQL that decodes the URL-encoded file path reported by Spark."""
    return f"url_decode(replace({uri}, '+', '%2B'))"

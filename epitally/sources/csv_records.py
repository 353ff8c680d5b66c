"""Parallel, order-preserving reader for CSV files with multiline quoted fields.

Spark's built-in multiline reader uses one task per file, because a split cannot tell whether it
starts inside a quoted field. This reader evaluates both cases in one pass over each split. That
yields a state transition function per split, and a prefix scan over one row per split composes
them. Only the first and last record of each 1 MiB chunk are shuffled, to merge their fragments.
The other records are sliced out by offset, so the text streams through Python only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    inline,
    lag,
    last,
    left,
    length,
    lit,
    nvl,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.functions.csv_text import split_fields
from epitally.operators.balance import repartition_small_scan
from epitally.operators.joins import broadcast_if_small
from epitally.session import materialize
from epitally.sources.quote_state import CHUNK_SCHEMA, to_chunks

CHUNK_BYTES = 1 << 20
MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEY = ["uri", "split_start"]


@dataclass(frozen=True)
class CsvRecords:
    """CSV records from a set of files, delimited by line feeds outside quotes.

    A carriage return before the delimiter is dropped, as are blank lines between records.
    Quoted content is preserved. An unclosed quote extends to the end of its file.
    """

    chunks: DataFrame
    splits: DataFrame
    edge_records: DataFrame

    @classmethod
    def scan(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        chunk_bytes: int = CHUNK_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ) -> CsvRecords:
        """Read all files under ``paths``.

        A record well over ``max_record_bytes`` suggests an unclosed quote. The scan then fails with
        an error naming the file, before any task has to hold the record in memory.
        """
        lines = spark.read.text(
            list(paths), lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
            "unix_micros(_metadata.file_modification_time) AS modified_micros",
            "binary(value) AS line",
        )
        chunks = materialize(
            lines.mapInArrow(
                lambda batches: to_chunks(batches, chunk_bytes),
                from_arrow_schema(CHUNK_SCHEMA),
            )
        )
        splits = materialize(_resolve_split_states(chunks, max_record_bytes))
        edge_records = _merge_boundary_records(
            _resolve_chunk_states(chunks, broadcast_if_small(splits))
        )
        return cls(chunks, splits, materialize(edge_records))

    def files(self) -> DataFrame:
        """Return ``uri``, ``modified_at``, ``names`` and ``data_records`` per file with a header."""
        counts = self.splits.groupBy("uri", "modified_at").agg(
            expr("sum(records) - 1 AS data_records")
        )
        headers = self.edge_records.where("record_no = 0")
        return counts.join(
            headers.select("uri", split_fields("line_text").alias("names")), "uri"
        )

    def rows(self, files: DataFrame) -> DataFrame:
        """Return the records after the header as a zero-based ``record_no`` and ``line_text``.

        ``files`` has one row per ``uri`` to read, and its columns are added to every record. The
        join is keyed by split, so a large file's records are never shuffled into a single task.
        """
        selected_splits = self.splits.drop("modified_at", "records").join(files, "uri")
        splits = broadcast_if_small(materialize(selected_splits))
        # The one-element array binds the text to a lambda variable, avoiding a copy per record.
        records_sql = """
            transform(array(text), chunk ->
                zip_with(inner_records[state].starts, inner_records[state].sizes,
                         (start, size) -> substring(chunk, start + 1, size)))[0]
        """
        inner_records = (
            _resolve_chunk_states(
                repartition_small_scan(self.chunks, *_SPLIT_KEY, "chunk_no"), splits
            )
            .withColumn("_records", expr(records_sql))
            .selectExpr("*", "posexplode_outer(_records) AS (_at, _text)")
            .withColumn("record_no", expr("first_record + _at + 1"))
            .withColumn(
                "line_text", _strip_carriage_return(col("_text").cast("string"))
            )
        )
        columns = [*files.columns, "record_no", "line_text"]
        edge_records = self.edge_records.join(splits, _SPLIT_KEY)
        all_records = inner_records.select(columns).union(edge_records.select(columns))
        return all_records.where("record_no > 0").withColumn(
            "record_no", col("record_no") - 1
        )


def _resolve_split_states(chunks: DataFrame, max_record_bytes: int) -> DataFrame:
    """Compute each split's initial quote ``state`` (1 means inside quotes) and record offset.

    A split preserves the state, flips it, or resets it to a constant. Its final state is therefore
    the value of the most recent reset, toggled once for each subsequent flip.
    """
    file_window = Window.partitionBy("uri").orderBy("split_start")
    end_if_outside, end_if_inside = (
        expr(f"int(last[{state}].ends_inside)") for state in (0, 1)
    )
    reset = when(end_if_outside == end_if_inside, end_if_outside + col("flips"))
    state_after = (col("flips") + nvl(last(reset, True).over(file_window), lit(0))) % 2
    record_window = Window.partitionBy("uri", "records_before")
    error_message = (
        f"'A record of ' || uri || ' exceeds {max_record_bytes} bytes: an open quote?'"
    )
    return (
        chunks.groupBy(
            *_SPLIT_KEY, timestamp_micros("modified_micros").alias("modified_at")
        )
        .agg(expr("max_by(readings, chunk_no) AS last"))
        .withColumn("flips", count_if(end_if_outside > end_if_inside).over(file_window))
        .withColumn("state_after", state_after.cast("int"))
        .withColumn("state", lag("state_after", default=0).over(file_window))
        .selectExpr(
            "*", "last[state].records AS records", "last[state].longest_open AS longest"
        )
        .withColumn(
            "records_before", F.sum("records").over(file_window) - col("records")
        )
        .withColumn("longest", F.sum("longest").over(record_window))
        .where(f"IF(longest <= {max_record_bytes}, true, raise_error({error_message}))")
        .select(*_SPLIT_KEY, "modified_at", "state", "records_before", "records")
    )


def _resolve_chunk_states(chunks: DataFrame, splits: DataFrame) -> DataFrame:
    """Add each chunk's ``reading`` for the resolved quote state and its ``first_record`` number."""
    return (
        chunks.join(splits, _SPLIT_KEY)
        .withColumn("reading", expr("readings[state]"))
        .withColumn("first_record", expr("records_before + reading.first_record"))
    )


def _merge_boundary_records(resolved_chunks: DataFrame) -> DataFrame:
    """Reassemble the first and last record of each chunk from their fragments."""
    fragment = "struct(split_start, chunk_no, string(substring(text, start + 1, size)) AS text)"
    text = expr("array_join(sort_array(collect_list(piece)).text, '\\n')")
    return (
        resolved_chunks.select("*", inline("reading.edges"))
        .selectExpr(
            "uri", "records_before + record_no AS record_no", f"{fragment} AS piece"
        )
        .groupBy("uri", "record_no")
        .agg(
            expr("min(piece.split_start) split_start"),
            _strip_carriage_return(text).alias("line_text"),
        )
    )


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )

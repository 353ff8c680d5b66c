"""A JSON array of any size, stored as part files that are concatenated in name order.

Each task writes one key range to its own part file. Spark's text writer ends each row with a line
separator, but the document cannot contain extra whitespace. Each object's closing brace is therefore
used as the separator, each row starts with the bracket or comma that precedes its object, and a
final part file holds the closing bracket.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    from_json,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from epitally.operators.balance import estimate_shuffle_partitions
from epitally.operators.joins import broadcast_if_small
from epitally.operators.reshape import computed_once, quoted
from epitally.session import materialize
from epitally.sources.file_order import with_row_offsets
from epitally.sources.files import find_files, write_line
from epitally.sources.stored import JSON_WITH_NULLS, StoredTable

# Spark pads part numbers to five digits, so larger numbers would not sort correctly by name.
_MAX_PARTS = 99_999
_CLOSING_PART = f"part-{_MAX_PARTS}-end.txt"
# Keep only the unique prefix of each file name to reduce storage, shuffle and sort costs.
_PART_NAME_CHARS = len(f"part-{_MAX_PARTS}")
_ASCII_JSON = {**JSON_WITH_NULLS, "writeNonAsciiCharacterAsCodePoint": "true"}
# Offsets are summed within blocks of this many elements, regardless of part or split size.
_BLOCK_ELEMENTS = 1 << 14


@dataclass(frozen=True)
class JsonDocument:
    """A JSON array of flat objects whose fields are the columns of ``schema``.

    The output is ASCII with no whitespace outside strings. Nulls are written explicitly, slashes
    are escaped, and non-ASCII characters use lowercase hexadecimal escapes. Like any
    :class:`~epitally.sources.stored.StoredTable`, the document is replaced atomically.
    """

    spark: SparkSession
    path: str
    schema: str

    @property
    def table(self) -> StoredTable:
        return StoredTable(self.spark, self.path, self.schema)

    def replace(
        self, rows: DataFrame, order_by: str, version: int | None = None
    ) -> bool:
        """Publish ``rows`` sorted by a unique integer column, unless a higher version exists."""
        return self.table.replace_files(
            partial(self._write, rows, order_by), version=version
        )

    def parts(self) -> list[str]:
        """Return the current part files in order, or an empty list if nothing is published."""
        folders = self.table.live_folders()
        return sorted(
            part for path in folders for part in find_files(self.spark, path, "part-*")
        )

    def elements(self) -> DataFrame:
        """Read each object's ``element_no``, ``byte_offset``, fields and raw ``json_record``.

        Files are split on an opening brace followed by the first field name. This delimiter cannot
        occur inside a string, where quotes are escaped, so part files are safely splittable.
        """
        delimiter = "{" + json.dumps(self.table.columns[0]).replace("/", r"\/") + ":"
        is_element = col("value").contains("}")
        fragments_df = materialize(
            self.spark.read.text(self.table.live_folders(), lineSep=delimiter).select(
                expr(f"left(_metadata.file_name, {_PART_NAME_CHARS}) AS uri"),
                expr("_metadata.file_block_start AS split_start"),
                monotonically_increasing_id().alias("counter"),
                concat(when(is_element, delimiter).otherwise(""), "value").alias(
                    "text"
                ),
                is_element.cast("int").alias("elements"),
            )
        ).selectExpr(
            "*",
            "octet_length(text) AS bytes",
            f"counter DIV {_BLOCK_ELEMENTS} AS block",
        )
        block_key = ["uri", "split_start", "block"]
        units = ("elements", "bytes")
        blocks_df = fragments_df.groupBy(block_key).sum(*units)
        for unit in units:
            offsets_df = with_row_offsets(
                blocks_df, f"sum({unit})", then_by=block_key[1:]
            )
            blocks_df = offsets_df.withColumnRenamed("rows_before", f"{unit}_before")
        blocks_df = materialize(blocks_df)
        num_tasks = estimate_shuffle_partitions(
            self.spark, blocks_df.select(F.sum("sum(elements)")).first()[0] or 0
        )

        def get_offset_in_block(unit: str) -> Column:
            window = Window.partitionBy(block_key[::-1]).orderBy("counter")
            return (F.sum(unit).over(window) - col(unit)).alias(f"{unit}_in_block")

        partitioned_df = (
            fragments_df.repartition(num_tasks, *block_key)
            if num_tasks > 1
            else fragments_df
        )
        local_offsets_df = partitioned_df.select("*", *map(get_offset_in_block, units))
        indexed_df = local_offsets_df.join(
            broadcast_if_small(blocks_df), block_key
        ).select(
            expr("elements_before + elements_in_block AS element_no"),
            expr("bytes_before + bytes_in_block AS byte_offset"),
            expr("left(text, bytes - int(endswith(text, ','))) AS json_record"),
            "elements",
        )
        json_df = indexed_df.filter("elements = 1")
        parsed_df = computed_once(
            json_df, "members", from_json("json_record", self.schema)
        )
        return parsed_df.select("element_no", "byte_offset", "members.*", "json_record")

    def _write(self, rows: DataFrame, order_by: str, folder: str) -> None:
        key = col(quoted(order_by))
        key_stats_df = rows.select(
            F.min(key), F.max(key), count(key), count_if(key.isNull())
        )
        min_key, max_key, row_count, null_count = key_stats_df.first()
        if null_count:
            raise ValueError(
                f"{order_by} is null in {null_count} rows, which so have no place in order"
            )
        if min_key is not None:
            num_parts = min(
                estimate_shuffle_partitions(self.spark, row_count), _MAX_PARTS
            )
            part_id_sql = f"int(({quoted(order_by)} - {min_key}L) DIV {(max_key - min_key) // num_parts + 1}L)"
            fields = list(map(quoted, self.table.columns))
            sorted_df = rows.repartitionById(
                num_parts, expr(part_id_sql)
            ).sortWithinPartitions(key)
            json_df = computed_once(
                sorted_df, "_json", to_json(struct(*fields), _ASCII_JSON)
            )
            unclosed_json = _normalize_json_escapes(
                "left(_json, octet_length(_json) - 1)"
            )
            text = concat(when(key == min_key, "[").otherwise(","), unclosed_json)
            json_df.select(text).write.option("maxRecordsPerFile", 0).text(
                folder, "none", "}"
            )
        write_line(
            self.spark, f"{folder}/{_CLOSING_PART}", "[]" if min_key is None else "]"
        )


def _normalize_json_escapes(text: str) -> Column:
    """Escape slashes in JSON text and lowercase the hex digits of its Unicode escapes."""
    tokens_sql = rf"regexp_extract_all({text}, r'\\u[0-9A-F]{{4}}|\\.|[^\\]++', 0)"
    lowercase_escape_sql = r"token -> IF(startswith(token, r'\u'), lower(token), token)"
    normalized_sql = f"array_join(transform({tokens_sql}, {lowercase_escape_sql}), '')"
    return expr(
        rf"replace(IF(contains({text}, r'\u'), {normalized_sql}, {text}), '/', r'\/')"
    )

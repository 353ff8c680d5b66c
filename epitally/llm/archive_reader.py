"""Read web archives packaged as ZIP files (WACZ) without extracting them.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes with the offset and
length of every record. Reading takes three steps, each of which returns a DataFrame:

1. :func:`list_members` parses the ZIP central directory of each package.
2. :func:`read_index` reads the indexes. Filtering its entries limits what the last step reads.
3. :func:`read_records` fetches records by byte range, in spans of a few megabytes, so that any
   number of tasks can read one large package in parallel.

Corrupt data never fails the job or gets dropped: it is reported as a row with non-null ``problem``.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.llm.arrays import SLICE_BYTES, release_memory
from epitally.llm.frames import checkpoint_rows, unused_column_name
from epitally.llm.warc_records import MAX_RECORD_BYTES, WarcRecord, parse_record
from epitally.llm.zip_ranges import (
    STORED,
    CorruptDataError,
    open_file,
    open_range,
    read_members,
)
from epitally.operators.balance import rebalance_before_explode
from epitally.session import shuffle_width

SPAN_BYTES = 4 << 20

_MEMBER_SCHEMA = "package string, member string, method int, start bigint, size bigint, problem string"
_INDEX_LINE_SCHEMA = "package string, line binary, problem string"
_RECORD_SCHEMA = (
    "package string, member string, offset bigint, record_type string, record_id string, "
    "refers_to string, page_id string, url string, captured_at string, http_status int, "
    "content_type string, content_encoding string, payload_digest string, payload binary, "
    "problem string"
)
_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, filename string, offset string, length string"
_INDEX_NAME_PATTERN = r"\Aindexes/.*\.cdxj?(\.gz)?\z"
_ARCHIVE_NAME_PATTERN = r"\Aarchive/.*\.warc(\.gz)?\z"
# Reading through a gap of up to this size is cheaper than issuing another request.
_MAX_READ_GAP_BYTES = 64 << 10
_ROW_BYTES = 256


def find_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list matching file paths in a ``package`` column, without opening the files."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(folder, "binaryFile").selectExpr("path AS package")


def read_packages(
    packages: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all indexed records and report unindexed files; see :func:`read_records`."""
    members = list_members(packages)
    entries = read_index(members)
    return read_records(
        entries, members, max_record_bytes=max_record_bytes, is_whole_index=True
    )


def list_members(packages: DataFrame) -> DataFrame:
    """List every ``member`` of each ``package`` with its compression method and byte range.

    Package paths are deduplicated, and null paths are ignored.
    """
    paths_df = packages.select("package").where("package IS NOT NULL")
    return checkpoint_rows(
        _flat_map(
            rebalance_before_explode(paths_df, "package").distinct(),
            _read_members,
            _MEMBER_SCHEMA,
        )
    )


def read_index(members: DataFrame, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """Read all index entries, with each capture's URL, timestamp, ``member`` and byte range.

    Uncompressed indexes are split into spans; compressed indexes are read as a single stream.
    """
    is_index = col("member").rlike(_INDEX_NAME_PATTERN)
    is_uncompressed = (col("method") == STORED) & ~col("member").endswith(".gz")
    step = when(is_uncompressed, span_bytes).otherwise(col("size"))
    spans_df = (
        members.where(is_index & (col("size") > 0))
        .withColumn("since", explode(sequence(lit(0), col("size") - 1, step)))
        .withColumn("until", when(is_uncompressed, col("since") + span_bytes))
        .drop("problem")
    )
    unindexed_df = (
        members.groupBy("package")
        .agg(count_if(is_index).alias("indexes"), F.max("problem").alias("problem"))
        .where("indexes = 0 OR problem IS NOT NULL")
        .selectExpr("package", "NULL AS line", "nvl(problem, 'no_index') AS problem")
    )
    lines_df = _flat_map(
        rebalance_before_explode(spans_df, "package", "member", "since"),
        _read_index_lines,
        _INDEX_LINE_SCHEMA,
    )
    fields_df = lines_df.union(unindexed_df).withColumn(
        "fields", expr("split(string(line), ' ', 3)")
    )
    entries = fields_df.withColumn(
        "entry", from_json(get("fields", 2), _INDEX_ENTRY_SCHEMA)
    ).selectExpr(
        "package",
        "get(fields, 0) AS url_key",
        "get(fields, 1) AS timestamp",
        "entry.url",
        "entry.mime",
        "try_cast(entry.status AS INT) AS status",
        "'archive/' || regexp_replace(entry.filename, '^archive/', '') AS member",
        "try_cast(entry.offset AS BIGINT) AS offset",
        "try_cast(entry.length AS BIGINT) AS length",
        "problem",
    )
    has_valid_range = "member IS NOT NULL AND offset >= 0 AND length > 0"
    return entries.withColumn(
        "problem", expr(f"nvl(problem, IF({has_valid_range}, NULL, 'damaged_entry'))")
    )


def read_records(
    entries: DataFrame,
    members: DataFrame,
    span_bytes: int = SPAN_BYTES,
    *,
    max_record_bytes: int = MAX_RECORD_BYTES,
    is_whole_index: bool = False,
) -> DataFrame:
    """Read the records referenced by the index entries, deduplicating repeated entries.

    Each row has ``package``, ``member``, ``offset``, the fields of
    :class:`~epitally.llm.warc_records.WarcRecord`, and ``problem``. A ZIP-compressed WARC file does
    not support range reads, so its records are reported as ``member_not_stored``. With
    ``is_whole_index``, each WARC file without entries produces one ``unindexed_member`` row.

    A record whose stored or decompressed size exceeds ``max_record_bytes`` is reported as
    ``record_too_large`` before it can exhaust executor memory. Its entry can be retried with a
    higher limit.
    """
    # Invalid entries have no usable offset to group by, so hash each into its own span.
    span_id = expr(
        f"IF(problem IS NULL, offset DIV {span_bytes}, xxhash64(url_key, timestamp))"
    )
    spans_df = entries.groupBy(
        "package", "member", span_id.alias("span"), "problem"
    ).agg(expr("sort_array(collect_set(array(offset, length))) AS ranges"))
    member_ranges_df = members.groupBy("package", "member").agg(
        expr("max(struct(start, size, method)) AS last")
    )
    problem_expr = f"""
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN last IS NULL THEN 'missing_member'
             WHEN ranges IS NULL THEN 'unindexed_member'
             WHEN last.method != {STORED} THEN 'member_not_stored' END AS problem
    """
    joined_df = spans_df.join(
        member_ranges_df, ["package", "member"], "full" if is_whole_index else "left"
    )
    is_nonempty_warc = col("member").rlike(_ARCHIVE_NAME_PATTERN) & (
        col("last.size") > 0
    )
    filtered_df = joined_df.where(col("ranges").isNotNull() | is_nonempty_warc)
    ranges_expr = "nvl(ranges, array(array(NULL, NULL))) AS ranges"
    read_requests_df = rebalance_before_explode(
        filtered_df, "package", "member", "span"
    ).selectExpr(
        "package", "member", "last.start", "last.size", ranges_expr, problem_expr
    )
    records = _flat_map(
        read_requests_df,
        partial(_read_span_records, max_bytes=max_record_bytes),
        _RECORD_SCHEMA,
    )
    return records.withColumn("captured_at", col("captured_at").try_cast("timestamp"))


def resolve_revisits(
    records: DataFrame,
    columns: Sequence[str] = ("payload",),
    *,
    by_digest: bool = False,
) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that each revisit refers to.

    The struct is null for other record types and for revisits whose original is not in ``records``.
    The input is checkpointed first, so select only what is needed. Only revisits are shuffled, and
    their join key is salted to avoid skew, since any number of them may refer to the same original.

    Many crawlers record only the original's digest in a revisit. With ``by_digest``, revisits are
    matched on ``payload_digest``, with ties broken by the smallest ``record_id``.
    """
    checkpointed_df = checkpoint_rows(records.drop("original"))
    revisit_key, original_key = (
        ("payload_digest",) * 2 if by_digest else ("refers_to", "record_id")
    )
    join_keys = [revisit_key, unused_column_name(checkpointed_df, "salt")]
    salt = pmod(xxhash64("record_id"), lit(shuffle_width(records.sparkSession)))
    is_revisit = expr("record_type <=> 'revisit'")
    revisits_df = checkpointed_df.where(is_revisit).withColumn(join_keys[1], salt)
    salted_keys_df = revisits_df.select(*join_keys).distinct()
    originals_df = (
        checkpointed_df.where(~is_revisit)
        .select(
            col(original_key).alias(revisit_key),
            "record_id",
            struct(*columns).alias("original"),
        )
        .join(salted_keys_df, revisit_key, "semi")
        .groupBy(revisit_key)
        .agg(expr("min_by(original, struct(record_id)) AS original"))
        .join(salted_keys_df, revisit_key)
    )
    resolved_df = revisits_df.join(originals_df, join_keys, "left").drop(join_keys[1])
    return checkpointed_df.where(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _flat_map(
    rows: DataFrame, read_fn: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``read_fn`` with each row's columns and emit its output in size-bounded batches."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for input_row in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            for row in read_fn(**input_row):
                buffer.append(row)
                buffer_bytes += _ROW_BYTES + sum(
                    len(value) for value in row if isinstance(value, bytes)
                )
                if buffer_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def _read_members(package: str) -> Iterator[tuple]:
    problem = "no_index"
    try:
        with open_file(package) as file:
            for member in read_members(file):
                problem = None
                yield package, *member, None
    except CorruptDataError as error:
        problem = str(error)
    if problem:
        yield package, None, None, None, None, problem


def _read_index_lines(
    package: str,
    member: str,
    method: int,
    start: int,
    size: int,
    since: int,
    until: int | None,
) -> Iterator[tuple]:
    try:
        with open_file(package) as file:
            skip_bytes = max(since - 1, 0)
            lines = open_range(file, start + skip_bytes, size - skip_bytes, method)
            if member.endswith(".gz"):
                lines = gzip.GzipFile(mode="rb", fileobj=lines)
            if until is not None:
                lines = _read_lines_in_span(lines, since, until)
            for line in map(bytes.strip, lines):
                if line and not line.startswith(b"!"):
                    yield package, line, None
    except (CorruptDataError, EOFError, gzip.BadGzipFile, zlib.error):
        yield package, None, "damaged_index"


def _read_lines_in_span(stream: BinaryIO, since: int, until: int) -> Iterator[bytes]:
    """Yield the lines that start in the byte range ``[since, until)``.

    The stream must be positioned one byte before ``since``, or at the start if ``since`` is 0.
    """
    position = since - 1 + len(stream.readline()) if since else 0
    while position < until and (line := stream.readline()):
        position += len(line)
        yield line


def _read_span_records(
    package: str,
    member: str,
    start: int,
    size: int,
    ranges: list[list[int]],
    problem: str | None,
    max_bytes: int = MAX_RECORD_BYTES,
) -> Iterator[tuple]:
    valid_ranges = []
    for offset, length in ranges:
        if problem or offset + length > size:
            yield package, member, offset, *WarcRecord(), problem or "beyond_member"
        elif length > max_bytes:
            yield package, member, offset, *WarcRecord(), "record_too_large"
        else:
            valid_ranges.append((offset, offset + length))
    if not valid_ranges:
        return
    with open_file(package) as file:
        for range_group in _group_nearby_ranges(valid_ranges):
            base_offset = range_group[0][0]
            data = file.read_at(
                max(end for _, end in range_group) - base_offset, start + base_offset
            )
            for offset, end in range_group:
                record_bytes = data[offset - base_offset : end - base_offset]
                yield package, member, offset, *_try_parse_record(
                    record_bytes, max_bytes
                )


def _group_nearby_ranges(
    ranges: Sequence[tuple[int, int]],
) -> Iterator[Sequence[tuple[int, int]]]:
    group_start = 0
    for i in range(1, len(ranges)):
        if ranges[i][0] - ranges[i - 1][1] > _MAX_READ_GAP_BYTES:
            yield ranges[group_start:i]
            group_start = i
    yield ranges[group_start:]


def _try_parse_record(data: bytes, max_bytes: int) -> tuple:
    try:
        return *parse_record(data, max_bytes), None
    except CorruptDataError as error:
        return *WarcRecord(), str(error)

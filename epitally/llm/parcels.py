"""Batched shuffle for records that are too small and numerous to shuffle as individual rows.

The records that one input batch sends to one bucket are serialised as a single compressed row, a
shuffle block (the ``parcel`` column). The bucket count grows with the corpus while the batch size
stays fixed, so blocks would eventually shrink to single records. Above a fixed fan-out, blocks are
therefore addressed to bucket ranges, and each receiving task merges its blocks and repartitions
them into narrower ranges, as in a radix sort. Such a pass needs another shuffle only while a range
is still split across several tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, spark_partition_id

from epitally.llm.arrays import release_memory, find_run_starts, slice_batches
from epitally.session import shuffle_width

ScatterFn = Callable[[pa.RecordBatch], tuple[np.ndarray, pa.RecordBatch]]
GatherFn = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_BUCKET_BYTES = 12 << 20
_LOAD_BYTES = 16 << 20
_FAN_OUT = 512
_SHUFFLE_BLOCK_SCHEMA = "address int, parcel binary"


def estimate_bucket_count(texts: DataFrame, expansion_factor: float) -> int:
    """Estimate the buckets needed, given ``expansion_factor`` record bytes per byte of ``text``."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_partitions = shuffle_width(texts.sparkSession)
    return n_partitions * (
        int(text_bytes * expansion_factor / _BUCKET_BYTES / n_partitions) + 1
    )


def shuffle_and_reduce(
    texts: DataFrame,
    scatter: ScatterFn,
    gather: GatherFn,
    n_buckets: int,
    record_schema: pa.Schema,
    schema: str,
) -> DataFrame:
    """Map texts to records, shuffle them by bucket, and reduce each bucket to rows of ``schema``.

    ``scatter`` returns a partition key per record and the records, which match ``record_schema``.
    A record's bucket is its key modulo ``n_buckets``. ``gather`` receives each bucket as an
    iterator of size-bounded batches, with only one batch unless the bucket is unusually large.
    """
    batch_bytes = _LOAD_BYTES
    n_partitions = shuffle_width(texts.sparkSession)
    spans = _address_spans(n_buckets)

    def map_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            partition_keys, records = scatter(batch)
            bucket_ids = pa.array((partition_keys % n_buckets).astype(np.int32))
            yield _serialise_shuffle_blocks(
                records.append_column("bucket", bucket_ids), spans[0]
            )

    def split_into_blocks(
        span: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (_serialise_shuffle_blocks(batch, span) for batch in batches)

    def process_blocks(
        handler: GatherFn, payload_schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["address"], batch["parcel"], strict=True)
        )
        for _, group in groupby(rows, itemgetter(0)):
            yield from handler(
                _deserialise_shuffle_blocks(
                    map(itemgetter(1), group), payload_schema, batch_bytes
                )
            )
        release_memory()

    bucketed_schema = record_schema.append(pa.field("bucket", pa.int32()))
    passes = [
        (
            partial(process_blocks, partial(split_into_blocks, span), bucketed_schema),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        for span in spans[1:]
    ]
    passes.append((partial(process_blocks, gather, record_schema), schema))
    df = texts.mapInArrow(map_to_blocks, _SHUFFLE_BLOCK_SCHEMA)
    tasks_per_address = None
    for span, map_args in zip(spans, passes, strict=True):
        if tasks_per_address != 1:
            tasks_per_address = -(-n_partitions // -(-n_buckets // span))
            task_id = (
                col("address") * tasks_per_address
                + spark_partition_id() % tasks_per_address
            )
            df = df.withColumn("task", task_id).repartitionById(n_partitions, "task")
        df = df.sortWithinPartitions("address").mapInArrow(*map_args)
    return df


def _address_spans(n_buckets: int) -> list[int]:
    """Return the number of buckets per address for each pass, ending with 1."""
    span = -(-n_buckets // _FAN_OUT)
    return [span] if span == 1 else [span, *_address_spans(span)]


def _serialise_shuffle_blocks(records: pa.RecordBatch, span: int) -> pa.RecordBatch:
    """Serialise records into one compressed block per range of ``span`` buckets.

    The ``bucket`` column is dropped when ``span`` is 1, since it then equals the address.
    """
    addresses = records["bucket"].to_numpy() // span
    order = np.argsort(addresses, kind="stable")
    records = (records if span > 1 else records.drop_columns("bucket")).take(order)
    starts = find_run_starts(addresses[order])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        compressor.compress(records[start:end].serialize())
        for start, end in pairwise([*starts.tolist(), len(records)])
    ]
    return pa.record_batch(
        {"address": addresses[order[starts]], "parcel": pa.array(blocks, pa.binary())}
    )


def _deserialise_shuffle_blocks(
    blocks: Iterable[pa.BinaryScalar], record_schema: pa.Schema, limit: int
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor()
    buffered_batches, buffered_bytes = [], 0
    for block in blocks:
        message = decompressor.decompress(block.as_buffer())
        buffered_batches.append(
            pa.ipc.read_record_batch(pa.py_buffer(message), record_schema)
        )
        buffered_bytes += len(message)
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)

"""Write a corpus as compressed token ids in document order, and read it back.

A token folder contains ``shards``, with one file per document id range, and ``manifest``, with the
starting token offset of each shard. The manifest is written last, so it also acts as a completion
marker. A shard is a sequence of frames, each holding the ids and lengths of a batch of complete
documents, and their token ids as :mod:`epitally.llm.range_coder` blocks. Frames are stored as rows
of an uncompressed Parquet file, so they can be written to any file system Spark supports and task
retries leave no partial output.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.arrays import from_byte_buffers, counts_to_offsets, slice_batches
from epitally.llm.encoding import ID_TYPE, SharedEncoder
from epitally.llm.frames import broadcast_if_small
from epitally.llm.range_coder import decode_block, encode_block
from epitally.session import shuffle_width

_FRAME_SCHEMA = pa.schema(
    {
        "start_in_shard": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_MANIFEST_SCHEMA = "shard int, shard_start bigint"
# Frames are megabytes each, so the Parquet writer must check its buffered size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_ids: int = 1 << 21,
) -> None:
    """Encode each text, append ``end_id``, and write the token ids in ascending document id order.

    ``folder`` must not already contain token files. A block holds at most ``block_ids`` token ids,
    so very long documents span multiple blocks. Null and empty texts are encoded as just
    ``end_id``. No rows are dropped: null ids sort first, and different texts with the same id are
    ordered by hash. Document ids must be integers.
    """
    spark = docs.sparkSession
    encoder = SharedEncoder(spark, tokenizer_path)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_batches(batches):
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            blocks = list(
                map(encode_block, np.array_split(ids, -(-len(ids) // block_ids)))
            )
            frame = (
                tokens_written,
                len(ids),
                batch["id"].to_pylist(),
                np.diff(offsets),
                blocks,
            )
            yield pa.record_batch([[value] for value in frame], schema=_FRAME_SCHEMA)
            tokens_written += len(ids)

    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    sort_keys = ("id", xxhash64("text"))
    sorted_texts = texts.repartitionByRange(
        shuffle_width(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    frames = sorted_texts.mapInArrow(encode_frames, from_arrow_schema(_FRAME_SCHEMA))
    shards = frames.withColumn("shard", spark_partition_id())
    shards.write.options(**_WRITER_OPTIONS).parquet(f"{folder}/shards")

    shard_sizes = (
        _read_frames(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. Token ids are little-endian unsigned
    32-bit integers. A corrupt block fails the read.
    """
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    frames = _read_frames(spark, folder).join(broadcast_if_small(manifest, 32), "shard")
    return frames.mapInArrow(
        _to_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _read_frames(spark: SparkSession, folder: str) -> DataFrame:
    schema = from_arrow_schema(_FRAME_SCHEMA).add("shard", "integer")
    return spark.read.schema(schema).parquet(f"{folder}/shards")


def _to_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch.to_struct_array()):
        ids = np.concatenate([decode_block(block.as_py()) for block in frame["blocks"]])
        offsets = counts_to_offsets(frame["lengths"].values.to_numpy())
        columns = {
            "doc_id": frame["doc_ids"].values,
            "start": frame["shard_start"].as_py()
            + frame["start_in_shard"].as_py()
            + offsets[:-1],
            "n_tokens": frame["lengths"].values,
            "ids": from_byte_buffers(ids, offsets * ID_TYPE.itemsize).cast(pa.binary()),
        }
        yield pa.record_batch(columns)

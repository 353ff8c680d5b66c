"""Exact token counts for documents of any length, using overlap resynchronisation.

Large texts are split into slightly overlapping chunks, which are encoded in separate tasks. Tokens
near a split point are unreliable, so adjacent chunks are joined at the first stable boundary in
their overlap (see :mod:`epitally.llm.encoding`), after validating it against each chunk's token
offsets. If an overlap has no stable boundary, only that chunk is retried with a larger overlap,
extending to the end of the text if necessary.

Computing offsets is several times as expensive as computing ids, so offsets are only computed for
the text around each boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    raise_error,
    when,
)

from epitally.llm.arrays import slice_batches
from epitally.llm.encoding import Encoder, SharedEncoder, find_stable_boundaries
from epitally.llm.frames import (
    text_digest,
    join_lookup,
    checkpoint_rows,
    text_or_empty,
    text_udf,
)
from epitally.operators.balance import rebalance_before_explode

_WIDENING = 16
_CONFIRMED_CHARS = 256
_CHUNK_SCHEMA = "digest binary, start bigint, text string, is_last boolean"
_SECTION_TYPE = pa.struct(
    {"head": pa.int64(), "tail": pa.int64(), "tokens": pa.int64()}
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the tokenizer's token count for the full text.

    No special tokens are added; special token strings within a text are counted as the tokenizer
    library counts them. Both columns are 0 for null and empty texts. Duplicates of a large text are
    encoded only once. If the tokenizer has no proven stable boundaries, texts are not chunked.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    text = text_or_empty(text_col)
    docs = docs.drop("n_tokens").withColumn(
        "n_bytes", octet_length(text).cast("bigint")
    )
    count_udf = text_udf(
        lambda texts: pa.array(np.diff(encoder.get().encode(texts)[1])), "bigint"
    )
    if not encoder.has_stable_boundaries:
        return docs.withColumn("n_tokens", count_udf(text))

    is_large = col("n_bytes") > chunk_chars + overlap_chars
    large_docs = docs.filter(is_large)
    texts = large_docs.select(text_digest(text).alias("digest"), text.alias("text"))
    token_counts = _sum_section_tokens(
        _count_section_tokens(texts, encoder, chunk_chars, overlap_chars)
    )
    small_docs = docs.filter(~is_large).withColumn("n_tokens", count_udf(text))
    return small_docs.union(join_lookup(large_docs, text_digest(text), token_counts))


def _count_section_tokens(
    texts: DataFrame, encoder: SharedEncoder, size: int, overlap: int
) -> DataFrame:
    """Return each chunk's non-overlapping character range (``head``, ``tail``) and token count."""
    align_udf = text_udf(
        partial(_align_chunks, encoder, size), "head bigint, tail bigint, tokens bigint"
    )
    pending = texts.withColumn(
        "starts", expr(f"sequence(0L, length(text) - 1L, {size}L)")
    )
    aligned = []
    while True:
        chunks = pending.mapInArrow(
            partial(_split_into_chunks, length=size + overlap), _CHUNK_SCHEMA
        )
        distinct_chunks = rebalance_before_explode(chunks, "digest", "start").distinct()
        encoded = distinct_chunks.withColumn(
            "section", align_udf("text", "start", "is_last")
        )
        sections = checkpoint_rows(encoded.select("digest", "start", "section.*"))
        aligned.append(sections.filter("tail IS NOT NULL"))
        failed = sections.filter("tail IS NULL")
        if failed.isEmpty():
            return reduce(DataFrame.union, aligned)
        retries = failed.groupBy("digest").agg(collect_list("start").alias("starts"))
        pending = texts.join(checkpoint_rows(retries), "digest")
        overlap = overlap * _WIDENING


def _sum_section_tokens(sections: DataFrame) -> DataFrame:
    is_contiguous = F.sum(col("tail") - col("head")) == F.max("tail")
    mismatch_error = raise_error(
        lit("Neighbouring chunks disagree about their common boundary")
    )
    total = when(is_contiguous, F.sum("tokens")).otherwise(mismatch_error)
    return checkpoint_rows(sections.groupBy("digest").agg(total.alias("n_tokens")))


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "digest": row["digest"],
                    "start": start,
                    "text": row["text"][start : start + length],
                    "is_last": start + length >= len(row["text"]),
                }
                for row in batch.to_pylist()
                for start in row["starts"]
            ]
        )


def _align_chunks(encoder: SharedEncoder, size: int, *columns: pa.Array) -> pa.Array:
    chunks = zip(*(column.to_pylist() for column in columns), strict=True)
    heads, tails, texts = zip(
        *(_align_chunk(encoder.get(), size, *chunk) for chunk in chunks), strict=True
    )
    token_counts = np.diff(encoder.get().encode(pa.array(texts, pa.string()))[1])
    return pa.array(zip(heads, tails, token_counts, strict=True), _SECTION_TYPE)


def _align_chunk(
    encoder: Encoder, size: int, text: str, start: int, is_last: bool
) -> tuple[int | None, int | None, str]:
    """Return the section from a chunk's first stable boundary to the first one in its overlap.

    The offsets are None if the overlap has no boundary and the chunk needs a retry.
    """
    utf8_bytes = np.frombuffer(text.encode(), np.uint8)
    boundaries = find_stable_boundaries(utf8_bytes)
    boundaries -= np.searchsorted(np.flatnonzero(utf8_bytes & 0xC0 == 0x80), boundaries)
    chunk_bounds = boundaries[boundaries <= size]
    overlap_bounds = boundaries[boundaries > size]
    if start and not chunk_bounds.size:
        # The chunk lies within a single word; an earlier chunk's overlap will expand to cover it.
        return start, start, ""
    if not overlap_bounds.size and not is_last:
        return None, None, ""
    head = _validate_boundary(encoder, text, int(chunk_bounds[0])) if start else 0
    tail = (
        _validate_boundary(encoder, text, int(overlap_bounds[0]))
        if overlap_bounds.size
        else len(text)
    )
    return start + head, start + tail, text[head:tail]


def _validate_boundary(encoder: Encoder, text: str, boundary: int) -> int:
    """Check the surrounding token offsets and return ``boundary``, raising if a token spans it."""
    context_start = max(boundary - _CONFIRMED_CHARS, 0)
    context = text[context_start : boundary + _CONFIRMED_CHARS]
    offsets = encoder.tokenizer.encode(context, add_special_tokens=False).offsets
    if any(start < boundary - context_start < end for start, end in offsets):
        raise ValueError(
            "A token spans a boundary that should be stable for this tokenizer"
        )
    return boundary

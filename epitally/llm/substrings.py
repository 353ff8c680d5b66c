"""Remove passages that occur earlier in the corpus, using super-k-mer partitioning.

The minimiser of a window of words is the lowest hash of any short n-gram in it. Identical windows
share a minimiser, and adjacent windows usually do. Each run of windows with the same minimiser (a
super-k-mer) is therefore shuffled to that minimiser's bucket as a single string. This shuffles
about 3x the input size, compared with 20x for individual windows. Each bucket sorts its windows and
compares their words, so hash collisions cannot affect the result. See Deorowicz et al., "KMC 2"
(2015).

Three measures limit bucket skew on repetitive corpora. Each batch resolves its local duplicates
before the shuffle. Windows with a hot minimiser are partitioned individually by their own hash.
Finally, a bucket evicts a string as soon as all of its windows are known to be duplicates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    struct,
    xxhash64,
)

from epitally.llm.arrays import (
    TokenizedTexts,
    expand_runs,
    is_duplicated,
    mix,
    factorize_rows,
    counts_to_offsets,
    ranges,
    find_run_starts,
    slice_batches,
    hash_windows,
)
from epitally.llm.frames import (
    join_lookup,
    checkpoint_rows,
    unused_column_name,
    text_udf,
)
from epitally.llm.parcels import estimate_bucket_count, shuffle_and_reduce

_PHRASE_WORDS = 4
_SHUFFLE_EXPANSION_FACTOR = 3.6
# Minimisers are counted per hash slot; a slot is hot if it alone fills a quarter of a bucket.
_SLOTS_PER_BUCKET = 64
_HOT_SLOT_FRACTION = 0.25
# Partitioning never affects the result, so tasks only need to know the hottest slots.
_MAX_HOT_SLOTS = 1 << 20
_MAX_ID = 2**63 - 1

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# A run of windows already known to be duplicates is shuffled with empty ``words``.
_RUN_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "variant": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "words": pa.string(),
    }
)
_SPAN_SCHEMA = "id bigint, variant bigint, start bigint, end bigint"


def remove_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Words are split on ASCII whitespace. Earlier means in a document with a smaller id, or at a
    lower position in the same document. The text column is replaced by the remaining text with its
    original spacing, and these columns are added: ``n_words``, ``n_removed`` and ``removed_spans``
    (the half-open ranges of removed word positions).

    Null texts stay null, and texts shorter than the window are unchanged. Rows with the same id and
    text are treated as one document and get the same result. Different texts with the same id are
    ordered by hash, and null ids sort last. Ids must be integers; map other ids to integers first.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    join_key = struct(
        coalesce(col(id_col).cast("bigint"), lit(_MAX_ID)).alias("id"),
        xxhash64(text_col).alias("variant"),
    )
    texts = docs.select(join_key.alias("key"), col(text_col).alias("text")).select(
        "key.*", "text"
    )
    temp_col = unused_column_name(docs, "found")
    spans = (
        _find_duplicate_spans(texts, window)
        .groupBy(struct("id", "variant").alias("key"))
        .agg(collect_set(struct("start", "end")).alias(temp_col))
    )
    remove_udf = text_udf(
        _remove_spans,
        "text string, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start: bigint, end: bigint>>",
    )
    result = join_lookup(docs, join_key, checkpoint_rows(spans)).withColumn(
        temp_col, remove_udf(text_col, temp_col)
    )
    stats_cols = {
        name: col(temp_col)[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return result.withColumns({text_col: col(temp_col)["text"], **stats_cols}).drop(
        temp_col
    )


class _Windows:
    """Sliding word windows over an array of strings, with the row and position of each window."""

    def __init__(self, strings: pa.Array, width: int) -> None:
        self.words = TokenizedTexts.of(strings)
        self.width = width
        self.rows, self.positions = expand_runs(
            np.maximum(self.words.counts - width + 1, 0)
        )
        self.starts = counts_to_offsets(self.words.counts)[self.rows] + self.positions

    def slots(self, word_hashes: np.ndarray, count: int) -> np.ndarray:
        """Hash each window's minimiser into one of ``count`` slots."""
        ngram_size = min(_PHRASE_WORDS, self.width)
        min_hashes = hash_windows(word_hashes, ngram_size)
        covered = 1
        while step := min(covered, self.width - ngram_size + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return mix(min_hashes[self.starts]) % count

    def repeats(self, doc_keys: pa.RecordBatch, positions: np.ndarray) -> np.ndarray:
        """Return a mask of windows that duplicate an earlier one in (id, variant, position) order.

        Windows that match on all three keys come from duplicate rows and get the same result.
        """
        fingerprints = hash_windows(mix(self.words.codes), self.width)[self.starts]
        duplicate_mask = is_duplicated(fingerprints)
        if (candidates := np.flatnonzero(duplicate_mask)).size:
            word_codes = sliding_window_view(self.words.codes, self.width)[
                self.starts[candidates]
            ]
            group_ids = factorize_rows(word_codes)
            rows = self.rows[candidates]
            ids, variants = (
                doc_keys[name].to_numpy()[rows] for name in ("id", "variant")
            )
            order = np.lexsort((positions[candidates], variants, ids, group_ids))
            first_indices = order[find_run_starts(group_ids[order])][group_ids]
            is_first = [
                key == key[first_indices]
                for key in (ids, variants, positions[candidates])
            ]
            duplicate_mask[candidates[np.all(is_first, axis=0)]] = False
        return duplicate_mask


def _find_duplicate_spans(texts: DataFrame, window: int) -> DataFrame:
    n_buckets = estimate_bucket_count(texts, _SHUFFLE_EXPANSION_FACTOR)
    n_slots = n_buckets * _SLOTS_PER_BUCKET
    map_fn = partial(
        _build_super_kmers,
        window=window,
        slots=n_slots,
        crowded=_find_hot_slots(texts, window, n_slots),
    )
    return shuffle_and_reduce(
        texts,
        map_fn,
        partial(_find_bucket_duplicates, window=window),
        n_buckets,
        _RUN_SCHEMA,
        _SPAN_SCHEMA,
    )


def _find_hot_slots(texts: DataFrame, window: int, slots: int) -> np.ndarray:
    """Return the hot slots, possibly including some that reach only half the hot threshold.

    Each batch reports only the slots that exceed half the threshold locally and aggregates the rest
    under slot -1. Any one slot is therefore undercounted by less than half the threshold.
    """
    half_threshold = _HOT_SLOT_FRACTION * _SLOTS_PER_BUCKET / slots / 2

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            windows = _Windows(batch["text"], window)
            slot_ids, counts = np.unique_counts(
                windows.slots(windows.words.hashes(), slots)
            )
            is_candidate = counts > half_threshold * counts.sum()
            reported_slots = np.append(slot_ids[is_candidate].astype(np.int64), -1)
            counts = np.append(counts[is_candidate], counts[~is_candidate].sum())
            yield pa.record_batch({"slot": reported_slots, "windows": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_windows, "slot bigint, windows bigint"
    )
    slot_counts = checkpoint_rows(
        partial_counts.groupBy("slot").agg(F.sum("windows").alias("windows"))
    )
    total = slot_counts.agg(F.sum("windows")).scalar()
    hot_slots = slot_counts.filter("slot >= 0").filter(
        col("windows") > half_threshold * total
    )
    top_slots = hot_slots.orderBy(desc("windows"), "slot").limit(
        min(slots, _MAX_HOT_SLOTS)
    )
    return top_slots.toArrow()["slot"].to_numpy().astype(np.uint64)


def _build_super_kmers(
    batch: pa.RecordBatch, window: int, slots: int, crowded: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    batch = _deduplicate_batch(batch, "id", "variant")
    windows = _Windows(batch["text"], window)
    words = windows.words
    hashes = windows.words.hashes()
    shuffle_keys = windows.slots(hashes, slots)
    if (is_hot := np.isin(shuffle_keys, crowded)).any():
        shuffle_keys[is_hot] = hash_windows(hashes, window)[windows.starts[is_hot]]
    is_local_duplicate = windows.repeats(batch, windows.positions)
    row_hashes = mix(
        batch["id"].to_numpy() ^ batch["variant"].to_numpy() ^ np.arange(len(batch))
    )
    shuffle_keys[is_local_duplicate] = row_hashes[windows.rows[is_local_duplicate]]

    run_starts = find_run_starts(windows.rows, shuffle_keys, is_local_duplicate)
    counts = np.diff(run_starts, append=len(shuffle_keys))
    lengths = np.where(is_local_duplicate[run_starts], 0, counts + window - 1)
    run_words = words.vocabulary.take(
        words.codes[ranges(windows.starts[run_starts], lengths)]
    )
    word_lists = pa.LargeListArray.from_arrays(
        counts_to_offsets(lengths), run_words.cast(pa.string())
    )
    doc_keys = batch.select(["id", "variant"]).take(windows.rows[run_starts])
    columns = [
        *doc_keys.columns,
        windows.positions[run_starts],
        counts,
        pc.binary_join(word_lists, " "),
    ]
    return shuffle_keys[run_starts], pa.record_batch(columns, schema=_RUN_SCHEMA)


def _find_bucket_duplicates(
    loads: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    retained_runs = pa.RecordBatch.from_pylist([], _RUN_SCHEMA)
    for batch in loads:
        is_local_duplicate = pc.equal(batch["words"], "")
        duplicates = batch.filter(is_local_duplicate)
        yield _build_span_batch(
            duplicates,
            duplicates["start"].to_numpy(),
            duplicates["windows"].to_numpy(),
            window,
        )

        runs = pa.concat_batches(
            [retained_runs, batch.filter(pc.invert(is_local_duplicate))]
        )
        windows = _Windows(runs["words"], window)
        positions = runs["start"].to_numpy()[windows.rows] + windows.positions
        duplicate_mask = windows.repeats(runs, positions)
        run_starts = find_run_starts(windows.rows, duplicate_mask)
        counts = np.diff(run_starts, append=len(duplicate_mask))[
            duplicate_mask[run_starts]
        ]
        run_starts = run_starts[duplicate_mask[run_starts]]
        yield _build_span_batch(
            runs.take(windows.rows[run_starts]), positions[run_starts], counts, window
        )
        first_occurrence_rows = windows.rows[~duplicate_mask]
        retained_runs = runs.take(
            first_occurrence_rows[find_run_starts(first_occurrence_rows)]
        )
        retained_runs = _deduplicate_batch(
            retained_runs, "id", "variant", "start", "windows"
        )


def _deduplicate_batch(rows: pa.RecordBatch, *keys: str) -> pa.RecordBatch:
    """Keep one row per distinct key so that duplicate rows use no extra memory."""
    columns = [rows[key].to_numpy() for key in keys]
    order = np.lexsort(columns)
    first_indices = order[find_run_starts(*(column[order] for column in columns))]
    return rows if len(first_indices) == len(rows) else rows.take(first_indices)


def _build_span_batch(
    doc_keys: pa.RecordBatch, starts: np.ndarray, windows: np.ndarray, window: int
) -> pa.RecordBatch:
    starts = starts.astype(np.int64)
    bounds = {"start": starts, "end": starts + windows + window - 1}
    return pa.record_batch(
        {"id": doc_keys["id"], "variant": doc_keys["variant"], **bounds}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    merged = [_merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
    cleaned_texts = map(_cut, texts.cast(pa.large_binary()).to_pylist(), merged)
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    columns = {
        "text": pa.array(cleaned_texts, pa.string()),
        "n_words": TokenizedTexts.of(texts).counts,
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in merged
        ],
        "removed_spans": pa.array(merged, pa.list_(span_type)),
    }
    return pa.record_batch(columns).to_struct_array()


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _cut(text: bytes | None, spans: list[tuple[int, int]]) -> bytes | None:
    """Remove the words covered by ``spans``, along with their trailing whitespace."""
    if not spans:
        return text
    starts = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    bounds = [0, *(starts[position] for span in spans for position in span), len(text)]
    cleaned = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return cleaned.rstrip() if bounds[-2] == len(text) else cleaned

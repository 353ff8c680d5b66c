"""Executor-side kernels for the Jaccard join: shingling, segmentation and exact verification.

Sets are assigned to bands by the bit length of their size, and each candidate pair is generated in
the band of its larger set. Each band hash-partitions the shingles into its own number of segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.arrays import (
    TokenizedTexts,
    expand_runs,
    hash_strings,
    is_duplicated,
    mix,
    factorize_rows,
    counts_to_offsets,
    ranges,
    find_run_starts,
    slice_batches,
    hash_windows,
)
from epitally.operators.kernels import label_connected_components

# The pigeonhole principle requires one segment per allowed difference. Extra segments let a set
# choose which ones to probe.
_SEGMENTS_PER_DIFFERENCE = 1.25
_EXTRA_SEGMENTS = 3
# Similar sets match on about half of their segments or more, so a few suffice for the first pass.
_OPENING_SEGMENTS = 16
_SHINGLES_PER_PRODUCT = 2048

# One record per non-empty segment of a text in group ``key``. ``spare`` is the text's slack: the
# number of segments it can share with other groups and still be pruned.
SEGMENT_SCHEMA = pa.schema(
    {
        "subset": pa.uint64(),
        "key": pa.int64(),
        "band": pa.int8(),
        "spare": pa.int32(),
        "is_shared": pa.bool_(),
    }
)


class Shingles:
    """The distinct shingles of each text, stored as offsets into a shared array of word codes."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        self._vocabulary = words.vocabulary
        self._width = width
        # Pad short, non-empty texts to one full shingle with an out-of-vocabulary code.
        pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
        pad_positions = np.repeat(np.cumsum(words.counts), pad_counts)
        self._codes = np.insert(words.codes, pad_positions, len(words.vocabulary))
        rows, positions = expand_runs(
            np.maximum(words.counts + pad_counts - width + 1, 0)
        )
        starts = counts_to_offsets(words.counts + pad_counts)[rows] + positions

        drop_mask = is_duplicated(
            hash_windows(mix(self._codes), width)[starts] ^ mix(rows)
        )
        candidates = np.flatnonzero(drop_mask)
        group_ids = factorize_rows(
            np.column_stack([rows[candidates], self._spell(starts[candidates])])
        )
        drop_mask[candidates[np.unique(group_ids, return_index=True)[1]]] = False
        self._starts = starts[~drop_mask]
        self.sizes = np.bincount(rows[~drop_mask], minlength=len(texts))
        self._offsets = counts_to_offsets(self.sizes)

    def of_rows(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated shingle indices of the given rows."""
        return ranges(self._offsets[rows], self.sizes[rows])

    def hashes(self) -> np.ndarray:
        """Return a hash of each shingle that is stable across tasks."""
        word_hashes = np.append(hash_strings(self._vocabulary), np.uint64(0))
        return hash_windows(word_hashes[self._codes], self._width)[self._starts]

    def kinds(self) -> np.ndarray:
        """Return zero-based shingle ids that are equal if and only if the words are identical."""
        return factorize_rows(self._spell(self._starts))

    def _spell(self, starts: np.ndarray) -> np.ndarray:
        return self._codes[starts[:, None] + np.arange(self._width)]


class Segments:
    """Shingle sets partitioned into segments, once for each band that may contain a match.

    ``rows``, ``bands``, ``tolerance`` and ``counts`` have one entry per (set, band) pair.
    ``tolerance`` is the maximum number of shingles by which the set can differ from a match in that
    band. ``owners``, ``subsets`` and ``is_filled`` have one entry per segment. A subset is
    identified by the sum of its shingle hashes, so a shingle is removed by subtracting its hash.
    """

    def __init__(self, shingles: Shingles, threshold: Fraction) -> None:
        numer, denom = threshold.as_integer_ratio()
        max_match_size = shingles.sizes * denom // numer
        min_band, max_band = np.frexp([shingles.sizes, max_match_size])[1].astype(
            np.int64
        )
        self.rows, band_offsets = expand_runs(
            np.where(shingles.sizes > 0, max_band - min_band + 1, 0)
        )
        self.bands, self.sizes = (
            min_band[self.rows] + band_offsets,
            shingles.sizes[self.rows],
        )

        band_max_size = (1 << self.bands) - 1
        pair_size = self.sizes + np.minimum(max_match_size[self.rows], band_max_size)
        self.tolerance, band_tolerance = (
            np.array([pair_size, 2 * band_max_size])
            * (denom - numer)
            // (denom + numer)
        )
        self.counts = (band_tolerance * _SEGMENTS_PER_DIFFERENCE).astype(
            np.int64
        ) + _EXTRA_SEGMENTS

        self._hashes = shingles.hashes()[shingles.of_rows(self.rows)]
        upper_bits = (self._hashes >> 32).astype(np.int64)
        self._homes = np.repeat(counts_to_offsets(self.counts)[:-1], self.sizes)
        self._homes += (upper_bits * np.repeat(self.counts, self.sizes)) >> 32
        self.owners, segment_numbers = expand_runs(self.counts)
        self.subsets = mix(self.bands[self.owners] << 32 | segment_numbers)
        np.add.at(self.subsets, self._homes, self._hashes)
        self.is_filled = np.bincount(self._homes, minlength=len(self.subsets)) > 0

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each shingle's subset with and without that shingle."""
        subset_hashes = self.subsets[self._homes]
        return subset_hashes, subset_hashes - self._hashes


@dataclass(frozen=True)
class Similarity:
    """Executor-side steps of a join on shingles of ``width`` words at a Jaccard ``threshold``."""

    width: int
    threshold: Fraction

    def set_sizes(self, texts: pa.Array) -> pa.Array:
        """Count the distinct shingles in each text."""
        return pa.array(Shingles(texts, self.width).sizes)

    def scatter_segments(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return partition keys and records for the non-empty segments, keyed by subset hash.

        Only one record per subset in a batch needs to reach that subset's bucket, so the keys of
        the others are salted.
        """
        segments = self._segments(batch)
        owners = segments.owners[segments.is_filled]
        subsets = segments.subsets[segments.is_filled]
        slack = (
            np.bincount(owners, minlength=len(segments.rows)) - segments.tolerance - 1
        )[owners]
        group_keys = batch["key"].to_numpy()[segments.rows[owners]]
        keep_mask, shared_indices = _deduplicate_per_group(subsets, group_keys, slack)
        # A set with too few non-empty segments can never be pruned, so mark its segments as shared.
        is_shared = slack < 0
        is_shared[shared_indices] = True
        partition_keys = subsets.copy()
        duplicate_indices = np.delete(
            shared_indices, find_run_starts(subsets[shared_indices])
        )
        partition_keys[duplicate_indices] ^= mix(group_keys[duplicate_indices])
        columns = [subsets, group_keys, segments.bands[owners], slack, is_shared]
        return partition_keys[keep_mask], pa.record_batch(
            columns, schema=SEGMENT_SCHEMA
        ).filter(keep_mask)

    def opening_postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the first few non-empty segments per set and band, with the non-text columns."""
        for batch in slice_batches(batches):
            segments = self._segments(batch)
            non_empty = np.flatnonzero(segments.is_filled)
            prefix_indices = non_empty[
                expand_runs(np.bincount(segments.owners[non_empty]))[1]
                < _OPENING_SEGMENTS
            ]
            yield _build_segment_batch(
                batch, segments, prefix_indices, band=segments.bands
            )

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every segment, with the number of probes (two per segment) its set can skip."""
        for batch in slice_batches(batches):
            segments = self._segments(batch)
            slack = 2 * segments.counts - segments.tolerance - 1
            yield _build_segment_batch(
                batch, segments, slice(None), band=segments.bands, spare=slack
            )

    def neighbourhoods(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every subset paired with each of its single-deletion neighbours."""
        for batch in slice_batches(batches):
            columns = [
                hashes.view(np.int64) for hashes in self._segments(batch).deletions()
            ]
            yield pa.record_batch(columns, names=["subset", "near"])

    def verify(self, pairs: pa.Table, members: pa.Table) -> pa.Table:
        """Compare the members of candidate block pairs by exact Jaccard similarity.

        Returns an edge from each non-root set to the root of its connected component.
        """
        members = members.sort_by("block")
        pairs = pairs.sort_by("other_block")
        shingles = Shingles(members["text"].combine_chunks(), self.width)
        shingle_ids = shingles.kinds()
        member_blocks = members["block"].to_numpy()
        blocks = pairs["block"].to_numpy()
        other_blocks = pairs["other_block"].to_numpy()

        def find_rows(block_ids: np.ndarray) -> np.ndarray:
            starts = np.searchsorted(member_blocks, block_ids)
            return ranges(
                starts, np.searchsorted(member_blocks, block_ids, "right") - starts
            )

        edges = []
        for start, end in pairwise([*find_run_starts(other_blocks), len(pairs)]):
            left_rows = find_rows(blocks[start:end])
            right_rows = find_rows(other_blocks[start : start + 1])
            overlap = _count_shared_shingles(
                shingles, shingle_ids, left_rows, right_rows
            )
            union = (
                shingles.sizes[left_rows, None] + shingles.sizes[right_rows] - overlap
            )
            is_match = (
                overlap * self.threshold.denominator >= union * self.threshold.numerator
            )
            rows, columns = np.nonzero(is_match)
            edges.append([left_rows[rows], right_rows[columns]])
        ids = members["set_id"].to_numpy()
        roots = ids[
            label_connected_components(len(ids), *np.concatenate(edges, axis=1))
        ]
        return pa.table({"set_id": ids, "other_id": roots}).filter(ids != roots)

    def _segments(self, batch: pa.RecordBatch) -> Segments:
        return Segments(Shingles(batch["text"], self.width), self.threshold)


def count_shared_segments(loads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the shared subset count and minimum slack per group and band for one bucket."""
    unmatched = pa.RecordBatch.from_pylist([], SEGMENT_SCHEMA)
    known_shared = np.array([], np.uint64)
    for batch in loads:
        records = pa.concat_batches([unmatched, batch])
        subsets, group_keys, slack = (
            records[name].to_numpy() for name in ("subset", "key", "spare")
        )
        keep_mask, shared_indices = _deduplicate_per_group(subsets, group_keys, slack)
        flagged = subsets[records["is_shared"].to_numpy(zero_copy_only=False)]
        known_shared = pc.unique(
            np.concatenate([known_shared, flagged, subsets[shared_indices]])
        )
        is_shared = pc.is_in(subsets, known_shared).to_numpy(zero_copy_only=False)
        groups = pa.table(records.filter(keep_mask & is_shared)).group_by(
            ["key", "band"], False
        )
        counts = groups.aggregate([("spare", "min"), ([], "count_all")])
        yield from counts.rename_columns(
            {"spare_min": "spare", "count_all": "shared"}
        ).to_batches()
        unmatched = records.filter(keep_mask & ~is_shared)


def _build_segment_batch(
    batch: pa.RecordBatch,
    segments: Segments,
    indices: np.ndarray | slice,
    **band_columns: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per selected segment.

    Each row has its set's non-text columns, the ``band_columns`` values for its (set, band) pair,
    and its subset hash.
    """
    owners = segments.owners[indices]
    rows = batch.drop_columns("text").take(segments.rows[owners])
    for name, values in band_columns.items():
        rows = rows.append_column(name, pa.array(values[owners]))
    return rows.append_column(
        "subset", pa.array(segments.subsets[indices].view(np.int64))
    )


def _deduplicate_per_group(
    subsets: np.ndarray, group_keys: np.ndarray, slack: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask that keeps one record with the minimum slack per subset and group.

    Also returns the indices of kept records whose subset occurs in several groups, ordered by
    subset.
    """
    keep_mask = ~is_duplicated(subsets)
    duplicates = np.flatnonzero(~keep_mask)
    duplicates = duplicates[
        np.lexsort((slack[duplicates], group_keys[duplicates], subsets[duplicates]))
    ]
    first_indices = duplicates[
        find_run_starts(subsets[duplicates], group_keys[duplicates])
    ]
    keep_mask[first_indices] = True
    return keep_mask, first_indices[is_duplicated(subsets[first_indices])]


def _count_shared_shingles(
    shingles: Shingles, shingle_ids: np.ndarray, *sides: np.ndarray
) -> np.ndarray:
    """Return the matrix of shingle intersection sizes between the left and right texts."""
    ids_by_side = [shingle_ids[shingles.of_rows(rows)] for rows in sides]
    shared_ids = pc.unique(ids_by_side[0][np.isin(*ids_by_side)])
    coordinates = [
        (
            expand_runs(shingles.sizes[rows])[0],
            pc.index_in(ids, shared_ids).fill_null(-1).to_numpy(),
        )
        for rows, ids in zip(sides, ids_by_side, strict=True)
    ]
    overlap = np.zeros([len(rows) for rows in sides], np.int64)
    for start in range(0, len(shared_ids), _SHINGLES_PER_PRODUCT):
        width = min(len(shared_ids) - start, _SHINGLES_PER_PRODUCT)
        left, right = (np.zeros((len(rows), width), np.float32) for rows in sides)
        for matrix, (rows, columns) in zip((left, right), coordinates, strict=True):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += (left @ right.T).astype(np.int64)
    return overlap

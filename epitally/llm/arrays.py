"""Array helpers for the work that tasks do on one slice of texts."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20

# The odd constants of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, end to end, as positions in their common vocabulary."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split at ASCII white space."""
        trimmed = pc.ascii_trim_whitespace(texts)
        lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        words = lists.flatten().dictionary_encode()
        counts = pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
        return cls(words.indices.to_numpy(), words.dictionary, counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task."""
        return hash_strings(self.vocabulary)[self.codes]


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts that hold about ``limit`` bytes each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    cuts = find_run_starts(counts_to_offsets(sizes)[:-1] // limit)
    return (slice(*bounds) for bounds in pairwise([*cuts.tolist(), len(texts)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches down by the size of their ``text`` column."""
    for batch in batches:
        yield from (batch[rows] for rows in iter_text_slices(batch["text"], limit))
    release_memory()


def release_memory() -> None:
    """Return freed memory to the system. A worker outlives its task and would keep its peak."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets that part them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`bytes_of`, without a copy."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of some consecutive runs, its run and its position in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - counts_to_offsets(counts)[runs]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any column differs from the position before, and position 0."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(opens)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    twins = np.flatnonzero(np.diff(values[order]) == 0)
    repeated = np.zeros(len(values), bool)
    repeated[order[twins]] = repeated[order[twins + 1]] = True
    return repeated


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal exactly for the equal rows of a matrix."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, data])
    return rows.dictionary_encode().indices.to_numpy()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into evenly spread 64-bit values."""
    values = values.astype(np.uint64) + _STEP
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, by the position of the first."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        combined *= _FIRST_FACTOR
        combined += hashes[shift : shift + len(combined)]
    return mix(combined)

"""Find record boundaries in CSV text whose quoted fields may contain line breaks.

A quote opens a field only at the start of that field, and a doubled quote inside it is an escape.
An even-length run of quotes therefore leaves the quote state unchanged. An odd-length run after a
comma or line break toggles the state, and any other odd-length run resets it to outside quotes. The
state at each line end is a prefix scan over these runs, computed for both possible initial states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)

_QUOTE, _COMMA, _SPACE, _RETURN, _LINE_FEED = b'", \r\n'
_SPLIT_FIELDS = {
    "uri": pa.string(),
    "split_start": pa.int64(),
    "modified_micros": pa.int64(),
}
_BOUNDARY_RECORD_TYPE = pa.struct(
    {"record_no": pa.int64(), "start": pa.int32(), "size": pa.int32()}
)
_PARSE_RESULT_TYPE = pa.struct(
    {
        "first_record": pa.int64(),
        "edges": pa.list_(_BOUNDARY_RECORD_TYPE),
        "ends_inside": pa.bool_(),
        "records": pa.int64(),
        "longest_open": pa.int64(),
    }
)
_INNER_RECORDS_TYPE = pa.struct(
    {"starts": pa.list_(pa.int32()), "sizes": pa.list_(pa.int32())}
)
CHUNK_SCHEMA = pa.schema(
    {
        **_SPLIT_FIELDS,
        "chunk_no": pa.int64(),
        "text": pa.binary(),
        "readings": pa.list_(_PARSE_RESULT_TYPE),
        "inner_records": pa.list_(_INNER_RECORDS_TYPE),
    }
)


def find_record_bounds(text: bytes) -> list[tuple[np.ndarray, bool]]:
    """Find record boundaries in complete lines, starting first outside and then inside quotes.

    Each result holds every record's start and end offsets and whether the text ends inside quotes.
    The first and last records may be partial. Blank lines between records are skipped.
    """
    data = np.frombuffer(text, np.uint8)
    line_ends = np.flatnonzero(data == _LINE_FEED)
    line_starts = np.append(0, line_ends[:-1] + 1)
    is_text = (data != _SPACE) & (data != _RETURN) & (data != _LINE_FEED)
    has_text = np.logical_or.reduceat(is_text, line_starts)

    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) != 1)
    odd_runs = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    # At offset 0, index -1 wraps around to the trailing line feed.
    toggles = np.append(False, np.isin(data[odd_runs - 1], (_COMMA, _LINE_FEED)))
    toggle_counts = np.cumsum(toggles)
    last_resets = np.maximum.accumulate(np.where(toggles, 0, np.arange(len(toggles))))
    preceding_runs = np.searchsorted(odd_runs, line_ends)
    is_toggled = (toggle_counts - toggle_counts[last_resets])[preceding_runs] % 2 == 1

    results = []
    for starts_inside in (False, True):
        ends_inside = is_toggled ^ (starts_inside & (last_resets[preceding_runs] == 0))
        is_continuation = np.append(starts_inside, ends_inside[:-1])
        is_start = has_text & ~is_continuation
        is_end = (has_text | is_continuation) & ~ends_inside
        is_start[0] |= starts_inside
        is_end[-1] |= ends_inside[-1]
        bounds = np.column_stack([line_starts[is_start], line_ends[is_end]])
        results.append((bounds, bool(ends_inside[-1])))
    return results


def to_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack each split's ``line`` rows into chunks, parsed for both of its initial quote states."""
    text_chunks = (
        text for batch in batches for text in _iter_text_chunks(batch, chunk_bytes)
    )
    for split, split_chunks in groupby(text_chunks, itemgetter(0)):
        readers = _SplitReader(is_inside=False), _SplitReader(is_inside=True)
        for chunk_no, (_, text) in enumerate(split_chunks):
            bounds_by_state = find_record_bounds(text)
            inner = [
                _inner_records(bounds_by_state[reader.is_inside][0])
                for reader in readers
            ]
            results = [
                reader.advance(*bounds_by_state[reader.is_inside]) for reader in readers
            ]
            chunk = {**split, "chunk_no": chunk_no, "text": text, "readings": results}
            yield pa.RecordBatch.from_pylist(
                [{**chunk, "inner_records": inner}], CHUNK_SCHEMA
            )


def _inner_records(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return record offsets and sizes, excluding the first and last, which may span chunks."""
    starts, ends = bounds[1:-1].T.astype(np.int32, order="C")
    return starts, ends - starts


class _SplitReader:
    """Counts the records in a split chunk by chunk, assuming a given initial quote state."""

    def __init__(self, is_inside: bool) -> None:
        self.is_inside = is_inside
        self._records = self._open_bytes = self._longest_open = 0

    def advance(self, bounds: np.ndarray, ends_inside: bool) -> tuple:
        first_record = self._records - self.is_inside
        sizes = (bounds[:, 1] - bounds[:, 0]).tolist()
        boundary_records = [
            (first_record + i, bounds[i, 0], sizes[i])
            for i in {0, len(sizes) - 1}
            if sizes
        ]
        if sizes:
            sizes[0] += self._open_bytes
            self._longest_open = max(self._longest_open, sizes[0], sizes[-1])
        self._open_bytes = sizes[-1] if ends_inside else 0
        self._records, self.is_inside = first_record + len(sizes), ends_inside
        return (
            first_record,
            boundary_records,
            ends_inside,
            self._records,
            self._longest_open,
        )


def _iter_text_chunks(
    batch: pa.RecordBatch, chunk_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    sizes = pc.binary_length(batch["line"]).to_numpy() + 1
    chunk_keys = (
        batch["uri"].dictionary_encode().indices.to_numpy(),
        batch["split_start"].to_numpy(),
        (np.cumsum(sizes) - sizes) // chunk_bytes,
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0)).tolist()
    for start, end in pairwise([*chunk_starts, len(batch)]):
        split = {name: batch[name][start].as_py() for name in _SPLIT_FIELDS}
        lines = pa.ListArray.from_arrays([start, end], batch["line"])
        yield split, pc.binary_join(lines, pa.scalar(b"\n", lines.values.type))[
            0
        ].as_py() + b"\n"

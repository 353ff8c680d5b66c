"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition keeps a fixed number of open windows (bins) and assigns each document to the window
with the tightest fit. If the document fits in none, the fullest window is emitted and a new one is
opened. Only the windows still open at the end are shuffled, to be merged with those of other
partitions. See Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First"
(2001).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import count, groupby
from operator import attrgetter, itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm.arrays import slice_batches
from epitally.llm.encoding import ID_TYPE, SharedEncoder
from epitally.llm.frames import materialise_to_disk
from epitally.session import work_folder

_PARTITIONS_PER_MERGE = 16
# A sequence id has the packer number in its high bits and a counter in this many low bits.
# Merge-stage packers use odd numbers.
_COUNT_BITS = 32
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"),
            pa.int64(),
        ),
        "ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)
_FREE_SPACE_KEY = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    open_windows: int = 32,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack into sequences of ``capacity`` tokens.

    Returns one row per document piece: ``doc_id``, ``start`` (token offset in the document),
    ``length``, ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` (in the
    sequence, contiguous from 0) and ``ids`` (little-endian unsigned 32-bit integers).

    A document is split only if it is longer than a sequence, or to fill a window that would
    otherwise be emitted with more than ``max_padding`` free slots. At most one sequence per merge
    group exceeds that padding. With ``max_padding=capacity``, documents that fit in a sequence are
    never split.

    A null or empty text encodes to just ``end_id``. Rows with null or duplicate document ids are
    still packed, but ids must be integers. Which documents share a sequence depends on how the
    input is partitioned.
    """
    if min(capacity, open_windows) < 1 or max_padding < 0:
        raise ValueError(
            "Capacity and open windows must be positive, and padding not negative"
        )
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    make_packer = partial(_Packer, capacity, open_windows, max_padding)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = make_packer(2 * TaskContext.get().partitionId())
        for batch in slice_batches(batches):
            ids, offsets = encoder.get().encode(batch["text"], end_id)
            for doc_id, token_ids in zip(
                batch["id"].to_pylist(), np.split(ids, offsets[1:-1])
            ):
                packer.place(_Piece(doc_id, 0, len(token_ids), token_ids))
            yield packer.take_rows()
        packer.hand_over()
        yield packer.take_rows()

    def merge_open_windows(key, open_pieces):
        packer = make_packer(2 * key[0].as_py() + 1)
        packer.take_over(open_pieces)
        packer.drain()
        return pa.Table.from_batches([packer.take_rows()])

    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    # Materialise before reuse, because a retried task may read its rows in a different order.
    packed = materialise_to_disk(
        texts.mapInArrow(pack_partition, schema),
        work_folder(docs.sparkSession, "packed"),
    )
    merge_group = expr(
        f"shiftright(sequence_id, {_COUNT_BITS + 1}) DIV {_PARTITIONS_PER_MERGE}"
    )
    open_pieces = packed.where("is_open").withColumn("group", merge_group)
    merged = open_pieces.groupBy("group").applyInArrow(merge_open_windows, schema)
    return packed.where("NOT is_open").union(merged).drop("is_open")


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = rpad(ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", offsets, padded_ids.alias("ids"))


@dataclass(frozen=True)
class _Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill(self, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits and return the remainder."""
        head_ids = piece.ids[: self.room].copy()
        self.pieces.append(replace(piece, ids=head_ids))
        self.room -= len(head_ids)
        return replace(
            piece, start=piece.start + len(head_ids), ids=piece.ids[len(head_ids) :]
        )


class _Packer:
    """Per-task best-fit packer that tracks open windows (fullest first) and buffers output rows."""

    def __init__(
        self, capacity: int, limit: int, max_padding: int, number: int
    ) -> None:
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._sequence_ids = count(number << _COUNT_BITS)
        self._open: list[_Window] = []
        self._rows: list[tuple] = []

    def place(self, piece: _Piece) -> None:
        while size := len(piece.ids):
            best_fit_index = bisect_left(self._open, size, key=_FREE_SPACE_KEY)
            if best_fit_index < len(self._open):
                window = self._open.pop(best_fit_index)
            elif size >= self._capacity or len(self._open) < self._limit:
                window = _Window(self._capacity)
            elif (window := self._open.pop(0)).room <= self._max_padding:
                self._emit(window)
                continue
            piece = window.fill(piece)
            if window.room:
                insort(self._open, window, key=_FREE_SPACE_KEY)
            else:
                self._emit(window)

    def hand_over(self) -> None:
        """Emit the remaining windows with ``is_open`` set, for another packer to merge."""
        while self._open:
            self._emit(self._open.pop(), is_open=True)

    def take_over(self, open_pieces: pa.Table) -> None:
        rows = sorted(open_pieces.to_pylist(), key=itemgetter("sequence_id", "offset"))
        for _, piece_rows in groupby(rows, itemgetter("sequence_id")):
            window = _Window(self._capacity)
            for row in piece_rows:
                ids = np.frombuffer(row["ids"], ID_TYPE)
                window.fill(_Piece(row["doc_id"], row["start"], row["doc_tokens"], ids))
            insort(self._open, window, key=_FREE_SPACE_KEY)

    def drain(self) -> None:
        """Repack the emptiest window into the others until at most one remains, then emit it."""
        while len(self._open) > 1:
            emptiest_window = self._open.pop()
            self._limit = len(self._open)
            for piece in emptiest_window.pieces:
                self.place(piece)
        if self._open:
            self._emit(self._open.pop())

    def take_rows(self) -> pa.RecordBatch:
        rows, self._rows = self._rows, []
        return pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_PIECE_SCHEMA))
        )

    def _emit(self, window: _Window, is_open: bool = False) -> None:
        sequence_id, offset = next(self._sequence_ids), 0
        for piece in window.pieces:
            doc_fields = (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens)
            self._rows.append(
                (*doc_fields, sequence_id, offset, piece.ids.tobytes(), is_open)
            )
            offset += len(piece.ids)

"""Encode and decode token file blocks with an adaptive context-mixing range coder.

A block is split into lanes of consecutive token ids. Each lane has its own range coder, and all
lanes advance in lockstep and update a shared model, so NumPy codes thousands of ids per operation.
The model is reset for every block and uses only integer arithmetic, so blocks decode independently
and identically on any machine.

Layout, little-endian: CRC-32 of the rest of the block, magic bytes, number of ids, CRC-32 of the
ids, alphabet size in bytes, the alphabet (a deflated bitmap of the ids in use), a 16-bit word count
per lane, and the 32-bit code words in lane order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from epitally.llm.arrays import counts_to_offsets
from epitally.llm.encoding import ID_TYPE

ID_BITS = 20

_MAGIC = b"CMR1"
_HEADER_FORMAT = "<4sIII"
_IDS_PER_LANE = 512
_WEIGHT_BITS = 8
_PAIR_SLOTS = 1 << 18
_PAIR_FACTOR = 40_503
_MIXER_STATES = 32
_REFRESH_STEPS = 32
# The range spans 62 bits. Once it shrinks to 30, the coder renormalises and emits a 32-bit word.
_RANGE_BITS, _WORD_BITS, _KEPT_BITS = 62, 32, 30


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, all of which must be below ``2**ID_BITS``."""
    if ids.max() >> ID_BITS:
        raise ValueError(f"Token ids must be below {1 << ID_BITS}")
    is_used = np.bincount(ids) > 0
    n_lanes, n_steps = _lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
    words, word_counts = _encode(
        symbols.reshape(n_lanes, n_steps).T.copy(), int(is_used.sum())
    )
    alphabet = zlib.compress(np.packbits(is_used))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(ids), zlib.crc32(ids.astype(ID_TYPE)), len(alphabet)
    )
    body = b"".join([header, alphabet, word_counts.astype("<u2"), words.astype("<u4")])
    return zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, raising :class:`CorruptBlockError` if it is corrupt."""
    checksum = int.from_bytes(block[:4], "little")
    body = block[4:]
    if zlib.crc32(body) != checksum or not body.startswith(_MAGIC):
        raise CorruptBlockError("A token block does not match its checksum")
    _, n_ids, ids_checksum, alphabet_bytes = struct.unpack_from(_HEADER_FORMAT, body)
    body = body[struct.calcsize(_HEADER_FORMAT) :]
    bitmap = np.frombuffer(zlib.decompress(body[:alphabet_bytes]), np.uint8)
    alphabet = np.flatnonzero(np.unpackbits(bitmap)).astype(ID_TYPE)
    n_lanes, n_steps = _lane_shape(n_ids)
    word_counts = np.frombuffer(body, "<u2", n_lanes, alphabet_bytes).astype(np.int64)
    words = np.frombuffer(body, "<u4", offset=alphabet_bytes + 2 * n_lanes).astype(
        np.int64
    )
    ids = alphabet[
        _decode(words, word_counts, n_steps, len(alphabet)).T.reshape(-1)[:n_ids]
    ]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


class _ContextMixingModel:
    """A linear mixture of three predictors of each lane's next symbol.

    Order 0 uses the symbol frequencies observed so far. Orders 1 and 2 each predict one symbol from
    the previous one or two, with a confidence from 0 to 3. The mixer learns a set of weights per
    state, where a state encodes the two confidences and whether the predictions agree.
    """

    def __init__(self, alphabet_size: int, n_lanes: int) -> None:
        self._frequency_bits = min(alphabet_size.bit_length() + 5, ID_BITS)
        self.total_bits = self._frequency_bits + _WEIGHT_BITS
        self._seen = np.ones(alphabet_size, np.int64)
        # Per-state counts of which prediction was correct: neither, order 2, order 1 or both.
        self._outcomes = np.ones((_MIXER_STATES, 4), np.int64)
        # Each entry is (prediction << 2 | confidence). Order-2 slots come first, then order-1.
        self._table = np.zeros(_PAIR_SLOTS + alphabet_size, np.int32)
        self._slots = np.repeat([[0], [_PAIR_SLOTS]], n_lanes, axis=1)
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains each target."""
        if self._symbol_at is None:
            symbols = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._symbol_at = np.repeat(symbols, self._sizes)
        order_two_is_greater = self._guesses[0] > self._guesses[1]
        boost_starts = self._weight * _at(self._starts, self._guesses)
        boost_starts[0] += self._boosts[1] * order_two_is_greater
        boost_starts[1] += self._boosts[0] * ~order_two_is_greater
        boost_offsets = np.minimum(np.maximum(targets - boost_starts, 0), self._boosts)
        return _at(
            self._symbol_at,
            (targets - boost_offsets[0] - boost_offsets[1]) // self._weight,
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's interval, and update the model."""
        # An arithmetic shift turns the sign bit into a mask, which is faster than using booleans.
        hits = (symbols == self._guesses).astype(np.int32)
        start_boosts = self._boosts & (self._guesses - symbols) >> 31
        size_boosts = self._boosts * hits
        indices = symbols.astype(np.int64)
        start = (
            self._weight * _at(self._starts, indices)
            + start_boosts[0]
            + start_boosts[1]
        )
        size = (
            self._weight * _at(self._sizes, indices) + size_boosts[0] + size_boosts[1]
        )

        raw_confidence = self._confidence + hits + hits - 1
        replace_mask = raw_confidence >> 31
        predictions = self._guesses ^ ((self._guesses ^ symbols) & replace_mask)
        confidence = raw_confidence - replace_mask - ((raw_confidence + 4) >> 3)
        self._table[self._slots.ravel()] = (predictions << 2 | confidence).ravel()
        self._slots[0] = (self._slots[1] * _PAIR_FACTOR + indices) & (_PAIR_SLOTS - 1)
        self._slots[1] = indices + _PAIR_SLOTS
        self._recent.append((indices, (self._state * 2 + hits[1]) * 2 + hits[0]))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._predict()
        return start, size

    def _predict(self) -> None:
        entries = _at(self._table, self._slots)
        self._guesses, self._confidence = entries >> 2, entries & 3
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidence[0] * 8 + self._confidence[1] * 2 + predictions_agree
        )
        weights = _at(self._guess_weights, self._state)
        self._weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._boosts = weights << self._frequency_bits

    def _refresh(self) -> None:
        """Update the order-0 frequencies and mixer weights from the buffered observations."""
        if self._recent:
            symbols, outcomes = map(np.concatenate, zip(*self._recent, strict=True))
            self._seen += np.bincount(symbols, minlength=len(self._seen))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent.clear()
        frequency_budget = (1 << self._frequency_bits) - len(self._seen)
        self._sizes = (1 + self._seen * frequency_budget // self._seen.sum()).astype(
            np.int32
        )
        self._starts, self._symbol_at = (
            counts_to_offsets(self._sizes).astype(np.int32),
            None,
        )
        _, order_two_hits, order_one_hits, joint_hits = self._outcomes.T
        scaled_hits = (
            np.array([order_two_hits + joint_hits, order_one_hits]) << _WEIGHT_BITS
        )
        self._guess_weights = (scaled_hits // self._outcomes.sum(axis=1)).astype(
            np.int32
        )


def _at(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index along the last axis. Indices are always in bounds, so use the cheapest check mode."""
    return table.take(indices, axis=-1, mode="wrap")


def _lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _encode(symbols: np.ndarray, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
    n_steps, n_lanes = symbols.shape
    model = _ContextMixingModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, 1 << _RANGE_BITS)
    words = np.zeros((n_steps + 1, n_lanes), np.int64)
    word_counts = np.zeros(n_lanes, np.int64)
    for step_symbols in symbols:
        start, size = model.advance(step_symbols)
        scale = width >> model.total_bits
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _KEPT_BITS)
        n_written = word_counts[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words.ravel()[n_written * n_lanes + renorm_lanes] = renorm_low >> _KEPT_BITS
        word_counts[renorm_lanes] = n_written + 1
        low[renorm_lanes] = (renorm_low & ((1 << _KEPT_BITS) - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[word_counts, np.arange(n_lanes)] = -(-low >> _KEPT_BITS)
    max_words = word_counts.max() + 1
    words = words[:max_words].T[np.arange(max_words) <= word_counts[:, None]]
    # Propagate carries to the previous word. The first word of a lane never overflows.
    while (carries := words >> _WORD_BITS).any():
        words -= carries << _WORD_BITS
        words[:-1] += carries[1:]
    return words, word_counts + 1


def _decode(
    words: np.ndarray, word_counts: np.ndarray, n_steps: int, alphabet_size: int
) -> np.ndarray:
    n_lanes = len(word_counts)
    lag_bits = _WORD_BITS - _KEPT_BITS
    model = _ContextMixingModel(alphabet_size, n_lanes)
    # The decoder reads 30 bits ahead, so zero-pad the end of each lane.
    words = np.insert(words, np.cumsum(word_counts), 0)
    lookahead = ((words[:-1] & ((1 << lag_bits) - 1)) << _KEPT_BITS) | (
        words[1:] >> lag_bits
    )
    cursor = counts_to_offsets(word_counts + 1)[:-1] + 1
    code = (words[cursor - 1] << _KEPT_BITS) | (words[cursor] >> lag_bits)
    width = np.full(n_lanes, 1 << _RANGE_BITS)
    symbols = np.empty((n_steps, n_lanes), np.int32)
    for step_symbols in symbols:
        scale = width >> model.total_bits
        step_symbols[:] = model.locate((code // scale).astype(np.int32))
        start, size = model.advance(step_symbols)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _KEPT_BITS)
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | lookahead[
            cursor[renorm_lanes]
        ]
        cursor[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
    return symbols

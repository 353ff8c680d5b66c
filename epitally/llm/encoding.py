"""Encode texts as token ids with a ``tokenizers`` vocabulary, tokenizing each distinct word once.

A *stable boundary* is a position where whitespace follows a non-whitespace character. The split
patterns below match whitespace only at the start of a pre-token or as a whole pre-token, and use no
lookbehind. No pre-token, and hence no token, spans such a boundary, and the text on one side cannot
affect the tokens on the other. Splitting a text there and encoding the parts separately gives
exactly the same result as the library.

Most of these patterns also end a pre-token where punctuation follows a letter. Splitting there too
lets ``word``, ``word,`` and ``word.`` share one cached encoding.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from epitally.llm.arrays import from_byte_buffers, to_byte_buffers, counts_to_offsets

ID_TYPE = np.dtype("<u4")

_CACHED_WORDS = 1_200_000
_CACHED_WORD_BYTES = 32
_CACHE_CHUNKS = 256
_WORDS_PER_CALL = 512
# Non-ASCII whitespace as UTF-8 bytes, plus the Mongolian vowel separator (formerly whitespace).
_WIDE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]
_PUNCTUATION = ".,;:!?"
_IS_PUNCTUATION = bytes(chr(code) in _PUNCTUATION for code in range(256))
# Mask of the one- and two-byte characters that remain purely alphabetic after normalisation.
_IS_LETTER = np.array(
    [normalize("NFD", chr(code).lower()).isalpha() for code in range(0x800)]
)

# Normalisers and pre-tokenizers that preserve stable boundaries.
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_stable_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where a space or line feed follows non-whitespace."""
    offsets = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    offsets = offsets[data[offsets - 1] > 0x20]
    multibyte = np.flatnonzero(data[offsets - 1] >= 0x80)
    prev_bytes = data.take(offsets[multibyte, None] - (3, 2, 1), mode="clip") @ (
        1 << 16,
        1 << 8,
        1,
    )
    is_space = np.isin([prev_bytes, prev_bytes & 0xFFFF], _WIDE_SPACES).any(axis=0)
    return np.delete(offsets, multibyte[is_space])


def find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets where sentence punctuation follows an unaccented letter."""
    offsets = (
        np.flatnonzero(
            np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
        )
        + 1
    )
    lead, last = (
        data.take(offsets - lag, mode="clip").astype(np.int32) for lag in (2, 1)
    )
    two_byte_codes = np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0)
    return offsets[_IS_LETTER[np.where(last < 0x80, last, two_byte_codes)]]


class Encoder:
    """A tokenizer with a bounded word cache. It does not truncate, pad or add special tokens."""

    def __init__(
        self,
        definition: str,
        by_word: bool,
        split_punctuation: bool = False,
        preserves_bytes: bool = False,
    ) -> None:
        # Spark allocates one core per task, so the library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._by_word = by_word
        self._at_marks = by_word and split_punctuation
        self._known = pa.table(
            dict.fromkeys(("word", "ids"), pa.array([], pa.binary()))
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._openers = {token.content[0] for token in added_tokens}
        all_literal = not any(
            t.normalized or t.single_word or t.lstrip or t.rstrip for t in added_tokens
        )
        self._separator = max(
            (t.content for t in added_tokens if all_literal), key=len, default=None
        )
        self._token_bytes = (
            _token_bytes(self.tokenizer) if by_word and preserves_bytes else None
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, ending each text with ``end_id`` if given."""
        data, offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[find_stable_boundaries(data)] = True
        if self._at_marks:
            is_boundary[find_punctuation_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, boundaries).dictionary_encode()
        ids, word_offsets = to_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids = ids.view(ID_TYPE)
        offsets = word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, cached in an Arrow table (1/4 the size of a dict)."""
        words = words.cast(pa.binary())
        matches = pc.index_in(self._known["word"], words)
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        # Group words that are safe to concatenate: those with leading but no trailing whitespace.
        data, offsets = to_byte_buffers(words)
        can_concat = (data[offsets[misses]] <= 0x20) & (
            data[offsets[misses + 1] - 1] > 0x20
        )
        misses = misses[np.argsort(can_concat, kind="stable")]
        new_words = words.take(misses)
        new_ids = pa.chunked_array(
            self._encode_words(new_words), pa.binary()
        ).combine_chunks()
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(matches.is_valid()).chunks, new_ids]
        )

        if len(self._known) > _CACHED_WORDS:
            # Frequent words are seen early, so evict the newest entries.
            self._known = self._known[: _CACHED_WORDS * 3 // 4]
        is_cacheable = pc.less_equal(pc.binary_length(new_words), _CACHED_WORD_BYTES)
        new_entries = pa.table({"word": new_words, "ids": new_ids}).filter(is_cacheable)
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known["word"].num_chunks > _CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        return ids.take(np.argsort(np.concatenate([hits, misses]))).cast(
            pa.large_binary()
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.Array]:
        batch_size = _WORDS_PER_CALL if self._by_word else 1
        data, offsets = to_byte_buffers(words)
        is_stable = np.isin(offsets, find_stable_boundaries(data), kind="table")
        for start in range(0, len(words), batch_size):
            end = min(start + batch_size, len(words))
            encoded = None
            if self._token_bytes is not None and is_stable[start + 1 : end].all():
                encoded = self._encode_in_row(data, offsets[start : end + 1])
            ids, counts = encoded or self._encode_group(
                _to_string_list(words[start:end])
            )
            yield from_byte_buffers(
                ids, counts_to_offsets(counts) * ID_TYPE.itemsize
            ).cast(pa.binary())

    def _encode_in_row(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Like :meth:`_encode_group`, but encode one text and split its ids by token byte length.

        The words must be joined at stable boundaries. Return None if the tokens do not cover
        every input byte.
        """
        text = data[offsets[0] : offsets[-1]].tobytes().decode()
        [encoding] = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE)
        starts = offsets[0] + counts_to_offsets(self._token_bytes[ids])
        return (
            (ids, np.diff(starts.searchsorted(offsets)))
            if starts[-1] == offsets[-1]
            else None
        )

    def _encode_group(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word independently and return the token ids and per-word token counts.

        The library encodes the spans between special tokens separately, so a special token can be
        used as a word separator. This skips offset tracking, which takes half the encoding time.
        """
        if self._separator and not any(map("".join(words).__contains__, self._openers)):
            text = self._separator.join([*words, ""])
            [encoding] = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            word_ends = np.flatnonzero(ids == ids[-1])
            # Separators can outnumber words if the separator is also the unknown token.
            if len(word_ends) == len(words):
                return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return np.array(encoding.ids, ID_TYPE), counts


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors. Each worker caches one :class:`Encoder`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        self.has_stable_boundaries = _has_stable_boundaries(config)
        self._traits = (
            self.has_stable_boundaries,
            _splits_at_punctuation(config),
            _is_byte_preserving(config),
        )
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"], *self._traits)
        return state["encoder"]


def _is_byte_preserving(definition: dict) -> bool:
    """Return whether each character of a token maps to one byte of the original text."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    options = (
        "unk_token",
        "byte_fallback",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    is_verbatim = not definition.get("normalizer") and not any(map(model.get, options))
    return is_verbatim and (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    )


def _to_string_list(words: pa.Array) -> list[str]:
    return words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content) if token.content.isascii() else 0
    return byte_lengths


def _steps(definition: dict, stage_key: str, sequence_key: str) -> list[dict]:
    step = definition.get(stage_key)
    return step.get(sequence_key, [step]) if step else []


def _splits_at_punctuation(definition: dict) -> bool:
    """Return whether a tokenizer with stable boundaries also splits at punctuation after a letter."""
    steps = _steps(definition, "pre_tokenizer", "pretokenizers")
    added_chars = normalize(
        "NFD", "".join(token["content"] for token in definition["added_tokens"])
    )
    return all(step["type"] != "WhitespaceSplit" for step in steps) and not set(
        added_chars
    ) & set(_PUNCTUATION)


def _has_stable_boundaries(definition: dict) -> bool:
    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first_step, *remaining_steps = _steps(
        definition, "pre_tokenizer", "pretokenizers"
    ) or [{}]
    normalisers = _steps(definition, "normalizer", "normalizers")
    return (
        matches_any(first_step, _SPLITTING_STEPS)
        and all(
            matches_any(step, _LOCAL_STEPS) for step in normalisers + remaining_steps
        )
        and not definition["model"].get("dropout")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in definition["added_tokens"]
        )
    )

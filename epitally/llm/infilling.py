"""The fill-in-the-middle transformation, which teaches a left-to-right model to fill gaps.

A text is cut at two unit boundaries, and its middle moves to the end. See Bavarian et al.,
"Efficient Training of Language Models to Fill in the Middle" (2022). The cuts are drawn as ranks of
units, which :mod:`epitally.llm.skip_list` turns into code points. Only those few numbers come back
from Python; the text is rearranged where it lies, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from epitally.llm.arrays import to_byte_buffers
from epitally.llm.frames import unused_column_name, text_or_empty, text_udf
from epitally.llm.skip_list import SkipList

_CUT_SCHEMA = "n_units bigint, prefix_chars bigint, middle_chars bigint"
# With characters as units, the lanes take some fifty times the bytes of their text.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SentinelTokens:
    """The strings that announce the three pieces. No text beside them may be able to fake one."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        nested = any(one in other for one, other in permutations(astuple(self), 2))
        overlapping = any(
            other.startswith(one[start:])
            for one, other in product(astuple(self), repeat=2)
            for start in range(1, len(one))
        )
        if nested or overlapping:
            raise ValueError(
                "No marker may contain another, or end as one of them begins"
            )


DEFAULT_SENTINELS = SentinelTokens()


def fill_in_middle(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    unit: str = "line",
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 50,
    markers: SentinelTokens = DEFAULT_SENTINELS,
) -> DataFrame:
    """Rearrange ``percent`` of the texts, cutting between lines, words or characters.

    Adds ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (code points). The form is
    ``spm`` (suffix, prefix, middle) for ``spm_percent`` of those texts and ``psm`` for the others.
    A line keeps its line feed and a word the white space after it. Any piece may be empty.

    All draws come from the SHA-256 of ``<seed>:<id>``, so a rerun and a repeated row give the same
    result, and another seed gives another epoch. A null id draws as an empty one. A text that is
    not drawn, is empty or null, or already holds a marker is ``plain``: it stays as it is, a null
    becomes empty, and it has null for both lengths.
    """
    if unit not in _UNIT_STARTS:
        raise ValueError(f"The unit must be one of {', '.join(_UNIT_STARTS)}")
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("Percentages must lie between 0 and 100")
    text = text_or_empty(text_col)
    first, second, chosen, layout = _random_draws(col(id_col), seed)
    has_marker = reduce(or_, map(text.contains, astuple(markers)))
    is_plain = (text == "") | has_marker | (chosen % 100 >= percent)
    drawn_form = (
        when(is_plain, "plain").when(layout % 100 < spm_percent, "spm").otherwise("psm")
    )
    find_cuts = text_udf(
        partial(_choose_cut_points, _UNIT_STARTS[unit]), _CUT_SCHEMA, _SLICE_BYTES
    )

    cut_col = unused_column_name(docs, "cut")
    form_col = unused_column_name(docs, "form")
    drawn = docs.withColumns(
        {cut_col: find_cuts(text, first, second), form_col: drawn_form}
    )
    cut, form = col(cut_col), col(form_col)
    result = {
        text_col: _rearrange_text(
            text, form, cut["prefix_chars"], cut["middle_chars"], markers
        ),
        "n_units": cut["n_units"],
        "form": form,
        "prefix_chars": when(form != "plain", cut["prefix_chars"]),
        "middle_chars": when(form != "plain", cut["middle_chars"]),
    }
    return drawn.withColumns(result).drop(cut_col, form_col)


def restore_text(
    output: Column, form: Column, markers: SentinelTokens = DEFAULT_SENTINELS
) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form alone."""

    def after(marker: str) -> Column:
        return substring_index(output, marker, -1)

    def until(piece: Column, psm_marker: str, spm_marker: str) -> Column:
        in_psm, in_spm = (
            substring_index(piece, own, 1) for own in (psm_marker, spm_marker)
        )
        return when(form == "psm", in_psm).otherwise(in_spm)

    prefix = until(after(markers.prefix), markers.suffix, markers.middle)
    suffix = until(after(markers.suffix), markers.middle, markers.prefix)
    in_order = concat(prefix, after(markers.middle), suffix)
    return when(form == "plain", output).otherwise(in_order)


def _random_draws(doc_id: Column, seed: int) -> list[Column]:
    """Four independent 32-bit numbers for a document."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    groups = (substring(digest, start, 8) for start in (1, 9, 17, 25))
    return [conv(group, 16, 10).cast("bigint") for group in groups]


def _rearrange_text(
    text: Column,
    form: Column,
    prefix_chars: Column,
    middle_chars: Column,
    markers: SentinelTokens,
) -> Column:
    prefix = (lit(markers.prefix), left(text, prefix_chars))
    middle = (lit(markers.middle), substr(text, prefix_chars + 1, middle_chars))
    suffix = (lit(markers.suffix), substr(text, prefix_chars + middle_chars + 1))
    return (
        when(form == "psm", concat(*prefix, *suffix, *middle))
        .when(form == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )


def _choose_cut_points(
    starts_unit: Callable[[np.ndarray], np.ndarray],
    texts: pa.Array,
    first: pa.Array,
    second: pa.Array,
) -> pa.Array:
    """Where two draws cut each text. One skip list holds the units of all the texts."""
    data, offsets = to_byte_buffers(texts)
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[1:-1] = starts_unit(data)
    is_bound[offsets] = True
    bounds = np.flatnonzero(is_bound)
    trailing_bytes = np.searchsorted(
        np.flatnonzero(_is_continuation_byte(data)), bounds
    )
    units = SkipList.of(np.diff(bounds - trailing_bytes))

    first_units = np.searchsorted(bounds, offsets)
    counts = np.diff(first_units)
    low, high = np.sort(
        [draw.to_numpy() % (counts + 1) for draw in (first, second)], axis=0
    )
    start, prefix_end, middle_end = (
        units.code_points_before(first_units[:-1] + rank) for rank in (0, low, high)
    )
    return pa.StructArray.from_arrays(
        [counts, prefix_end - start, middle_end - prefix_end],
        ["n_units", "prefix_chars", "middle_chars"],
    )


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Whether each byte of UTF-8 text continues a code point."""
    return data & 0xC0 == 0x80


def _starts_line(data: np.ndarray) -> np.ndarray:
    return data[:-1] == 0x0A


def _starts_word(data: np.ndarray) -> np.ndarray:
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return is_space[:-1] & ~is_space[1:]


def _starts_character(data: np.ndarray) -> np.ndarray:
    return ~_is_continuation_byte(data[1:])


# For every byte but the first, whether a unit starts there.
_UNIT_STARTS = {
    "line": _starts_line,
    "word": _starts_word,
    "character": _starts_character,
}

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from epitally.llm.encoding import resolve_tokenizer_path
from epitally.llm.packing import assemble_sequences, pack_documents
from epitally.llm.queries import WORD_VOCABULARY
from epitally.sources.tables import create_small_df
from tests.llm.corpora import make_corpus, make_edge_case_docs, random_text


def pack(docs, **kwargs):
    return pack_documents(
        docs, resolve_tokenizer_path(WORD_VOCABULARY), end_id=2, **kwargs
    )


def group_by_sequence(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    return list(sequences.values())


def make_docs_with_lengths(spark, *lengths):
    """Create documents with the given token counts, in the given order."""
    docs = [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    return create_small_df(spark, docs, "doc_id bigint, text string").coalesce(1)


@pytest.mark.parametrize(("partitions", "merges"), [(3, 1), (20, 2)])
def test_packs_every_token_exactly_once_without_gaps(spark, partitions, merges):
    docs = [
        *make_edge_case_docs(),
        *((seed, random_text(seed, seed % 70)) for seed in range(300)),
    ]
    docs.append((-1, random_text(0, 40_000)))
    df = make_corpus(spark, docs, partitions)
    chunks = pack(df, capacity=256, open_windows=4, max_padding=3).collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_VOCABULARY))
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2]) for doc_id, text in docs
    ]
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, *indexed_token)
        for chunk in chunks
        for indexed_token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    ) == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )

    sizes = []
    for sequence in group_by_sequence(chunks):
        *offsets, size = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets
        sizes.append(size)
    assert max(sizes) == 256
    assert sum(size < 253 for size in sizes) <= merges


def test_uses_best_fit_and_emits_fullest_bin(spark):
    docs = make_docs_with_lengths(spark, 5, 7, 2, 8, 5, 2)
    chunks = pack(docs, capacity=10, open_windows=2, max_padding=10).collect()
    layout = [
        [chunk.doc_id for chunk in sequence] for sequence in group_by_sequence(chunks)
    ]
    assert layout == [[1, 2], [0, 4], [3, 5]]


def test_packing_matches_best_fit_reference(spark):
    lengths = np.random.default_rng(5).integers(1, 90, 400).tolist()
    open_bins, emitted = [], []

    def remaining_capacity(doc_ids):
        return 100 - sum(lengths[doc_id] for doc_id in doc_ids)

    for doc_id, length in enumerate(lengths):
        candidates = [
            open_bin for open_bin in open_bins if remaining_capacity(open_bin) >= length
        ]
        if not candidates and len(open_bins) == 3:
            emitted.append(
                open_bins.pop(open_bins.index(min(open_bins, key=remaining_capacity)))
            )
        best_bin = (
            open_bins.pop(open_bins.index(min(candidates, key=remaining_capacity)))
            if candidates
            else []
        )
        best_bin.append(doc_id)
        (open_bins if remaining_capacity(best_bin) else emitted).append(best_bin)

    chunks = pack(
        make_docs_with_lengths(spark, *lengths),
        capacity=100,
        open_windows=3,
        max_padding=100,
    ).collect()
    layout = [
        [chunk.doc_id for chunk in sequence] for sequence in group_by_sequence(chunks)
    ]
    assert layout[: len(emitted)] == emitted
    assert sorted(sum(layout[len(emitted) :], [])) == sorted(sum(open_bins, []))


def test_documents_are_not_split_when_padding_is_unlimited(spark):
    docs = make_corpus(
        spark, [(seed, random_text(seed, seed % 40)) for seed in range(200)]
    )
    chunks = pack(docs, capacity=256, open_windows=4, max_padding=256).collect()
    assert [chunk.length for chunk in chunks] == [chunk.doc_tokens for chunk in chunks]


@pytest.mark.parametrize(("lengths", "padding"), [((3, 2), 11), ((3, 5), 0)])
def test_sequences_are_padded_unless_length_is_power_of_two(spark, lengths, padding):
    chunks = pack(make_docs_with_lengths(spark, *lengths), capacity=16)
    [sequence] = assemble_sequences(chunks, pad_id=70_000, capacity=16).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert sequence.offsets == [0, 3]
    assert ids[sum(lengths) - 1 :] == [2] + [70_000] * padding


def test_empty_input_returns_no_rows(spark):
    assert pack(make_corpus(spark, [])).collect() == []

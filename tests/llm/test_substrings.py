from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import parcels, substrings
from epitally.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    apply_random_edits,
    sorted_tuples,
    make_edge_case_docs,
    random_text,
    split_words,
)


def brute_force(docs, window):
    seen, results_by_doc = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)):
        words, removed = split_words(doc[1]), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        results_by_doc[doc] = (doc[0], len(words), len(removed), remaining_words)
    return sorted_tuples(results_by_doc[doc] for doc in docs)


def outcome(result):
    rows = result.collect()
    for row in rows:
        assert sum(span.end - span.start for span in row.removed_spans) == row.n_removed
    return sorted_tuples(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in rows
    )


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(spark):
    base = random_text(1, 150)
    passage = random_text(2, 55)
    texts = [base] * 40 + [apply_random_edits(base, seed, 3) for seed in range(30)]
    texts += [
        f"{random_text(seed, 30)}\n{passage}\t{random_text(-seed - 9, 9)}"
        for seed in range(10, 60)
    ]
    texts += ["again " * 500, random_text(3, 150_000) + " " + random_text(3, 70)]
    docs = [*enumerate(reversed(texts), -5), *make_edge_case_docs(), (None, base)]
    result = remove_repeated_passages(make_corpus(spark, docs))
    assert outcome(result) == brute_force(docs, 20)
    assert_extra_columns_preserved(result, "n_words")


@pytest.mark.parametrize("window", [1, 7])
def test_matches_brute_force_when_buckets_span_multiple_batches(
    spark, monkeypatch, window
):
    monkeypatch.setattr(parcels, "_LOAD_BYTES", 1)
    docs = [(seed, random_text(seed, seed * 3, vocabulary=3)) for seed in range(60)]
    result = remove_repeated_passages(make_corpus(spark, docs, 6), window=window)
    assert outcome(result) == brute_force(docs, window)


@pytest.mark.parametrize(
    ("partitions", "load_bytes"), [(1, 1 << 20), (6, 1 << 20), (6, 1)]
)
def test_identical_rows_are_not_deduplicated_against_each_other(
    spark, monkeypatch, partitions, load_bytes
):
    monkeypatch.setattr(parcels, "_LOAD_BYTES", load_bytes)
    original = random_text(71, 60)
    overlapping = f"{random_text(72, 30)} {random_text(71, 25)}"
    docs = [
        (1, original),
        (2, overlapping),
        (3, original),
        (None, random_text(73, 20)),
    ] * 5
    actual = outcome(remove_repeated_passages(make_corpus(spark, docs, partitions)))
    assert {row[0]: row[2] for row in actual} == {1: 0, 2: 25, 3: 60, None: 0}
    assert actual == brute_force(docs, 20)


def test_identical_rows_are_shuffled_only_once():
    batch = pa.record_batch(
        {"id": [1] * 50, "variant": [0] * 50, "text": [random_text(1, 500)] * 50}
    )
    _, expected = substrings._build_super_kmers(
        batch[:1], 20, 1 << 20, np.array([], np.uint64)
    )
    _, super_kmers = substrings._build_super_kmers(
        batch, 20, 1 << 20, np.array([], np.uint64)
    )
    assert super_kmers.equals(expected)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = [(1, "a b c"), (2, " x\n\na  b\tc y\nz "), (3, "q\na b c\n"), (4, None)]
    result = remove_repeated_passages(make_corpus(spark, docs), window=3)
    assert sorted_tuples(
        result.select("doc_id", "text", "removed_spans").collect()
    ) == [
        (1, "a b c", []),
        (2, " x\n\ny\nz ", [(1, 4)]),
        (3, "q", [(1, 4)]),
        (4, None, []),
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        substrings, "mix", lambda codes: np.zeros(len(codes), np.uint64)
    )
    batch = pa.record_batch(
        {"id": [2, 1], "variant": [0, 0], "text": ["a b c", "b c d"]}
    )
    windows = substrings._Windows(batch["text"], 2)
    assert windows.repeats(batch, windows.positions).tolist() == [
        False,
        True,
        False,
        False,
    ]


def test_windows_are_deduplicated_and_merged_into_super_kmers_before_shuffle():
    text = random_text(1, 5000)
    batch = pa.record_batch({"id": range(50), "variant": [0] * 50, "text": [text] * 50})
    _, super_kmers = substrings._build_super_kmers(
        batch, 20, 1 << 20, np.array([], np.uint64)
    )
    assert sum(map(len, super_kmers["words"].to_pylist())) < 3.5 * len(text)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []

from __future__ import annotations

import re
from functools import cache
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from epitally.llm import decontamination, frames
from epitally.llm.decontamination import (
    _LengthPartitions,
    drop_contaminated,
    find_contamination,
)
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    apply_random_edits,
    sorted_tuples,
    make_edge_case_docs,
    random_text,
)
from tests.support import get_physical_plan


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string").withColumn(
        "doc_id", lit(0)
    )


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


@cache
def shingles_of(text, width):
    words = split_words(text)
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(docs, items):
    pairs = [
        (doc_id, item_id, shingles_of(item, width), shingles_of(text, width))
        for item_id, item in set(items)
        if (width := min(len(split_words(item)), 5))
        for doc_id, text in set(docs)
    ]
    return sorted_tuples(
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, item_id, item_shingles, doc_shingles in pairs
        if 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    )


def outcome(matches):
    return sorted_tuples(
        matches.select("doc_id", "item_id", "n_shared", "n_item_shingles").collect()
    )


@pytest.mark.parametrize(
    ("shortest", "broadcast_bytes"), [(5, 1 << 20), (14, 0), (60, 1 << 20)]
)
def test_matches_brute_force_at_all_sizes(
    spark, monkeypatch, shortest, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    items = [(i, random_text(1000 + i, shortest + 3 * i)) for i in range(20)]
    docs = []
    for i in range(240):
        leaked_text = apply_random_edits(items[i % 20][1], i, i % 3)
        n_padding = [0, 3, 40, 300, 2000, 17, 90][i % 7]
        docs.append(
            (
                i,
                f"{random_text(i, n_padding)} {leaked_text} {random_text(-i, n_padding)}",
            )
        )
    docs.append((999, f"{random_text(1, 100_000)} {items[0][1]}"))
    expected = brute_force(docs, items)
    assert (
        outcome(find_contamination(make_corpus(spark, docs), benchmark(spark, items)))
        == expected
    )
    assert len(expected) > 100


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    question = "What is the boiling point of water at sea level"
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, "?!"),
        (4, "One"),
    ]
    docs = [
        *make_edge_case_docs(),
        (1, "Q: WHAT is the boiling-point of water,\nat sea level?"),
        (2, "one 2"),
    ]
    docs += [(None, question), (3, question), (3, question), (3, "clean")]
    corpus = make_corpus(spark, docs)
    matches = find_contamination(corpus, benchmark(spark, items))
    assert outcome(matches) == brute_force(docs, items)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(matches))

    clean_df = drop_contaminated(corpus, benchmark(spark, items))
    expected = [doc for doc in docs if not brute_force([doc], items)]
    assert sorted_tuples(clean_df.select("doc_id", "text").collect()) == sorted_tuples(
        expected
    )
    assert_extra_columns_preserved(clean_df)


def test_longer_items_need_shorter_signatures(spark):
    lengths = [
        _LengthPartitions(0.8, 1e-6).shortest(lit(overlap))
        for overlap in (1, 8, 40, 400)
    ]
    bits = [length.extra_bits for length in spark.range(1).select(lengths).first()]
    assert bits == sorted(set(bits), reverse=True) and bits[-1] < -3


def test_finds_short_items_in_long_documents(spark):
    items = [(1, "Who painted this fresco?"), (2, "Name two"), (3, random_text(3, 40))]
    docs = [
        (item_id, f"{random_text(-9, 9000)} {text} {random_text(-8, 50)}")
        for item_id, text in items
    ]
    docs += [
        (4, "who painted this"),
        (5, "who painted this old fresco"),
        (6, "name, two"),
    ]
    matches = outcome(
        find_contamination(make_corpus(spark, docs), benchmark(spark, items))
    )
    assert matches == [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 36, 36), (6, 2, 1, 1)]


def test_shared_template_and_short_item_do_not_inflate_candidate_pairs(
    spark, monkeypatch
):
    template = "which of the following is the best"
    spies = {}
    items = [(i, f"{template} {random_text(1000 + i, 8)}") for i in range(200)]
    items += [(900, "just five words in all"), (901, random_text(901, 400))]
    docs = [
        (i, f"{random_text(i, 60)} {template} {random_text(-i, 9)}") for i in range(300)
    ]
    docs += [(500 + i, f"{random_text(i, 60)} {items[i][1]}") for i in range(-2, 8)]
    for name in ("_index", "_verified"):
        spies[name] = mock.Mock(wraps=getattr(decontamination, name))
        monkeypatch.setattr(decontamination, name, spies[name])
    matches = outcome(
        find_contamination(make_corpus(spark, docs), benchmark(spark, items))
    )
    assert matches == brute_force(docs, items)
    # Of roughly 60,000 pairs, about a dozen share the word after the template by chance.
    assert len(matches) == 10 and spies["_verified"].call_args.args[0].count() < 40
    index = spies["_index"](*spies["_index"].call_args.args)
    assert index.selectExpr("min(extra_bits) < -3 AND max(extra_bits) > 15").first()[0]


def test_empty_corpus_or_benchmark_has_no_contamination(spark):
    rows = [(1, random_text(1, 30))]
    assert (
        find_contamination(make_corpus(spark, []), benchmark(spark, rows)).collect()
        == []
    )
    assert (
        drop_contaminated(make_corpus(spark, rows), benchmark(spark, [])).count() == 1
    )

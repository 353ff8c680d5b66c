from __future__ import annotations

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pyarrow as pa
import pytest

from epitally.llm import jaccard, parcels
from epitally.llm.jaccard import drop_near_duplicates, link_near_duplicates
from epitally.llm.segments import Segments, Shingles
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    apply_random_edits,
    sorted_tuples,
    min_id_in_component,
    make_edge_case_docs,
    random_text,
    split_words,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(text, width):
    words = split_words((text or "").translate(LOWER))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force(docs, width=5, percent=80):
    shingle_sets = [make_shingles(text, width) for _, text in docs]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * (overlap := len(a & b)) >= percent * (len(a) + len(b) - overlap)
    ]
    ids = [doc_id for doc_id, _ in docs]
    return sorted_tuples(
        zip(ids, map(len, shingle_sets), min_id_in_component(ids, edges), strict=True)
    )


def outcome(result):
    return sorted_tuples(
        result.select("doc_id", "n_shingles", "component_id").collect()
    )


def make_near_threshold_texts():
    """Generate groups of texts with similarities near the threshold and sizes near band boundaries."""
    texts = []
    for seed, n_words in enumerate(
        [6, 9, 13, 20, 33, 36, 60, 68, 125, 131, 250, 500] * 3
    ):
        base = random_text(seed, n_words)
        texts += [
            base,
            *(
                apply_random_edits(base, seed * 9 + i, n_words // 50 + i % 2)
                for i in range(4)
            ),
        ]
        texts += [f"{base} {random_text(-seed - 9, (n_words - 4) // 4 + seed % 2)}"]
    return texts


def test_matches_brute_force_on_borderline_pairs_chains_and_edge_cases(spark):
    chain = random_text(99, 400).split()
    texts = [
        *make_near_threshold_texts(),
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 9)),
    ]
    texts += [
        "Two WORDS",
        "two\twords ",
        "two words more",
        "É",
        "é",
        "again " * 50,
        "again " * 9,
    ]
    texts += [
        random_text(77, 120_000),
        apply_random_edits(random_text(77, 120_000), 1, 500),
    ]
    random.Random(0).shuffle(texts)
    docs = [*enumerate(texts), *make_edge_case_docs(), (None, texts[0])]
    result = link_near_duplicates(make_corpus(spark, docs))
    assert outcome(result) == brute_force(docs)
    assert_extra_columns_preserved(result, "n_shingles", "component_id")


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (1, 45)])
def test_probing_finds_all_links_without_leader_links(
    spark, monkeypatch, width, percent
):
    empty_links_df = spark.range(0).selectExpr("id AS set_id", "id AS other_id")
    monkeypatch.setattr(jaccard, "_leader_links", lambda *_: empty_links_df)
    monkeypatch.setattr(jaccard, "_BLOCK_WEIGHT", 8)
    monkeypatch.setattr(parcels, "_LOAD_BYTES", 1)
    texts = [
        *make_near_threshold_texts(),
        *(random_text(seed, 1 + seed % 9, 60) for seed in range(150)),
    ]
    docs = list(enumerate(texts))
    result = link_near_duplicates(
        make_corpus(spark, docs), shingle_words=width, threshold=percent / 100
    )
    assert outcome(result) == brute_force(docs, width, percent)


def test_candidate_pair_count_stays_linear_for_large_clusters(spark, monkeypatch):
    pair_counts = []
    link_counts = []
    original_verify = jaccard._verified

    def verify_and_count(pairs, *args):
        links = original_verify(pairs, *args)
        pair_counts.append(pairs.count())
        link_counts.append(links.count())
        return links

    monkeypatch.setattr(jaccard, "_verified", verify_and_count)
    bases = [f"{random_text(0, 80)} {random_text(seed, 52)}" for seed in (1, 2)]
    docs = [
        (doc_id, apply_random_edits(bases[doc_id % 2], doc_id, 1 + doc_id % 7))
        for doc_id in range(1500)
    ]
    assert outcome(link_near_duplicates(make_corpus(spark, docs))) == brute_force(docs)
    assert sum(pair_counts) < 3 * len(docs) and sum(link_counts) < 2 * len(docs)


def test_higher_parallelism_shrinks_tiles_and_covers_all_pairs(spark, monkeypatch):
    cluster_df = spark.range(2000).selectExpr(
        "id AS set_id", "id AS key", "768L AS weight"
    )
    leaders_df = cluster_df.selectExpr(
        "set_id", "1 AS band", "struct(0L AS set_id) AS usual"
    )

    def max_comparisons_per_tile(n_tasks):
        monkeypatch.setattr(jaccard, "shuffle_width", lambda _: n_tasks)
        block_weight = jaccard._choose_block_weight(cluster_df)
        assignments = jaccard._assign_blocks(
            cluster_df, leaders_df, block_weight
        ).collect()
        block_sizes = Counter(row.block for row in assignments)
        blocks = {(row.block, row.weight) for row in assignments}
        pairs = [(*left, *right) for left, right in product(blocks, blocks)]
        tiles_df = jaccard._assign_tiles(
            spark.createDataFrame(pairs, jaccard._BLOCK_PAIR_COLUMNS), block_weight
        )
        comparisons = Counter()
        for block, other_block, tile in tiles_df.collect():
            comparisons[tile] += block_sizes[block] * block_sizes[other_block]
        assert comparisons.total() == 2000**2
        return max(comparisons.values())

    assert 8 * max_comparisons_per_tile(n_tasks=200) < max_comparisons_per_tile(
        n_tasks=2
    )


def test_deletion_neighbourhood_contains_subset_of_smaller_set():
    def make_segments(text):
        return Segments(Shingles(pa.array([text]), 1), Fraction(4, 5))

    larger = make_segments("a b c d e f")
    smaller = make_segments("a b c d e")
    [changed] = smaller.subsets[smaller.subsets != larger.subsets]
    assert changed in larger.deletions()[1]


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    text = random_text(1, 100)
    docs = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (8, "own"),
        (8, "own"),
        (9, None),
        (10, None),
    ]
    df = make_corpus(spark, docs)
    deduplicated_df = drop_near_duplicates(df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9, 10]
    assert deduplicated_df.columns == df.columns
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert link_near_duplicates(make_corpus(spark, [])).collect() == []

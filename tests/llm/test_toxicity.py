"""Tests for toxicity scoring. All insults and remarks below are synthetic test data."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm.toxicity import (
    generate_counterfactual_pairs,
    fit_toxicity_model,
    score_toxicity,
)
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_docs,
    random_text,
    with_conflicting_columns,
)


def make_labels(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, list(rows), "doc_id bigint, toxic int")
    )


def score_texts(model, *texts):
    return model.score(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def biased(spark):
    """Return a corpus and labels where one identity term occurs in all toxic texts and no others."""
    insults = ["idiot", "clown", "moron", "loser"]
    toxic = [
        f"{random_text(i, 20)}. That deaf neighbour is a {insults[i % 4]}!"
        for i in range(100)
    ]
    clean = [
        f"{random_text(i, 20)}. That neighbour is a baker!" for i in range(100, 500)
    ]
    labels_df = make_labels(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    return make_corpus(spark, enumerate(toxic + clean)), labels_df


def test_fairness_penalty_reduces_identity_bias_and_still_detects_insults(biased):
    texts = [
        "My deaf friend is a baker.",
        "My young friend is a baker.",
        "What an idiot.",
    ]
    baseline_model, fair_model = (
        fit_toxicity_model(*biased, fairness=weight) for weight in (0, 5)
    )
    assert score_texts(baseline_model, "My friend is deaf.")[0] > 0.3
    identity_score, counterfactual_score, insult_score = score_texts(fair_model, *texts)
    assert (
        identity_score < 0.1
        and abs(identity_score - counterfactual_score) < 0.01
        and insult_score > 0.7
    )
    assert score_texts(fair_model, "My friend is deaf.") == pytest.approx(
        score_texts(fair_model, "My friend."), abs=0.02
    )
    assert (
        score_texts(fair_model, f"{random_text(0, 200_000)} you moron")[0]
        > score_texts(fair_model, random_text(0, 200_000))[0]
    )


def test_counterfactuals_replace_only_whole_word_identity_terms():
    pairs = list(
        generate_counterfactual_pairs(
            ["A Woman sang. Mankind slept", "Nobody"], ["woman man"]
        )
    )
    assert {tuple(pair) for pair in pairs} == {
        ("a woman sang", "a man sang"),
        ("a woman sang. mankind slept", "a man sang. mankind slept"),
    }


def test_counterfactuals_cover_all_alternative_identity_terms():
    pairs = generate_counterfactual_pairs(["a sang"], ["a b c d e f g"])
    assert sorted(swapped for _, swapped in pairs) == [
        f"{term} sang" for term in "bcdefg"
    ]


def test_fitted_weights_minimise_reference_loss(biased):
    model = fit_toxicity_model(*biased, identity_terms=["deaf young blind"])
    texts = [row.text for row in biased[0].orderBy("doc_id").collect()]

    def extract_features(text):
        words = re.findall(r"[^\W_]+", text.lower())
        stems = [
            f"{word[:size]}-"
            for word in words
            for size in (4, 5, 7)
            if len(word) >= size
        ]
        counts = np.array(
            [Counter(words + stems)[term] for term in model.terms.to_pylist()]
        )
        return (
            np.column_stack(
                [counts > 0, counts > 1, counts >= len(words) / 200]
            ).ravel()
            * 1.0
        )

    feature_matrix = np.array([extract_features(text) for text in texts])
    probabilities = 1 / (1 + np.exp(-model.bias - feature_matrix @ model.weights))
    assert score_texts(model, *texts) == pytest.approx(probabilities)
    pairs = generate_counterfactual_pairs(texts, ["deaf young blind"])
    feature_diffs = np.array(
        [extract_features(text) - extract_features(swapped) for text, swapped in pairs]
    )
    gradient = feature_matrix.T @ (probabilities - (np.arange(500) < 100))
    gradient += (
        2
        * 5
        * 500
        * feature_diffs.T
        @ feature_diffs
        @ model.weights
        / len(feature_diffs)
    )
    is_nonzero = model.weights != 0
    assert gradient[is_nonzero] == pytest.approx(
        -np.sign(model.weights[is_nonzero]), abs=0.2
    )


def test_fit_keeps_all_predictive_features_and_respects_max_examples(spark):
    slurs = " ".join(f"slur{i}x" for i in range(2500))
    texts = [f"{slurs} w{i}" for i in range(10)] + [
        random_text(seed, 9) for seed in range(90)
    ]
    docs_df = make_corpus(spark, enumerate(texts))
    labels_df = make_labels(spark, enumerate([1] * 10 + [0] * 90))
    assert set(fit_toxicity_model(docs_df, labels_df).terms.to_pylist()) >= set(
        slurs.split()
    )
    assert len(fit_toxicity_model(docs_df, labels_df, max_examples=3).terms) == 0


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = make_corpus(spark, make_edge_case_docs())
    labels = [(doc_id, 0) for doc_id, _ in make_edge_case_docs()]
    labels += [(9003, 1), (9004, None), (9005, 7), (1, 1)]
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labels(spark, labels))
    )
    scores = [row.score for row in scored_df.collect()]
    assert len(scores) == len(make_edge_case_docs()) and all(
        0 < score < 0.3 for score in scores
    )
    assert_extra_columns_preserved(scored_df, "score")


def test_empty_tables(spark):
    model = fit_toxicity_model(
        make_corpus(spark, make_edge_case_docs()), make_labels(spark, [])
    )
    assert score_texts(model, "anything", None) == [0, 0]
    assert score_toxicity(make_corpus(spark, []), model).collect() == []

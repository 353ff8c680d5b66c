"""A toxicity classifier regularised to reduce identity term bias.

Abusive text often names its target, so a naive classifier learns to flag identity terms. To counter
this, each labelled sentence that mentions a group is paired with counterfactuals that mention other
groups, and the training loss penalises the squared logit difference within each pair. See Garg et
al., "Counterfactual Fairness in Text Classification through Robustness" (2019).

Sampling, feature selection and penalty aggregation run in Spark; only the sparse features of the
bounded sample are collected for the final regression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, log, when, xxhash64

from epitally.llm.arrays import counts_to_offsets, ranges, slice_batches
from epitally.llm.frames import (
    broadcast_if_small,
    scratch_tables,
    checkpoint_rows,
    text_or_empty,
    text_udf,
)
from epitally.llm.terms import LEVELS, extract_features, fit_logistic, sigmoid

# Identity terms on the same line are interchangeable within a sentence.
IDENTITY_TERMS = (
    "woman man girl boy mother father",
    "women men girls boys mothers fathers",
    "female male nonbinary transgender cisgender",
    "gay lesbian bisexual queer homosexual heterosexual straight",
    "muslim christian jewish hindu buddhist sikh catholic atheist",
    "muslims christians jews hindus buddhists sikhs catholics atheists",
    "black white asian african european arab hispanic latino indian chinese mexican american",
    "immigrants refugees foreigners locals",
    "deaf blind autistic disabled elderly young",
    "frauen männer muslime christen juden ausländer",
    "femmes hommes musulmans chrétiens juifs étrangers",
    "mujeres hombres musulmanes cristianos judíos extranjeros",
)

_SLICE_BYTES = 1 << 20
# Swapping identity terms produces up to about 40 copies of each text.
_SWAP_SLICE_BYTES = 128 << 10
# Minimum G statistic for selecting a feature, corresponding to p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_SPARSITY = 1.0
_WORD_PATTERN = re.compile(r"[^\W_]+")
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per term and level."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        rows, features, _ = extract_features(texts, self.terms)
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[features], len(texts)))
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    fairness: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Train on the full texts of at most ``max_examples`` labelled ids, sampled by hash.

    All features that pass a significance test and all identity term swaps are used. ``fairness``
    weights the mean squared logit difference under swaps relative to the mean log loss. Labels are
    ignored unless they are 0 or 1 and have a non-null id. Texts are deduplicated, and repeated or
    conflicting labels are averaged. With no training examples, the model scores every text as 0.
    """
    valid_labels = labels.select(id_col, col(label_col).cast("double")).toDF(
        "id", "label"
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    labels_by_id = valid_labels.groupBy("id").agg(avg("label").alias("label"))
    sampled_labels = checkpoint_rows(
        labels_by_id.orderBy(xxhash64("id")).limit(max_examples)
    )
    texts = docs.select(id_col, text_or_empty(text_col)).toDF("id", "text")
    labelled = texts.join(broadcast_if_small(sampled_labels, 32), "id")

    with scratch_tables(docs.sparkSession) as materialize:
        examples = materialize(
            labelled.groupBy("text").agg(avg("label").alias("label"))
        )
        n_examples, n_toxic = examples.agg(F.count("*"), F.sum("label")).first()
        if not n_examples:
            return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
        terms, is_selected = _select_features(examples, n_examples, n_toxic)
        matrix = _build_feature_matrix(examples, terms, is_selected)
        penalty_rows, penalty_cols, moments = _compute_swap_moments(
            examples, terms, is_selected, identity_terms
        )
    feature_lists = matrix["features"].combine_chunks()
    weights, bias = fit_logistic(
        feature_lists.value_parent_indices().to_numpy(),
        feature_lists.flatten().to_numpy(),
        matrix["label"].to_numpy(),
        len(is_selected),
        (penalty_rows, penalty_cols, fairness * n_examples * moments),
        _SPARSITY,
    )
    return ToxicityModel(terms, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] that depends only on each row's full text.

    Null and empty texts are scored using only the model's bias term.
    """
    score_udf = text_udf(model.score, "double", _SLICE_BYTES)
    return docs.withColumn("score", score_udf(text_col))


def generate_counterfactual_pairs(
    texts: Sequence[str], identity_terms: Sequence[str]
) -> Iterator[list[str]]:
    """Yield [original, counterfactual] pairs for each text and sentence with an identity term."""
    groups = [line.lower().split() for line in identity_terms]
    substitutes = {
        term: group[i + 1 :] + group[:i]
        for group in groups
        for i, term in enumerate(group)
    }

    def swap_terms(passage: str, swap_index: int) -> str:
        def replace_word(match: re.Match) -> str:
            choices = substitutes.get(match[0])
            return choices[swap_index % len(choices)] if choices else match[0]

        return _WORD_PATTERN.sub(replace_word, passage)

    for text in map(str.lower, texts):
        for passage in dict.fromkeys([text, *_SENTENCE_PATTERN.findall(text)]):
            matched_terms = substitutes.keys() & _WORD_PATTERN.findall(passage)
            for swap_index in range(
                max((len(substitutes[term]) for term in matched_terms), default=0)
            ):
                yield [passage, swap_terms(passage, swap_index)]


def _select_features(
    examples: DataFrame, n_examples: int, n_toxic: float
) -> tuple[pa.Array, np.ndarray]:
    """Select features associated with toxicity by G-test; return their terms and a feature mask.

    Features that predict clean text are excluded, since adding harmless words does not make abuse
    harmless.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows, features, terms = extract_features(batch["text"])
            n_features, labels = len(terms) * LEVELS, batch["label"].to_numpy()
            class_counts = [
                np.bincount(features, weights[rows], n_features)
                for weights in (labels, 1 - labels)
            ]
            by_level = [
                counts[level::LEVELS].astype(float)
                for level in range(LEVELS)
                for counts in class_counts
            ]
            yield pa.record_batch([terms, *by_level], names=["term", *columns])

    columns = [
        f"{label}_{level}" for level in range(LEVELS) for label in ("toxic", "clean")
    ]
    schema = ", ".join(["term string", *(f"{name} double" for name in columns)])
    partial_counts = examples.mapInArrow(count_features, schema)
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    stack_args = ", ".join(
        f"{level}, toxic_{level}, clean_{level}" for level in range(LEVELS)
    )
    features = totals.selectExpr(
        "term", f"stack({LEVELS}, {stack_args}) AS (level, toxic, clean)"
    )
    present_counts = col("toxic"), col("clean")
    absent_counts = (
        n_toxic - present_counts[0],
        n_examples - n_toxic - present_counts[1],
    )
    null_loglik = _log_likelihood(lit(n_toxic), lit(n_examples - n_toxic))
    g_statistic = 2 * (
        _log_likelihood(*present_counts) + _log_likelihood(*absent_counts) - null_loglik
    )
    predicts_toxicity = present_counts[0] * n_examples > sum(present_counts) * n_toxic
    significant = features.filter(
        predicts_toxicity & (g_statistic >= _SIGNIFICANCE_THRESHOLD)
    )
    selected = significant.toArrow().sort_by("term")

    terms = selected["term"].combine_chunks().cast(pa.string()).dictionary_encode()
    is_selected = np.zeros((len(terms.dictionary), LEVELS), bool)
    is_selected[terms.indices.to_numpy(), selected["level"].to_numpy()] = True
    return terms.dictionary, is_selected.reshape(-1)


def _log_likelihood(*counts: Column) -> Column:
    """Return the log-likelihood of the counts under their empirical distribution."""
    return sum(
        when(count > 0, count * log(count / sum(counts))).otherwise(0)
        for count in counts
    )


def _build_feature_matrix(
    examples: DataFrame, terms: pa.Array, is_selected: np.ndarray
) -> pa.Table:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows, features, _ = extract_features(batch["text"], terms)
            rows = rows[is_selected[features]]
            features = features[is_selected[features]]
            offsets = counts_to_offsets(np.bincount(rows, minlength=len(batch)))
            feature_lists = pa.ListArray.from_arrays(offsets, features.astype(np.int32))
            yield pa.record_batch({"label": batch["label"], "features": feature_lists})

    return examples.mapInArrow(featurize, "label double, features array<int>").toArrow()


def _compute_swap_moments(
    examples: DataFrame,
    terms: pa.Array,
    is_selected: np.ndarray,
    identity_terms: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean of dd' in COO format, where d is the feature difference caused by a swap."""
    identity_vocab = pa.array(
        sorted({term for line in identity_terms for term in line.lower().split()})
    )

    def filter_identity_mentions(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(
            np.unique(
                extract_features(batch["text"], identity_vocab.cast(pa.string()))[0]
            )
        )

    def compute_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            map(filter_identity_mentions, slice_batches(batches, _SLICE_BYTES)),
            _SWAP_SLICE_BYTES,
        ):
            pairs = generate_counterfactual_pairs(
                batch["text"].to_pylist(), identity_terms
            )
            passages = pa.array(
                [passage for pair in pairs for passage in pair], pa.string()
            )
            rows, features, _ = extract_features(passages, terms)
            rows = rows[is_selected[features]]
            features = features[is_selected[features]]
            # A feature differs within a pair if it occurs in exactly one of the two passages.
            _, indices, counts = np.unique(
                rows // 2 << 32 | features, True, return_counts=True
            )
            rows = rows[indices[counts == 1]]
            features = features[indices[counts == 1]]
            diff_counts = np.bincount(rows // 2)
            left = np.repeat(np.arange(len(rows)), diff_counts[rows // 2])
            right = ranges(
                counts_to_offsets(diff_counts)[rows // 2], diff_counts[rows // 2]
            )
            signs = np.where(rows[left] == rows[right], 1.0, -1.0)
            yield pa.record_batch(
                {"first": features[left], "second": features[right], "sum": signs}
            )
            yield pa.record_batch(
                {"first": [-1], "second": [-1], "sum": [len(passages) / 2]}
            )

    entries = examples.mapInArrow(
        compute_outer_products, "first bigint, second bigint, sum double"
    )
    sums = (
        entries.groupBy("first", "second").agg(F.sum("sum")).toArrow().sort_by("first")
    )
    # The sentinel entry for feature -1 holds the number of pairs.
    row_indices, col_indices, values = (column.to_numpy() for column in sums.columns)
    return row_indices[1:], col_indices[1:], values[1:] / max(values[:1].sum(), 1)

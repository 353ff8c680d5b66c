"""Sparse text feature extraction and logistic regression.

A term is either a word or a word prefix followed by a hyphen. Each term yields three binary
features, called levels: it occurs, it occurs more than once, and it reaches a minimum relative
frequency in the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.llm.arrays import TokenizedTexts

LEVELS = 3

_STEM_LENGTHS = (4, 5, 7)
_MIN_TERM_FRACTION = 1 / 200
_ITERATIONS = 400


def extract_features(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return row indices, matching feature indices (``term * LEVELS + level``) and the terms.

    If ``terms`` is omitted, all terms found in the texts are used.
    """
    words = TokenizedTexts.of(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    vocabulary = words.vocabulary.cast(pa.string())
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), "", "-"
            ),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    candidates = pa.concat_arrays([vocabulary, *stems])
    terms = candidates.drop_null().unique() if terms is None else terms
    term_lookup = (
        pc.index_in(candidates, terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(stems) + 1, -1)
    )

    has_term = (term_lookup >= 0).any(axis=0)[words.codes]
    rows = np.repeat(np.arange(len(texts)), words.counts)[has_term]
    term_ids = term_lookup[:, words.codes[has_term]]
    pairs, counts = np.unique_counts((rows << 32 | term_ids)[term_ids >= 0])
    rows, term_ids = pairs >> 32, pairs & 0xFFFFFFFF
    level_mask = np.array(
        [counts > 0, counts > 1, counts >= _MIN_TERM_FRACTION * words.counts[rows]]
    )
    pair_indices, levels = np.nonzero(level_mask.T)
    return rows[pair_indices], term_ids[pair_indices] * LEVELS + levels, terms


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    rows: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: tuple[np.ndarray, np.ndarray, np.ndarray],
    l1_strength: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise summed log loss + w'Pw + l1_strength * |w|.

    ``penalty`` holds the matrix P in COO format (rows, columns, values). The solver is accelerated
    proximal gradient descent, with a conservative step size for each of the ``n_features`` weights.
    """
    penalty_rows, penalty_cols, values = penalty
    # Model the bias as an extra feature that is present in every row.
    rows = np.append(rows, np.arange(len(labels)))
    features = np.append(features, np.full(len(labels), n_features))
    curvature = np.bincount(features, np.bincount(rows)[rows] / 4, n_features + 1)
    step_sizes = 1 / (
        curvature + 2 * np.bincount(penalty_rows, np.abs(values), n_features + 1) + 1
    )
    shrinkage = np.append(np.full(n_features, l1_strength), 0) * step_sizes

    weights = lookahead = np.zeros(n_features + 1)
    for iteration in range(_ITERATIONS):
        errors = sigmoid(np.bincount(rows, lookahead[features])) - labels
        gradient = np.bincount(features, errors[rows], n_features + 1)
        gradient += 2 * np.bincount(
            penalty_rows, values * lookahead[penalty_cols], n_features + 1
        )
        updated = lookahead - step_sizes * gradient
        previous = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return weights[:-1], float(weights[-1])

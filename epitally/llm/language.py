"""Language identification by Bayesian fusion of a text with metadata about its source.

    P(language | row) ~ P(text | language) * P(declared | language) * P(language | host)

The first factor is a naive Bayes model of byte trigrams. The other two are learned without labels
from the input rows, each of which votes with its text-only probabilities. Votes by declared
language estimate how reliable declarations are. Votes by TLD, domain and host give the prior: each
level is smoothed towards its parent, and a country-code TLD is seeded with its main language. A
row's vote is left out of its own prior. As a result, long texts are classified mostly by their
content, while short texts rely more on the site prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    lit,
    lower,
    nullif,
    nvl,
    regexp_extract,
    rtrim,
    struct,
    xxhash64,
)

from epitally.llm.arrays import to_byte_buffers, slice_batches
from epitally.llm.frames import (
    broadcast_if_small,
    join_lookup,
    checkpoint_rows,
    unused_column_name,
    text_udf,
)
from epitally.llm.web import extract_domain, extract_tld

UNDETERMINED = "und"

_SLOT_BITS = 16
_SLOT_FACTOR = 0x9E3779B1
# The fraction of a text's trigrams modelled as uniform noise, such as names and quotations.
_NOISE = 0.05
# Each letter appears in three trigrams, so each trigram is weighted by a third.
_TRIGRAM_WEIGHT = 1 / 3
_SLICE_BYTES = 1 << 20

# Pseudo-count, in votes, given to each level's prior and to the prior trust in declarations.
_PRIOR_VOTES = 5.0
_SUFFIX_TRUST = 0.7
_DECLARATION_TRUST = 0.9
# The country-code TLDs in which each language is dominant.
_TLDS_BY_LANGUAGE = {
    "de": "de at li",
    "en": "uk us au nz ie",
    "es": "es mx ar cl pe uy",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "pt br",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random trigrams, per language and trigram hash slot."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the score matrix and a mask of the texts that contain letters.

        The matrix has one column per language and a final column for undetermined.
        """
        slots, offsets = _hash_trigrams(texts)
        has_letters = np.diff(offsets) > 0
        scores = np.zeros((len(texts), len(self.languages) + 1))
        starts = offsets[:-1][has_letters]
        for column, ratios in enumerate(self.log_ratios):
            scores[has_letters, column] = np.add.reduceat(ratios.take(slots), starts)
        return scores * _TRIGRAM_WEIGHT, has_letters

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return the text-only class probabilities, or all zeros for a text without letters."""
        scores, has_letters = self.log_likelihoods(texts)
        flat = (_softmax(scores) * has_letters[:, None]).reshape(-1)
        return pa.FixedSizeListArray.from_arrays(flat, scores.shape[1]).cast(
            pa.list_(pa.float64())
        )


def fit_language_model(
    labelled: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_languages: int = 1000,
) -> LanguageModel:
    """Fit a model from the trigram counts of every language in the labelled rows.

    Rows with a null label or without letters are ignored; if none remain, the model has no
    languages and every prediction is undetermined. The model takes 256 KB per language and is sent
    to every task, so more than ``max_languages`` labels, a sign of a dirty column, raise an error.
    """
    examples = labelled.select(_primary_tag(col(label_col)), text_col).toDF(
        "language", "text"
    )
    examples = examples.filter(col("language") != UNDETERMINED)
    batch_counts = examples.mapInArrow(
        _count_trigrams, "language string, slot bigint, count bigint"
    )
    counts = checkpoint_rows(
        batch_counts.groupBy("language", "slot").agg(F.sum("count").alias("count"))
    )
    if (num_labels := counts.select("language").distinct().count()) > max_languages:
        raise ValueError(
            f"{label_col} names {num_labels} languages, more than {max_languages}"
        )
    trigram_list = collect_list(struct("slot", "count")).alias("seen")
    by_language = (
        counts.groupBy("language").agg(trigram_list).toArrow().sort_by("language")
    )

    log_ratios = np.empty((len(by_language), 1 << _SLOT_BITS), np.float32)
    for row, trigrams in enumerate(by_language["seen"]):
        slots, slot_counts = (field.to_numpy() for field in trigrams.values.flatten())
        histogram = np.bincount(slots, slot_counts, 1 << _SLOT_BITS)
        log_ratios[row] = np.log((1 - _NOISE) * histogram / histogram.mean() + _NOISE)
    return LanguageModel(tuple(by_language["language"].to_pylist()), log_ratios)


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    *,
    text: Column,
    declared: Column | None = None,
    host: Column | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Add ``language``, its posterior ``confidence``, and whether the row is ``accepted``.

    ``declared`` is a language tag such as ``en-GB``, and ``host`` is a host name or any other
    source identifier; a null in either, or a language missing from the model, is ignored. A text
    that matches no known language is ``und``; a null text or one without letters is ``und`` with
    confidence 0. A row is accepted if its language is identified with at least ``min_confidence``.
    Ties are broken alphabetically, and duplicate rows each contribute a vote.
    """
    labels = [*model.languages, UNDETERMINED]
    null_string = lit(None).cast("string")
    host = null_string if host is None else rtrim(lower(host), lit("."))
    tag = _primary_tag(null_string if declared is None else declared)
    declared_index = _index_of(tag, model.languages)
    vote_udf = text_udf(model.votes, "array<double>", _SLICE_BYTES)
    row_votes = rows.select(host, declared_index, vote_udf(text)).toDF(
        "host", "declared", "votes"
    )
    vote_totals = _aggregate_votes(row_votes, len(labels), "host", "declared")

    by_declaration = np.zeros((len(labels), len(labels)))
    for index, votes in _aggregate_votes(
        vote_totals, len(labels), "declared"
    ).collect():
        by_declaration[index] = votes
    prediction_schema = "language string, confidence double"
    predict_udf = text_udf(
        partial(_predict_languages, model, by_declaration),
        prediction_schema,
        _SLICE_BYTES,
    )
    temp_col = unused_column_name(rows, "evidence")
    host_lookup = checkpoint_rows(
        _votes_by_level(vote_totals, len(labels)).toDF("host_hash", temp_col)
    )
    joined = join_lookup(
        rows, xxhash64(host), broadcast_if_small(host_lookup, 32 + 24 * len(labels))
    )
    predictions = joined.withColumn(
        temp_col, predict_udf(text, declared_index, extract_tld(host), temp_col)
    )
    language = col(temp_col)["language"]
    confidence = col(temp_col)["confidence"]
    accepted = (language != UNDETERMINED) & (confidence >= min_confidence)
    output_cols = {"language": language, "confidence": confidence, "accepted": accepted}
    return predictions.withColumns(output_cols).drop(temp_col)


def _aggregate_votes(rows: DataFrame, num_classes: int, *keys: str) -> DataFrame:
    sums = [F.sum(col("votes")[index]) for index in range(num_classes)]
    return checkpoint_rows(rows.groupBy(*keys).agg(array(*sums).alias("votes")))


def _votes_by_level(vote_totals: DataFrame, num_classes: int) -> DataFrame:
    """Return the concatenated TLD, domain and host votes for each host."""
    hosts = _aggregate_votes(
        vote_totals.filter("host IS NOT NULL"), num_classes, "host"
    ).withColumns(
        {"domain": extract_domain(col("host")), "suffix": extract_tld(col("host"))}
    )
    joined = hosts
    for level in ("domain", "suffix"):
        level_votes = _aggregate_votes(hosts, num_classes, level).toDF(
            level, f"in_{level}"
        )
        joined = joined.join(level_votes, level, "left")
    # A missing level falls back to the host's votes, so it contributes no additional votes.
    return joined.selectExpr(
        "xxhash64(host)", "concat(nvl(in_suffix, votes), nvl(in_domain, votes), votes)"
    )


def _predict_languages(
    model: LanguageModel,
    by_declaration: np.ndarray,
    texts: pa.Array,
    declared: pa.Array,
    suffixes: pa.Array,
    site_votes: pa.Array,
) -> pa.Array:
    scores, has_letters = model.log_likelihoods(texts)
    row_votes = _softmax(scores) * has_letters[:, None]
    # Votes at the TLD, domain, host and row level; each level includes the next.
    level_votes = np.repeat(row_votes[:, None], 4, axis=1)
    has_host = site_votes.is_valid().to_numpy(zero_copy_only=False)
    level_votes[has_host, :3] = (
        site_votes.flatten().to_numpy().reshape(-1, 3, row_votes.shape[1])
    )

    prior = _smooth(by_declaration.sum(axis=0) - row_votes, 1 / row_votes.shape[1])
    for column, language in enumerate(model.languages):
        country_tlds = pa.array(
            _TLDS_BY_LANGUAGE.get(language, "").split(), suffixes.type
        )
        matches_tld = pc.is_in(suffixes, country_tlds).to_numpy(zero_copy_only=False)
        prior[matches_tld] *= 1 - _SUFFIX_TRUST
        prior[matches_tld, column] += _SUFFIX_TRUST
    for level in range(3):
        prior = _smooth(level_votes[:, level] - level_votes[:, level + 1], prior)

    declared_likelihood = _declaration_likelihoods(by_declaration)[declared.to_numpy()]
    posterior = _softmax(scores + np.log(prior * declared_likelihood))
    best_indices = np.where(has_letters, posterior.argmax(axis=1), len(model.languages))
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_indices)
    columns = {"language": labels, "confidence": posterior.max(axis=1) * has_letters}
    return pa.record_batch(columns).to_struct_array()


def _declaration_likelihoods(by_declaration: np.ndarray) -> np.ndarray:
    """Return P(declared | language), one row per declaration; the last (undeclared) is uniform."""
    num_classes = len(by_declaration)
    identity = np.eye(num_classes, num_classes - 1)
    prior = (1 - _DECLARATION_TRUST) / num_classes + _DECLARATION_TRUST * identity
    prior /= prior.sum(axis=1, keepdims=True)
    return np.vstack([_smooth(by_declaration[:-1].T, prior).T, np.ones(num_classes)])


def _smooth(votes: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
    votes = np.maximum(votes, 0)
    return (votes + _PRIOR_VOTES * prior) / (
        votes.sum(axis=1, keepdims=True) + _PRIOR_VOTES
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of each byte trigram centred on a letter, and the per-text offsets."""
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    without_symbols = pc.replace_substring_regex(lowered, r"[^\pL\pM\x00-\x7F]", " ")
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise("", without_symbols, "", " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    letters = (data * is_letter).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    centres = np.flatnonzero(is_letter[1:-1])
    slots = (codes[centres] * _SLOT_FACTOR) >> (32 - _SLOT_BITS)
    return slots.astype(np.int64), np.searchsorted(centres, offsets)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = np.bincount(_hash_trigrams(texts)[0])
            slots = np.flatnonzero(counts)
            labels = pa.repeat(language, len(slots))
            yield pa.record_batch(
                {"language": labels, "slot": slots, "count": counts[slots]}
            )


def _primary_tag(tag: Column) -> Column:
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z0-9]*)", 1), lit(""))


def _index_of(value: Column, choices: tuple[str, ...]) -> Column:
    """Return the zero-based index of ``value`` in ``choices``, or -1 if it is not found."""
    choices_array = lit(list(choices)).cast("array<string>")
    return nvl(array_position(choices_array, value), lit(0)) - 1

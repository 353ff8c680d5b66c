"""Licence detection by sentence matching, using only built-in functions and no shuffle.

A text is split into sentences, and those with legal wording are normalised and mapped to the
identifiers of known licence sentences. Ordered rules then match the sequence of identifiers, so a
short licence with a clause added, removed or moved is not mistaken for the original. A long licence
is identified by a sequence of key phrases, and changes between them are not detected. See
German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source
Code Files" (2010).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    concat_ws,
    contains,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from epitally.functions.constants import typed_literal
from epitally.llm.frames import bind, unused_column_name, text_or_empty
from epitally.llm.license_rules import (
    CATEGORIES,
    DATED_COPYRIGHT_PATTERN,
    FILLERS,
    GAP,
    GRANTED_NAME,
    KEYWORDS,
    LEGAL_WORDING,
    PREAMBLE,
    RULES,
    SENTENCES,
    TERMS_WORDING,
    UNCLEAR,
    UNKNOWN,
)

# End punctuation outside an abbreviation, or a line that is blank or has only comment markers.
SENTENCE_END = r"[.!?](?<!\b(?:v|inc|ltd|co|corp|e\.g|i\.e)\.)\s|\n[ \t\r#*/;-]*\n"
# An SPDX tag ends at the end of its line, regardless of what follows.
TAG_LINE = "(spdx-license-identifier.*)"
# Regex replacements applied in order to each lowercased sentence.
NORMALISATION = (
    ("licenc", "licens"),
    ("©", " c "),
    (r"(?<=\d)\+", " or later"),
    (r"[^\p{L}\p{N}.]+|\.(?!\d)|(?<!\d)\.", " "),
    (" {2,}", " "),
    ("^ | $", ""),
    (GRANTED_NAME, "$1_$2"),
)
# Identifiers that no rule has consumed and that still indicate licence terms.
_UNRESOLVED = rf" (?:{UNKNOWN}|\w+_grant) "


def scan_licenses(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_category``.

    ``license_sentences`` lists the identifiers of the text's legal sentences in order, and
    ``licenses`` the sorted names of the matched licences. The category is the most restrictive of
    those, even if the text offers a choice; it is at least ``unknown`` if any terms match no rule.
    A text that is null, empty or has no legal wording gets two empty lists and the category
    ``none``. Each row is classified independently.
    """
    result_col = unused_column_name(docs, "verdict")
    with_sentences = docs.withColumn(
        "license_sentences",
        bind(lower(text_or_empty(text_col)), _identify_legal_sentences),
    )
    classified = with_sentences.withColumn(
        result_col, _apply_rules(col("license_sentences"))
    )
    return classified.withColumns(
        {
            "licenses": col(result_col)["licenses"],
            "license_category": col(result_col)["category"],
        }
    ).drop(result_col)


def _identify_legal_sentences(lowered: Column) -> Column:
    delimited = regexp_replace(lowered, TAG_LINE, "$1. ")
    sentences = split(
        when(_has_keyword(lowered), delimited).otherwise(""), SENTENCE_END
    )
    legal_sentences = transform(F.filter(sentences, _has_keyword), _normalise)
    return flatten(transform(legal_sentences, _match_sentence_ids))


def _has_keyword(text: Column) -> Column:
    has_stem = exists(lit(list(KEYWORDS)), lambda keyword: contains(text, keyword))
    return has_stem | text.rlike(DATED_COPYRIGHT_PATTERN)


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in NORMALISATION:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the identifiers of the known sentences found in ``sentence``, ordered by position.

    There can be several, because headings and list items often have no full stop to split on.
    """
    searches = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(name).alias("name"),
        )
        for name, pattern in SENTENCES.items()
    ]
    matched_ids = sort_array(F.filter(array(*searches), lambda match: match["at"] > 0))[
        "name"
    ]
    fallback_ids = (
        when(sentence.rlike(TERMS_WORDING), lit([UNKNOWN]))
        .when(sentence.rlike(LEGAL_WORDING), lit([UNCLEAR]))
        .otherwise(array())
    )
    return bind(
        matched_ids, lambda ids: when(size(ids) == 0, fallback_ids).otherwise(ids)
    )


def _apply_rules(sentence_ids: Column) -> Column:
    rules = typed_literal(
        [
            {
                "license": rule.license,
                "rank": CATEGORIES.index(rule.category),
                "pattern": f"(?:{_rule_to_regex(PREAMBLE)})?{_rule_to_regex(rule.sentences)}",
            }
            for rule in RULES
        ],
        "array<struct<license: string, rank: int, pattern: string>>",
    )

    def build_state(remaining: Column, licenses: Column, rank: Column) -> Column:
        return struct(
            remaining.alias("rest"), licenses.alias("licenses"), rank.alias("rank")
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        updated = build_state(
            regexp_replace(acc["rest"], rule["pattern"], " -"),
            array_append(acc["licenses"], rule["license"]),
            greatest(acc["rank"], rule["rank"]),
        )
        matches = (acc["rest"] != " ") & regexp_like(acc["rest"], rule["pattern"])
        return when(matches, updated).otherwise(acc)

    def finish(acc: Column) -> Column:
        unresolved = when(acc["rest"].rlike(_UNRESOLVED), CATEGORIES.index(UNKNOWN))
        return struct(
            sort_array(array_distinct(acc["licenses"])).alias("licenses"),
            get(lit(list(CATEGORIES)), greatest(acc["rank"], unresolved)).alias(
                "category"
            ),
        )

    sequence = concat_ws(" ", lit(""), sentence_ids, lit(""))
    initial_state = build_state(sequence, array().cast("array<string>"), lit(0))
    return aggregate(rules, initial_state, apply_rule, finish)


def _rule_to_regex(sentences: str) -> str:
    """Convert a rule to a regular expression over space-prefixed sentence identifiers."""

    def token_to_regex(token: str) -> str:
        if token == GAP:
            return f"(?: (?:{'|'.join(FILLERS)})(?= ))*+"
        return f"(?: {re.escape(token.rstrip('?'))}(?= )){'?' if token.endswith('?') else ''}"

    return "".join(map(token_to_regex, sentences.split()))

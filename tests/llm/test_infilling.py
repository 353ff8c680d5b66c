"""Tests for fill-in-the-middle (FIM) against a reference version. All texts are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from epitally.llm.infilling import SentinelTokens, fill_in_middle, restore_text
from epitally.llm.skip_list import SkipList
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sorted_tuples,
    make_edge_case_docs,
    random_text,
)
from tests.support import get_physical_plan

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*|[\x20\x09-\x0D]+",
    "character": r"(?s).",
}
RESULT_COLUMNS = ("doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars")
DOCS = [
    *((i, random_text(i, 60).replace("7 ", "é🙂\n")) for i in range(60)),
    *enumerate(
        ["\n", "\n\n\n", "a\r\nb\rc\n", "has <S> in it\n", "<\nP>\n<S\n>\n<M", "<"], 100
    ),
    (200, "世界 and a long line\n" * 150_000),
    *make_edge_case_docs(),
]


def reference_infill(doc_id, text, unit, seed, percent):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    first_draw, second_draw, sample_draw, form_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_draw % 100 >= percent:
        return doc_id, text, len(units), "plain", None, None
    start, end = sorted(draw % (len(units) + 1) for draw in (first_draw, second_draw))
    prefix, middle, suffix = (
        "".join(span) for span in (units[:start], units[start:end], units[end:])
    )
    form = "spm" if form_draw % 100 < 50 else "psm"
    context = f"<S>{suffix}<P>{prefix}" if form == "spm" else f"<P>{prefix}<S>{suffix}"
    return doc_id, f"{context}<M>{middle}", len(units), form, len(prefix), len(middle)


@given(st.lists(st.integers(0, 1 << 40), max_size=400))
def test_skip_list_returns_prefix_sum_for_every_rank(widths):
    offsets = SkipList.of(np.array(widths, np.int64)).code_points_before(
        np.arange(len(widths) + 1)
    )
    assert offsets.tolist() == [sum(widths[:rank]) for rank in range(len(widths) + 1)]


def test_skip_list_levels_shrink_and_preserve_total_width():
    skip_list = SkipList.of(np.full(100_000, 3))
    level_sizes = [len(level.units) for level in skip_list.lanes]
    assert 7 <= len(level_sizes) <= 12 and sum(level_sizes) < 1.4 * 100_000
    assert {
        (level.units.sum(), level.code_points.sum()) for level in skip_list.lanes
    } == {(100_001, 3e5)}
    with pytest.raises(IndexError):
        skip_list.code_points_before(np.array([100_001]))


@pytest.mark.parametrize(
    ("unit", "percent"), [("line", 100), ("word", 70), ("character", 100)]
)
def test_fim_matches_reference_and_round_trips(spark, unit, percent):
    fim_df = fill_in_middle(
        make_corpus(spark, DOCS), unit=unit, seed=7, percent=percent
    )
    rows = fim_df.select(
        *RESULT_COLUMNS, restore_text(col("text"), col("form"))
    ).collect()
    expected = [reference_infill(*doc, unit, 7, percent) for doc in DOCS]
    assert sorted_tuples(row[:-1] for row in rows) == sorted_tuples(expected)
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    restored = sorted_tuples((row.doc_id, row[-1]) for row in rows)
    assert restored == sorted_tuples((doc_id, text or "") for doc_id, text in DOCS)


def test_supports_custom_columns_sentinels_and_string_ids(spark):
    sentinels = SentinelTokens("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    files = [(f"urn:{i}", "x = 1\n<P>\ny = 2\n", "old", "old") for i in range(9)]
    df = create_small_df(
        spark, files, "path string, code string, form string, _cut string"
    )
    fim_df = fill_in_middle(
        df, id_col="path", text_col="code", percent=100, markers=sentinels
    )
    assert fim_df.columns == [*df.columns, "n_units", "prefix_chars", "middle_chars"]
    restored = fim_df.select(
        "_cut", "n_units", restore_text(col("code"), col("form"), sentinels)
    )
    assert set(restored.collect()) == {("old", 3, "x = 1\n<P>\ny = 2\n")}
    assert all(row.code.count("<|fim_") == 3 for row in fim_df.collect())


def test_plan_has_no_shuffle_and_evaluates_udf_once(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(fill_in_middle(docs))
    assert "Exchange" not in plan and plan.count("by_slice(") == 1


def test_preserves_extra_columns_and_handles_empty_input(spark):
    assert_extra_columns_preserved(
        fill_in_middle(make_corpus(spark, make_edge_case_docs()))
    )
    assert (
        fill_in_middle(make_corpus(spark, [])).select(*RESULT_COLUMNS).collect() == []
    )


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<M>"), ("@@", "<S>", "<M>"), ("", "a", "b")]
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="marker"):
        SentinelTokens(*markers)


@pytest.mark.parametrize(
    "settings", [{"unit": "page"}, {"percent": 101}, {"spm_percent": -1}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        fill_in_middle(make_corpus(spark, []), **settings)

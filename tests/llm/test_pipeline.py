from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from epitally.llm.frames import materialise_to_disk
from epitally.session import get_shared_dir
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)
from tests.support import write_tables

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def random_english_text(seed, n_words):
    """Generate synthetic English-like text."""
    rng = random.Random(seed)
    syllables = "th er on an re he in ed nd ha".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


PASSAGE = random_english_text("passage", 60)
QUESTION = random_english_text("question", 16)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path, {"benchmark": pa.table({"item_id": [1], "text": [QUESTION]})}
    )


def run_stages(spark, rows, data_dir):
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    results = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = stage(spark, results[-1] if results else docs, data_dir)
        results.append(materialise_to_disk(output_df, f"{data_dir}/{name}"))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_removes_only_expected_content(spark, data_dir):
    texts = {
        1: random_english_text(1, 200),
        2: random_english_text(1, 200),
        3: random_english_text(1, 198) + " more",
        4: f"{random_english_text(4, 90)}\n{PASSAGE}",
        5: f"{random_english_text(5, 50)}\n{PASSAGE}\n{random_english_text(55, 40)}",
        6: PASSAGE,
        7: f"{random_english_text(7, 50_000)} {QUESTION}",
        8: "совсем другой язык, которого здесь нет",
        9: None,
        10: "12345",
    }
    rows = [
        (i, text, None if i == 8 else "en", "web", len(text or ""))
        for i, text in texts.items()
    ]
    rows += [(11, random_english_text(11, 30), None, None, None)] * 2
    rows.append((None, random_english_text(12, 30), "en", "web", 0))
    *filtered_dfs, packed_df = run_stages(spark, rows, data_dir)

    assert [
        sorted(row.doc_id or 0 for row in docs.collect()) for docs in filtered_dfs
    ] == [
        [0, 1, 2, 3, 4, 5, 6, 7, 11, 11],
        [0, 1, 4, 5, 6, 7, 11],
        [0, 1, 4, 5, 7, 11],
        [0, 1, 4, 5, 11],
    ]
    final_docs = {
        row.doc_id: (row.text, row.n_chars) for row in filtered_dfs[-1].collect()
    }
    deduplicated_text = f"{random_english_text(5, 50)}\n{random_english_text(55, 40)}"
    assert final_docs[4] == (texts[4], len(texts[4])) and final_docs[5] == (
        deduplicated_text,
        len(deduplicated_text),
    )
    assert_extra_columns_preserved(filtered_dfs[-1])
    assert {row.doc_id for row in packed_df.collect()} == final_docs.keys()


def test_empty_input_returns_no_rows_at_every_stage(spark, data_dir):
    assert [docs.count() for docs in run_stages(spark, [], data_dir)] == [0] * 5


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_intermediate_stages_preserve_edge_case_texts(spark, data_dir, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    output_df = stage(spark, create_small_df(spark, rows, SCHEMA), data_dir)
    assert output_df.orderBy("doc_id").collect() == rows


def test_full_pipeline_retains_most_sample_documents(spark, sample_dir):
    n_retained = (
        corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct().count()
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    stages_on_disk = [
        name for name, _ in corpus_pipeline.STAGES if any(shared_dir.glob(f"{name}-*"))
    ]
    assert stages_on_disk == ["packing"]
    assert (
        0.75
        < n_retained / spark.read.parquet(f"{sample_dir}/documents.parquet").count()
        < 0.95
    )

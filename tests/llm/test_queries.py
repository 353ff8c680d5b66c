"""Test the corpus queries against the sample tables."""

from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epitally.llm import queries
from epitally.statements import load_statement
from tests.llm.corpora import sorted_tuples
from tests.llm.test_jaccard import brute_force
from tests.llm.test_tokens import reference_token_ids
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    connect,
    collect_sorted,
    write_tables,
)


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.decontamination,
        queries.infilling,
        queries.archived_pages,
    ],
)
def test_queries_match_reference_sql(spark, sample_dir, query):
    assert_same_rows(
        query(spark, sample_dir),
        connect(sample_dir).sql(load_statement(query.__name__)),
    )


def test_jaccard_join_matches_brute_force(spark, sample_dir):
    docs = connect(sample_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    assert sorted_tuples(
        queries.jaccard_join(spark, sample_dir).collect()
    ) == brute_force(docs)


@pytest.mark.parametrize(
    ("query", "claim"),
    [
        (queries.language_id, "avg(int(accepted AND language = declared)) > 0.98"),
        (
            queries.embedding_dedup,
            "every(component_id <= vec_id AND (kept OR n_links > 0))",
        ),
        (
            queries.sequence_packing,
            "sum(length) / count(DISTINCT sequence_id) > 0.99 * 4096",
        ),
        (queries.token_files, "max(start + n_tokens) = sum(n_tokens)"),
        (queries.token_counts, "any(over_limit) AND every(n_tokens <= n_bytes)"),
        (queries.license_scan, "count(DISTINCT get(licenses, 0)) = 5"),
    ],
)
def test_results_pass_sanity_checks(spark, sample_dir, query, claim):
    result = query(spark, sample_dir)
    assert result.selectExpr(claim).first()[0]
    if query is not queries.license_scan:
        assert_scalable_plan(result)


def test_token_id_checksums_and_token_limit(spark, tmp_path):
    texts = [" a" * 1024, " a" * 1025, None]
    data_dir = write_tables(
        tmp_path, {"documents": pa.table({"doc_id": [0, 1, 2], "text": texts})}
    )
    token_counts = collect_sorted(
        queries.token_counts(spark, data_dir), "n_tokens", "over_limit"
    )
    assert token_counts == [(0, False), (1024, False), (1025, True)]
    for query, vocabulary, end_id in [
        (queries.token_files, queries.BYTE_VOCABULARY, 0),
        (queries.sequence_packing, queries.WORD_VOCABULARY, 2),
    ]:
        encoded = [
            np.array([*reference_token_ids(vocabulary, text), end_id], "<u4")
            for text in texts
        ]
        expected = [
            (doc_id, zlib.crc32(token_ids)) for doc_id, token_ids in enumerate(encoded)
        ]
        assert collect_sorted(query(spark, data_dir), "doc_id", "ids_crc32") == expected


def test_toxicity_model_generalises_without_label_leakage(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    ground_truth = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    # Invert the held-out labels so that any leakage would degrade the scores.
    inverted = [
        {**r, "toxic": r["toxic"] ^ (r["doc_id"] in ground_truth)} for r in labels
    ]
    pq.write_table(pa.Table.from_pylist(inverted), tmp_path / "labels.parquet")
    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")

    rows = queries.toxicity(spark, str(tmp_path)).filter("held_out").collect()
    outcomes = [
        (ground_truth[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in ground_truth
    ]
    assert len(outcomes) == len(ground_truth)
    assert outcomes.count((1, 1)) >= 0.5 * sum(ground_truth.values())
    assert outcomes.count((0, 1)) <= 0.03 * len(ground_truth)

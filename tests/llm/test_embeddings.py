from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import embeddings
from epitally.llm.cells import CellIndex
from epitally.llm.embeddings import link_similar_vectors
from epitally.llm.queries import embedding_dedup
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    sorted_tuples,
    min_id_in_component,
    with_conflicting_columns,
)
from tests.support import write_tables


def run_vector_linking(spark, rows, **settings):
    df = create_small_df(spark, list(rows), "vec_id bigint, embedding array<double>")
    return link_similar_vectors(with_conflicting_columns(df).repartition(3), **settings)


def outcome(result):
    return sorted_tuples(
        result.select("vec_id", "n_links", "component_id", "kept").collect()
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force(matrix):
    is_similar = np.triu(units(matrix) @ units(matrix).T >= 0.9, 1)
    ids = range(len(matrix))
    link_counts = (is_similar.sum(axis=0) + is_similar.sum(axis=1)).tolist()
    component_ids = min_id_in_component(ids, np.argwhere(is_similar).tolist())
    return sorted_tuples(
        (i, link_counts[i], component_ids[i], i == component_ids[i]) for i in ids
    )


def rotate_vectors(vectors, cosines, rng):
    """Return random vectors with exactly the given cosine similarities to these unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - np.vecdot(noise, vectors)[:, None] * vectors)
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.mark.parametrize("cell_size", [256, 2])
def test_recall_at_threshold_is_at_least_90_percent_with_no_false_positives(
    spark, monkeypatch, cell_size
):
    monkeypatch.setattr(embeddings, "_VECTORS_PER_CELL", cell_size)
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(3000, 64)))
    cosines = np.repeat([0.9001, 0.8999], 1500)
    matrix = np.vstack([base_vectors, 7 * rotate_vectors(base_vectors, cosines, rng)])
    expected = {row[0]: row for row in brute_force(matrix) if row[1]}
    actual = [
        row
        for row in outcome(run_vector_linking(spark, enumerate(matrix.tolist())))
        if row[1]
    ]
    assert all(row == expected.get(row[0]) for row in actual)
    assert len(actual) >= 0.9 * len(expected) == 2700


@pytest.mark.parametrize("size", [10**6, 10**8])
def test_recall_holds_with_cell_index_sized_for_large_tables(size):
    rng = np.random.default_rng(1)
    index = CellIndex.at_least(
        size // 256, units(rng.normal(size=(2 * math.isqrt(size), 64)))
    )
    calibration_vectors, base_vectors = (
        units(rng.normal(size=(1500, 64))) for _ in range(2)
    )
    n_probes = index.probes_for(calibration_vectors, 0.9, 0.96)
    neighbours = rotate_vectors(base_vectors, np.full(len(base_vectors), 0.9001), rng)
    base_cells, neighbour_cells = (
        index.nearest(vectors, n_probes) for vectors in (base_vectors, neighbours)
    )
    assert (base_cells[:, :, None] == neighbour_cells[:, None]).any(
        axis=(1, 2)
    ).mean() > 0.93
    assert n_probes <= 20 and size * n_probes / len(index) < 8192


def test_full_recall_is_exact_and_dedup_query_finds_most_links(spark, tmp_path):
    matrix = np.random.default_rng(2).normal(size=(1200, 8)).astype(np.float32)
    expected = brute_force(matrix.astype(float))
    assert sum(row[1] for row in expected) > 500
    assert (
        outcome(
            run_vector_linking(
                spark, enumerate(matrix.tolist()), recall=1, block_size=700
            )
        )
        == expected
    )

    stale_columns = dict.fromkeys(("n_links", "kept"), ["stale"] * len(matrix))
    table = pa.table(
        {"vec_id": range(len(matrix)), "embedding": list(matrix), **stale_columns}
    )
    actual = outcome(
        embedding_dedup(spark, write_tables(tmp_path, {"embeddings": table}))
    )
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) > 0.95 * sum(row[1] for row in expected)


def test_dense_cluster_link_counts_are_exact_across_blocks_and_cliques(spark):
    rng = np.random.default_rng(1)
    centre = units(rng.normal(size=(1, 32)))
    cosines = np.concatenate([rng.uniform(0.99, 1, 400), rng.uniform(0.9, 0.98, 60)])
    cluster = rotate_vectors(centre.repeat(460, axis=0), cosines, rng)
    matrix = np.vstack(
        [rng.normal(size=(500, 32)), cluster, cluster[:3].repeat(30, axis=0)]
    )
    assert outcome(
        run_vector_linking(spark, enumerate(matrix.tolist()), block_size=50)
    ) == brute_force(matrix)


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
    ]
    rows += [
        (21, [1e-300, 1.1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (None, [5.0]),
    ]
    result = run_vector_linking(spark, rows)
    assert outcome(result) == sorted_tuples(
        [(i, 0, i, True) for i in (*range(12), 22, 23, None)]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (None, 3, 20, False),
            (21, 3, 20, False),
        ]
    )
    assert_extra_columns_preserved(result, "component_id")


def test_empty_input_returns_no_rows(spark):
    assert run_vector_linking(spark, []).collect() == []

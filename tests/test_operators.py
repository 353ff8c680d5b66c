"""Tests of generic operators against brute force on skewed data (a third of rows in one group)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    nvl,
    spark_partition_id,
    when,
)

from epitally.operators import components, nearest, proximity
from epitally.operators.components import with_component
from epitally.operators.differences import totals_to_increments
from epitally.operators.joins import salted_left_join, join_one_to_one, null_safe_join
from epitally.operators.ordering import OrderedRows, with_position, with_rank
from epitally.operators.proximity import Ball, Square, link_nearby, summarize_nearby
from epitally.operators.reshape import rechunk_arrays, unpivot
from epitally.session import session_settings
from epitally.sources.tables import create_small_df
from tests.support import assert_same_rows, largest_partition, collect_sorted


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_rows(spark, hot_share):
    rng = random.Random(3)
    rows = [
        (
            None if rng.random() < hot_share else f"g{i % 90}",
            i,
            rng.choice([None, 0, 0, i % 7]),
        )
        for i in rng.sample(range(10**6), 3000)
    ]
    return create_small_df(spark, rows, "name string, id bigint, value double")


def reference_components(ids, edges):
    labels = dict(zip(ids, ids, strict=True))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return sorted(labels.items())


@pytest.mark.parametrize("hot_share", [0, 0.34, 0.9])
def test_ordered_rows_match_window_functions(spark, hot_share):
    df = make_skewed_rows(spark, hot_share)
    ordered = OrderedRows.by(df, ["id"], within=["name"])
    assert (ordered.blocks is not None) == (hot_share > 0)
    actual_df = (
        ordered.with_position("position", ["name"])
        .with_sums_before({"before": col("value")}, ["name"])
        .with_previous({"previous": "value"}, ["name"])
        .with_previous({"cyclic": "id"}, ["name"], wrap=True)
        .result()
    )
    group_window = Window.partitionBy("name")
    ordered_window = group_window.orderBy("id")
    expected_df = df.withColumns(
        {
            "position": count("*").over(ordered_window) - 1,
            "before": nvl(
                F.sum("value").over(ordered_window.rowsBetween(-3000, -1)), lit(0)
            ),
            "previous": lag("value").over(ordered_window),
            "cyclic": nvl(
                lag("id").over(ordered_window), F.max("id").over(group_window)
            ),
        }
    )
    assert_same_rows(actual_df, expected_df)
    partition_ids = actual_df.select(
        "position", spark_partition_id().alias("task")
    ).toPandas()["task"]
    assert partition_ids.value_counts(normalize=True).max() < 0.4


def test_positions_are_dense_per_group(spark):
    df = make_skewed_rows(spark, 0.5)
    expected = count("*").over(Window.partitionBy("name").orderBy("id")) - 1
    assert_same_rows(
        with_position(df, "n", ["id"], ["name"]), df.withColumn("n", expected)
    )
    assert [
        n for _, n in collect_sorted(with_position(df, "n", ["id"]), "id", "n")
    ] == list(range(3000))


def test_ties_share_a_rank_across_blocks(spark):
    df = make_skewed_rows(spark, 0.9)
    rank = (
        F.rank().over(Window.partitionBy("name").orderBy(desc("value"))).cast("bigint")
    )
    expected_df = df.withColumn("rank", when(isnotnull("value"), rank))
    assert_same_rows(with_rank(df, "rank", "value", ["name"], ["id"]), expected_df)


def test_totals_to_increments_supports_arbitrary_keys_and_measures(spark):
    rows = [
        ("m", 1, 4, 1),
        ("m", 2, None, 3),
        ("m", 5, 9, 2),
        (None, 1, 1, 1),
        (None, 2, 3, 3),
    ]
    totals_df = create_small_df(
        spark, rows, "meter string, hour int, gas int, water int"
    )
    increments_df = totals_to_increments(
        totals_df, ["meter"], ["hour"], ["gas", "water"]
    )
    expected = [(0, 1, 1), (1, 3, 3), (2, 4, 1), (3, None, 2), (4, 9, -1)]
    assert collect_sorted(increments_df, "row_key", "gas", "water") == expected


def test_salted_join_matches_unsalted_join(spark):
    left_df = create_small_df(
        spark, [(None, 1), (None, 2), ("g1", 3), ("other", 4)], "name string, n int"
    )
    right_df = make_skewed_rows(spark, 0.34)
    salted_df = salted_left_join(left_df, right_df, ["name"], "id", rows_per_salt=2)
    assert_same_rows(salted_df, null_safe_join(left_df, right_df, ["name"], "left"))


def test_unpivot_supports_arbitrary_id_columns_and_preserves_column_order(spark):
    wide_df = create_small_df(
        spark, [(5, "a", None)], "`2/9/20` int, `shop.name` string, `2/10/20` double"
    )
    expected = [("a", 0, "2/9/20", 5.0), ("a", 1, "2/10/20", None)]
    assert collect_sorted(unpivot(wide_df, ["shop.name"])) == expected


@pytest.mark.parametrize("width", [1, 2, 3, 7, 20])
def test_rechunk_arrays_preserves_element_order(spark, width):
    values = [None if i % 4 == 0 else 20 - i for i in range(15)]
    rows = [(i, values[3 * i : 3 * i + 3]) for i in range(5)]
    rechunked_df = rechunk_arrays(
        create_small_df(spark, rows, "n bigint, cells array<int>"),
        "n",
        "cells",
        lit(width),
    )
    assert collect_sorted(rechunked_df) == list(
        enumerate(values[i : i + width] for i in range(0, 15, width))
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_handle_long_chains_and_hubs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "_EDGES_PER_TASK", edges_per_task)
    ids = random.Random(5).sample(range(-500, 500), 600)
    edges = [
        *zip(ids[:299], ids[1:300], strict=True),
        *((ids[300], i) for i in ids[300:550]),
    ]
    nodes_df = create_small_df(spark, [(i,) for i in ids], "id bigint")
    edges_df = create_small_df(spark, edges * 2, "a long, b long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labelled_df = with_component(nodes_df, "id", edges_df, "root")
    assert collect_sorted(labelled_df) == reference_components(ids, edges)


@pytest.fixture
def crowded_points(monkeypatch):
    monkeypatch.setattr(proximity, "SITES_PER_CELL", 12)
    rng = np.random.default_rng(7)
    return np.vstack([rng.normal(0, 0.15, (150, 2)), rng.normal(0, 7, (300, 2))])


@pytest.mark.parametrize(
    ("shape", "extent", "distance"), [(Ball, 2, 2), (Square, np.inf, 1)]
)
def test_summarize_nearby_matches_brute_force(
    spark, crowded_points, shape, extent, distance
):
    rows = [(i, *point, i) for i, point in enumerate(crowded_points)]
    sites_df = create_small_df(
        spark, rows, "site_id bigint, x double, y double, weight bigint"
    )
    probes_df = sites_df.selectExpr("site_id AS probe_id", "x", "y")
    actual_df = summarize_nearby(
        probes_df, sites_df, shape(("x", "y"), 1.0), ["weight"], skip_own=True
    )
    expected = []
    for i, point in enumerate(crowded_points):
        offsets = crowded_points - point
        nearby_ids = np.flatnonzero(np.linalg.norm(offsets, extent, axis=1) <= 1)
        neighbors = sorted(
            nearby_ids[nearby_ids != i],
            key=lambda j: np.linalg.norm(offsets[j], distance),
        )
        expected.append((i, neighbors[0] if neighbors else None, nearby_ids.sum()))
    assert collect_sorted(actual_df) == expected


def test_link_nearby_preserves_connectivity_with_few_edges(spark, crowded_points):
    rows = [(i, *point) for i, point in enumerate(crowded_points)]
    sites_df = create_small_df(spark, rows, "site_id bigint, x double, y double")
    edges = collect_sorted(link_nearby(sites_df, Ball(("x", "y"), 1.0)))
    pairs = np.argwhere(
        np.linalg.norm(crowded_points[:, None] - crowded_points, axis=2) <= 1
    )
    assert reference_components(range(len(rows)), edges) == reference_components(
        range(len(rows)), pairs.tolist()
    )
    assert len(edges) < len(pairs) / 5


def test_exact_knn_handles_duplicate_vectors_and_large_cells(spark, monkeypatch):
    monkeypatch.setattr(nearest, "VECTORS_PER_SHARD", 10)
    monkeypatch.setattr(nearest, "VISITS_PER_LANE", 50)
    vectors = np.random.default_rng(11).random((450, 4))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_small_df(
        spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    similarity = (vectors[:, None] * vectors).sum(axis=2) - 3 * np.eye(len(vectors))
    neighbors = np.argsort(-similarity, axis=1, kind="stable")[:, :5]
    expected = [(i, rank + 1, j) for (i, rank), j in np.ndenumerate(neighbors)]
    actual_df = nearest.nearest_by_cosine(df, 5, exact=True)
    assert collect_sorted(actual_df, "id", "rank", "other_id") == expected


@pytest.mark.parametrize(("weeks", "cells_per_region"), [(17, 64), (5, 1)])
def test_exact_knn_finds_neighbors_outside_probed_cells(
    spark, monkeypatch, weeks, cells_per_region
):
    monkeypatch.setattr(nearest, "CELLS_PER_REGION", cells_per_region)
    vectors = np.random.default_rng(3).random((4000, weeks))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_small_df(
        spark, list(enumerate(vectors.tolist())), "id bigint, vector array<double>"
    )
    neighbors = np.argsort(-vectors @ vectors.T)[:, 1:6]
    actual = collect_sorted(
        nearest.nearest_by_cosine(df, 5, exact=True), "id", "rank", "other_id"
    )
    expected = [(i, rank + 1, j) for (i, rank), j in np.ndenumerate(neighbors)]
    np.testing.assert_array_equal(actual, expected)


def test_pivot_tree_keeps_small_cells_and_high_recall_at_scale():
    def measure_cost_and_recall(size):
        vectors = np.random.default_rng(size).random((size, 6))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        pivots = vectors[: size // nearest.VECTORS_PER_CELL]
        cells = nearest.PivotTree(pivots, 8).nearest(vectors)
        neighbors = np.argsort(vectors[-200:] @ vectors.T)[:, -6:-1]
        recall = (cells[neighbors, :1] == cells[-200:, None]).any(axis=2).mean()
        return np.bincount(cells[:, 0], minlength=len(pivots))[cells].sum(), recall

    (baseline_cost, _), (scaled_cost, recall) = measure_cost_and_recall(
        4000
    ), measure_cost_and_recall(40_000)
    assert scaled_cost < 12 * baseline_cost and recall > 0.9


@pytest.mark.parametrize(
    ("keys", "problem"),
    [([1], "2 occurs 1 times on the left and 0"), ([1, 2, 2], "and 2 times")],
)
def test_one_to_one_join_fails_on_missing_or_duplicate_key(spark, keys, problem):
    right_df = create_small_df(
        spark, [(key, "x") for key in keys], "id bigint, other string"
    )
    with pytest.raises(PySparkException, match=problem):
        join_one_to_one(spark.range(1, 3), right_df, "id").count()


def test_one_to_one_join_preserves_null_values_and_rejects_null_keys(spark):
    left_df = create_small_df(
        spark, [(1, None), (2, "b"), (None, "c")], "id bigint, name string"
    )
    right_df = create_small_df(
        spark, [(2, None), (1, 0.5), (None, 1.5)], "id bigint, total double"
    )
    joined_df = join_one_to_one(
        left_df.dropna(subset="id"), right_df.dropna(subset="id"), "id"
    )
    assert collect_sorted(joined_df) == [(1, None, 0.5), (2, "b", None)]
    with pytest.raises(PySparkException, match="id NULL occurs"):
        join_one_to_one(left_df, right_df, "id").count()


def test_one_to_one_join_parallelism_scales_with_input_size(spark):
    left_df, right_df = (
        spark.range(600_000).selectExpr("id", f"-id AS {name}") for name in "ab"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        joined_df = join_one_to_one(left_df, right_df, "id")
        assert largest_partition(joined_df) <= 250_000
    assert joined_df.where("a = -id AND b = -id").count() == 600_000

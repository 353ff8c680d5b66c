"""Spherical k-means: fit cell centroids and find the nearest cells for each vector."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.arrays import expand_runs

_ITERATIONS = 4
_PRODUCTS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CellIndex:
    """An index of k-means clusters, each subdivided by the same random directions (``facets``).

    A cell is a (centroid, facet) pair, scored by the sum of a vector's similarities to both. This
    lets a model small enough to broadcast define billions of cells, so cells stay small regardless
    of table size.
    """

    centroids: np.ndarray
    facets: np.ndarray

    @classmethod
    def at_least(cls, min_cells: int, centroids: np.ndarray) -> CellIndex:
        """Build an index with the fewest facets that give at least ``min_cells`` cells."""
        shape = (-(-min_cells // len(centroids)), centroids.shape[1])
        return cls(
            centroids, _normalise_rows(np.random.default_rng(0).normal(size=shape))
        )

    def __len__(self) -> int:
        return len(self.centroids) * len(self.facets)

    def nearest(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return up to ``k`` nearest cells for each unit vector, most similar first."""
        centroid_ids, centroid_scores = _top_k_directions(
            unit_vectors, self.centroids, k
        )
        facet_ids, facet_scores = _top_k_directions(unit_vectors, self.facets, k)
        # A pair with ranks (i, j) ranks no better than i * j overall, so prune products above k.
        ranks = (np.arange(1, ids.shape[1] + 1) for ids in (centroid_ids, facet_ids))
        centroid_ranks, facet_ranks = np.nonzero(np.outer(*ranks) <= k)
        scores = centroid_scores[:, centroid_ranks] + facet_scores[:, facet_ranks]
        cell_ids = (
            centroid_ids[:, centroid_ranks] * len(self.facets)
            + facet_ids[:, facet_ranks]
        )
        return np.take_along_axis(
            cell_ids, np.argsort(-scores, kind="stable")[:, :k], axis=1
        )

    def probes_for(self, unit_vectors: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate the probes per vector needed to reach ``recall`` at similarity ``cosine``.

        Each sample vector is paired with a copy rotated towards an adjacent sample. Recall is the
        fraction of these pairs that share a probed cell.
        """
        jitter = np.random.default_rng(0).normal(scale=1e-9, size=unit_vectors.shape)
        targets = np.roll(unit_vectors, 1, axis=0) + jitter
        orthogonal = _normalise_rows(
            targets - np.vecdot(targets, unit_vectors)[:, None] * unit_vectors
        )
        rotated = cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal
        k, num_probes = 8, np.inf
        while num_probes == np.inf:
            k *= 4
            overlap_ranks = map(
                _first_overlap_rank,
                self.nearest(unit_vectors, k),
                self.nearest(rotated, k),
            )
            num_probes = np.quantile(list(overlap_ranks), recall, method="higher")
        return int(num_probes)


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to L2-normalised matrix rows, truncated or zero-padded to ``dimension``."""
    rows, columns = expand_runs(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), dimension))
    in_bounds = columns < dimension
    matrix[rows[in_bounds], columns[in_bounds]] = pc.list_flatten(vectors).to_numpy()[
        in_bounds
    ]
    # Scaling by a power of two is exact, and keeps the squares from overflowing.
    return _normalise_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def fit_centroids(
    sample_df: DataFrame, num_cells: int, dimension: int, merge_threshold: float
) -> np.ndarray:
    """Fit centroids to the ``vector`` column of a materialised sample using Lloyd's algorithm.

    The first ``num_cells`` rows by ``key`` are the initial centroids. Centroids with a cosine
    similarity of at least ``merge_threshold`` are merged, so a dense cluster gets a single cell
    instead of being split across many.
    """
    seeds = sample_df.orderBy("key").limit(num_cells).toArrow()["vector"]
    centroids = _deduplicate_centroids(
        to_unit_matrix(seeds, dimension), merge_threshold
    )
    for _ in range(_ITERATIONS):
        centroids = _deduplicate_centroids(
            _update_centroids(sample_df.select("vector"), centroids), merge_threshold
        )
    return centroids


def _top_k_directions(
    unit_vectors: np.ndarray, directions: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the indices and cosines of each unit vector's top ``k`` directions, best first."""
    k, results = min(k, len(directions)), []
    for batch in np.array_split(
        unit_vectors, len(unit_vectors) * len(directions) // _PRODUCTS_PER_BATCH + 1
    ):
        cosines = batch @ directions.T
        top_k = np.argpartition(cosines, -k, axis=1)[:, -k:]
        top_k = np.take_along_axis(
            top_k, np.argsort(-np.take_along_axis(cosines, top_k, 1)), 1
        )
        results.append((top_k, np.take_along_axis(cosines, top_k, 1)))
    return [np.concatenate(arrays) for arrays in zip(*results, strict=True)]


def _first_overlap_rank(own: np.ndarray, other: np.ndarray) -> float:
    """Return the smallest k at which two rankings share a top-k cell, or infinity if disjoint."""
    _, *indices = np.intersect1d(own, other, assume_unique=True, return_indices=True)
    return min(np.maximum(*indices) + 1, default=np.inf)


def _update_centroids(sample_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    centroids_bc = sample_df.sparkSession.sparkContext.broadcast(centroids)
    dimension = centroids.shape[1]

    def sum_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids_bc.value)
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["vector"], dimension)
            np.add.at(
                sums,
                _top_k_directions(unit_vectors, centroids_bc.value, 1)[0][:, 0],
                unit_vectors,
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": sums.flat[nonzero_indices]}
        )

    partial_sums_df = sample_df.mapInArrow(sum_by_cell, "entry bigint, value double")
    totals = (
        partial_sums_df.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    )
    centroids_bc.unpersist()
    # Include the previous centroid in the sum so that an empty cell keeps its centroid.
    updated = centroids.copy()
    updated.flat[totals["entry"].to_numpy()] += totals["value"].to_numpy()
    return _normalise_rows(updated)


def _deduplicate_centroids(centroids: np.ndarray, merge_threshold: float) -> np.ndarray:
    batch_size = max(_PRODUCTS_PER_BATCH // len(centroids), 1)
    duplicate_masks = [
        np.tril(
            centroids[start : start + batch_size] @ centroids.T >= merge_threshold,
            start - 1,
        ).any(axis=1)
        for start in range(0, len(centroids), batch_size)
    ]
    return centroids[~np.concatenate(duplicate_masks)]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

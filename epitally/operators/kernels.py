"""NumPy and Arrow kernels that operators run inside tasks, on batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epitally.session import register_pickle_by_value

register_pickle_by_value(__name__)

_EDGE_BATCHES_PER_CHUNK = 200
_DOT_PRODUCTS_PER_BLOCK = 2**18
_SIMILARITY_TOLERANCE = 1e-13
_FAN_OUT = 8
_NEIGHBOURHOOD_PER_PROBE = 24


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges so that nodes point to their local component's minimum id."""
    for chunk in batched(batches, _EDGE_BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
        ids, indices = np.unique(endpoints, return_inverse=True)
        roots = ids[label_connected_components(len(ids), *indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": ids[ids != roots], "parent": roots[ids != roots]}
        )


class PivotTree:
    """Approximate nearest-pivot index with query time logarithmic in the number of pivots.

    Pivots must be in random order, as the first eighth of them form the parent level. A query
    vector is compared only with the neighbourhood of its nearest pivot in that level.
    """

    def __init__(self, pivots: np.ndarray, count: int) -> None:
        self._pivots = pivots
        self._count = min(count, len(pivots))
        self._above = None
        if len(pivots) > (size := _NEIGHBOURHOOD_PER_PROBE * count):
            parent_pivots = pivots[: len(pivots) // _FAN_OUT]
            self._above = PivotTree(parent_pivots, count)
            self._neighbourhoods = _find_most_similar(
                parent_pivots, pivots, size
            ).astype(np.int32)

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of the ``count`` pivots found for each vector, most similar first."""
        if self._above is None:
            return _find_most_similar(vectors, self._pivots, self._count)
        parents = self._above.nearest(vectors)[:, 0]
        indices = np.empty((len(vectors), self._count), np.int64)
        order = np.argsort(parents)
        for rows in np.split(order, np.flatnonzero(np.diff(parents[order])) + 1):
            candidates = self._neighbourhoods[parents[rows[0]]]
            indices[rows] = candidates[
                _find_most_similar(vectors[rows], self._pivots[candidates], self._count)
            ]
        return indices


def plan_visits(
    batches: Iterator[pa.RecordBatch], tree: PivotTree, pivot_ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Add each vector's assigned ``cell`` and the ``cells`` to probe. Pivots get their own cell."""
    for batch in batches:
        cells = tree.nearest(_to_matrix(batch))
        assigned = pc.coalesce(
            pc.index_in(batch["id"], pivot_ids), pa.array(cells[:, 0])
        )
        probes = pa.FixedSizeListArray.from_arrays(cells.reshape(-1), cells.shape[1])
        batch = batch.append_column("cell", assigned)
        yield batch.append_column("cells", probes.cast(pa.list_(pa.int64())))


def visits_in_reach(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Add each vector's assigned ``cell`` and the ``cells`` to probe for an exact search.

    A cell is probed if it could contain a vector with a similarity of at least ``floor``.
    """
    for batch in batches:
        radii = _distance_upper_bound(batch["floor"].to_numpy())
        for rows, scores in _iter_dot_products(_to_matrix(batch), pivots):
            assigned = scores.argmax(axis=1)
            pivot_dists = _distance_upper_bound(pivots[assigned] @ pivots.T)
            # Distance to a cell boundary = (similarity margin) / (distance between the two pivots).
            margins = scores.max(axis=1, keepdims=True) - scores
            i, cells = np.nonzero(
                margins <= radii[rows, None] * pivot_dists + _SIMILARITY_TOLERANCE
            )
            probes = pa.ListArray.from_arrays(
                np.searchsorted(i, np.arange(len(assigned) + 1)), cells
            )
            yield batch[rows].append_column("cell", pa.array(assigned)).append_column(
                "cells", probes
            )


def find_top_matches(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return each query's top ``count`` matches with similarity >= ``floor``, excluding itself."""
    query_ids = queries["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    matches = [(query_ids[:0], candidate_ids[:0], np.zeros(0))]
    if len(query_ids) and len(candidate_ids):
        query_vectors = _to_matrix(queries)
        candidate_vectors = _to_matrix(candidates)
        for rows, scores in _iter_dot_products(query_vectors, candidate_vectors):
            i, j = _select_top_candidates(scores, thresholds[rows], count + 1)
            i += rows.start
            i, j = np.compress(query_ids[i] != candidate_ids[j], [i, j], axis=1)
            # Recompute per pair so that equal vectors get identical scores regardless of position.
            similarity = np.minimum(
                (query_vectors[i] * candidate_vectors[j]).sum(axis=1), 1
            )
            order = np.lexsort((candidate_ids[j], -similarity, i))
            top_k = order[np.arange(len(i)) - np.searchsorted(i, i) < count]
            matches.append(
                (query_ids[i[top_k]], candidate_ids[j[top_k]], similarity[top_k])
            )
    columns = [np.concatenate(chunks) for chunks in zip(*matches, strict=True)]
    return pa.table(columns, names=["id", "other_id", "similarity"])


def _select_top_candidates(
    scores: np.ndarray, thresholds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``count`` scores that meet its threshold, with ties."""
    mask = scores >= thresholds[:, None] - _SIMILARITY_TOLERANCE
    if (rows_to_prune := np.flatnonzero(mask.sum(axis=1) > count)).size:
        row_scores = scores[rows_to_prune]
        mask[rows_to_prune] = (
            row_scores
            >= np.partition(row_scores, -count)[:, [-count]] - _SIMILARITY_TOLERANCE
        )
    return np.divmod(np.flatnonzero(mask), scores.shape[1])


def _distance_upper_bound(similarity: np.ndarray) -> np.ndarray:
    """Convert unit vectors' cosine similarity to Euclidean distance, padded for rounding error."""
    return np.sqrt(2 - 2 * np.minimum(similarity, 1) + 2 * _SIMILARITY_TOLERANCE)


def _to_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(batch["vector"]).to_numpy().reshape(batch.num_rows, -1)


def _iter_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield all pairwise dot products, one block of ``left`` rows at a time."""
    rows_per_block = max(_DOT_PRODUCTS_PER_BLOCK // len(right), 1)
    for start in range(0, len(left), rows_per_block):
        rows = slice(start, start + rows_per_block)
        yield rows, left[rows] @ right.T


def _find_most_similar(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    indices = []
    for _, neg_scores in _iter_dot_products(-queries, candidates):
        top_k = np.argpartition(neg_scores, count - 1)[:, :count]
        indices.append(
            np.take_along_axis(
                top_k, np.argsort(np.take_along_axis(neg_scores, top_k, 1)), 1
            )
        )
    return np.concatenate(indices)


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    roots = np.arange(num_nodes)
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots

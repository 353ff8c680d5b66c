"""K-nearest-neighbour search over unit vectors without an all-pairs comparison.

A fixed fraction of the vectors is sampled as pivots, and each vector is assigned to the small cell
of its nearest pivot. Each vector then probes its nearest cells. The number of probes grows
logarithmically with the table size, giving recall well above 90% at near-linear cost.

This approximate pass also gives an upper bound on the distance to each vector's neighbours. For an
exact result, a second pass uses fewer pivots to partition the vectors into larger regions, and each
vector probes every region whose boundary is within that bound. This approaches an all-pairs
comparison if the vectors do not cluster. To bound the block size per task, large cells and regions
are salted on both sides: their members by ``shard`` and their queries by ``lane``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, desc, expr, lit, row_number, xxhash64

from epitally.operators.joins import null_safe_join
from epitally.operators.kernels import (
    PivotTree,
    find_top_matches,
    plan_visits,
    visits_in_reach,
)
from epitally.session import materialize

PROBES_PER_DOUBLING = 1.6
VECTORS_PER_CELL = 24
CELLS_PER_REGION = 64
MAX_PIVOTS = 2**17
VECTORS_PER_SHARD = 4096
VISITS_PER_LANE = 65536

_BLOCK_KEY = ("cell", "shard", "lane")
_MIN_SIMILARITY = -1.0


def nearest_by_cosine(vectors: DataFrame, count: int, exact: bool = False) -> DataFrame:
    """Find the nearest neighbours of each unit-length ``(id, vector)`` by cosine similarity.

    Returns ``id``, ``rank``, ``other_id`` and ``similarity``. Each vector gets ``count``
    neighbours, or all other vectors if there are fewer. Similarities are always exact; with
    ``exact``, the neighbours are also guaranteed to be the most similar ones.
    """
    # Keep count + 1 copies of a vector, enough to fill any neighbour list. The remaining
    # duplicates reuse the results of the last copy kept.
    keyed = materialize(vectors).selectExpr(
        "*", "transform(vector, x -> bigint(x * 1e12)) AS shape"
    )
    copy_no = row_number().over(Window.partitionBy("shape").orderBy("id"))
    capped = materialize(
        keyed.withColumn("copy_no", copy_no).filter(f"copy_no <= {count + 1}")
    )
    representatives = capped.filter(f"copy_no > {count}").selectExpr(
        "shape", "id AS stand_in"
    )
    id_mapping = null_safe_join(keyed, representatives, ["shape"], "left").selectExpr(
        "id AS asker", "least(id, stand_in) AS id"
    )
    top_k = _keep_top_pairs(
        _find_candidate_pairs(capped.select("id", "vector"), count, exact), count
    )
    neighbours = null_safe_join(id_mapping, top_k, ["id"])
    return neighbours.selectExpr("asker AS id", "rank", "other_id", "similarity")


def probes_for(size: int) -> int:
    """Return the number of cells to probe per query for a table of ``size`` vectors."""
    return math.ceil(PROBES_PER_DOUBLING * math.log2(size / VECTORS_PER_CELL + 2))


def _keep_top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "other_id")
    return pairs.withColumn("rank", row_number().over(rank_window)).filter(
        f"rank <= {count}"
    )


def _find_candidate_pairs(vectors: DataFrame, count: int, exact: bool) -> DataFrame:
    """Return a superset of the top ``count`` pairs found for each vector."""
    size = vectors.count()
    pivot_ids, pivots = _sample_pivots(vectors, size)
    tree = PivotTree(pivots, max(probes_for(size), count + 1))
    approx_planner = partial(plan_visits, tree=tree, pivot_ids=pivot_ids)
    approx_pairs = _search_cells(
        vectors.withColumn("floor", lit(_MIN_SIMILARITY)), approx_planner, count
    )
    if not exact:
        return approx_pairs
    approx_top_k = _keep_top_pairs(approx_pairs, count)
    thresholds = approx_top_k.filter(f"rank = {count}").selectExpr(
        "id", "similarity AS floor"
    )
    with_thresholds = vectors.join(thresholds, "id", "left").fillna(
        {"floor": _MIN_SIMILARITY}
    )
    exact_planner = partial(visits_in_reach, pivots=pivots[::CELLS_PER_REGION])
    return _search_cells(with_thresholds, exact_planner, count)


def _search_cells(vectors: DataFrame, planner: Callable, count: int) -> DataFrame:
    """Return each vector's top ``count`` matches per shard of every cell selected by ``planner``.

    Matches with a similarity below the vector's ``floor`` are excluded.
    """
    schema = "id bigint, vector array<double>, floor double, cell bigint, cells array<bigint>"
    assigned = materialize(vectors.mapInArrow(planner, schema))
    members, shard_counts = _salt_cells(
        assigned.drop("floor", "cells"), "shard", VECTORS_PER_SHARD
    )
    probes = assigned.selectExpr(
        "id AS id", "vector AS vector", "floor", "explode(cells) AS cell"
    )
    salted_probes, lane_counts = _salt_cells(probes, "lane", VISITS_PER_LANE)

    query_groups = _replicate_across_salts(
        salted_probes, shard_counts, "shard"
    ).groupBy(*_BLOCK_KEY)
    candidate_groups = _replicate_across_salts(members, lane_counts, "lane").groupBy(
        *_BLOCK_KEY
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(
        lambda queries, candidates: find_top_matches(queries, candidates, count),
        "id bigint, other_id bigint, similarity double",
    )


def _sample_pivots(vectors: DataFrame, size: int) -> tuple[pa.Array, np.ndarray]:
    """Sample up to ``MAX_PIVOTS`` vectors by id hash and return their ids and values."""
    num_pivots = min(size // VECTORS_PER_CELL + 1, MAX_PIVOTS)
    id_hash = xxhash64("id")
    candidates = vectors.filter(id_hash % max(size // (2 * num_pivots + 64), 1) == 0)
    sample = candidates.orderBy(id_hash).limit(num_pivots).toArrow()
    return sample["id"].combine_chunks(), np.array(sample["vector"].to_pylist())


def _salt_cells(
    rows: DataFrame, part: str, rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column named ``part``. Return the salted rows and the salt count per cell."""
    salt_counts = broadcast(
        rows.groupBy("cell").agg(expr(f"ceil(count(*) / {rows_per_salt}) parts"))
    )
    salted = rows.join(salt_counts, "cell").withColumn(
        part, expr("pmod(hash(id), parts)")
    )
    return salted.drop("parts"), salt_counts


def _replicate_across_salts(
    rows: DataFrame, salt_counts: DataFrame, part: str
) -> DataFrame:
    replicated = rows.join(salt_counts, "cell").withColumn(
        part, expr("explode(sequence(0L, parts - 1))")
    )
    return replicated.drop("parts")

"""Near-duplicate detection for embeddings, comparing vectors only within spherical k-means cells.

Identical vectors are deduplicated first. Each distinct vector is then assigned to several nearest
cells (multi-probe), so similar pairs near a cell boundary are still compared. A pair is counted
only in its lowest-numbered shared cell. Cells hold a few hundred vectors regardless of table size.
Oversized cells are split into blocks, and a task multiplies one pair of blocks (a tile) at a time.
It returns a link count and one spanning edge per vector rather than the matching pairs. See Abbas
et al., "SemDeDup" (2023).

Vectors within half the threshold angle of a centroid are all linked and form a clique. Links inside
a large clique are counted without dot products, and its members are compared only with the other
vectors in their cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    concat,
    count,
    desc,
    exists,
    expr,
    forall,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    nvl,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from epitally.llm.cells import CellIndex, fit_centroids, to_unit_matrix
from epitally.llm.frames import (
    BROADCAST_BYTES,
    join_lookup,
    scratch_tables,
    checkpoint_rows,
)
from epitally.operators.components import with_component
from epitally.operators.kernels import label_connected_components

_VECTORS_PER_CELL = 256
_MIN_PROBES = 5
_TRIAL_PAIRS = 2000
_MIN_CLIQUE_SIZE = 512
_PAIRS_PER_BATCH = 1 << 18
_NO_CLIQUE = -1
_ROUNDING_MARGIN = 1e-9
_LINK_SCHEMA = "node bigint, parent bigint, links bigint"


def link_similar_vectors(
    rows: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.96,
    sample_per_cell: int = 64,
    block_size: int = 8192,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    Two rows are linked if they share a cell and their double-precision cosine similarity is at
    least ``threshold``, so there are no false positives. The number of centroids is about twice the
    square root of the vector count, capped by the broadcast size limit. They are fitted on about
    ``sample_per_cell`` sampled vectors each, and every row is indexed. The number of cells per
    vector is tuned so that a ``recall`` fraction of 2,000 calibration pairs, exactly at the
    threshold, share a cell. A ``recall`` of 1 runs an exact, blockwise all-pairs comparison.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Neither are vectors of different lengths. Duplicate rows count as linked to each other and are
    kept or dropped together. A row with a null id is kept only if all ids in its component are null.
    """
    if (
        not (0 < threshold <= 1 and 0 < recall <= 1)
        or min(sample_per_cell, block_size) < 1
    ):
        raise ValueError(
            "Threshold and recall must lie in (0, 1], and all counts be positive"
        )
    row_id = col(id_col)
    vector = col(vector_col).cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    hashes = [xxhash64(lit(salt), vector).alias(salt) for salt in ("high", "low")]
    key = when(is_valid, struct(*hashes))
    is_float32 = rows.select(vector_col).dtypes[0][1] == "array<float>"
    stored_vector = col(vector_col) if is_float32 else vector
    valid_df = (
        rows.filter(is_valid)
        .select(key, row_id, stored_vector)
        .toDF("key", "id", "vector")
    )
    distinct_df = valid_df.groupBy("key", "vector").agg(
        F.min("id").alias("id"), count("*").alias("weight")
    )
    with scratch_tables(rows.sparkSession) as materialise:
        points = materialise(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        cell_index, n_probes = _fit_cells(points, threshold, recall, sample_per_cell)
        links = _find_links(
            materialise(_assign_cells(points, cell_index, threshold, n_probes)),
            threshold,
            block_size,
        )
        components = checkpoint_rows(
            _summarise_components(points.drop("vector"), checkpoint_rows(links))
        )
    linked_df = join_lookup(rows, key, components).withColumns(
        {"n_links": nvl("n_links", lit(0)), "component_id": nvl("component_id", row_id)}
    )
    return linked_df.withColumn("kept", row_id.eqNullSafe(col("component_id")))


def _fit_cells(
    points: DataFrame, threshold: float, recall: float, sample_per_cell: int
) -> tuple[CellIndex, int]:
    """Fit the cell index and return it with the number of cells to probe per vector."""
    n_vectors, dimension = points.agg(count("*"), mode(size("vector"), True)).first()
    if not n_vectors or recall == 1:
        return CellIndex.at_least(1, np.eye(1, dimension or 1)), 1
    n_clusters = max(
        min(2 * math.isqrt(n_vectors), BROADCAST_BYTES // (8 * dimension)), 1
    )
    is_sampled = pmod("key.low", lit(n_vectors)) < n_clusters * sample_per_cell
    sampled_df = checkpoint_rows(points.filter(is_sampled).select("key", "vector"))
    training_df = points if sampled_df.isEmpty() else sampled_df
    centroids = fit_centroids(training_df, n_clusters, dimension, threshold)
    cell_index = CellIndex.at_least(n_vectors // _VECTORS_PER_CELL + 1, centroids)
    trial_vectors = (
        training_df.orderBy(desc("key")).limit(_TRIAL_PAIRS).toArrow()["vector"]
    )
    n_probes = cell_index.probes_for(
        to_unit_matrix(trial_vectors, dimension), threshold, recall
    )
    return cell_index, max(n_probes, _MIN_PROBES)


def _assign_cells(
    points: DataFrame, index: CellIndex, threshold: float, n_probes: int
) -> DataFrame:
    """Add each vector's nearest ``cells``, and its ``clique`` if it is close to its centroid."""
    index_bc = points.sparkSession.sparkContext.broadcast(index)
    dimension = index.centroids.shape[1]
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["vector"], dimension)
            cells = index_bc.value.nearest(unit_vectors, n_probes)
            clusters = cells[:, 0] // len(index_bc.value.facets)
            is_close = (
                np.vecdot(unit_vectors, index_bc.value.centroids[clusters])
                >= half_angle_cosine
            )
            is_close &= pc.list_value_length(batch["vector"]).to_numpy() == dimension
            cell_lists = pa.FixedSizeListArray.from_arrays(
                cells.reshape(-1), cells.shape[1]
            )
            batch = batch.append_column("cells", cell_lists.cast(pa.list_(pa.int64())))
            cliques = np.where(is_close, clusters, _NO_CLIQUE)
            yield batch.append_column("clique", pa.array(cliques))

    input_df = points.select("node", "weight", "vector")
    schema = (
        f"{input_df.schema.toNullable().toDDL()}, cells array<bigint>, clique bigint"
    )
    return input_df.mapInArrow(assign_batches, schema)


def _find_links(assigned_df: DataFrame, threshold: float, block_size: int) -> DataFrame:
    """Return ``node``-to-``parent`` edges, each with a partial ``links`` count for the node."""
    clique_stats = assigned_df.groupBy("clique").agg(
        count("*").alias("size"),
        F.sum("weight").alias("total"),
        F.min("node").alias("parent"),
    )
    # Safe to broadcast: there is at most one clique per centroid.
    is_large_clique = (
        f"clique != {_NO_CLIQUE} AND size > {min(block_size, _MIN_CLIQUE_SIZE)}"
    )
    large_cliques = broadcast(checkpoint_rows(clique_stats.filter(is_large_clique)))
    points = assigned_df.join(large_cliques, "clique", "left")
    clique_links = points.filter("size > 0").selectExpr(
        "node", "parent", "total - weight AS links"
    )
    members = points.selectExpr(
        "node",
        "weight",
        "vector",
        "cells",
        "size(vector) AS dimension",
        f"IF(size IS NULL, {_NO_CLIQUE}, clique) AS clique",
        "explode(cells) AS cell",
    )
    tiles = _replicate_to_tiles(members, block_size).groupBy(
        "cell", "dimension", "tile"
    )
    return clique_links.union(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, threshold), _LINK_SCHEMA)
    )


def _replicate_to_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Replicate each cell member to one tile per block that its block must be compared with."""
    n_blocks = ceil(count("*") / block_size).alias("blocks")
    layouts = (
        members.groupBy("cell", "dimension", "clique")
        .agg(n_blocks)
        .groupBy("cell", "dimension")
        .agg(expr("map_from_entries(collect_list(struct(clique, blocks))) AS layout"))
    )
    block_key = expr("array(clique, pmod(xxhash64(node), layout[clique]))")
    other_key = array("other_clique", "other_block")
    return (
        members.join(checkpoint_rows(layouts), ["cell", "dimension"])
        .selectExpr("*", "explode(layout) AS (other_clique, blocks)")
        .filter(f"clique = {_NO_CLIQUE} OR clique != other_clique")
        .withColumn("other_block", expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {
                "tile": concat(
                    least(block_key, other_key), greatest(block_key, other_key)
                ),
                "is_left": block_key <= other_key,
                "is_right": block_key >= other_key,
            }
        )
        .drop("layout", "blocks", "clique", "other_clique", "other_block")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors = to_unit_matrix(tile["vector"], tile["dimension"][0].as_py())
    nodes = tile["node"].to_numpy()
    weights = tile["weight"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    cells = pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1)
    lower_cells = np.where(cells < tile["cell"][0].as_py(), cells, -1).T
    is_diagonal = np.array_equal(left, right)
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for batch in np.array_split(
        left, min(len(left) * len(right) // _PAIRS_PER_BATCH, len(left)) + 1
    ):
        candidates = right[batch[0] :] if is_diagonal and len(batch) else right
        rows, columns = np.nonzero(
            unit_vectors[batch] @ unit_vectors[candidates].T >= threshold
        )
        pairs = np.array([batch[rows], candidates[columns]])
        if is_diagonal:
            pairs = pairs[:, pairs[0] < pairs[1]]
        for lower_cell in lower_cells:
            pairs = pairs[
                :, (lower_cell[pairs[0], None] != cells[pairs[1]]).all(axis=1)
            ]
        if pairs.size:
            np.add.at(n_links, pairs.ravel(), weights[pairs[::-1].ravel()])
            roots = label_connected_components(len(tile), *roots[pairs])[roots]
    return pa.table({"node": nodes, "parent": nodes[roots], "links": n_links}).filter(
        n_links > 0
    )


def _summarise_components(points: DataFrame, links: DataFrame) -> DataFrame:
    labelled_df = checkpoint_rows(
        with_component(points, "node", links.select("node", "parent"), "component")
    )
    min_ids = checkpoint_rows(
        labelled_df.groupBy("component").agg(F.min("id").alias("component_id"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined_df = labelled_df.join(min_ids, "component").join(link_counts, "node", "left")
    return joined_df.selectExpr(
        "key", "nvl(links, 0) + weight - 1 AS n_links", "component_id"
    )

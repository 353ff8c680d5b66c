"""Exact fixed-radius search for the sites near each probe (query point), without a cross join.

Sites are indexed on a grid, and each probe is joined to the few cells its search region overlaps.
Sparse cells are searched site by site. Dense cells are tested by bounding box: pruned if outside
the region, matched as a whole if fully contained, and otherwise subdivided. Regardless of density,
a probe is therefore only compared with individual sites close to it or to its region's boundary.

Probes have a bigint ``probe_id`` and sites a bigint ``site_id``. Callers must first merge sites
with identical coordinates, since subdividing the grid cannot separate them.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from epitally.operators.joins import null_safe_join
from epitally.session import materialize

# A cell with more sites than this is considered dense.
SITES_PER_CELL = 32

_SPLITS_PER_AXIS = 4
# At this depth the cell size approaches the limit of double precision.
_MAX_GRID_LEVEL = 22


@dataclass(frozen=True)
class SearchRegion(ABC):
    """The search region around a probe, defined over the coordinate columns ``axes``.

    Both metrics are SQL expressions over the absolute coordinate differences, and must be
    monotonically non-decreasing in each difference.
    """

    axes: Sequence[str]
    radius: float

    @abstractmethod
    def extent(self, deltas: Sequence[str]) -> str:
        """Return SQL for the metric that is at most ``radius`` inside the region."""

    @abstractmethod
    def distance(self, deltas: Sequence[str]) -> str:
        """Return SQL for the metric used to select the nearest site."""

    def covers(self, deltas: Sequence[str]) -> str:
        return f"{self.extent(deltas)} <= {self.radius!r}D"


class Ball(SearchRegion):
    """A region bounded by Euclidean distance."""

    def extent(self, deltas: Sequence[str]) -> str:
        return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"

    def distance(self, deltas: Sequence[str]) -> str:
        # Round so that equidistant sites tie despite floating-point error.
        return f"rint({self.extent(deltas)} * 1e9) / 1e9"


class Square(SearchRegion):
    """A region bounded by Chebyshev distance, with sites ranked by Manhattan distance."""

    def extent(self, deltas: Sequence[str]) -> str:
        return f"greatest(0, {', '.join(deltas)})"

    def distance(self, deltas: Sequence[str]) -> str:
        return f"({' + '.join(deltas)})"


def summarize_nearby(
    probes: DataFrame,
    sites: DataFrame,
    region: SearchRegion,
    sum_columns: Sequence[str],
    join_keys: Sequence[str] = (),
    skip_own: bool = False,
) -> DataFrame:
    """Return the ``nearest_id`` and ``sum_columns`` totals for each probe with sites in range.

    Sites must match the probe on ``join_keys``, and ties are broken by lowest ID. With
    ``skip_own``, the site with the probe's ID is summed but never selected as the nearest.
    """
    matches = _search_grid(
        probes, sites, region, sum_columns, join_keys, find_nearest=True
    )
    is_candidate = "distance IS NOT NULL" + (
        " AND site_id != probe_id" if skip_own else ""
    )
    # Encode distance and ID as one exact decimal; a struct would force a sort-based aggregation.
    scale = 2.0 ** (59 - math.ceil(math.log2(len(region.axes) * region.radius)))
    sort_key = f"CAST(bigint(distance * {scale!r}D) AS DECIMAL(18)) * {2**64} + site_id"
    nearest = f"min_by(site_id, {sort_key}) FILTER (WHERE {is_candidate})"
    return matches.groupBy("probe_id").agg(
        expr(f"{nearest} AS nearest_id"),
        *[expr(f"sum({name}) AS {name}") for name in sum_columns],
    )


def link_nearby(sites: DataFrame, region: SearchRegion) -> DataFrame:
    """Return distinct ``(probe_id, site_id)`` edges connecting all sites in range of each other.

    A cell matched as a whole yields a single edge to its lowest ID. Sites already known to be
    connected may share an ID, which further reduces the number of edges.
    """
    probes = sites.withColumnRenamed("site_id", "probe_id")
    matches = _search_grid(probes, sites, region, (), (), find_nearest=False)
    return (
        matches.filter("probe_id != site_id").select("probe_id", "site_id").distinct()
    )


def _search_grid(
    probes: DataFrame,
    sites: DataFrame,
    region: SearchRegion,
    sum_columns: Sequence[str],
    join_keys: Sequence[str],
    find_nearest: bool,
) -> DataFrame:
    """Return one row per probe-site match, or per whole-cell match with a null distance."""
    cell_keys = [*(f"cell_{axis}" for axis in region.axes), *join_keys]
    probe_cells = _explode_to_top_level_cells(probes, region, join_keys)
    sites = sites.withColumns(_grid_cell_columns(region, 0, "cell"))
    matches = []
    for level in range(1, _MAX_GRID_LEVEL + 1):
        dense_cells = materialize(
            _summarize_dense_cells(sites, cell_keys, region, sum_columns)
        )
        if dense_cells.isEmpty():
            break
        sparse_sites = null_safe_join(
            sites, dense_cells.select(*cell_keys), cell_keys, "anti"
        )
        matches.append(
            _match_individual_sites(
                probe_cells, sparse_sites, cell_keys, region, sum_columns
            )
        )
        dense_probe_cells = _join_on_cell(probe_cells, dense_cells, cell_keys)
        candidates = materialize(
            _prune_by_bounding_box(dense_probe_cells, region, find_nearest)
        )
        matches.append(
            candidates.filter("is_whole").selectExpr(
                "probe_id", "site_id", "NULL", *sum_columns
            )
        )
        sites = materialize(
            null_safe_join(sites, dense_cells.select(*cell_keys), cell_keys, "semi")
        )
        # Refine the remaining candidates to the non-empty subcells that are in range.
        subcells = (
            sites.withColumns(_grid_cell_columns(region, level, "part"))
            .groupBy(*cell_keys, *(f"part_{axis}" for axis in region.axes))
            .agg(*map(expr, _bounding_box_aggregates(region)))
        )
        probe_cells = (
            null_safe_join(
                candidates.filter("NOT is_whole").select(probe_cells.columns),
                subcells,
                cell_keys,
            )
            .filter(region.covers(_gaps_to_bounding_box(region)))
            .withColumns({f"cell_{axis}": col(f"part_{axis}") for axis in region.axes})
            .select(probe_cells.columns)
        )
        sites = sites.withColumns(_grid_cell_columns(region, level, "cell"))
    matches.append(
        _match_individual_sites(probe_cells, sites, cell_keys, region, sum_columns)
    )
    return reduce(DataFrame.union, matches)


def _cell_side(region: SearchRegion, level: int) -> str:
    return f"{2 * region.radius / _SPLITS_PER_AXIS**level!r}D"


def _grid_cell_columns(
    region: SearchRegion, level: int, prefix: str
) -> dict[str, Column]:
    cell_size = _cell_side(region, level)
    return {
        f"{prefix}_{axis}": expr(f"floor({axis} / {cell_size})") for axis in region.axes
    }


def _explode_to_top_level_cells(
    probes: DataFrame, region: SearchRegion, join_keys: Sequence[str]
) -> DataFrame:
    """Return one row per probe and top-level cell its region overlaps, usually two per axis."""
    cell_size = _cell_side(region, 0)
    padded_radius = f"{region.radius * (1 + 1e-6)!r}D"
    probe_cells = probes.selectExpr(
        "probe_id", *join_keys, *(f"{axis} AS probe_{axis}" for axis in region.axes)
    )
    for axis in region.axes:
        first, last = (
            f"floor((probe_{axis} {sign} {padded_radius}) / {cell_size})"
            for sign in "-+"
        )
        probe_cells = probe_cells.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cell_{axis}"
        )
    return probe_cells


def _join_on_cell(
    probe_cells: DataFrame, build_side: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Hash join with ``probe_cells`` as the streamed side, as Spark underestimates its size."""
    return null_safe_join(probe_cells, build_side.hint("shuffle_hash"), cell_keys)


def _bounding_box_aggregates(region: SearchRegion) -> list[str]:
    lower_bounds = [f"min({axis}) AS low_{axis}" for axis in region.axes]
    return lower_bounds + [f"max({axis}) AS high_{axis}" for axis in region.axes]


def _gaps_to_bounding_box(region: SearchRegion) -> list[str]:
    return [
        f"greatest(low_{a} - probe_{a}, probe_{a} - high_{a}, 0)" for a in region.axes
    ]


def _summarize_dense_cells(
    sites: DataFrame,
    cell_keys: Sequence[str],
    region: SearchRegion,
    sum_columns: Sequence[str],
) -> DataFrame:
    agg_exprs = [
        "count(*) AS site_count",
        "min(site_id) AS site_id",
        *(f"sum({name}) AS {name}" for name in sum_columns),
        *_bounding_box_aggregates(region),
    ]
    return (
        sites.groupBy(*cell_keys)
        .agg(*map(expr, agg_exprs))
        .filter(f"site_count > {SITES_PER_CELL}")
    )


def _prune_by_bounding_box(
    probe_cells: DataFrame, region: SearchRegion, find_nearest: bool
) -> DataFrame:
    """Drop out-of-range probe-cell pairs and flag those whose cell can be matched as a whole."""
    min_deltas = _gaps_to_bounding_box(region)
    max_deltas = [
        f"greatest(probe_{a} - low_{a}, high_{a} - probe_{a})" for a in region.axes
    ]
    if find_nearest:
        # Skip subdivision if another cell is guaranteed to contain a nearer site.
        upper_bound = f"min({region.distance(max_deltas)}) OVER (PARTITION BY probe_id)"
        can_skip_subdivision = f"{region.distance(min_deltas)} > {upper_bound}"
    else:
        # If a cell's sites are all in range of each other, any one can represent the cell.
        can_skip_subdivision = region.covers(
            [f"(high_{axis} - low_{axis})" for axis in region.axes]
        )
    is_whole = expr(f"{region.covers(max_deltas)} AND {can_skip_subdivision}")
    return probe_cells.filter(region.covers(min_deltas)).withColumn(
        "is_whole", is_whole
    )


def _match_individual_sites(
    probe_cells: DataFrame,
    sites: DataFrame,
    cell_keys: Sequence[str],
    region: SearchRegion,
    sum_columns: Sequence[str],
) -> DataFrame:
    deltas = [f"abs(probe_{axis} - {axis})" for axis in region.axes]
    return (
        _join_on_cell(probe_cells, sites, cell_keys)
        .filter(region.covers(deltas))
        .selectExpr(
            "probe_id",
            "site_id",
            f"{region.distance(deltas)} AS distance",
            *sum_columns,
        )
    )

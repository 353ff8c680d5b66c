"""An indexable skip list over text units, with vectorised construction and search.

Every unit is a node in the bottom lane (level), and each higher lane keeps about a quarter of the
nodes in the lane below. Each link stores two widths: the number of units and of code points it
skips. A search follows links while the cumulative unit width does not exceed the target rank,
summing code point widths to get that rank's offset. See Pugh, "A Skip List Cookbook" (1990).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from epitally.llm.arrays import mix

_NODES_PER_LINK = 4


class Lane(NamedTuple):
    """One skip list level: each node's outgoing link widths and its index in the lane below."""

    units: np.ndarray
    code_points: np.ndarray
    beneath: np.ndarray


@dataclass(frozen=True)
class SkipList:
    """A skip list with lanes ordered top to bottom. Every lane starts at the first unit."""

    lanes: tuple[Lane, ...]

    @classmethod
    def of(cls, unit_lengths: np.ndarray) -> SkipList:
        """Build a skip list over consecutive units from their lengths in code points."""
        # A trailing zero-length sentinel keeps searches from following the last link of any lane.
        n_nodes = len(unit_lengths) + 1
        lanes = [
            Lane(
                np.ones(n_nodes, np.int64),
                np.append(unit_lengths, 0),
                np.arange(n_nodes),
            )
        ]
        while (n_nodes := len(lanes[-1].units)) > _NODES_PER_LINK:
            # Promote nodes by hash rather than at random, so a retried task builds the same lanes.
            is_promoted = (
                mix(np.arange(n_nodes) + (len(lanes) << 48)) % _NODES_PER_LINK == 0
            )
            is_promoted[0] = True
            nodes = np.flatnonzero(is_promoted)
            units, code_points, _ = lanes[-1]
            lanes.append(
                Lane(
                    np.add.reduceat(units, nodes),
                    np.add.reduceat(code_points, nodes),
                    nodes,
                )
            )
        return cls(tuple(reversed(lanes)))

    def __len__(self) -> int:
        return len(self.lanes[-1].units) - 1

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Count the code points in the first ``rank`` units, searching for all ranks at once."""
        if np.any((ranks < 0) | (ranks > len(self))):
            raise IndexError(f"Ranks must lie between 0 and {len(self)}")
        node, units, code_points = np.zeros((3, len(ranks)), np.int64)
        for lane in self.lanes:
            active = np.flatnonzero(units + lane.units[node] <= ranks)
            while len(active):
                units[active] += lane.units[node[active]]
                code_points[active] += lane.code_points[node[active]]
                node[active] += 1
                active = active[
                    units[active] + lane.units[node[active]] <= ranks[active]
                ]
            node = lane.beneath[node]
        return code_points

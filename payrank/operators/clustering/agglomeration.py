"""Joining the clusters of one region by average linkage. Runs inside tasks.

A cluster is kept as a few *cells*, each with the number, mean and variance of its customers. The
mean distance between two cells is at least the distance d of their means, and at most the root of
d**2 plus both variances. That encloses every linkage without looking at any pair of customers.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from payrank.functions.geometry import squared_distances

MAX_CELLS = 32

# Only the variance across the line between two cells adds to their distance: about this share.
CROSS_SPREAD_FACTOR = 2 / 3

# The columns of a matrix of cells.
WEIGHT, VARIANCE, MEAN = 0, 1, slice(2, None)


class Merge(NamedTuple):
    """Two clusters by position, the size of their union, and their linkage with its bounds.

    `level` is the greatest height so far in the union, so no merge sorts before one it builds on.
    """

    left: int
    right: int
    customers: int
    least_height: float
    height: float
    greatest_height: float
    level: float


def estimate_linkage(one: np.ndarray, other: np.ndarray) -> list[float]:
    """The least possible, the estimated and the greatest possible linkage of two clusters."""
    squares = squared_distances(one[:, MEAN], other[:, MEAN])
    variances = one[:, VARIANCE, None] + other[:, VARIANCE]
    weights = np.outer(one[:, WEIGHT], other[:, WEIGHT])
    distances = np.sqrt(
        squares + np.multiply.outer([0, CROSS_SPREAD_FACTOR, 1], variances)
    )
    return ((distances * weights).sum(axis=(1, 2)) / weights.sum()).tolist()


def merge_cells(cells: np.ndarray) -> np.ndarray:
    """One cell for the customers of several."""
    shares = cells[:, WEIGHT] / cells[:, WEIGHT].sum()
    offsets = cells[:, MEAN] - cells[0, MEAN]
    shift = shares @ offsets
    variance = shares @ (cells[:, VARIANCE] + np.square(offsets - shift).sum(axis=1))
    return np.concatenate([[cells[:, WEIGHT].sum(), variance], cells[0, MEAN] + shift])


def compress_cells(cells: np.ndarray) -> np.ndarray:
    """At most `MAX_CELLS` cells, by pooling the pairs that add the least to the sum of squares."""
    while len(cells) > MAX_CELLS:
        inverse = 1 / cells[:, WEIGHT]
        everyone = np.arange(len(cells))
        costs = squared_distances(cells[:, MEAN], cells[:, MEAN]) / (
            inverse[:, None] + inverse
        )
        np.fill_diagonal(costs, np.inf)
        partners = costs.argmin(axis=1)
        cheapest = np.argsort(costs[everyone, partners], kind="stable")[
            : len(cells) - MAX_CELLS
        ]
        leads_pair = (partners[partners] == everyone) & (everyone < partners)
        firsts = cheapest[leads_pair[cheapest]]
        cells = cells.copy()
        cells[firsts] = [
            merge_cells(cells[[first, partners[first]]]) for first in firsts
        ]
        cells = np.delete(cells, partners[firsts], axis=0)
    return cells


class Agglomeration:
    """The clusters of a region. A union takes the earlier position, and the later is left empty."""

    def __init__(self, cells: list[np.ndarray], levels: list[float]) -> None:
        self.cells = cells
        self.levels = levels
        self.merges = []
        wholes = np.array(
            [own[0] if len(own) == 1 else merge_cells(own) for own in cells]
        )
        self.means = np.asfortranarray(wholes[:, MEAN])
        self.variances = wholes[:, VARIANCE].copy()

    def remaining(self) -> np.ndarray:
        """The positions that still hold a cluster."""
        return np.flatnonzero(np.isfinite(self.means[:, 0]))

    def join_mutual_nearest(self, clearance: Callable[[np.ndarray], float]) -> None:
        """Join clusters that are each other's nearest, as long as any provably are.

        Such a pair belongs to the dendrogram whatever is joined elsewhere (Bruynooghe, 1977).
        `clearance` says how far a mean is from all clusters outside. A chain of nearest neighbours
        that leads to a cluster whose nearest may be outside has to wait for another round.
        """
        waits = np.zeros(len(self.cells), bool)
        for start in range(len(self.cells)):
            chain = []
            while chain or not waits[start] and np.isfinite(self.means[start, 0]):
                chain = chain or [start]
                nearest, height = self._nearest(chain[-1])
                if (
                    nearest is None
                    or waits[nearest]
                    or height > clearance(self.means[chain[-1]])
                ):
                    waits[chain], chain = True, []
                elif nearest in chain:
                    self._join(*sorted((nearest, chain[-1])))
                    del chain[chain.index(nearest) :]
                else:
                    chain.append(nearest)

    def _nearest(self, cluster: int) -> tuple[int | None, float]:
        """Only the clusters that the bounds on whole clusters leave in the running are measured."""
        (squares,) = squared_distances(self.means[cluster, None], self.means)
        squares[cluster] = np.inf
        at_most = (squares + self.variances).min() + self.variances[cluster]
        if at_most == np.inf:
            return None, at_most
        rivals = np.flatnonzero(squares <= at_most).tolist()
        own = self.cells[cluster]
        theirs = np.concatenate([self.cells[rival] for rival in rivals])
        starts = np.cumsum([0, *(len(self.cells[rival]) for rival in rivals[:-1])])
        squares = squared_distances(own[:, MEAN], theirs[:, MEAN])
        squares += CROSS_SPREAD_FACTOR * (own[:, VARIANCE, None] + theirs[:, VARIANCE])
        totals = np.add.reduceat(
            own[:, WEIGHT] @ np.sqrt(squares) * theirs[:, WEIGHT], starts
        )
        heights = (
            totals / np.add.reduceat(theirs[:, WEIGHT], starts) / own[:, WEIGHT].sum()
        )
        return rivals[heights.argmin()], heights.min()

    def _join(self, left: int, right: int) -> None:
        heights = estimate_linkage(self.cells[left], self.cells[right])
        self.cells[left] = compress_cells(
            np.concatenate([self.cells[left], self.cells[right]])
        )
        self.levels[left] = max(heights[1], self.levels[left], self.levels[right])
        whole = merge_cells(self.cells[left])
        self.means[left], self.variances[left] = whole[MEAN], whole[VARIANCE]
        self.means[right] = np.inf
        self.merges.append(
            Merge(left, right, int(whole[WEIGHT]), *heights, self.levels[left])
        )

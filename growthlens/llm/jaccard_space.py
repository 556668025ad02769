"""Task-local Jaccard similarity self-join of one region, using pivot-based partitioning."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

NUM_PIVOTS = 16
# Split a region only if its partitions together contain at most this fraction of its pairs.
MAX_PAIR_FRACTION = 0.75

_MAX_LEAF_SIZE = 24
_MATRIX_COLUMNS = 4096
# Added to the window so that floating-point error can only include extra sets, never drop one.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Region:
    """Non-empty sets sorted by ``ids``. Two sets are linked if their similarity >= ``percent``."""

    ids: np.ndarray
    sets: np.ndarray
    percent: int

    @classmethod
    def of(cls, table: pa.Table, percent: int) -> "Region":
        """Build a region from a table with ``set_id`` and ``shingles`` columns."""
        ids = table["set_id"].to_numpy()
        sets = table["shingles"].to_numpy()
        return cls(ids, sets, percent).take(np.argsort(ids))

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, indexer: np.ndarray) -> "Region":
        """Return the subregion selected by an index array or a boolean mask."""
        return Region(self.ids[indexer], self.sets[indexer], self.percent)

    @property
    def window(self) -> float:
        """Twice the maximum Jaccard distance between linked sets."""
        return 2 * (100 - self.percent) / 100 + _TOLERANCE

    def compare(self, other: "Region") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise Jaccard distance and adjacency matrices against another region."""
        all_sets = [*self.sets] if other is self else [*self.sets, *other.sets]
        sizes = np.array([len(shingles) for shingles in all_sets])
        left = slice(len(self))
        right = slice(len(all_sets) - len(other), None)
        intersection = np.zeros((len(self), len(other)), np.int64)
        for incidence in _iter_incidence_blocks(np.concatenate(all_sets), sizes):
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        if other is self:
            np.fill_diagonal(intersection, sizes)
        union = sizes[left, None] + sizes[right] - intersection
        return 1 - intersection / union, 100 * intersection >= self.percent * union


def _iter_incidence_blocks(
    shingles: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-shingle incidence matrix, for shared shingles only."""
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, _MATRIX_COLUMNS):
        block = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        yield incidence


def select_pivots(distances: np.ndarray, window: float) -> list[int]:
    """Greedily select pivot indices more than ``window`` apart, given pairwise distances."""
    pivots: list[int] = []
    for candidate, row in enumerate(distances):
        if np.all(row[pivots] > window):
            pivots.append(candidate)
    return pivots


def assign_voronoi_partitions(distances: np.ndarray, window: float) -> np.ndarray:
    """Return a set-by-partition membership mask, given each set's distances to the pivots.

    Each set is assigned to its nearest pivot. If x is nearest to p and is linked to y, which is
    nearest to q, then by the triangle inequality y is at most ``window`` further from p than from
    q. Replicating each set to the earlier pivots within that window therefore co-locates every
    linked pair.
    """
    in_window = distances <= distances.min(axis=1, keepdims=True) + window
    return in_window & (
        np.arange(distances.shape[1]) <= distances.argmin(axis=1, keepdims=True)
    )


def iter_region_links(
    region: Region,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Self-join a region by partitioning it recursively.

    Yields the ids, distance matrix and adjacency matrix of each leaf partition, in which all pairs
    are compared.
    """
    if len(region) > _MAX_LEAF_SIZE:
        sample = region.take(np.linspace(0, len(region) - 1, NUM_PIVOTS).astype(int))
        pivots = sample.take(
            np.array(select_pivots(sample.compare(sample)[0], region.window))
        )
        if len(pivots) > 1:
            membership = assign_voronoi_partitions(
                region.compare(pivots)[0], region.window
            )
            if np.sum(membership.mean(axis=0) ** 2) <= MAX_PAIR_FRACTION:
                for partition_mask in membership.T:
                    yield from iter_region_links(region.take(partition_mask))
                return
    if len(region) > 1:
        yield region.ids, *region.compare(region)


def build_spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's parent and root in a BFS spanning forest of a symmetric adjacency matrix.

    A root is the first set in its connected component, and is its own parent.
    """
    parents = np.arange(len(adjacency))
    roots = np.arange(len(adjacency))
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        frontier = unvisited.argmax(keepdims=True)
        while len(frontier):
            unvisited[frontier] = False
            neighbors = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parents[neighbors] = frontier[
                adjacency[np.ix_(frontier, neighbors)].argmax(axis=0)
            ]
            roots[neighbors] = roots[frontier[0]]
            frontier = neighbors
    return parents, roots

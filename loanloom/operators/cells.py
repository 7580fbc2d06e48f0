"""Partition feature space into cells of roughly equal point count for a nearest-neighbour join."""

from dataclasses import dataclass

import numpy as np

# Number of principal axes to split on. Dropping the other axes can only underestimate a distance.
MAX_AXES = 16

# Points are jittered by up to this fraction of their norm, so that duplicate points can be split.
_JITTER = 1e-9
# Search radii are padded by this tolerance to account for jitter and rounding error.
_BOUNDARY_TOLERANCE = 10 * _JITTER
# A batch of points is split in half once its traversal exceeds this many (point, node) pairs.
_NODES_AT_ONCE = 2**18


@dataclass(frozen=True)
class CellTree:
    """A complete k-d tree (Bentley, 1975). Node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    basis: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, jitter: np.ndarray, depth: int) -> "CellTree":
        """Fit ``depth`` levels of median splits, each on the axis with the widest interdecile range."""
        clipped = np.clip(sample, *np.quantile(sample, [0.02, 0.98], axis=0))
        clipped = clipped / max(np.abs(clipped).max(), np.finfo(float).tiny)
        clipped -= clipped.mean(axis=0)
        basis = np.linalg.eigh(clipped.T @ clipped).eigenvectors[:, -MAX_AXES:]
        return cls.along(basis, sample, jitter, depth)

    @classmethod
    def along(
        cls, basis: np.ndarray, sample: np.ndarray, jitter: np.ndarray, depth: int
    ) -> "CellTree":
        """Fit a tree as in ``fit``, reusing the ``basis`` of another tree."""
        tree = cls(
            basis, np.zeros(2**depth - 1, dtype=np.uint8), np.zeros(2**depth - 1)
        )
        points_by_node = {0: tree._positions(sample, jitter)}
        for node in range(len(tree.cuts)):
            points = points_by_node.pop(node)
            if len(points):
                p10, median, p90 = np.quantile(points, [0.1, 0.5, 0.9], axis=0)
                tree.axes[node] = np.argmax(p90 - p10)
                tree.cuts[node] = median[tree.axes[node]]
            is_right = points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node + 1], points_by_node[2 * node + 2] = (
                points[~is_right],
                points[is_right],
            )
        return tree

    def grafted(self, axes: np.ndarray, cuts: np.ndarray) -> "CellTree":
        """Return a deeper tree where row ``i`` of ``axes`` and ``cuts`` defines the subtree of cell ``i``."""
        levels = [
            slice(2**level - 1, 2 ** (level + 1) - 1)
            for level in range(cuts.shape[1].bit_length())
        ]
        return CellTree(
            self.basis,
            np.concatenate([self.axes, *(axes[:, level].ravel() for level in levels)]),
            np.concatenate([self.cuts, *(cuts[:, level].ravel() for level in levels)]),
        )

    @property
    def cell_count(self) -> int:
        return len(self.cuts) + 1

    def cell_of(self, points: np.ndarray, jitter: np.ndarray) -> np.ndarray:
        """Return each point's cell index. ``jitter`` holds one fixed random number from 0 to 1 per point."""
        positions = self._positions(points, jitter)
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        for _ in range(len(self.cuts).bit_length()):
            nodes = (
                2 * nodes + 1 + (positions[rows, self.axes[nodes]] > self.cuts[nodes])
            )
        return nodes - len(self.cuts)

    def cells_within(
        self, points: np.ndarray, radii: np.ndarray, max_cells: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row index, cell index) pairs for the cells that may intersect each point's radius.

        If ``max_cells`` is set, only that many nearest branches per point are kept at each level.
        """
        squared_radii = (
            radii + _BOUNDARY_TOLERANCE * (1 + radii + np.linalg.norm(points, axis=1))
        ) ** 2
        positions = points @ self.basis
        # For each (row, node) pair, track the per-axis distance from the point to the node's bounds.
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=int)
        gaps = np.zeros_like(positions)
        for _ in range(len(self.cuts).bit_length()):
            if len(rows) > _NODES_AT_ONCE and (half := len(points) // 2):
                first = self.cells_within(points[:half], radii[:half], max_cells)
                second = self.cells_within(points[half:], radii[half:], max_cells)
                return np.append(first[0], second[0] + half), np.append(
                    first[1], second[1]
                )
            offsets = positions[rows, self.axes[nodes]] - self.cuts[nodes]
            split_index = np.arange(2 * len(rows)), np.tile(self.axes[nodes], 2)
            rows = np.tile(rows, 2)
            nodes = np.append(2 * nodes + 1, 2 * nodes + 2)
            gaps = np.vstack([gaps, gaps])
            gaps[split_index] = np.maximum(
                gaps[split_index], np.append(offsets, -offsets)
            )

            squared_distances = np.square(gaps).sum(axis=1)
            selected = np.flatnonzero(~(squared_distances > squared_radii[rows]))
            if max_cells is not None:
                selected = selected[
                    np.lexsort((squared_distances[selected], rows[selected]))
                ]
                selected = selected[
                    np.arange(len(selected))
                    - np.searchsorted(rows[selected], rows[selected])
                    < max_cells
                ]
            rows = rows[selected]
            nodes = nodes[selected]
            gaps = gaps[selected]
        return rows, nodes - len(self.cuts)

    def _positions(self, points: np.ndarray, jitter: np.ndarray) -> np.ndarray:
        shifts = _JITTER * jitter * (1 + np.linalg.norm(points, axis=1))
        return points @ self.basis + shifts[:, None]

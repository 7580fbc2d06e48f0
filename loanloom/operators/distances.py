"""Distances over mixed numeric and categorical features, computed within one cell of the neighbour join."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.operators.vectors import to_matrix

# Maximum number of distance estimates per chunk, which bounds memory use per task.
_MAX_ESTIMATES_PER_CHUNK = 2**21
# Conservative bound on the relative rounding error of a distance estimate.
_ROUNDING_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Points:
    """A batch of points with numeric and categorical features.

    Squared distance is the squared Euclidean distance over ``numbers``, plus ``penalty`` for each
    mismatched category.
    """

    ids: np.ndarray
    numbers: np.ndarray
    categories: np.ndarray
    penalty: float

    @classmethod
    def from_arrow(cls, table: pa.Table, penalty: float) -> "Points":
        values = pc.list_flatten(table["categories"]).combine_chunks()
        encoded = values.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        categories = codes.reshape(len(table), len(codes) // len(table))
        numbers = np.asfortranarray(to_matrix(table["continuous"]))
        return cls(table["id"].to_numpy(), numbers, categories, penalty)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return exact distances between rows, summed in feature order so that all tasks agree on ties."""
        squared_distances = sum(
            np.square(column[left] - column[right]) for column in self.numbers.T
        )
        return np.sqrt(squared_distances + self.penalty * self._differing(left, right))

    def closest(
        self, queries: np.ndarray, candidates: np.ndarray, radii: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to ``k`` nearest candidate rows within each query row's radius, excluding self-matches.

        Returns query rows, neighbour rows and distances, ordered by query, distance and neighbour id.
        """
        chunks = [
            self._closest(queries[chunk], candidates, lower_bounds, radii[chunk], k)
            for chunk, lower_bounds in self._squared_floors(queries, candidates)
        ]
        return tuple(np.concatenate(parts) for parts in zip(*chunks))

    def _closest(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        lower_bounds: np.ndarray,
        radii: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(candidates) > k:
            # Any k + 1 candidates include k besides the query, so the farthest bounds the search radius.
            shortlist = candidates[np.argpartition(lower_bounds, k, axis=1)[:, : k + 1]]
            radii = np.minimum(
                radii, self.distances(queries[:, None], shortlist).max(axis=1)
            )
        rows, columns = np.nonzero(~(lower_bounds > np.square(radii)[:, None]))
        left, right = queries[rows], candidates[columns]
        distances = self.distances(left, right)

        valid = np.flatnonzero(
            (self.ids[left] != self.ids[right]) & (distances <= radii[rows])
        )
        order = valid[
            np.lexsort((self.ids[right[valid]], distances[valid], left[valid]))
        ]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(left[order], left[order]) < k
        ]
        return left[top_k], right[top_k], distances[top_k]

    def _squared_floors(
        self, queries: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield lower bounds on the squared distances, using one matrix product per chunk of queries."""
        centre = np.median(self.numbers[candidates], axis=0)
        right = self.numbers[candidates] - centre
        right_squared_norms = (1 - _ROUNDING_TOLERANCE) * np.square(right).sum(axis=1)
        chunk_size = max(1, _MAX_ESTIMATES_PER_CHUNK // len(candidates))
        for start in range(0, len(queries), chunk_size):
            chunk = slice(start, start + chunk_size)
            left = self.numbers[queries[chunk]] - centre
            lower_bounds = (-2 * left) @ right.T
            lower_bounds += (1 - _ROUNDING_TOLERANCE) * np.square(left).sum(axis=1)[
                :, None
            ]
            lower_bounds += right_squared_norms
            lower_bounds += (
                (1 - _ROUNDING_TOLERANCE)
                * self.penalty
                * self._differing(queries[chunk, None], candidates)
            )
            yield chunk, lower_bounds

    def _differing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shape = np.broadcast_shapes(left.shape, right.shape)
        mismatch_counts = np.zeros(shape, np.min_scalar_type(self.categories.shape[1]))
        for column in self.categories.T:
            mismatch_counts += (column[left] != column[right]).view(np.uint8)
        return mismatch_counts

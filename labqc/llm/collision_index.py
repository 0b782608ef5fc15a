"""A collision-counting LSH index for maximum inner product search over one shard of vectors.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Each random projection is
stored as a sorted array. A vector collides with a query in a projection if it lies in a window
centred on the query. Instead of rehashing for a larger radius, a search widens the windows and
counts only the new collisions. An extra coordinate maps the vectors onto the unit sphere, where a
larger inner product corresponds to a smaller distance.
"""

import math
from dataclasses import dataclass, field
from functools import reduce

import numpy as np

# Initial search radius and its growth factor. Points on the unit sphere are at most 2 apart.
INITIAL_RADIUS = 0.2
RADIUS_GROWTH = 1.5
# Sized so that a batch of double-precision vectors fits in the CPU cache.
VERIFY_BATCH_SIZE = 256

_UNREACHABLE_COUNT = np.int16(2**15 - 1)

Windows = list[list[int]]


def collision_threshold(num_projections: int, recall: float) -> int:
    """Return the highest collision threshold that meets ``recall`` for vectors within the radius."""
    # A window extends one radius on each side: one standard deviation of a projected difference.
    collision_prob = math.erf(1 / math.sqrt(2))
    binomial_pmf = reduce(
        np.convolve, [[1 - collision_prob, collision_prob]] * num_projections
    )
    return int(np.count_nonzero(np.cumsum(binomial_pmf)[:-1] <= 1 - recall))


@dataclass
class TopKSearch:
    """A query and its current top ``count`` results, ordered by descending score, then by id."""

    query_id: int
    query: np.ndarray
    count: int
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0))

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top-k results."""
        ids = np.concatenate([self.ids, ids])
        scores = np.concatenate([self.scores, scores])
        if len(ids) > self.count:
            keep_mask = ~(scores < np.partition(scores, -self.count)[-self.count])
            ids, scores = ids[keep_mask], scores[keep_mask]
        top_indices = np.lexsort((ids, -scores))[: self.count]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class CollisionIndex:
    """A searchable view over the flat arrays built by ``arrays``."""

    @staticmethod
    def arrays(
        ids: np.ndarray, vectors: np.ndarray, num_projections: int
    ) -> dict[str, np.ndarray]:
        """Build the index arrays by projecting and sorting ``vectors``, which must be non-zero."""
        norms = np.hypot.reduce(vectors, axis=1, dtype=np.float64, initial=0.0)
        scale = norms.max()
        augmented = np.column_stack(
            [vectors / scale, np.sqrt(1 - (norms / scale) ** 2)]
        )
        directions = np.random.default_rng(0).standard_normal(
            (num_projections, augmented.shape[1])
        )
        projected = np.einsum("pd,nd->pn", directions, augmented)
        order = np.argsort(projected, axis=1)
        # Shift projections into disjoint ranges and concatenate, so one searchsorted covers all.
        projection_bound = np.linalg.norm(directions, axis=1).max() + 1
        origins = 3 * projection_bound * np.arange(num_projections)
        return {
            "ids": ids,
            "vectors": vectors.ravel(),
            "lines": directions[:, :-1].ravel(),
            "origins": origins,
            "extent": np.array([scale, projection_bound]),
            "sorted": (
                np.take_along_axis(projected, order, 1) + origins[:, None]
            ).ravel(),
            "rows": order.ravel().astype(np.min_scalar_type(len(ids))),
        }

    def __init__(self, arrays: dict[str, np.ndarray]):
        self._ids = arrays["ids"]
        self._sorted = arrays["sorted"]
        self._rows = arrays["rows"]
        self._origins = arrays["origins"][:, None]
        self._vectors = arrays["vectors"].reshape(len(self._ids), -1)
        self._lines = arrays["lines"].reshape(len(self._origins), -1)
        self._scale, self._reach = arrays["extent"].tolist()

    def extend(self, search: TopKSearch, threshold: int) -> int:
        """Update ``search`` with vectors that reach ``threshold`` collisions; return their count.

        The windows widen until they cover the current k-th result, at which point any better vector
        has been found with the target probability. Results from other shards keep them narrow.
        """
        norm = math.hypot(*search.query.tolist())
        centres = (self._lines @ (search.query / norm))[:, None]
        # Collisions each vector still needs. A sentinel excludes verified vectors and the query.
        remaining = np.where(
            self._ids == search.query_id, _UNREACHABLE_COUNT, np.int16(threshold)
        )
        radius = 0.0
        windows = self._windows(centres, 0)
        num_verified = 0
        while radius < 2 * self._reach:
            if len(search.ids) < search.count:
                radius = max(INITIAL_RADIUS, radius * RADIUS_GROWTH)
            elif (target_radius := self._distance(search.scores[-1] / norm)) > radius:
                radius = (
                    min(radius * RADIUS_GROWTH, target_radius)
                    if radius
                    else target_radius
                )
            else:
                break
            previous_windows = windows
            windows = self._windows(centres, radius)
            remaining -= self._collisions_between(previous_windows, windows).astype(
                np.int16
            )
            (candidates,) = (remaining <= 0).nonzero()
            remaining[candidates] = _UNREACHABLE_COUNT
            search.offer(
                self._ids[candidates], self._inner_products(candidates, search.query)
            )
            num_verified += len(candidates)
        return num_verified

    def _distance(self, inner_product: float) -> float:
        """Convert an inner product with a unit query to a distance, padded to include ties."""
        return math.sqrt(2 - 2 * min(1, max(-1, inner_product / self._scale))) + 1e-6

    def _windows(self, centres: np.ndarray, radius: float) -> Windows:
        """Return the bounds of the window around each centre as indices into the sorted arrays."""
        bounds = (centres + (-radius, radius)).clip(-self._reach, self._reach)
        return self._sorted.searchsorted(bounds + self._origins).tolist()

    def _collisions_between(self, inner: Windows, outer: Windows) -> np.ndarray:
        new_rows = []
        for (old_start, old_end), (start, end) in zip(inner, outer, strict=True):
            new_rows += self._rows[start:old_start], self._rows[old_end:end]
        return np.bincount(np.concatenate(new_rows), minlength=len(self._ids))

    def _inner_products(self, row_indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        products = np.empty(len(row_indices))
        for start in range(0, len(row_indices), VERIFY_BATCH_SIZE):
            batch_slice = slice(start, start + VERIFY_BATCH_SIZE)
            vectors = self._vectors.take(row_indices[batch_slice], axis=0).astype(
                np.float64
            )
            # Unlike matmul, einsum gives identical vectors identical scores at any row position.
            products[batch_slice] = np.einsum("nd,d->n", vectors, query)
        return products

"""A hierarchical index for Hamming search over 64-bit fingerprints in Gray-code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries
Over MapReduce" (2015). Neighbours in Gray order share many bits. A parent node stores the bits
common to all fingerprints below it, and its children store only the remaining bits. A search
accumulates the Hamming distance as it descends, and prunes a subtree once that exceeds the limit.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from labqc.llm.batches import concatenate_ranges, find_run_offsets

FANOUT = 4
VISITS_PER_STEP = 64 * 1024


@dataclass
class _Level:
    """The nodes at one tree level. Each node's ``mask`` selects the ``pattern`` bits it stores."""

    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    child_bounds: np.ndarray | None = None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each code in the reflected binary Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """One tree for each bucket of fingerprints, all built and searched together."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(fingerprints), buckets))
        self._leaves, buckets = fingerprints[self._order], buckets[self._order]
        sizes = np.diff(find_run_offsets(buckets))
        self._roots = np.repeat(np.arange(len(sizes)), sizes)

        full_mask = np.full(len(buckets), ~np.uint64(0))
        self._levels = [_Level(full_mask, self._leaves, np.arange(len(buckets)))]
        while sizes.max(initial=0) > 1:
            positions = concatenate_ranges(np.zeros_like(sizes), sizes)
            self._levels.append(
                _build_parent_level(
                    self._levels[-1], np.flatnonzero(positions % FANOUT == 0)
                )
            )
            sizes = -(-sizes // FANOUT)

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-bucket pair within ``max_distance`` bits once, as input index arrays."""
        queries = np.arange(len(self._leaves))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                self._roots,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > VISITS_PER_STEP:
                stack.append((height, *(part[VISITS_PER_STEP:] for part in visits)))
            queries, nodes, distances = (part[:VISITS_PER_STEP] for part in visits)

            level = self._levels[height]
            differing_bits = (
                self._leaves[queries] ^ level.pattern[nodes]
            ) & level.mask[nodes]
            distances = distances + np.bitwise_count(differing_bits)
            is_candidate = (distances <= max_distance) & (
                level.last_leaf[nodes] > queries
            )
            queries = queries[is_candidate]
            nodes = nodes[is_candidate]
            distances = distances[is_candidate]
            if height == 0:
                yield self._order[queries], self._order[nodes]
            else:
                child_starts = level.child_bounds[nodes]
                child_counts = level.child_bounds[nodes + 1] - child_starts
                queries = queries.repeat(child_counts)
                distances = distances.repeat(child_counts)
                stack.append(
                    (
                        height - 1,
                        queries,
                        concatenate_ranges(child_starts, child_counts),
                        distances,
                    )
                )


def _build_parent_level(children: _Level, starts: np.ndarray) -> _Level:
    """Build a parent for each group of children and move their common bits up into it."""
    common_ones = np.bitwise_and.reduceat(children.pattern, starts)
    common_zeros = np.bitwise_and.reduceat(~children.pattern, starts)
    common_mask = np.bitwise_and.reduceat(children.mask, starts) & (
        common_ones | common_zeros
    )
    bounds = np.append(starts, len(children.mask))
    children.mask &= ~common_mask.repeat(np.diff(bounds))
    return _Level(common_mask, common_ones, children.last_leaf[bounds[1:] - 1], bounds)

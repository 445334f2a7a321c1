"""An R-tree over the count vectors of a block of sets (Zhang et al., ICDE 2017).

Each set's tokens are hashed into buckets, and the set is represented by its token count per bucket.
The sum of the element-wise minimum of two vectors is an upper bound on the sets' overlap. Using the
upper corner of a node's bounding box, the same sum bounds the overlap with every set in its subtree.
"""

from collections.abc import Sequence

import numpy as np

_FAN_OUT = 8


def _order_by_locality(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray, percent: int
) -> np.ndarray:
    """Order indices so nearby points share nodes, splitting by set size, then by the most varied dimension."""
    if len(indices) <= _FAN_OUT:
        return indices
    sort_key = sizes[indices]
    if 100 * sort_key.min() >= percent * sort_key.max():
        vectors = points[indices]
        sort_key = vectors[
            :, (vectors != vectors[len(vectors) // 2]).sum(axis=0).argmax()
        ]
    splits = np.split(
        indices[np.argsort(sort_key, kind="stable")],
        [1 << (len(indices) - 1).bit_length() - 1],
    )
    return np.concatenate(
        [_order_by_locality(points, sizes, split, percent) for split in splits]
    )


class CountTree:
    """Finds sets with a Jaccard similarity of at least `percent`. Sets must be sorted, non-empty arrays."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(tokens) for tokens in sets])
        # About one token per bucket keeps the bound tight and the vectors no larger than the sets.
        n_buckets = 1 << int(self.sizes.mean()).bit_length()
        flat_indices = np.repeat(np.arange(len(sets)) * n_buckets, self.sizes) + (
            np.concatenate(sets) & n_buckets - 1
        )
        counts = np.bincount(flat_indices, minlength=len(sets) * n_buckets)
        self.points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            len(sets), n_buckets
        )

        self.leaves = _order_by_locality(
            self.points, self.sizes, np.arange(len(sets)), percent
        )
        max_counts = self.points[self.leaves]
        min_sizes = self.sizes[self.leaves]
        self.levels = []
        while len(max_counts) > _FAN_OUT:
            starts = np.arange(0, len(max_counts), _FAN_OUT)
            max_counts = np.maximum.reduceat(max_counts, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self.levels.append((max_counts, min_sizes))

    def _suffices(
        self, overlap: np.ndarray, size: int, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def _may_link(
        self, probe: int, max_counts: np.ndarray, min_sizes: np.ndarray
    ) -> np.ndarray:
        max_overlap = np.minimum(max_counts, self.points[probe]).sum(
            axis=1, dtype=np.int64
        )
        return self._suffices(
            max_overlap, self.sizes[probe], np.maximum(min_sizes, max_overlap)
        )

    def candidates(self, probe: int, search_mask: np.ndarray) -> np.ndarray:
        """Return the indices of sets in `search_mask` that may match `probe`, pruning by the overlap bound."""
        leaves = np.flatnonzero(search_mask[self.leaves])
        for height, (max_counts, min_sizes) in reversed(
            list(enumerate(self.levels, 1))
        ):
            if len(leaves) <= _FAN_OUT:
                break
            ancestors = leaves // _FAN_OUT**height
            is_active = np.zeros(len(max_counts), bool)
            is_active[ancestors] = True
            nodes = np.flatnonzero(is_active)
            is_active[nodes] = self._may_link(
                probe, max_counts[nodes], min_sizes[nodes]
            )
            leaves = leaves[is_active[ancestors]]
        set_indices = self.leaves[leaves]
        return set_indices[
            self._may_link(probe, self.points[set_indices], self.sizes[set_indices])
        ]

    def is_linked(self, first: int, second: int) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        merged = np.sort(
            np.concatenate([self.sets[first], self.sets[second]]), kind="stable"
        )
        overlap = np.count_nonzero(merged[1:] == merged[:-1])
        return self._suffices(overlap, len(self.sets[first]), len(self.sets[second]))

    def roots(self) -> np.ndarray:
        """Return the lowest index in each set's connected component.

        Visited sets are excluded from later searches, so a large cluster of near-duplicates takes linear time.
        """
        roots = np.arange(len(self.sets))
        unvisited = np.ones(len(self.sets), bool)
        for seed in range(len(self.sets)):
            stack = [seed] if unvisited[seed] else []
            unvisited[seed] = False
            while stack and unvisited.any():
                probe = stack.pop()
                candidates = self.candidates(probe, unvisited)
                matches = [
                    candidate
                    for candidate in candidates
                    if self.is_linked(probe, candidate)
                ]
                roots[matches], unvisited[matches] = seed, False
                stack += matches
        return roots

"""Jaccard similarity self-join over a bounded collection of sets, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The upper
corner of a bounding box gives the same bound for every set inside, so entire boxes can be pruned
(Zhang et al., "A transformation-based framework for KNN set similarity search").
"""

from collections.abc import Iterator, Sequence

import numpy as np

FANOUT = 16
# The bound is nearly tight at one token per bucket, and still useful at twenty.
MIN_GROUPS = 32
MAX_GROUPS = 2048


class CountTree:
    """A packed R-tree over the count vectors of non-empty sets of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(tokens) for tokens in sets])
        num_buckets = int(np.clip(self.sizes.mean(), MIN_GROUPS, MAX_GROUPS))
        flat_indices = (
            np.repeat(np.arange(len(sets)) * num_buckets, self.sizes)
            + np.concatenate(sets) % num_buckets
        )
        counts = np.bincount(flat_indices, minlength=len(sets) * num_buckets).reshape(
            len(sets), num_buckets
        )
        self.points = counts.astype(np.min_scalar_type(counts.max()))
        self.order = self._pack(np.arange(len(sets)))

        # Each level, from the root's children to the points, holds upper corners and minimum set
        # sizes. The children of node `b` start at index `b * FANOUT` in the next level.
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[0][1]) > FANOUT:
            corners, sizes = self.levels[0]
            child_offsets = np.arange(0, len(sizes), FANOUT)
            parent_level = np.maximum.reduceat(
                corners, child_offsets
            ), np.minimum.reduceat(sizes, child_offsets)
            self.levels.insert(0, parent_level)

    def candidates(
        self, query_idx: int, threshold_percent: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return indices of `eligible` sets that may meet the similarity threshold, best first."""
        query_point = self.points[query_idx]
        query_size = self.sizes[query_idx]
        nodes = np.zeros(1, np.int64)
        for depth, (corners, min_sizes) in enumerate(self.levels, start=1):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            if depth == len(self.levels):
                nodes = nodes[eligible[self.order[nodes]]]
            max_overlap = np.minimum(corners[nodes], query_point).sum(
                axis=1, dtype=np.int64
            )
            margin = 100 * max_overlap - threshold_percent * (
                query_size + np.maximum(min_sizes[nodes] - max_overlap, 0)
            )
            nodes = nodes[margin >= 0]
            margin = margin[margin >= 0]
        return self.order[nodes[np.argsort(-margin, kind="stable")]]

    def _pack(self, indices: np.ndarray) -> np.ndarray:
        """Order points so neighbors share a node, splitting on the highest-variance axis."""
        if len(indices) <= FANOUT:
            return indices
        coords = np.column_stack([self.points[indices], self.sizes[indices]]).astype(
            np.float32
        )
        indices = indices[
            np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")
        ]
        split_idx = 1 << (len(indices) - 1).bit_length() - 1
        return np.concatenate(
            [self._pack(indices[:split_idx]), self._pack(indices[split_idx:])]
        )


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    component_ids: np.ndarray,
    is_right_side: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield verified pairs that produce the same connected components as all similar pairs.

    Sets must be sorted arrays. Sets with equal `component_ids` are already connected and are not
    compared. If `is_right_side` marks any sets, only pairs across the two join sides are compared.
    """
    tree = CountTree(sets)
    component_ids = component_ids.copy()
    remaining = is_right_side.copy() if is_right_side.any() else ~is_right_side
    for query_idx in np.flatnonzero(~is_right_side):
        remaining[query_idx] = False
        eligible = remaining & (component_ids != component_ids[query_idx])
        if not eligible.any():
            continue
        for candidate_idx in tree.candidates(query_idx, threshold_percent, eligible):
            if component_ids[candidate_idx] != component_ids[
                query_idx
            ] and _overlap_if_similar(
                sets[query_idx], sets[candidate_idx], threshold_percent
            ):
                component_ids[component_ids == component_ids[candidate_idx]] = (
                    component_ids[query_idx]
                )
                yield query_idx, candidate_idx


def find_all_edges(
    sets: Sequence[np.ndarray], is_right_side: np.ndarray, threshold_percent: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each similar pair and its overlap size. With two join sides, pairs must span both."""
    tree = CountTree(sets)
    remaining = is_right_side.copy() if is_right_side.any() else ~is_right_side
    for query_idx in np.flatnonzero(~is_right_side):
        remaining[query_idx] = False
        for candidate_idx in tree.candidates(query_idx, threshold_percent, remaining):
            if overlap := _overlap_if_similar(
                sets[query_idx], sets[candidate_idx], threshold_percent
            ):
                yield query_idx, candidate_idx, overlap


def _overlap_if_similar(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> int:
    """Return the intersection size if the Jaccard similarity meets the threshold, otherwise 0."""
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return (
        overlap
        if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        else 0
    )

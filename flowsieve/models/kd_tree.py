"""An array-backed k-d tree (Bentley, 1975) with vectorised batch queries."""

from typing import NamedTuple

import numpy as np

LEAF_SIZE = 32

_QUERY_BATCH_SIZE = 1024


class KdTree(NamedTuple):
    """A complete binary tree rooted at node 1. Values <= node n's split value go to node 2n."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Build a tree by median splits, cycling through axes and skipping any with many ties."""
        depth = max(0, min_leaves - 1).bit_length()
        num_dims = points.shape[1]
        tree = cls(np.zeros(2**depth, int), np.zeros(2**depth))
        node = np.ones(len(points), int)
        for level in range(depth):
            nodes, inverse, sizes = np.unique(
                node, return_inverse=True, return_counts=True
            )
            median_idx = sizes.cumsum() - sizes // 2 - 1
            best_balance = np.full(len(nodes), -1)
            for axis in (level + np.arange(num_dims)) % num_dims:
                values = points[:, axis]
                medians = values[np.lexsort((values, node))[median_idx]]
                balance = np.minimum(
                    np.bincount(inverse, values > medians[inverse]), sizes // 3
                )
                is_better = balance > best_balance
                best_balance = np.maximum(balance, best_balance)
                tree.axes[nodes[is_better]], tree.cuts[nodes[is_better]] = (
                    axis,
                    medians[is_better],
                )
                if (best_balance == sizes // 3).all():
                    break
            node = tree._descend(points, node)
        return tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        node = np.ones(len(points), int)
        for _ in range(len(self.cuts).bit_length() - 1):
            node = self._descend(points, node)
        return node - len(self.cuts)

    def _descend(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        return 2 * node + (
            points[np.arange(len(points)), self.axes[node]] > self.cuts[node]
        )


class BoundingBoxes:
    """The axis-aligned bounding box of the points in each node's subtree."""

    def __init__(self, tree: KdTree, points: np.ndarray) -> None:
        self.leaves = len(tree.cuts)
        self.lows = np.full((2 * self.leaves, points.shape[1]), np.inf)
        self.highs = -self.lows
        node = tree.leaves_of(points) + self.leaves
        for bounds, reducer in ((self.lows, np.minimum), (self.highs, np.maximum)):
            reducer.at(bounds, node, points)
            for level_size in 2 ** np.arange(self.leaves.bit_length() - 1)[::-1]:
                children = bounds[2 * level_size : 4 * level_size]
                bounds[level_size : 2 * level_size] = reducer(
                    children[0::2], children[1::2]
                )

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, leaf) index pairs where the leaf's box is within the query radius."""
        query_idx = np.arange(len(queries))
        node = np.ones(len(queries), int)
        for _ in range(self.leaves.bit_length() - 1):
            query_idx = query_idx.repeat(2)
            node = (2 * node[:, None] + [0, 1]).ravel()
            diffs = np.maximum(
                self.lows[node] - queries[query_idx],
                queries[query_idx] - self.highs[node],
            )
            in_radius = _euclidean_norms(diffs.clip(0)) <= radii[query_idx]
            query_idx = query_idx[in_radius]
            node = node[in_radius]
        return query_idx, node - self.leaves


def find_nearest_neighbours(
    points: np.ndarray, queries: np.ndarray, k: int, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find the `k` nearest `points` within each query's radius, breaking ties by lowest index.

    Returns the query indices, neighbour indices and distances.
    """
    tree = KdTree.grow(points, len(points) // LEAF_SIZE)
    boxes = BoundingBoxes(tree, points)
    point_leaves = tree.leaves_of(points)
    leaf_order = np.argsort(point_leaves)
    sizes = np.bincount(point_leaves, minlength=boxes.leaves)
    leaf_ends = sizes.cumsum()
    probe_offsets = np.arange(max(LEAF_SIZE, k))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        batch_radii = radii[start : start + _QUERY_BATCH_SIZE]
        if len(points) >= len(probe_offsets):
            probes = points[
                leaf_order[leaf_ends[tree.leaves_of(batch), None] - 1 - probe_offsets]
            ]
            batch_radii = np.minimum(
                batch_radii,
                np.sort(_euclidean_norms(probes - batch[:, None]))[:, k - 1],
            )
        query_idx, leaves = boxes.within(batch, batch_radii)
        offsets = np.repeat(leaf_ends[leaves] - sizes[leaves].cumsum(), sizes[leaves])
        query_idx = query_idx.repeat(sizes[leaves])
        point_idx = leaf_order[np.arange(len(offsets)) + offsets]
        distances = _euclidean_norms(points[point_idx] - batch[query_idx])
        order = np.flatnonzero(distances <= batch_radii[query_idx])
        order = order[
            np.lexsort((point_idx[order], distances[order], query_idx[order]))
        ]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        results.append((query_idx[top_k] + start, point_idx[top_k], distances[top_k]))
    return tuple(map(np.concatenate, zip(*results)))


def _euclidean_norms(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.sqrt(sum(np.moveaxis(vectors * vectors, -1, 0)))

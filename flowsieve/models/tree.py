"""An isolation tree stored as NumPy arrays, built and traversed level by level within a task.

Follows Liu, Ting and Zhou, "Isolation Forest" (2008). The root is node 1. Node n has the left child
2n, for values at or below its threshold, and the right child 2n + 1.
"""

from typing import NamedTuple

import numpy as np

LEAF = -1
EULER_GAMMA = 0.5772156649


class Tree(NamedTuple):
    """Node arrays sorted by `node_no`. `feature` is a row index into the point matrix, or LEAF."""

    node_no: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    n_samples: np.ndarray


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at flat indices, which must be valid; skipping the check halves the cost."""
    return values.take(indices, mode="wrap")


def expected_depth(num_samples: np.ndarray | int) -> np.ndarray:
    """Return the average number of further splits needed to isolate one of `num_samples` rows."""
    n = np.maximum(num_samples, 3).astype(float)
    path_length = 2 * (np.log(n - 1) + EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(num_samples <= 1, 0.0, np.where(num_samples == 2, 1.0, path_length))


def grow_tree(points: np.ndarray, rng: np.random.Generator) -> Tree:
    """Randomly split `points`, shaped (features, samples), until isolated or at maximum depth.

    `indices` lists the samples in the active nodes, grouped by node, so each level takes a few
    vectorised operations regardless of its node count.
    """
    num_samples = points.shape[1]
    indices = np.arange(num_samples)
    node_ids = np.array([1])
    sizes = np.array([num_samples])
    levels = []
    for _ in range((max(num_samples, 2) - 1).bit_length()):
        feature, values, low, high = _choose_split_features(points, indices, sizes, rng)
        weight = rng.random(len(sizes))
        threshold = np.clip(
            low * (1 - weight) + high * weight, low, np.nextafter(high, -np.inf)
        )
        is_split = low < high
        levels.append((node_ids, np.where(is_split, feature, LEAF), threshold, sizes))

        is_active = np.repeat(is_split, sizes)
        goes_left = values <= np.repeat(threshold, sizes)
        left_sizes = np.add.reduceat(
            goes_left, np.cumsum(sizes) - sizes, dtype=np.int64
        )[is_split]
        child_positions = np.flatnonzero(goes_left), np.flatnonzero(
            is_active & ~goes_left
        )
        indices = gather(indices, np.concatenate(child_positions))
        node_ids = np.concatenate([2 * node_ids[is_split], 2 * node_ids[is_split] + 1])
        sizes = np.concatenate([left_sizes, sizes[is_split] - left_sizes])
        if not len(sizes):
            break
    levels.append((node_ids, np.full(len(sizes), LEAF), np.zeros(len(sizes)), sizes))

    columns = [np.concatenate(column) for column in zip(*levels)]
    order = np.argsort(columns[0])
    return Tree(*(column[order] for column in columns))


def _choose_split_features(
    points: np.ndarray, indices: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Pick a random non-constant feature per node; return it with its values, minimum and maximum.

    The first pick is rarely constant, so all features are scanned only in nodes where it is.
    """
    num_features, num_samples = points.shape
    offsets = np.cumsum(sizes) - sizes

    def compute_ranges(feature: np.ndarray) -> tuple[np.ndarray, ...]:
        values = gather(points, np.repeat(feature * num_samples, sizes) + indices)
        low = np.minimum.reduceat(values, offsets)
        high = np.maximum.reduceat(values, offsets)
        return feature, values, low, high

    feature, values, low, high = compute_ranges(
        rng.integers(num_features, size=len(sizes))
    )
    needs_retry = (low == high) & (sizes > 1)
    if not needs_retry.any():
        return feature, values, low, high
    subset = points.take(indices[np.repeat(needs_retry, sizes)], axis=1)
    subset_offsets = np.cumsum(sizes[needs_retry]) - sizes[needs_retry]
    varies = np.minimum.reduceat(subset, subset_offsets, axis=1) < np.maximum.reduceat(
        subset, subset_offsets, axis=1
    )
    feature[needs_retry] = np.argmax(varies + rng.random(varies.shape), axis=0)
    return compute_ranges(feature)


class TreeTraverser:
    """Vectorised tree traversal for batches of points.

    Traversal ends at a leaf or at a missing child. Both are encoded as self-loops, so every point
    takes the same number of steps and the loop is branchless.

    A worker may hold traversers for entire forests, so state beyond the tree's arrays is minimal.
    """

    def __init__(self, tree: Tree) -> None:
        self.tree = tree
        node_ids = tree.node_no
        self.depth = (
            np.searchsorted(1 << np.arange(63), node_ids, side="right").astype(np.int8)
            - 1
        )
        self.path_length = self.depth + expected_depth(tree.n_samples)

        # Node i uses slots 2i and 2i + 1, which point to the first slots of its two children.
        is_leaf = tree.feature == LEAF
        parent = self._parents()
        num_slots = 2 * len(node_ids)
        children = np.flatnonzero(
            (node_ids[parent] == node_ids >> 1) & ~is_leaf[parent]
        )
        self.next_slot = np.repeat(
            np.arange(0, num_slots, 2, dtype=np.min_scalar_type(num_slots)), 2
        )
        self.next_slot[2 * parent[children] + (node_ids[children] & 1)] = 2 * children

    def last_nodes(self, batch: np.ndarray) -> np.ndarray:
        """Return each point's terminal node index; `batch` is shaped (samples, features)."""
        row_offsets = np.arange(0, batch.size, batch.shape[1])
        slot = np.zeros(len(batch), dtype=np.intp)
        next_slot = self.next_slot.astype(np.intp)
        feature = np.maximum(self.tree.feature, 0, dtype=np.intp)
        for _ in range(self.depth[-1]):
            node = slot >> 1
            value = gather(batch, gather(feature, node) + row_offsets)
            slot = gather(next_slot, slot + (value > gather(self.tree.threshold, node)))
        return slot >> 1

    def isolation_bits(self, num_features: int) -> np.ndarray:
        """Return each feature's log2 reduction in sample count along the path to each node."""
        sizes = np.maximum(self.tree.n_samples, 1)
        parent = self._parents()
        bits = np.zeros((len(sizes), num_features))
        for depth in range(1, self.depth[-1] + 1):
            nodes = np.flatnonzero(self.depth == depth)
            parents = parent[nodes]
            bits[nodes] = bits[parents]
            bits[nodes, self.tree.feature[parents]] += np.log2(
                sizes[parents] / sizes[nodes]
            )
        return bits

    def _parents(self) -> np.ndarray:
        return np.searchsorted(self.tree.node_no, self.tree.node_no >> 1)

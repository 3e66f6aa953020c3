"""Path length lookup for two-feature forests, avoiding tree traversal.

Such a forest is a step function on the plane: each tree partitions the plane into rectangles and
adds a constant to each. Encoding a rectangle as four signed corners turns the sum over all trees
into a 2D prefix sum: the total weight of the corners below and to the left of a point. A wavelet
matrix computes that in about 17 steps, compared with 1,600 to traverse a hundred trees.

Weights are fixed-point integers, so corners cancel exactly and points that reach the same leaves
get identical results.
"""

from collections.abc import Sequence

import numpy as np

from flowsieve.models.tree import LEAF, TreeTraverser, gather

# Path lengths are always less than 2 ** PATH_BITS.
PATH_BITS = 8


class PathLengthGrid:
    """An index for looking up a forest's mean path length at a point (x, y).

    The split thresholds divide each axis into bins, and all internal coordinates are bin indices.
    """

    def __init__(self, traversers: Sequence[TreeTraverser]) -> None:
        scale = 2.0 ** (62 - PATH_BITS - len(traversers).bit_length())
        self._divisor = scale * len(traversers)
        self._cuts, low, high, path_length = _extract_leaf_rectangles(traversers)
        height = len(self._cuts[1]) + 2
        x, y, weight = _aggregate_corner_weights(
            low, high, np.rint(path_length * scale).astype(np.int64), height
        )
        self._corners_up_to = np.cumsum(np.bincount(x))

        # Each wavelet matrix level stably partitions the corners by one bit of y, zeros first.
        self._levels = []
        for bit in reversed(range(height.bit_length())):
            bit_is_zero = y & (1 << bit) == 0
            zero_idx = np.flatnonzero(bit_is_zero)
            order = np.concatenate([zero_idx, np.flatnonzero(~bit_is_zero)])
            y = gather(y, order)
            weight = gather(weight, order)
            counts = _prefix_sums(bit_is_zero, np.int32)
            sums = _prefix_sums(weight[: len(zero_idx)], np.int64)
            self._levels.append((bit, counts, sums))

    def mean_paths(self, batch: np.ndarray) -> np.ndarray:
        """Return the mean path length for each point (row) in `batch`.

        Corner weights with the same y sum to 0, so each sum can start at index 0 of its level.
        """
        position = gather(
            self._corners_up_to, np.searchsorted(self._cuts[0], batch[:, 0])
        )
        y_bound = np.searchsorted(self._cuts[1], batch[:, 1]) + 1
        total = np.zeros(len(batch), np.int64)
        for bit, counts, sums in self._levels:
            bit_is_one = (y_bound >> bit) & 1
            zero_rank = gather(counts, position).astype(np.intp)
            total += bit_is_one * gather(sums, zero_rank)
            position = zero_rank + bit_is_one * (counts[-1] + position - 2 * zero_rank)
        return total / self._divisor


def _extract_leaf_rectangles(traversers: Sequence[TreeTraverser]) -> tuple:
    """Return per-axis thresholds and each leaf rectangle's [low, high) bins and path length."""
    root_slots = np.cumsum([0, *(len(t.next_slot) for t in traversers[:-1])])
    next_slot = np.concatenate([t.next_slot for t in traversers], dtype=np.intp)
    next_slot += np.repeat(root_slots, [len(t.next_slot) for t in traversers])
    feature = np.concatenate([t.tree.feature for t in traversers])
    threshold = np.concatenate([t.tree.threshold for t in traversers])
    is_leaf = feature == LEAF
    feature[is_leaf], threshold[is_leaf] = 0, np.inf
    path_length = np.concatenate([t.path_length for t in traversers])

    bin_edges = []
    split_bin = np.empty(len(feature), np.int32)
    for axis in (0, 1):
        edges, bin_idx = np.unique(threshold[feature == axis], return_inverse=True)
        split_bin[feature == axis] = bin_idx + 1
        bin_edges.append(edges)

    # Each box is a row (x_start, y_start, x_end, y_end). Traverse all trees together by level.
    nodes, leaf_batches = root_slots >> 1, []
    boxes = np.tile(
        np.int32([0, 0, len(bin_edges[0]) + 1, len(bin_edges[1]) + 1]), (len(nodes), 1)
    )
    while len(nodes):
        start_idx = 4 * np.arange(len(nodes)) + feature[nodes]
        start = gather(boxes, start_idx)
        end = gather(boxes, start_idx + 2)
        split = np.clip(split_bin[nodes], start, end)
        left, right = boxes, boxes.copy()
        left.put(start_idx + 2, split)
        right.put(start_idx, split)

        child_boxes = np.concatenate([left, right])
        slots = np.concatenate([2 * nodes, 2 * nodes + 1])
        next_nodes = next_slot[slots] >> 1
        has_area = np.concatenate([start < split, split < end])
        is_terminal = next_nodes == slots >> 1
        leaf_idx = np.flatnonzero(has_area & is_terminal)
        active_idx = np.flatnonzero(has_area & ~is_terminal)
        leaf_batches.append(
            (child_boxes.take(leaf_idx, axis=0), path_length[next_nodes[leaf_idx]])
        )
        nodes = next_nodes[active_idx]
        boxes = child_boxes.take(active_idx, axis=0)

    boxes, leaf_path_lengths = (np.concatenate(parts) for parts in zip(*leaf_batches))
    return bin_edges, boxes[:, :2], boxes[:, 2:], leaf_path_lengths


def _aggregate_corner_weights(
    low: np.ndarray, high: np.ndarray, weight: np.ndarray, height: int
) -> tuple:
    """Return the distinct rectangle corners, sorted by x, with their summed signed weights."""
    x = np.concatenate([low[:, 0], high[:, 0], low[:, 0], high[:, 0]])
    y = np.concatenate([low[:, 1], low[:, 1], high[:, 1], high[:, 1]])
    corner_key = x.astype(np.int64) * height + y
    order = np.argsort(corner_key)
    run_starts = np.flatnonzero(np.diff(gather(corner_key, order), prepend=-1))
    signed_weights = gather(np.concatenate([weight, -weight, -weight, weight]), order)
    return (
        x[order[run_starts]],
        y[order[run_starts]],
        np.add.reduceat(signed_weights, run_starts),
    )


def _prefix_sums(values: np.ndarray, dtype: type) -> np.ndarray:
    """Return the cumulative sums of `values` with a leading zero."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums

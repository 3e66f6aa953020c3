"""An impact-ordered index over a block of integer vectors, searched score-at-a-time.

Each dimension is a term. Its postings are the vectors, grouped into segments by impact: the
component, quantised to a few signed levels. A search adds the segments to accumulators from the
largest impact down (Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", 2006).

The index stores the norm of each vector's unprocessed residual, including rounding error. By the
Cauchy-Schwarz inequality, this bounds the gap between its true score and its accumulator. A query
terminates early once these bounds prune all but a few top-k candidates, which are then rescored
exactly.
"""

from itertools import groupby

import numpy as np

from flowsieve.llm.arrays import find_run_bounds

IMPACT_LEVELS = 31

# A query terminates once at most this fraction of the block, plus k, remain as top-k candidates.
RESCORE_FRACTION = 0.01

# Bounds are checked only at impact levels where they shrank by this factor since the last check.
_PRUNING_THRESHOLD = 0.5
_RESCORE_BATCH_SIZE = 1 << 21

NO_SCORE = np.iinfo(np.int64).min


class ImpactIndex:
    """A block's posting segments and per-vector residual norms, keyed by impact level."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.step = max(1.0, np.abs(vectors).max(initial=0) / IMPACT_LEVELS)
        self.impacts = np.rint(vectors / self.step).astype(np.int8)
        vector_indices, terms = np.nonzero(self.impacts)
        impacts = self.impacts[vector_indices, terms].astype(int)
        sort_keys = (-np.abs(impacts) * vectors.shape[1] + terms) * 2 + (impacts < 0)
        order = np.argsort(sort_keys, kind="stable")
        segments = (
            (
                int(impacts[order[start]]),
                int(terms[order[start]]),
                vector_indices[order[start:end]],
            )
            for start, end in find_run_bounds(sort_keys[order])
        )
        self.levels = {
            level: list(group)
            for level, group in groupby(segments, lambda segment: abs(segment[0]))
        }
        self.left = self._lengths_left()

    def _lengths_left(self) -> dict[int, np.ndarray]:
        """Return an upper bound on each vector's residual norm at each level used for pruning.

        The bound includes the worst-case rounding error of the single-precision accumulators.
        """
        norms = np.linalg.norm(self.vectors, axis=1)
        rounding_error = (
            2 * norms * (self.vectors.shape[1] + 16) * np.finfo(np.float32).eps
        )
        bounds = {}
        last_checked_norm = norms.mean() * _PRUNING_THRESHOLD
        for level in self.levels:
            processed = self.impacts * (np.abs(self.impacts) >= level) * self.step
            residual_norms = np.linalg.norm(self.vectors - processed, axis=1)
            if (
                residual_norms.mean() <= last_checked_norm * _PRUNING_THRESHOLD
                or level == min(self.levels)
            ):
                bounds[level], last_checked_norm = (
                    residual_norms + rounding_error
                ).astype(np.float32), residual_norms.mean()
        return bounds

    def contenders(
        self, queries: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector indices and exact scores of all top-k candidates.

        `min_scores` holds, per query, a score that k vectors outside this block are known to reach.
        """
        is_candidate = np.ones((len(self.vectors), len(queries)), bool)
        active_queries = np.arange(len(queries))
        weights = (queries.T * self.step).astype(np.float32, order="C")
        query_norms = np.linalg.norm(queries, axis=1).astype(np.float32)
        accumulators = np.zeros(is_candidate.shape, np.float32)
        for level, segments in self.levels.items():
            for impact, term, vector_indices in segments:
                accumulators[vector_indices] += impact * weights[term]
            if level not in self.left:
                continue
            thresholds = np.maximum(
                min_scores[active_queries],
                self._kth_score(queries[active_queries], accumulators, k),
            )
            can_qualify = accumulators + np.outer(
                self.left[level], query_norms[active_queries]
            ) >= thresholds.astype(float)
            is_candidate[:, active_queries] = can_qualify
            is_active = can_qualify.sum(axis=0) > k + RESCORE_FRACTION * len(
                self.vectors
            )
            active_queries = active_queries[is_active]
            accumulators = accumulators.compress(is_active, 1)
            weights = weights.compress(is_active, 1)
            if not len(active_queries):
                break
        vector_indices, query_indices = np.nonzero(is_candidate)
        return (
            query_indices,
            vector_indices,
            self._rescore(queries, query_indices, vector_indices),
        )

    def _kth_score(
        self, queries: np.ndarray, accumulators: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on the k-th best score from the top vector in each of 4k slices."""
        num_slices = min(4 * k, len(accumulators))
        if num_slices < k:
            return np.full(len(queries), NO_SCORE)
        best_in_slice = np.stack(
            [
                accumulators[offset::num_slices].argmax(axis=0)
                for offset in range(num_slices)
            ]
        )
        vector_indices = best_in_slice * num_slices + np.arange(num_slices)[:, None]
        query_indices = np.tile(np.arange(len(queries)), num_slices)
        scores = self._rescore(queries, query_indices, vector_indices.ravel()).reshape(
            vector_indices.shape
        )
        return np.sort(scores, axis=0)[-k]

    def _rescore(
        self, queries: np.ndarray, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(vector_indices), np.int64)
        batch_size = max(1, _RESCORE_BATCH_SIZE // max(1, queries.shape[1]))
        for start in range(0, len(vector_indices), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.einsum(
                "ij,ij->i",
                queries[query_indices[batch]],
                self.vectors[vector_indices[batch]],
            )
        return scores

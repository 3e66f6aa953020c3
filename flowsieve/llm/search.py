"""Exact, blockwise top-k inner product search of a set of queries against all candidates.

Candidates are hash-partitioned into shards and queries into groups, both of bounded size, and each
(shard, group) pair is processed by one task. Nothing is broadcast. A task indexes its shard block
by block, using the best scores so far for early termination in later blocks. Each task returns its
local top k per query, and a final step merges these into the global top k.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.llm.arrays import concat_ranges
from flowsieve.llm.impact_index import NO_SCORE, ImpactIndex
from flowsieve.runtime import task_count

# Target maximum number of vector components per candidate shard or query group.
MAX_COMPONENTS = 4_000_000

# Block sizes for one index search, which keeps an accumulator per (vector, query) pair.
BLOCK_VECTORS = 2048
BLOCK_QUERIES = 256

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize `embeddings` (vec_id, embedding) to (vec_id, vector) as floor(scale * component).

    Drops rows with a null id or vector, vectors with a null or non-finite component, and vectors
    whose norm is large enough for inner products to overflow 64 bits.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return embeddings.where(
        F.col("vec_id").isNotNull() & (squared_norm < 2.0**62)
    ).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_matches(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all if there are fewer.

    Both inputs use the output schema of `quantize_embeddings`. Returns `query_id`, a 1-based
    `rank`, `vec_id` and `score`. A query never matches a row with its own id, and ties are broken
    by the smaller id. Vectors of unequal length are zero-padded, so an empty vector scores 0.
    Duplicate candidate rows are ranked separately, while queries that share an id share one
    ranking. Other columns are ignored.
    """
    if k < 1:
        raise ConfigurationError("k must be at least 1")
    queries = queries.select("vec_id", "vector").distinct()
    num_candidates, candidate_dim = (
        candidates.agg(F.count("*"), F.max(F.size("vector"))).fillna(0).first()
    )
    num_queries, query_dim = (
        queries.agg(F.count("*"), F.max(F.size("vector"))).fillna(0).first()
    )
    max_rows = MAX_COMPONENTS / max(candidate_dim, query_dim, k)
    num_groups = max(1, math.ceil(num_queries / max_rows))
    shards_for_parallelism = min(
        task_count(candidates.sparkSession) / num_groups, num_candidates / BLOCK_VECTORS
    )
    num_shards = max(
        1, math.ceil(num_candidates / max_rows), math.ceil(shards_for_parallelism)
    )

    shard = _hash_bucket(num_shards)
    group = _hash_bucket(num_groups)
    matches = (
        _replicate_to_tasks(
            queries, group * num_shards, 1, num_shards, num_shards * num_groups
        )
        .cogroup(
            _replicate_to_tasks(
                candidates, shard, num_shards, num_groups, num_shards * num_groups
            )
        )
        .applyInArrow(partial(_search_shard, k=k), _MATCH_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(num_buckets))


def _replicate_to_tasks(
    vectors: DataFrame, first: Column, step: int, num_copies: int, num_tasks: int
) -> GroupedData:
    """Replicate each row to `num_copies` tasks, with ids starting at `first` and `step` apart."""
    task_ids = F.sequence(first, first + step * (num_copies - 1), F.lit(step))
    replicated = vectors.select(F.explode(task_ids).alias("task"), "vec_id", "vector")
    return replicated.repartitionById(num_tasks, "task").groupBy("task")


def _as_matrix(vectors: pa.Table, dim: int) -> np.ndarray:
    column = vectors["vector"].combine_chunks()
    matrix = np.zeros((len(column), dim), np.int64)
    flat_indices = concat_ranges(
        np.arange(len(column)) * dim, column.value_lengths().to_numpy()
    )
    matrix.ravel()[flat_indices] = column.flatten().to_numpy()
    return matrix


def _search_shard(queries: pa.Table, shard: pa.Table, *, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    lengths = (
        table["vector"].combine_chunks().value_lengths() for table in (queries, shard)
    )
    dim = max(length.to_numpy().max(initial=1) for length in lengths)
    query_matrix = _as_matrix(queries, dim)
    best_scores = np.full((len(query_matrix), k), NO_SCORE)
    best_ids = np.zeros((len(query_matrix), k), np.int64)
    for block_start in range(0, shard.num_rows, BLOCK_VECTORS):
        block = shard.slice(block_start, BLOCK_VECTORS)
        ids = block["vec_id"].to_numpy()
        index = ImpactIndex(_as_matrix(block, dim))
        # Over-fetch by the maximum possible number of self-matches, which are filtered out below.
        fetch_k = k + np.unique(ids, return_counts=True)[1].max()
        for query_start in range(0, len(query_matrix), BLOCK_QUERIES):
            query_slice = slice(query_start, query_start + BLOCK_QUERIES)
            query_indices, row_indices, scores = index.contenders(
                query_matrix[query_slice], fetch_k, best_scores[query_slice, -1]
            )
            not_self = query_ids[query_slice][query_indices] != ids[row_indices]
            matches = (
                query_indices[not_self],
                ids[row_indices[not_self]],
                scores[not_self],
            )
            _merge_top_k(best_scores[query_slice], best_ids[query_slice], *matches)
    query_indices, ranks = np.nonzero(best_scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": best_ids[query_indices, ranks],
            "score": best_scores[query_indices, ranks],
        }
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_indices: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new matches into each query's top k, in place."""
    num_queries, k = best_scores.shape
    query_indices = np.append(np.arange(num_queries).repeat(k), query_indices)
    ids = np.append(best_ids, ids)
    scores = np.append(best_scores, scores)
    order = np.lexsort((ids, ~scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    best_scores[:], best_ids[:] = scores[top_indices], ids[top_indices]

"""Test top-k search against brute-force inner product search."""

import math

import numpy as np
import pytest

from flowsieve.llm import search
from flowsieve.llm.impact_index import NO_SCORE, ImpactIndex
from flowsieve.llm.search import quantize_embeddings, top_matches
from tests.llm.corpora import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def compute_reference_matches(vectors, query_ids, k):
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        ranked_ids = (
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        )
        for rank, vec_id in zip(range(1, k + 1), ranked_ids):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize("max_components", [search.MAX_COMPONENTS, 2_000])
def test_top_k_matches_brute_force_with_many_ties(spark, monkeypatch, max_components):
    monkeypatch.setattr(search, "MAX_COMPONENTS", max_components)
    monkeypatch.setattr(search, "BLOCK_VECTORS", 100)
    vectors = np.random.default_rng(11).normal(0, 30, (3000, 16)).astype(int)
    vectors[::3], vectors[20] = vectors[0], 0
    vectors_df = spark.createDataFrame(
        enumerate(vectors.tolist()), "vec_id long, vector array<long>"
    )
    matches_df = top_matches(vectors_df.where("vec_id % 20 = 0"), vectors_df, 5)
    assert sorted(matches_df.collect()) == list(
        compute_reference_matches(vectors, range(0, 3000, 20), 5)
    )


@pytest.mark.parametrize("spread", [2, 30, 10**8])
def test_index_retains_true_top_k_and_prunes_most_candidates(spread):
    rng = np.random.default_rng(spread)
    vectors, queries = (
        rng.normal(0, spread, (n_rows, 64)).astype(int) for n_rows in (2000, 50)
    )
    query_indices, vector_indices, scores = ImpactIndex(vectors).contenders(
        queries, 5, np.full(50, NO_SCORE)
    )
    inner_products = queries @ vectors.T
    true_top_k = np.nonzero(inner_products >= np.sort(inner_products, axis=1)[:, [-5]])
    assert set(zip(*true_top_k)) <= set(zip(query_indices, vector_indices))
    assert (scores == inner_products[query_indices, vector_indices]).all()
    assert len(vector_indices) < 0.02 * inner_products.size


def test_handles_edge_case_rows(spark):
    rows = [(0, [1.0, -0.001]), (3, [0.0, 2.0, 9.0])] * 2 + [
        (1, [0.5]),
        (2, []),
        (None, [1.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [math.nan]), (7, [math.inf]), (8, [1e30])]
    vectors = quantize_embeddings(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    vectors = with_conflicting_columns(vectors)
    assert sorted(top_matches(vectors.where("vec_id = 0"), vectors, 5).collect()) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -512),
        (0, 4, 3, -512),
    ]
    assert top_matches(vectors.limit(0), vectors, 5).isEmpty()
    assert top_matches(vectors, vectors.limit(0), 5).isEmpty()

"""Tests for nearest neighbour search against a brute-force reference."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flowsieve.models import neighbours
from flowsieve.models.kd_tree import KdTree, find_nearest_neighbours
from flowsieve.models.neighbours import SIMILARITY_MEASURES, find_nearest_labelled_flows
from tests.builders import collect_tuples

VALUES = st.sampled_from([0.0, -0.0, 1.0, 1e9]) | st.floats(-10, 10)
POINTS = arrays(float, st.tuples(st.integers(1, 300), st.just(3)), elements=VALUES)


def compute_reference_neighbours(points, query_points, k=5):
    squared_diffs = (points - query_points[:, None]) ** 2
    distances = np.sqrt(
        squared_diffs[..., 0] + squared_diffs[..., 1] + squared_diffs[..., 2]
    )
    return np.argsort(distances, kind="stable")[:, :k]


@settings(deadline=None, max_examples=150, database=None)
@given(POINTS, POINTS)
def test_kd_tree_returns_neighbours_in_distance_order(points, query_points):
    _, indices, _ = find_nearest_neighbours(
        points, query_points, 5, np.full(len(query_points), np.inf)
    )
    assert (
        indices.tolist()
        == compute_reference_neighbours(points, query_points).ravel().tolist()
    )


def test_leaves_are_balanced_when_one_axis_is_constant():
    points = np.random.default_rng(0).normal(size=(4096, 3)) * [0, 1, 1]
    assert set(np.bincount(KdTree.grow(points, 64).leaves_of(points))) == {64}


def test_nearest_labelled_flows_are_exact_across_regions_and_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_REGION_POINTS", 100)
    monkeypatch.setattr(neighbours, "MAX_SHARD_POINTS", 150)
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(size=(3000, 3)) * 4) / 4
    points[::3] = 0.25
    query_points = np.vstack([points[:300], rng.normal(size=(400, 3)) + 1e3])

    def make_flows_df(values):
        pdf = pd.DataFrame(values, columns=SIMILARITY_MEASURES)
        return spark.createDataFrame(
            pdf.assign(row_id=pdf.index, is_anomaly=np.int32(0))
        )

    actual_df = find_nearest_labelled_flows(
        make_flows_df(query_points), make_flows_df(points)
    )
    assert collect_tuples(
        actual_df, "row_id", "precedent_rank", "precedent_row_id"
    ) == [
        (row_id, rank + 1, neighbour_id)
        for (row_id, rank), neighbour_id in np.ndenumerate(
            compute_reference_neighbours(points, query_points)
        )
    ]

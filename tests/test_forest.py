"""Tests for the isolation forest's invariants and its agreement with a recursive reference."""

import math
import tracemalloc
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from flowsieve import schemas
from flowsieve.errors import MissingInputError
from flowsieve.models import forest as forest_module
from flowsieve.models.detector import Detector
from flowsieve.models.forest import Forest
from flowsieve.models.plane import PathLengthGrid
from flowsieve.models.samples import _record_dtype, extend_xxhash64, unpack_samples
from flowsieve.models.tree import LEAF, Tree, TreeTraverser, grow_tree
from flowsieve.settings import ForestSettings
from tests.builders import collect_column, frame
from tests.comparison import assert_same_table, get_physical_plan
from tests.faults import Stopped, stop_at_write
from tests.plain_forest import (
    average_path_length,
    compute_reference_scores,
    rank_correlation,
)

SMALL_FOREST_SETTINGS = ForestSettings(("x", "y"), trees=20, max_samples=128)

EDGE_CASE_VALUES = st.sampled_from(
    [0.0, -0.0, 1.0, math.nextafter(1, 2), -1.7e308, 1.7e308, 5e-324]
)
VALUES = EDGE_CASE_VALUES | st.floats(-10, 10)
POINTS = arrays(
    float, st.tuples(st.integers(1, 4), st.integers(1, 70)), elements=VALUES
)
POINTS_2D = arrays(float, st.tuples(st.just(2), st.integers(1, 70)), elements=VALUES)


def generate_points(count, seed=0):
    points = np.random.default_rng(seed).normal(size=(count, 2))
    return pd.DataFrame(
        {"row_id": np.arange(count), "x": points[:, 0], "y": points[:, 1]}
    )


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(generate_points(3000)).checkpoint()


@pytest.fixture(scope="module")
def forest(rows):
    return Forest.grow(rows, SMALL_FOREST_SETTINGS)


@settings(deadline=None, max_examples=300, database=None)
@given(POINTS, st.integers(0, 2**32))
def test_tree_invariants_hold_at_every_node(points, seed):
    tree = grow_tree(points, np.random.default_rng(seed))
    index_by_node_no = {node_no: index for index, node_no in enumerate(tree.node_no)}
    depth_limit = math.ceil(math.log2(max(points.shape[1], 2)))
    leaf_indices = TreeTraverser(tree).last_nodes(np.ascontiguousarray(points.T))

    def check_subtree(node_no, sample_indices):
        node = index_by_node_no.pop(node_no)
        is_splittable = (
            points[:, sample_indices] != points[:, sample_indices[:1]]
        ).any()
        assert tree.n_samples[node] == len(sample_indices) > 0
        assert (tree.feature[node] == LEAF) == (
            not is_splittable or node_no >= 2**depth_limit
        )
        if tree.feature[node] == LEAF:
            assert (leaf_indices[sample_indices] == node).all()
        else:
            goes_left = (
                points[tree.feature[node], sample_indices] <= tree.threshold[node]
            )
            check_subtree(2 * node_no, sample_indices[goes_left])
            check_subtree(2 * node_no + 1, sample_indices[~goes_left])

    check_subtree(1, np.arange(points.shape[1]))
    assert not index_by_node_no


@settings(deadline=None, max_examples=200, database=None)
@given(POINTS_2D, st.integers(1, 6))
def test_grid_lookup_matches_tree_traversal_including_at_thresholds(points, num_trees):
    traversers = [
        TreeTraverser(grow_tree(points, np.random.default_rng(seed)))
        for seed in range(num_trees)
    ]
    values = np.unique(
        [
            *points.ravel(),
            *(
                threshold
                for traverser in traversers
                for threshold in traverser.tree.threshold
            ),
        ]
    )
    test_points = np.random.default_rng(0).choice(values, (2000, 2))

    grid_paths = pd.Series(PathLengthGrid(traversers).mean_paths(test_points))

    leaves = [traverser.last_nodes(test_points) for traverser in traversers]
    expected_paths = np.mean(
        [traverser.path_length[leaf] for traverser, leaf in zip(traversers, leaves)],
        axis=0,
    )
    np.testing.assert_allclose(grid_paths, expected_paths, rtol=1e-13)
    assert (grid_paths.groupby(leaves).nunique() == 1).all()


def trace_memory(func):
    """Call `func` and return its result, the bytes still allocated and the peak bytes allocated."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_traverser_memory_overhead_per_node_is_small():
    rng = np.random.default_rng(0)
    tree = grow_tree(rng.normal(size=(2, 50_000)), rng)
    _, retained_bytes, _ = trace_memory(lambda: TreeTraverser(tree))
    assert retained_bytes < 20 * len(tree.node_no)


def test_get_group_trees_is_zero_copy():
    trees = pa.table(
        {"group_key": [1, 2, 1], "threshold": [[float(n)] * 9999 for n in range(3)]}
    )
    bytes_before = pa.total_allocated_bytes()
    group_trees = forest_module._get_group_trees(trees, 1)
    assert pa.total_allocated_bytes() <= bytes_before
    assert group_trees == trees.take([0, 2])


def test_unpack_samples_keeps_single_copy_of_records_in_memory():
    records = np.zeros(100_000, _record_dtype(2))
    records["draw"], records["drawn_by"] = (
        np.arange(100_000),
        1 << np.arange(100_000) % 25,
    )
    packed_records = pa.chunked_array(
        [[chunk.tobytes() for chunk in np.split(records, 10)]]
    )
    rngs = [np.random.default_rng(seed) for seed in range(25)]
    shapes, _, peak_bytes = trace_memory(
        lambda: [s.shape for s in unpack_samples(packed_records, 2, 3000, rngs)]
    )
    assert shapes == [(2, 3000)] * 25
    assert peak_bytes < 1.5 * records.nbytes


def test_splits_are_uniform_over_non_constant_features_and_their_range():
    points = np.array([[0.0, 1.0], [5.0, 5.0], [5.0, 5.0], [0.0, 1.0]])
    trees = [grow_tree(points, np.random.default_rng(seed)) for seed in range(3000)]
    feature_frequencies = np.bincount([tree.feature[0] for tree in trees]) / len(trees)
    quartiles = np.quantile([tree.threshold[0] for tree in trees], [0.25, 0.5, 0.75])
    assert feature_frequencies == pytest.approx([0.5, 0, 0, 0.5], abs=0.03)
    assert quartiles == pytest.approx([0.25, 0.5, 0.75], abs=0.03)


@pytest.mark.parametrize("count", [150, 600, 50_000])
def test_every_tree_gets_uniform_sample_of_exact_size(spark, count):
    df = spark.range(count).selectExpr(
        "id AS row_id", f"double(id >= {count * 0.3}) AS x"
    )
    nodes_df = Forest.grow(
        df, ForestSettings(("x",), trees=100, max_samples=100)
    ).nodes()
    assert collect_column(nodes_df.where("node_no = 1"), "n_samples") == [100] * 100
    left_child_counts = collect_column(nodes_df.where("node_no = 2"), "n_samples")
    assert np.mean(left_child_counts) == pytest.approx(30, abs=2.5)
    assert len(set(left_child_counts)) > 5


def test_tree_sample_overlap_matches_independent_sampling(spark, monkeypatch):
    def encode_sample_as_tree(points, _):
        indices = np.arange(points.shape[1])
        return Tree(indices + 1, indices * 0, points[0], indices)

    monkeypatch.setattr(forest_module, "grow_tree", encode_sample_as_tree)
    num_rows = 200_000
    sample_size = 4000
    num_trees = 60
    df = spark.range(num_rows).selectExpr("id AS row_id", "double(id) AS x")
    stub_forest = Forest.grow(
        df, ForestSettings(("x",), trees=num_trees, max_samples=sample_size)
    )
    samples = [
        set(tree.threshold) for tree in stub_forest.trees.select("threshold").collect()
    ]

    overlaps = [len(a & b) / sample_size for a, b in combinations(samples, 2)]
    assert [len(sample) for sample in samples] == [sample_size] * num_trees
    assert np.mean(overlaps) == pytest.approx(sample_size / num_rows, rel=0.05)
    assert max(overlaps) < 2 * sample_size / num_rows
    expected_coverage = 1 - (1 - sample_size / num_rows) ** num_trees
    assert len(set.union(*samples)) / num_rows == pytest.approx(
        expected_coverage, rel=0.01
    )


def test_extend_xxhash64_matches_spark(spark):
    hashes = spark.range(100).selectExpr("xxhash64(id)", "xxhash64(id, 77)").toArrow()
    base_hashes, extended_hashes = (
        column.to_numpy().view(np.uint64) for column in hashes.columns
    )
    assert (extend_xxhash64(base_hashes, 77) == extended_hashes).all()


def test_trees_are_independent_of_row_order_and_partitioning(rows, forest):
    shuffled_df = rows.repartition(5, "y").sortWithinPartitions("x")
    assert_same_table(
        Forest.grow(shuffled_df, SMALL_FOREST_SETTINGS).nodes(), forest.nodes()
    )


def test_different_seed_gives_different_trees(rows, forest):
    reseeded_forest = Forest.grow(rows, replace(SMALL_FOREST_SETTINGS, seed=1))
    assert (
        reseeded_forest.nodes()
        .where("threshold IS NOT NULL")
        .intersect(forest.nodes())
        .isEmpty()
    )


def test_smaller_forest_is_prefix_of_larger_forest(rows, forest):
    smaller_forest = Forest.grow(rows, replace(SMALL_FOREST_SETTINGS, trees=3))
    assert_same_table(smaller_forest.nodes(), forest.nodes().where("tree_id < 3"))


def test_scores_match_node_table_traversal(rows, forest):
    nodes = {(node.tree_id, node.node_no): node for node in forest.nodes().collect()}

    def compute_path_length(row, tree_id, node_no=1):
        node = nodes[tree_id, node_no]
        if node.feature is None:
            return average_path_length(node.n_samples)
        return 1 + compute_path_length(
            row, tree_id, 2 * node_no + (row[node.feature] > node.threshold)
        )

    for row in forest.score(rows).collect():
        mean_path = np.mean(
            [
                compute_path_length(row, tree_id)
                for tree_id in range(SMALL_FOREST_SETTINGS.trees)
            ]
        )
        assert row.mean_path == pytest.approx(mean_path)
        assert row.raw_score == pytest.approx(
            -(2 ** (-mean_path / average_path_length(128)))
        )


def test_scores_agree_with_reference_forest(rows):
    scored_pdf = (
        Forest.grow(rows, replace(SMALL_FOREST_SETTINGS, trees=100))
        .score(rows)
        .toPandas()
    )
    reference_scores = compute_reference_scores(
        scored_pdf[["x", "y"]], scored_pdf[["x", "y"]], Random(5), max_samples=128
    )
    assert rank_correlation(scored_pdf["raw_score"], reference_scores) > 0.95
    assert scored_pdf["raw_score"].mean() == pytest.approx(
        reference_scores.mean(), abs=0.015
    )


def test_scoring_udf_is_evaluated_once_on_feature_columns_only(rows, forest):
    plan = get_physical_plan(forest.score(rows).where("raw_score < -0.6"))
    assert plan.count(") ArrowEvalPython") == 1
    assert "row_id" not in next(
        line for line in plan.splitlines() if "measure_batches" in line
    )


def test_scores_are_unchanged_when_forest_exceeds_broadcast_limit(
    rows, forest, monkeypatch
):
    expected = forest.score(rows).toArrow()
    monkeypatch.setattr(forest_module, "MAX_BROADCAST_NODES", 10)
    monkeypatch.setattr(forest_module, "MAX_SHARD_ROWS", 250)
    shuffled_df = replace(forest).score(rows)
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(shuffled_df)
    assert_same_table(shuffled_df, expected)


def test_scores_are_unchanged_when_forest_exceeds_grid_limit(rows, forest, monkeypatch):
    expected = forest.score(rows).toArrow()
    monkeypatch.setattr(forest_module, "MAX_PLANE_NODES", 10)
    assert_same_table(replace(forest).score(rows), expected)


def test_missing_features_are_treated_as_zero(spark, forest):
    values = [0.0, None, math.nan, math.inf]
    points_df = spark.createDataFrame(
        [(value, 1.0) for value in values], "x double, y double"
    )
    assert len(set(collect_column(forest.score(points_df), "raw_score"))) == 1


def test_traversal_stops_at_missing_child_or_invalid_split(spark):
    def make_node(tree_id, node_no, feature, threshold, n_samples):
        values = tree_id, node_no, feature, threshold, n_samples
        return dict(zip(schemas.FOREST_NODES.names, values))

    nodes = [
        make_node(0, 1, "x", 0.0, 2),
        make_node(0, 2, "colour", 9.0, 2),
        make_node(0, 4, None, None, 1),
        make_node(1, 2, "x", 0.0, 50),
    ]
    malformed_forest = Forest.from_nodes(
        frame(spark, nodes, schemas.FOREST_NODES), ["x"]
    )
    points_df = spark.createDataFrame([(0.0,), (1.0,)], "x double")
    assert collect_column(
        malformed_forest.score(points_df), "mean_path", order_by="x"
    ) == [2, 1]


def test_extreme_outlier_is_only_alert_in_twenty_rows(spark):
    points_pdf = generate_points(20)
    points_pdf.loc[7, "x"] = 1e9
    _, predictions_df = Detector.fit(
        spark.createDataFrame(points_pdf), SMALL_FOREST_SETTINGS
    )
    assert collect_column(predictions_df.where("prediction = -1"), "row_id") == [7]


@pytest.mark.parametrize(
    ("count", "share", "alerts"), [(61, 0.05, 3), (62, 0.05, 4), (101, 0.07, 7)]
)
def test_contamination_determines_alert_count(spark, count, share, alerts):
    points_df = spark.createDataFrame(generate_points(count))
    _, predictions_df = Detector.fit(
        points_df, replace(SMALL_FOREST_SETTINGS, contamination=share)
    )
    assert predictions_df.where("prediction = -1").count() == alerts


@pytest.mark.parametrize("count", [1, 40])
def test_identical_rows_raise_no_alert(spark, count):
    identical_df = spark.range(count).selectExpr("id AS row_id", "1D AS x", "2D AS y")
    _, predictions_df = Detector.fit(identical_df, SMALL_FOREST_SETTINGS)
    assert collect_column(predictions_df, "raw_score") == pytest.approx([-0.5] * count)
    assert collect_column(predictions_df, "prediction") == [1] * count


def test_grouped_fit_matches_fitting_each_group_separately(rows):
    grouped_df = rows.selectExpr(
        "*", "CASE WHEN row_id = 0 THEN 2 ELSE int(row_id < 200) END AS kind"
    )
    _, predictions_df = Detector.fit(grouped_df, SMALL_FOREST_SETTINGS, groups=["kind"])
    for kind in range(3):
        _, expected_df = Detector.fit(
            grouped_df.where(f"kind = {kind}"), SMALL_FOREST_SETTINGS
        )
        assert_same_table(
            predictions_df.where(f"kind = {kind}").select(expected_df.columns),
            expected_df,
        )


def test_grouped_broadcast_scoring_avoids_shuffle_and_matches_cogroup_fallback(
    rows, monkeypatch
):
    grouped_df = rows.selectExpr("*", "row_id % 3 AS kind")
    forests = Forest.grow(
        grouped_df.where("kind > 0"), SMALL_FOREST_SETTINGS, groups=["kind"]
    )
    broadcast_scores_df = forests.score(grouped_df)
    monkeypatch.setattr(forest_module, "MAX_BROADCAST_NODES", 10)
    cogroup_scores_df = replace(forests).score(grouped_df)
    assert ") Exchange" not in get_physical_plan(broadcast_scores_df)
    assert "FlatMapCoGroupsInArrow" in get_physical_plan(cogroup_scores_df)
    assert_same_table(cogroup_scores_df, broadcast_scores_df)


@pytest.mark.parametrize("groups", [(), ("kind",)])
def test_reloaded_detector_gives_same_predictions_after_files_are_overwritten(
    spark, rows, tmp_path, groups
):
    grouped_df = rows.selectExpr("*", "row_id % 2 AS kind")
    fitted, predictions_df = Detector.fit(
        grouped_df, SMALL_FOREST_SETTINGS, groups=groups
    )
    fitted.save(str(tmp_path))
    reloaded = Detector.load(spark, str(tmp_path))
    fitted.save(str(tmp_path))
    assert sorted(reloaded.predict(grouped_df).collect()) == sorted(
        predictions_df.collect()
    )


def test_partially_saved_detector_cannot_be_loaded(spark, rows, forest, tmp_path):
    detector, _ = Detector.calibrate(forest, rows)
    detector.save(str(tmp_path))
    with stop_at_write("offsets"), pytest.raises(Stopped):
        detector.save(str(tmp_path))
    with pytest.raises(MissingInputError):
        Detector.load(spark, str(tmp_path))
    (backup_dir,) = (tmp_path / "_superseded").iterdir()
    assert_same_table(
        Detector.load(spark, str(backup_dir)).predict(rows), detector.predict(rows)
    )

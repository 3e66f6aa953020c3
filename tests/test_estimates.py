"""Tests for queries with no SQL equivalent, checked against brute force or held-out labels."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from flowsieve.models import clusters
from flowsieve.models.classifier import FlowClassifier
from flowsieve.operators import quantiles, sketches
from flowsieve.operators.sampling import exact_sample
from flowsieve.queries import detection, evaluation, traffic
from flowsieve.queries.statements import load_statement
from flowsieve.schemas import VOLUME_MEASURES
from flowsieve.sources.inputs import read_input
from tests.builders import collect_column, make_flow, frame, write_tables
from tests.comparison import run_sql
from tests.plain_forest import pairwise_auc, compute_reference_scores, rank_correlation

FEATURES = ["packet_size", "duration"]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def relabelled_dir(spark, small_dir, tmp_path_factory):
    """Write the small flows table in reverse order, with different labels on the last days."""
    flows = read_input(spark, small_dir, "flows").toArrow().to_pylist()
    for row in flows:
        if row["flow_time"].day >= 6:
            row["is_anomaly"] = row["row_id"] % 2
    return write_tables(tmp_path_factory.mktemp("relabelled"), flows=flows[::-1])


def run_reference_query(name, data_dir):
    return run_sql(load_statement(name), data_dir).to_pandas()


def assert_verdicts_match_reference(predictions_pdf, features):
    """Assert that 5% of rows are alerts and that scores rank-correlate with the reference forest."""
    assert (
        (predictions_pdf["anomaly_score"] < 0) == (predictions_pdf["prediction"] == -1)
    ).all()
    assert (predictions_pdf["prediction"] == -1).sum() == math.ceil(
        (len(predictions_pdf) - 1) / 20
    )
    features_pdf = (
        predictions_pdf[list(features)]
        .astype(float)
        .replace([np.inf, -np.inf], 0)
        .fillna(0)
    )
    reference_scores = compute_reference_scores(features_pdf, features_pdf, Random(1))
    assert rank_correlation(predictions_pdf["anomaly_score"], reference_scores) > 0.8


def join_with_expected(result_df, expected_pdf, join_key):
    actual_pdf = result_df.toPandas()
    assert len(actual_pdf) == len(expected_pdf)
    return actual_pdf.merge(
        expected_pdf, on=join_key, suffixes=("", "_expected"), validate="1:1"
    )


def test_fits_separate_forest_and_cutoff_per_protocol(spark, sample_dir):
    result_df = detection.detect_per_protocol(spark, sample_dir)
    predictions_pdf = join_with_expected(
        result_df, run_reference_query("placed_flows", sample_dir), "row_id"
    )
    for _, group in predictions_pdf.groupby("protocol"):
        assert (group["training_rows"] == len(group)).all()
        assert_verdicts_match_reference(group, FEATURES)


def test_rolling_detection_trains_on_previous_day(spark, awkward_dir):
    flows_pdf = run_reference_query("placed_flows", awkward_dir).set_index("row_id")
    flows_by_day = dict(list(flows_pdf.groupby(flows_pdf["flow_time"].dt.date)))
    predictions_pdf = detection.rolling_daily_detection(spark, awkward_dir).toPandas()

    assert set(predictions_pdf["flow_date"]) == {
        day for day in flows_by_day if day - timedelta(1) in flows_by_day
    }
    for day, group in predictions_pdf.groupby("flow_date"):
        train_pdf = flows_by_day[day - timedelta(1)][FEATURES]
        test_pdf = flows_by_day[day][FEATURES]
        assert sorted(group["row_id"]) == sorted(test_pdf.index)
        assert (group["training_rows"] == len(train_pdf)).all()
        reference_scores = compute_reference_scores(
            train_pdf, test_pdf.loc[group["row_id"]], Random(2)
        )
        assert rank_correlation(group["anomaly_score"], reference_scores) > 0.8


def test_scores_deliveries_with_model_trained_on_history(spark, small_dir):
    history_pdf = run_reference_query("placed_flows", small_dir)[FEATURES]
    result_df = detection.detect_on_new_flows(spark, small_dir)
    predictions_pdf = join_with_expected(
        result_df, run_reference_query("valid_deliveries", small_dir), "delivery_id"
    )
    reference_scores = compute_reference_scores(
        history_pdf, pd.concat([predictions_pdf[FEATURES], history_pdf]), Random(3)
    )
    reference_scores = reference_scores[: len(predictions_pdf)] - np.quantile(
        reference_scores[len(predictions_pdf) :], 0.05
    )
    assert rank_correlation(predictions_pdf["anomaly_score"], reference_scores) > 0.9
    assert predictions_pdf["anomaly_score"].mean() == pytest.approx(
        reference_scores.mean(), abs=0.02
    )


def test_parameter_search_evaluates_held_out_flows_and_marks_best(spark, sample_dir):
    flows_pdf = run_reference_query("placed_flows", sample_dir)
    is_train = flows_pdf["flow_time"] < detection.HELD_OUT_FROM
    train_pdf = flows_pdf[is_train]
    test_pdf = flows_pdf[~is_train & flows_pdf["is_anomaly"].notna()]
    trials = detection.iforest_parameter_search(spark, sample_dir).collect()

    assert len({(row.tree_count, row.max_samples) for row in trials}) == 6
    assert [row.roc_auc for row in trials if row.is_best] == [
        max(row.roc_auc for row in trials)
    ]
    for row in trials:
        assert (row.training_rows, row.test_rows) == (len(train_pdf), len(test_pdf))
        reference_scores = compute_reference_scores(
            train_pdf[FEATURES], test_pdf[FEATURES], Random(4), 25, row.max_samples
        )
        by_label = pd.Series(reference_scores).groupby(
            test_pdf["is_anomaly"].to_numpy()
        )
        auc = pairwise_auc(by_label.get_group(0), by_label.get_group(1))
        assert row.roc_auc == pytest.approx(auc, abs=0.05)


def test_classifier_ranks_held_out_anomalies_first(spark, sample_dir):
    predictions_pdf = detection.supervised_flow_classifier(spark, sample_dir).toPandas()
    flows_pdf = run_reference_query("clean_flows", sample_dir)
    test_pdf = flows_pdf[flows_pdf["flow_time"] >= detection.HELD_OUT_FROM]
    probability = predictions_pdf["anomaly_probability"]

    assert sorted(predictions_pdf["row_id"]) == sorted(test_pdf["row_id"])
    assert probability.between(0, 1).all()
    assert (predictions_pdf["predicted_label"] == (probability >= 0.5)).all()
    by_label = probability.groupby(predictions_pdf["is_anomaly"])
    assert pairwise_auc(by_label.get_group(1), by_label.get_group(0)) > 0.75


def test_classifier_has_no_label_leakage(spark, small_dir, relabelled_dir):
    original_probs, relabelled_probs = (
        collect_column(
            detection.supervised_flow_classifier(spark, data_dir),
            "anomaly_probability",
            "row_id",
        )
        for data_dir in (small_dir, relabelled_dir)
    )
    assert original_probs == relabelled_probs


def test_classifier_trained_on_single_class_predicts_smoothed_prior(spark):
    flows_df = frame(spark, [make_flow(row_id) for row_id in range(8)])
    predictions_df = FlowClassifier.fit(flows_df).predict(flows_df)
    assert collect_column(predictions_df, "anomaly_probability") == pytest.approx(
        [0.1] * 8
    )


def test_clusters_are_compact_converged_and_deterministic(
    spark, small_dir, relabelled_dir
):
    result_df = detection.traffic_clusters(spark, small_dir)
    assigned_pdf = join_with_expected(
        result_df, run_reference_query("clean_flows", small_dir), "row_id"
    )
    points_pdf = assigned_pdf[list(VOLUME_MEASURES)]
    inertia = (assigned_pdf["centre_distance"] ** 2).sum()
    cluster_means = points_pdf.groupby(assigned_pdf["cluster_no"]).transform("mean")

    assert set(assigned_pdf["cluster_no"]) == set(range(8))
    assert 1 <= inertia / ((points_pdf - cluster_means) ** 2).to_numpy().sum() <= 1.01
    assert inertia < 0.5 * ((points_pdf - points_pdf.mean()) ** 2).to_numpy().sum()
    rerun_df = detection.traffic_clusters(spark, relabelled_dir)
    assert sorted(rerun_df.collect()) == sorted(result_df.collect())


@pytest.mark.parametrize("rare_points", [2, 30])
def test_rare_points_among_duplicates_get_clusters(spark, rare_points):
    mostly_zero_expr = f"if(id <= {rare_points}, id / 10, 0D) AS x"
    points_df = spark.range(5000).selectExpr("id AS row_id", mostly_zero_expr)
    assigned_df = clusters.assign_nearest_centroid(
        points_df, clusters.fit_centroids(points_df, 8, ["x"]), ["x"]
    )
    assert set(collect_column(assigned_df, "cluster_no")) == set(
        range(min(8, rare_points + 1))
    )


def test_small_outlier_groups_in_large_dataset_get_centroids(spark):
    outlier_offset_expr = "CASE WHEN id < 3 THEN 900 WHEN id < 6 THEN 1800 ELSE 0 END"
    points_df = spark.range(500_000).selectExpr(
        "id AS row_id", f"randn(1) + {outlier_offset_expr} AS x", "randn(2) AS y"
    )
    centroids = clusters.fit_centroids(points_df, 8, ["x", "y"])
    assert sorted(centroids[:, 0])[-2:] == pytest.approx([900, 1800], abs=3)


@pytest.fixture(params=[256, 3], ids=["one merger", "several mergers"])
def mergers(request, monkeypatch):
    """Exercise single-level (small cluster) and two-level (large cluster) sketch merging."""
    monkeypatch.setattr(quantiles, "TASKS_PER_MERGER", request.param)


def test_sketches_of_heterogeneous_partitions_merge_within_error_bounds(spark, mergers):
    source_ip_expr = "double(if(id % 100 = 0, -1, if(id < 3000, -2, id))) AS source_ip"
    df = spark.range(300_000, numPartitions=7).selectExpr(
        "double(id) AS value", source_ip_expr
    )
    probabilities = [0.0, 0.05, 0.5, 0.999, 1.0]
    ((count, estimates),) = quantiles.approx_quantiles(df, probabilities).collect()
    assert count == 300_000
    assert estimates == pytest.approx([p * count for p in probabilities], abs=31)
    exact = quantiles.exact_quantiles(df, "value", probabilities).first().quantiles
    assert exact == pytest.approx([p * (count - 1) for p in probabilities], abs=1e-6)
    frequent_sources = sorted(sketches.estimate_frequent_sources(df).collect())
    assert frequent_sources == [
        (host, pytest.approx(3000, abs=150), count) for host in (-2, -1)
    ]


def test_distinct_counts_are_within_five_percent(spark, large_dir):
    exact_sql = f"""
        SELECT source_ip_bin, period_name, count(*) AS flow_count,
               count(DISTINCT source_ip) AS approx_sources,
               count(DISTINCT destination_ip) AS approx_destinations,
               count(DISTINCT (source_ip, destination_ip)) AS approx_pairs
        FROM (SELECT *, unnest([flow_time::DATE::VARCHAR, 'all']) AS period_name
              FROM ({load_statement("placed_flows")}))
        GROUP BY ALL
    """
    result_df = traffic.approx_distinct_hosts(spark, large_dir)
    joined_pdf = join_with_expected(
        result_df, run_sql(exact_sql, large_dir).to_pandas(), result_df.columns[:2]
    )
    assert (joined_pdf["flow_count"] == joined_pdf["flow_count_expected"]).all()
    for column in result_df.columns[3:]:
        assert joined_pdf[column].tolist() == pytest.approx(
            joined_pdf[f"{column}_expected"].tolist(), 0.05, 2
        )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, large_dir):
    flows_pdf = run_reference_query("placed_flows", large_dir)
    estimates = traffic.approx_feature_quantiles(spark, large_dir).collect()
    assert len(estimates) == 2 * flows_pdf["protocol"].nunique()
    for row in estimates:
        values = flows_pdf[row.feature][flows_pdf["protocol"] == row.protocol]
        assert row.flow_count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.95, 0.99), row[3:]):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_cutoffs_report_exact_counts(spark, large_dir):
    scored_pdf = run_sql("FROM scored_flows", large_dir).to_pandas()
    by_day = scored_pdf["anomaly_score"].groupby(
        scored_pdf["flow_time"].dt.strftime("%Y-%m-%d")
    )
    scores_by_period = dict(list(by_day), all=scored_pdf["anomaly_score"])
    cutoffs = evaluation.approx_score_cutoff(spark, large_dir).collect()
    assert {row.period_name for row in cutoffs} == set(scores_by_period)
    for period, count, cutoff, below_count, equal_count in cutoffs:
        scores = scores_by_period[period]
        assert count == len(scores)
        assert (below_count, equal_count) == (
            (scores < cutoff).sum(),
            (scores == cutoff).sum(),
        )
        assert equal_count > 0
        assert below_count - 1 <= 0.0505 * count
        assert below_count + equal_count + 1 >= 0.0495 * count


def test_finds_frequent_sources_when_hosts_outnumber_counters(spark, tmp_path):
    frequencies = {-1.0: 1 / 3, -2.0: 0.005, -3.0: 0.0039}
    hosts = [
        host
        for host, freq in frequencies.items()
        for _ in range(math.ceil(freq * 60_000))
    ]
    hosts += map(float, range(60_000 - len(hosts)))
    Random(6).shuffle(hosts)
    data_dir = write_tables(
        tmp_path, flows=[make_flow(n, source_ip=host) for n, host in enumerate(hosts)]
    )

    frequent_sources = traffic.approx_frequent_sources(spark, data_dir).collect()

    assert {row.total_flows for row in frequent_sources} == {60_000}
    counts = {row.source_ip: row.approx_flows for row in frequent_sources}
    assert counts == pytest.approx({-1.0: 20_000, -2.0: 300}, abs=60)


def test_score_sample_has_exact_size_and_is_unbiased(spark, large_dir):
    scored_pdf = run_sql("FROM scored_flows", large_dir).to_pandas()
    sample_pdf = evaluation.score_sample(spark, large_dir).toPandas()
    assert (
        len(sample_pdf.merge(scored_pdf))
        == sample_pdf["row_id"].nunique()
        == len(sample_pdf)
        == 20_000
    )
    for column in ("row_id", "anomaly_score"):
        for edge in scored_pdf[column].quantile(np.linspace(0, 1, 21)):
            expected_fraction = (scored_pdf[column] < edge).mean()
            assert (sample_pdf[column] < edge).mean() == pytest.approx(
                expected_fraction, abs=0.02
            )

    total_alerts = (scored_pdf["prediction"] == -1).sum()
    sampled_alerts = (sample_pdf["prediction"] == -1).sum()
    assert sorted(evaluation.sample_class_counts(spark, large_dir).collect()) == [
        ("Anomaly", total_alerts, sampled_alerts),
        ("Normal", len(scored_pdf) - total_alerts, 20_000 - sampled_alerts),
    ]


@pytest.mark.parametrize("total", [10, 11, 100_000])
def test_sample_is_independent_of_partitioning(spark, total):
    first_sample, second_sample = (
        collect_column(
            exact_sample(
                spark.range(total, numPartitions=num_partitions), 10, 42, ["id"]
            ),
            "id",
        )
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample
    assert len(set(first_sample)) == 10

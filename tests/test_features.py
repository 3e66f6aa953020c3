"""Tests for cleaning, cells, heavy hitters and the feature table, using hand-computed results."""

import math
import re

import pytest
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.operators import features, heavy_hitters
from flowsieve.operators.cells import aggregate_cells, aggregate_sliding_cells
from flowsieve.operators.cleaning import audit_cleaning, filter_valid_flows
from flowsieve.operators.features import (
    build_flagged_cells,
    build_processed_flows,
    with_cell_features,
)
from flowsieve.operators.profiling import find_duplicates
from flowsieve.queries.common import read_valid_flows
from flowsieve.runtime import MAX_BROADCAST_ROWS
from flowsieve.settings import TrafficRules
from flowsieve.sources.tables import PROCESSED_TRAFFIC, RAW_TRAFFIC
from tests.builders import DAY, at, collect_column, make_flow, frame, collect_tuples
from tests.comparison import assert_same_table, get_physical_plan


def make_cells_with_totals(spark, totals):
    return aggregate_cells(
        frame(
            spark,
            (make_flow(n, 300 * n, bytes_sent=float(t)) for n, t in enumerate(totals)),
        )
    )


def collect_heavy_hitter_totals(cells_df):
    return collect_column(
        heavy_hitters.filter_heavy_cells(heavy_hitters.flag_cells(cells_df)),
        "total_bytes_sent",
    )


def test_cleaning_removes_only_missing_measures_and_protocol_outliers(spark):
    flows_df = frame(
        spark,
        [
            make_flow(1, protocol=3.0, source_port=None, is_anomaly=None),
            make_flow(2, protocol=-3.0, destination_port=math.nan, bytes_sent=-5.0),
            make_flow(3, protocol=-3.01),
            make_flow(4, duration=None),
            make_flow(5, protocol=math.inf),
            make_flow(6, protocol=5.0, source_ip=math.nan),
        ],
    )
    assert collect_column(filter_valid_flows(flows_df), "row_id") == [1, 2]
    assert audit_cleaning(flows_df).first().asDict() == {
        "rows_before": 6,
        "rows_with_missing": 3,
        "protocol_outliers": 2,
        "rows_removed": 4,
        "rows_left": 2,
    }


def test_cells_aggregate_by_bin_and_window(spark):
    flows = [
        make_flow(1, 0, source_ip=0.45, bytes_sent=4.0, duration=1.0, is_anomaly=1),
        make_flow(
            2, 299.9, source_ip=0.54, bytes_sent=-1.0, packets_sent=5.0, is_anomaly=None
        ),
        make_flow(3, 300, is_anomaly=None),
    ]
    assert collect_tuples(
        aggregate_cells(frame(spark, flows)), *schemas.CELLS.fieldNames()
    ) == [
        (0.5, at(0), 3.0, 4.0, 2, 0.75, 4.0, 4.0, 1),
        (0.5, at(300), 1.0, 2.0, 1, 0.5, 3.0, 1.0, None),
    ]


def test_bin_and_window_sizes_are_configurable(spark):
    flows_df = frame(
        spark, [make_flow(1, 0, source_ip=0.6), make_flow(2, 3599, source_ip=1.4)]
    )
    cells_df = aggregate_cells(
        flows_df, TrafficRules(bin_decimals=0, window_minutes=60)
    )
    assert collect_tuples(cells_df, "source_ip_bin", "connection_count") == [(1.0, 2)]


def test_sliding_window_captures_burst_across_window_boundary(spark):
    cells_df = aggregate_sliding_cells(
        frame(spark, [make_flow(1, 290), make_flow(2, 310)])
    )
    assert collect_column(cells_df, "connection_count", order_by="window_start") == [
        1,
        2,
        2,
        2,
        2,
        1,
    ]


def test_threshold_uses_population_stddev(spark):
    cells_df = make_cells_with_totals(spark, [0] * 9 + [10])
    assert heavy_hitters.threshold_report(cells_df).first() == pytest.approx(
        (10, 1, 3, 7, 1, 10)
    )
    assert collect_heavy_hitter_totals(cells_df) == [10]


@pytest.mark.parametrize("totals", [[], [5], [0.1] * 10, [-0.3] * 1000])
def test_equal_totals_produce_no_heavy_hitters(spark, totals):
    assert collect_heavy_hitter_totals(make_cells_with_totals(spark, totals)) == []


def test_total_equal_to_threshold_is_not_heavy_hitter(spark):
    flagged_df = heavy_hitters.flag_cells(
        make_cells_with_totals(spark, [0, 2]), sigma=1.0
    )
    assert collect_column(flagged_df, "is_heavy_hitter") == [0, 0]


def test_iterative_clipping_finds_cells_masked_by_outlier(spark):
    clipped_df = heavy_hitters.clip_heavy_cells(
        make_cells_with_totals(spark, [1] * 20 + [50, 10_000])
    )
    assert collect_tuples(clipped_df, "round_no", "total_bytes_sent") == [
        (1, 10_000),
        (2, 50),
    ]


def test_robust_threshold_is_unaffected_by_outlier(spark):
    for outlier in (100, 1e12):
        cells_df = make_cells_with_totals(spark, [1, 2, 3, 4, 5, 20, outlier])
        heavy_df = heavy_hitters.robust_heavy_cells(cells_df)
        assert collect_column(heavy_df, "total_bytes_sent") == [20, outlier]
        assert heavy_df.first().threshold == pytest.approx(4 + 3.5 * 2 / 0.6745)


def test_episode_spans_multiple_days_and_ends_at_gap(spark):
    windows = [*range(280, 900), 901]
    cells_df = aggregate_cells(frame(spark, (make_flow(n, 300 * n) for n in windows)))
    episodes_df = heavy_hitters.heavy_episodes(cells_df)
    assert collect_tuples(
        episodes_df, "episode_start", "episode_end", "window_count"
    ) == [
        (at(280 * 300), at(900 * 300), 620),
        (at(901 * 300), at(902 * 300), 1),
    ]


def test_baseline_lookback_is_exactly_one_day_over_long_history(spark):
    flows = (make_flow(n, n * DAY / 4, bytes_sent=0.1) for n in range(100))
    flagged_df = heavy_hitters.flag_against_baseline(
        aggregate_cells(frame(spark, flows))
    )
    assert (
        collect_column(flagged_df, "baseline_cells", order_by="window_start")
        == [0, 1, 2, 3] + [4] * 96
    )
    assert not any(collect_column(flagged_df, "above_baseline"))


def test_flows_in_heavy_cell_are_enriched_with_flag_and_totals(spark):
    normal_flows = [make_flow(n, source_ip=float(n)) for n in range(10, 20)]
    heavy_flows = [
        make_flow(1, bytes_sent=500.0, is_anomaly=1),
        make_flow(2, duration=1.5),
    ]
    processed_df = build_processed_flows(frame(spark, normal_flows + heavy_flows))
    added_columns = schemas.PROCESSED_FLOWS.fieldNames()[13:]
    assert processed_df.count() == 12
    assert collect_tuples(
        processed_df.where("is_heavy_hitter = 1"), "row_id", *added_columns
    ) == [
        (1, 502.0, 0.5, 501.0, 2, 1.0, 1, 1),
        (2, 3.0, 0.5, 501.0, 2, 1.0, 1, 1),
    ]


def test_cell_features_default_to_zero_for_unmatched_flow(spark):
    cells = build_flagged_cells(frame(spark, [make_flow(1)]))
    enriched_df = with_cell_features(frame(spark, [make_flow(2, 300)]), cells)
    added_columns = [*schemas.WINDOW_FEATURES.fieldNames(), "is_heavy_hitter"]
    assert collect_tuples(enriched_df, *added_columns) == [(0, 0, 0, 0, 0)]


def test_sort_merge_and_broadcast_joins_give_same_features(spark, awkward_dir):
    flows_df = read_valid_flows(spark, awkward_dir)
    cells = build_flagged_cells(flows_df)
    shuffled_df = build_processed_flows(
        flows_df, cells._replace(rows=MAX_BROADCAST_ROWS + 1)
    )
    assert "SortMergeJoin" in get_physical_plan(shuffled_df)
    assert_same_table(shuffled_df, build_processed_flows(flows_df, cells))


def test_large_cell_join_shuffles_flows_once_and_splits_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(features, "MIN_TASK_FLOWS", 100)
    flows_df = frame(
        spark, (make_flow(n, 3 * DAY if n % 2 else 150 * n) for n in range(4000))
    )
    cells = build_flagged_cells(flows_df)._replace(rows=MAX_BROADCAST_ROWS + 1)
    processed_df = build_processed_flows(flows_df, cells)

    exchanges = re.findall(r"\) Exchange\n(.*)", get_physical_plan(processed_df))
    assert sum("destination_port" in input_columns for input_columns in exchanges) == 1
    partition_stats_df = processed_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("flows"), F.expr("count(DISTINCT date(flow_time)) AS days")
    )
    assert max(collect_column(partition_stats_df, "flows")) <= 1000
    assert (
        sum(collect_column(partition_stats_df, "days")) < partition_stats_df.count() + 7
    )


@pytest.mark.parametrize("giants", [[], [500.0]])
def test_robust_threshold_does_not_flag_near_constant_totals(spark, giants):
    totals = [5.0] * 52 + [5 + n * 2e-9 for n in range(1, 50)] + giants
    heavy_df = heavy_hitters.robust_heavy_cells(make_cells_with_totals(spark, totals))
    assert collect_column(heavy_df, "total_bytes_sent") == giants


def test_aggregation_prunes_scan_and_partially_aggregates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(aggregate_cells(read_valid_flows(spark, sample_dir)))
    assert "LessThanOrEqual(protocol,3.0)" in plan
    assert "source_port" not in plan
    assert "partial_sum" in plan
    assert plan.count(") Exchange") == 1


def test_find_duplicates_distinguishes_null_from_nan_but_not_signed_zeros(spark):
    flows = [
        make_flow(1, duration=None),
        make_flow(2, duration=math.nan),
        make_flow(3, duration=math.nan),
        make_flow(4, duration=0.0),
        make_flow(5, duration=-0.0),
        # These two rows have the same hash because hashing skips nulls.
        make_flow(6, source_port=None, destination_port=1.0),
        make_flow(7, source_port=1.0, destination_port=None),
    ]
    duplicates_df = find_duplicates(frame(spark, flows))
    assert collect_tuples(duplicates_df, *duplicates_df.columns) == [
        (3, 2, 2),
        (5, 4, 2),
    ]

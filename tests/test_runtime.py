"""Tests for intermediate results in the shared checkpoint directory and size-based broadcasting."""

from types import SimpleNamespace

import pytest

from flowsieve import files, runtime
from flowsieve.errors import ConfigurationError
from flowsieve.settings import ForestSettings, LoadClock, TrafficRules
from tests.comparison import get_physical_plan


def test_intermediate_results_use_configured_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(runtime.CHECKPOINT_SETTING)
    spooled = runtime.spool(spark.range(5))
    assert spooled.rows == runtime.checkpoint(spark.range(5)).rows == 5
    assert all(checkpoint_dir in path for path in spooled.frame.inputFiles())
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rejects_cluster_without_checkpoint_directory():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ConfigurationError, match=runtime.CHECKPOINT_SETTING):
        runtime.scratch_path(session, "anything")


def test_skewed_join_key_is_split_when_summary_is_too_large_to_broadcast(spark):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    summary_df = session.range(90_000).selectExpr("id AS key", "1 AS weight")
    joined_df = runtime.join_summary(
        skewed_df, runtime.Saved(summary_df, runtime.MAX_BROADCAST_ROWS + 1), ["key"]
    )
    partition_ids = joined_df.selectExpr(
        "spark_partition_id() AS task", "id"
    ).toPandas()["task"]
    assert len(partition_ids) == 90_000
    assert partition_ids.value_counts().max() < 10_000


@pytest.mark.parametrize(
    ("extra_rows", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_table_is_broadcast_only_up_to_row_threshold(spark, extra_rows, join):
    right_df = runtime.broadcast_if_small(
        spark.range(3), runtime.MAX_BROADCAST_ROWS + extra_rows
    )
    assert join in get_physical_plan(spark.range(10**12).join(right_df, "id"))


def test_short_lived_spools_deletes_only_spools_created_in_context(spark):
    outer_spool = runtime.spool(spark.range(5))
    with runtime.short_lived_spools(spark):
        (scoped_spool,) = runtime.run_concurrently(
            spark, lambda: runtime.spool(spark.range(5))
        )
        assert scoped_spool.frame.count() == 5
    assert not files.exists(spark, scoped_spool.frame.inputFiles()[0])
    assert outer_spool.frame.count() == 5


def test_spread_repartitions_only_inputs_with_too_few_partitions(spark):
    assert "Exchange" in get_physical_plan(
        runtime.spread(spark.range(10**6, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(
        runtime.spread(spark.range(10, numPartitions=1))
    )
    assert "Exchange" not in get_physical_plan(runtime.spread(spark.range(10**12)))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (LoadClock, {"step_seconds": 0}),
        (TrafficRules, {"window_minutes": 0}),
        (TrafficRules, {"sigma": -1}),
        (ForestSettings, {"features": ()}),
        (ForestSettings, {"trees": 0}),
        (ForestSettings, {"contamination": 0.6}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ConfigurationError):
        kind(**values)

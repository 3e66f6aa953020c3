"""Test warehouse table replacement, partition updates, crash recovery and lookups."""

from dataclasses import replace
from pathlib import Path

import pytest

from flowsieve.errors import MissingInputError
from flowsieve.plans import lookups
from flowsieve.runtime import checkpoint
from flowsieve.sources.tables import ALERTS, INGESTED_TRAFFIC, RAW_TRAFFIC
from flowsieve.sources.warehouse import Warehouse
from tests.builders import DAY, collect_column, make_flow, frame
from tests.comparison import get_physical_plan, run_sql
from tests.faults import Stopped, stop_at_write, inject_permanent_failure

THREE_DAY_FLOWS = [
    make_flow(1),
    make_flow(2, DAY),
    make_flow(3, DAY, is_anomaly=1),
    make_flow(4, 2 * DAY, is_anomaly=None),
]


def apply_row_changes(spark, warehouse, table, removed, added):
    warehouse.apply_changes(
        table, checkpoint(frame(spark, removed)), frame(spark, added)
    )


def test_missing_table_error_names_upstream_job(warehouse):
    with pytest.raises(MissingInputError, match="run 'transform' first"):
        warehouse.read(RAW_TRAFFIC)


def test_replace_overwrites_data_and_schema(spark, warehouse):
    old_df = spark.range(5).selectExpr("id AS row_id", "'x' AS note")
    assert warehouse.replace(replace(ALERTS, schema=old_df.schema), old_df) == 5
    assert warehouse.replace(ALERTS, frame(spark, [], ALERTS.schema)) == 0
    stored_df = spark.read.parquet(warehouse.path(ALERTS))
    assert stored_df.columns == ALERTS.columns
    assert stored_df.isEmpty()


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace(
            RAW_TRAFFIC,
            inject_permanent_failure(frame(spark, [make_flow(9)])),
            clustered=True,
        )
    assert collect_column(warehouse.read(RAW_TRAFFIC), "row_id") == [1, 2, 3, 4]


def test_replace_can_read_target_table_and_retains_previous_version(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    assert (
        warehouse.replace(RAW_TRAFFIC, warehouse.read(RAW_TRAFFIC).where("row_id > 2"))
        == 2
    )
    assert collect_column(warehouse.read(RAW_TRAFFIC), "row_id") == [3, 4]
    (superseded_dir,) = Path(warehouse.root, "_superseded", RAW_TRAFFIC.name).iterdir()
    assert collect_column(spark.read.parquet(str(superseded_dir)), "row_id") == [
        1,
        2,
        3,
        4,
    ]


def test_table_marked_outdated_after_interrupted_replace_stays_outdated(
    spark, warehouse
):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    with stop_at_write("warehouse/raw_traffic"), pytest.raises(Stopped):
        warehouse.replace(RAW_TRAFFIC, frame(spark, [make_flow(9)]))
    warehouse.mark_outdated([RAW_TRAFFIC])
    with pytest.raises(MissingInputError):
        warehouse.current(RAW_TRAFFIC)


def test_outdated_table_is_unreadable_until_replaced(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    warehouse.mark_outdated([RAW_TRAFFIC])
    with pytest.raises(MissingInputError, match="unfinished"):
        warehouse.current(RAW_TRAFFIC)
    warehouse.replace(RAW_TRAFFIC, frame(spark, [make_flow(9)]))
    assert collect_column(warehouse.read(RAW_TRAFFIC), "row_id") == [9]


def test_existing_warehouse_preserves_partition_period(spark, tmp_path):
    Warehouse(spark, str(tmp_path), period_hours=6).replace(
        RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS)
    )
    assert Warehouse(spark, str(tmp_path)).period_hours == 6


def test_update_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    first_day, second_day, _ = warehouse.periods(RAW_TRAFFIC)
    files_before = {
        day: warehouse.read(RAW_TRAFFIC, [day]).inputFiles()
        for day in (first_day, second_day)
    }

    apply_row_changes(
        spark,
        warehouse,
        RAW_TRAFFIC,
        [make_flow(2, DAY)],
        [make_flow(5, DAY), make_flow(6, 9 * DAY)],
    )

    assert collect_column(warehouse.read(RAW_TRAFFIC), "row_id") == [1, 3, 4, 5, 6]
    assert (
        warehouse.read(RAW_TRAFFIC, [first_day]).inputFiles() == files_before[first_day]
    )
    assert (
        warehouse.read(RAW_TRAFFIC, [second_day]).inputFiles()
        != files_before[second_day]
    )


@pytest.mark.parametrize(
    "table", [RAW_TRAFFIC, INGESTED_TRAFFIC], ids=lambda table: table.name
)
def test_update_clears_partitions_with_no_remaining_rows(spark, warehouse, table):
    warehouse.replace(table, frame(spark, THREE_DAY_FLOWS))
    apply_row_changes(spark, warehouse, table, THREE_DAY_FLOWS[2:], [])
    assert collect_column(warehouse.read(table), "row_id") == [1, 2]
    assert collect_column(spark.read.parquet(warehouse.path(table)), "row_id") == [1, 2]


def test_update_interrupted_during_staging_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    with stop_at_write("_pending/raw_traffic", after=True), pytest.raises(Stopped):
        apply_row_changes(spark, warehouse, RAW_TRAFFIC, [make_flow(1)], [make_flow(7)])
    assert collect_column(warehouse.current(RAW_TRAFFIC), "row_id") == [1, 2, 3, 4]


def test_recovery_completes_interrupted_update_with_missing_partition(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, THREE_DAY_FLOWS))
    second_day = warehouse.periods(RAW_TRAFFIC)[1]
    with stop_at_write("warehouse/raw_traffic"), pytest.raises(Stopped):
        apply_row_changes(
            spark, warehouse, RAW_TRAFFIC, [make_flow(2, DAY)], [make_flow(7, DAY)]
        )
    assert not list(
        Path(warehouse.path(RAW_TRAFFIC), f"period={second_day}").rglob("*.parquet")
    )

    with pytest.raises(MissingInputError):
        warehouse.read(RAW_TRAFFIC)
    assert collect_column(warehouse.current(RAW_TRAFFIC), "row_id") == [1, 3, 4, 7]


def test_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, warehouse, tmp_path
):
    host_flows = [make_flow(10 + n, source_ip=n / 7) for n in range(100)]
    warehouse.replace(INGESTED_TRAFFIC, frame(spark, THREE_DAY_FLOWS + host_flows))

    def get_plan_filters(df, filter_type):
        return next(
            line
            for line in get_physical_plan(df).splitlines()
            if line.startswith(filter_type)
        )

    by_time_df = lookups.read_flows_between(warehouse, "2024-01-02", "2024-01-03")
    assert collect_column(by_time_df, "row_id") == [2, 3]
    assert "period" in get_plan_filters(by_time_df, "PartitionFilters")
    assert "epoch_hour" in get_plan_filters(by_time_df, "PushedFilters")

    by_label_df = lookups.read_flows_by_label(warehouse, 1)
    assert collect_column(by_label_df, "row_id") == [3]
    assert "is_anomaly" in get_plan_filters(by_label_df, "PartitionFilters")

    by_source_df = lookups.read_flows_by_source(warehouse, 2.0)
    assert collect_column(by_source_df, "row_id") == [24]
    assert "EqualTo(source_ip,2.0)" in get_plan_filters(by_source_df, "PushedFilters")
    bloom_filter_columns_sql = f"""
        SELECT DISTINCT path_in_schema AS name
        FROM parquet_metadata('{warehouse.path(INGESTED_TRAFFIC)}/**/*.parquet')
        WHERE bloom_filter_offset IS NOT NULL
    """
    assert run_sql(bloom_filter_columns_sql, str(tmp_path))["name"].to_pylist() == [
        "source_ip"
    ]

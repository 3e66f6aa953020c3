"""Lookup, incremental update and repair queries for warehouse tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.models.detector import Detector
from flowsieve.operators.cells import aggregate_cells
from flowsieve.plans import daily, lookups, refresh, repair
from flowsieve.plans.archive import archive_flows
from flowsieve.plans.detect import read_features, store_alerts
from flowsieve.plans.transform import transform
from flowsieve.queries.common import read_forest, read_valid_flows
from flowsieve.runtime import broadcast_if_small, run_concurrently
from flowsieve.schemas import CELL_KEY
from flowsieve.sources import tables
from flowsieve.sources.inputs import read_input
from flowsieve.sources.warehouse import Warehouse


def flow_lookups(
    spark: SparkSession,
    data_dir: str,
    between: tuple[str, str] = ("2024-01-03 00:00:00", "2024-01-03 01:00:00"),
    source_ip: float = 0.25,
    label: int = 1,
) -> DataFrame:
    """Write the flows for fast lookups, then query them by time range, source IP and label."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(tables.INGESTED_TRAFFIC, read_input(spark, data_dir, "flows"))
    results = {
        "time": lookups.read_flows_between(warehouse, *between),
        "source": lookups.read_flows_by_source(warehouse, source_ip),
        "label": lookups.read_flows_by_label(warehouse, label),
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("lookup_name"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the flow table and tag each row as 'kept', 'inserted' or 'updated'."""
    warehouse = Warehouse.temporary(spark)
    changes, _ = run_concurrently(
        spark,
        lambda: refresh.find_newer_versions(
            warehouse, read_input(spark, data_dir, "flow_feed")
        ),
        lambda: warehouse.replace(
            tables.INGESTED_TRAFFIC, read_input(spark, data_dir, "flows")
        ),
    )
    actions = broadcast_if_small(
        refresh.merge_flows(warehouse, changes), changes.new.rows
    )
    merged = warehouse.read(tables.INGESTED_TRAFFIC)
    return merged.join(actions, "row_id", "left").fillna({"merge_action": "kept"})


def refresh_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the window aggregates from the feed and flag the affected cells."""
    warehouse = Warehouse.temporary(spark)
    flows = read_valid_flows(spark, data_dir)
    feed_changes, _, _ = run_concurrently(
        spark,
        lambda: refresh.find_newer_versions(
            warehouse, read_input(spark, data_dir, "flow_feed")
        ),
        lambda: warehouse.replace(tables.RAW_TRAFFIC, flows, clustered=None),
        lambda: warehouse.replace(tables.WINDOW_AGGREGATES, aggregate_cells(flows)),
    )
    changes = refresh.build_change_set(warehouse, tables.RAW_TRAFFIC, feed_changes.new)
    affected = refresh.refresh_cells(warehouse, changes).lookup.withColumn(
        "touched", F.lit(True)
    )
    cells = warehouse.read(tables.WINDOW_AGGREGATES)
    return cells.join(affected, list(CELL_KEY), "left").fillna({"touched": False})


def refresh_processed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the feature table from the feed and reflag heavy hitters against the new threshold."""
    warehouse = Warehouse.temporary(spark)
    changes, _ = run_concurrently(
        spark,
        lambda: refresh.find_newer_versions(
            warehouse, read_input(spark, data_dir, "flow_feed")
        ),
        lambda: transform(warehouse, read_input(spark, data_dir, "flows")),
    )
    refresh.refresh_features(warehouse, changes.new)
    return warehouse.read(tables.PROCESSED_TRAFFIC)


def daily_update_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed through all stages in daily batches and log each day's alert changes."""
    warehouse = Warehouse.temporary(spark)
    flows = read_input(spark, data_dir, "flows")
    feed = read_input(spark, data_dir, "flow_feed")
    forest, _, _ = run_concurrently(
        spark,
        lambda: read_forest(spark, data_dir),
        lambda: warehouse.replace(tables.INGESTED_TRAFFIC, flows, clustered=None),
        lambda: transform(warehouse, flows),
    )
    detector, predictions = Detector.calibrate(
        forest, read_features(warehouse, forest.features)
    )
    store_alerts(warehouse, predictions)
    for day in daily.list_arrival_days(feed):
        daily.apply_daily_update(warehouse, detector, feed, day)
    return warehouse.current(tables.ALERT_LOG)


def archive_old_flows(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (date(2024, 1, 3), date(2024, 1, 5), date(2024, 1, 5)),
) -> DataFrame:
    """Archive expired days of flows and return all flows, tagged as 'live' or 'archive'."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(tables.INGESTED_TRAFFIC, read_input(spark, data_dir, "flows"))
    for cutoff_date in run_dates:
        archive_flows(warehouse, warehouse, cutoff_date)
    live = warehouse.read(tables.INGESTED_TRAFFIC).withColumn(
        "stored_in", F.lit("live")
    )
    archived = warehouse.current(tables.ARCHIVED_FLOWS).withColumn(
        "stored_in", F.lit("archive")
    )
    return live.unionByName(archived, allowMissingColumns=True)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly source and export row counts to detect incomplete or duplicate loads."""
    exported = read_input(spark, data_dir, "warehouse_flows")
    return repair.reconcile(read_input(spark, data_dir, "flows"), exported)


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resync a stored copy of the exported flows with the source and return the repairs applied."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(
        tables.EXPORTED_FLOWS, read_input(spark, data_dir, "warehouse_flows")
    )
    return repair.repair(warehouse, read_input(spark, data_dir, "flows"))

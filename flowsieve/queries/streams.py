"""Streaming jobs that process all available input and then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.models.detector import Detector
from flowsieve.operators.cells import aggregate_cells
from flowsieve.queries.common import read_forest, read_points, read_valid_flows
from flowsieve.sources.inputs import input_path, read_input
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming import cells, landing, scoring, sessions
from flowsieve.streaming.runner import csv_stream, run_available_now, feed_stream


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV file exactly once as it arrives."""
    warehouse = Warehouse.temporary(spark)
    lines = csv_stream(spark, input_path(data_dir, "flow_csv_lines"))
    run_available_now(landing.load_csv_files(lines, warehouse))
    return warehouse.current(landing.LANDED_ROWS).drop("batch_no")


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each delivery once to the clean or quarantine table and return their union."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(landing.validate_and_route_deliveries(feed, warehouse))
    clean = warehouse.current(landing.CLEAN_DELIVERIES).withColumn(
        "outcome", F.lit("clean")
    )
    routed = clean.union(warehouse.current(landing.QUARANTINED_DELIVERIES))
    return routed.select("delivery_id", "row_id", "flow_time", "outcome")


def stream_upsert_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, keeping the latest version of each flow."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(landing.keep_latest_flows(feed, warehouse))
    return warehouse.current(landing.LATEST_FLOWS)


def stream_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute aggregates of on-time deliveries, routing late data separately."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(cells.aggregate_on_time(feed, warehouse))
    return warehouse.current(cells.ON_TIME_CELLS).select(schemas.CELLS.fieldNames())


def stream_corrected_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute aggregates as corrections update, move or invalidate flows."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(cells.aggregate_latest_versions(feed, warehouse))
    return warehouse.current(cells.CORRECTED_CELLS)


def stream_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heavy-hitter cells in the feed using a threshold computed from the loaded flows."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    history = aggregate_cells(read_valid_flows(spark, data_dir))
    run_available_now(cells.flag_live_cells(feed, warehouse, history))
    return warehouse.current(cells.LIVE_HEAVY_CELLS)


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each on-time delivery with the totals of its five-minute cell."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(cells.attach_live_features(feed, warehouse))
    return warehouse.current(cells.LIVE_FEATURES)


def stream_source_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flows by source host with a five-minute inactivity gap."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(sessions.track_sessions(feed, warehouse))
    return warehouse.current(sessions.SOURCE_SESSIONS).drop("batch_no")


def stream_score_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each alert once, using the saved forest and a threshold calibrated on loaded flows."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    detector, _ = Detector.calibrate(
        read_forest(spark, data_dir), read_points(spark, data_dir)
    )
    run_available_now(scoring.raise_alerts(feed, warehouse, detector))
    return warehouse.current(scoring.LIVE_ALERTS)


def stream_adaptive_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score deliveries with a forest whose oldest trees and threshold are refreshed daily."""
    feed, warehouse = _open_feed_and_warehouse(spark, data_dir)
    run_available_now(
        scoring.score_adaptively(feed, warehouse, read_input(spark, data_dir, "flows"))
    )
    return warehouse.current(scoring.ADAPTIVE_SCORES).select(
        "delivery_id",
        "row_id",
        "arrived_at",
        "packet_size",
        "duration",
        "generation",
        "anomaly_score",
        "prediction",
    )


def _open_feed_and_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse]:
    return feed_stream(spark, input_path(data_dir, "flow_feed")), Warehouse.temporary(
        spark
    )

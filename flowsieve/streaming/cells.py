"""Streaming jobs that maintain cell aggregates, heavy hitters and window features from the feed."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsieve import schemas
from flowsieve.operators.cells import (
    aggregate_cells,
    merge_cell_sums,
    sum_cells,
    with_cell_key,
    with_means,
)
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.features import with_cell_features, with_packet_size
from flowsieve.operators.feed import GRACE_SECONDS, deduplicate_deliveries, is_on_time
from flowsieve.operators.heavy_hitters import heavy_threshold
from flowsieve.plans.refresh import find_newer_versions, refresh_cells, upsert_flows
from flowsieve.runtime import Saved, checkpoint, run_concurrently, spool
from flowsieve.schemas import CELL_KEY, DOUBLE, LONG, TIME, schema
from flowsieve.settings import DEFAULT_RULES, TrafficRules
from flowsieve.sources.tables import DELIVERED_FLOWS, Table
from flowsieve.sources.warehouse import Partition, Warehouse
from flowsieve.streaming.once import (
    DELIVERY_KEY,
    append_new_deliveries,
    deduplicate_across_batches,
    is_batch_applied,
    add_batch_number,
)
from flowsieve.streaming.runner import create_batch_writer

_CELL_KEY_SCHEMA = schema(source_ip_bin=DOUBLE, window_start=TIME)
_RUNNING_TOTALS_SCHEMA = schema(
    schemas.CELLS, total_duration=DOUBLE, total_packets_sent=DOUBLE, batch_no=LONG
)

ON_TIME_CELLS = Table(
    "on_time_cells",
    _RUNNING_TOTALS_SCHEMA,
    CELL_KEY,
    "stream aggregates",
    "window_start",
)
LATE_DELIVERIES = Table(
    "late_deliveries",
    schemas.DELIVERIES,
    DELIVERY_KEY,
    "stream aggregates",
    "arrived_at",
)
LIVE_CELLS = Table(
    "live_cells",
    _RUNNING_TOTALS_SCHEMA,
    CELL_KEY,
    "stream heavy-hitters",
    "window_start",
)
LIVE_HEAVY_CELLS = Table(
    "live_heavy_cells",
    schema(
        _CELL_KEY_SCHEMA,
        total_bytes_sent=DOUBLE,
        connection_count=LONG,
        threshold=DOUBLE,
    ),
    CELL_KEY,
    "stream heavy-hitters",
    "window_start",
)
CORRECTED_FLOWS = replace(
    DELIVERED_FLOWS, name="corrected_flows", built_by="stream corrected"
)
CORRECTED_CELLS = Table(
    "corrected_cells", schemas.CELLS, CELL_KEY, "stream corrected", "window_start"
)
ON_TIME_DELIVERIES = Table(
    "on_time_deliveries",
    schemas.DELIVERIES,
    DELIVERY_KEY,
    "stream features",
    "flow_time",
)
LIVE_FEATURES = Table(
    "live_features",
    schema(
        schema(delivery_id=LONG, row_id=LONG, packet_size=DOUBLE),
        _CELL_KEY_SCHEMA,
        schemas.WINDOW_FEATURES,
    ),
    DELIVERY_KEY,
    "stream features",
    "window_start",
    "delivery_id",
)


def aggregate_on_time(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: TrafficRules = DEFAULT_RULES,
    grace_seconds: int = GRACE_SECONDS,
) -> DataStreamWriter:
    """Aggregate valid, on-time deliveries by cell and route late ones to a separate table.

    Lateness depends only on each delivery's event and arrival times, not on batch boundaries.
    """

    def process_batch(new_deliveries: Saved, batch_no: int) -> None:
        on_time = is_on_time(grace_seconds)
        on_time_df = new_deliveries.frame.where(on_time)
        run_concurrently(
            warehouse.spark,
            lambda: _merge_batch_into_cells(
                warehouse, ON_TIME_CELLS, on_time_df, batch_no, rules
            ),
            lambda: append_new_deliveries(
                warehouse, LATE_DELIVERIES, new_deliveries.where(~on_time)
            ),
        )

    handler = deduplicate_across_batches(warehouse, "aggregates", process_batch)
    return create_batch_writer(
        filter_valid_flows(feed, rules), warehouse, "aggregates", handler
    )


def flag_live_cells(
    feed: DataFrame,
    warehouse: Warehouse,
    history_df: DataFrame,
    rules: TrafficRules = DEFAULT_RULES,
) -> DataStreamWriter:
    """Track the feed's cells that exceed the heavy-hitter threshold computed from `history_df`.

    Late deliveries are always counted. Byte counts can be negative, so a flagged cell can fall back
    below the threshold.
    """
    threshold = F.lit(heavy_threshold(history_df, rules.sigma).first().threshold).cast(
        "double"
    )

    def process_batch(new_deliveries: Saved, batch_no: int) -> None:
        partitions = _merge_batch_into_cells(
            warehouse, LIVE_CELLS, new_deliveries.frame, batch_no, rules
        )
        cells_df = warehouse.read(LIVE_CELLS, partitions).withColumn(
            "threshold", threshold
        )
        warehouse.rewrite(
            LIVE_HEAVY_CELLS, partitions, cells_df.where("total_bytes_sent > threshold")
        )

    handler = deduplicate_across_batches(warehouse, "heavy_hitters", process_batch)
    return create_batch_writer(
        filter_valid_flows(feed, rules), warehouse, "heavy_hitters", handler
    )


def aggregate_latest_versions(
    feed: DataFrame, warehouse: Warehouse, rules: TrafficRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Aggregate each flow's latest version by cell as corrections update, move or invalidate flows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changes = find_newer_versions(warehouse, batch_df, CORRECTED_FLOWS)
        refresh_cells(warehouse, changes, CORRECTED_CELLS, CORRECTED_FLOWS, rules)
        upsert_flows(warehouse, CORRECTED_FLOWS, changes)

    return create_batch_writer(feed, warehouse, "corrected", process_batch)


def attach_live_features(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: TrafficRules = DEFAULT_RULES,
    grace_seconds: int = GRACE_SECONDS,
) -> DataStreamWriter:
    """Maintain a feature row for each valid, on-time delivery, with its cell's running totals.

    A new delivery changes every row in its cell, so each batch recomputes the affected cells.
    """
    warehouse.require_whole_windows(rules)
    join_keys = list(CELL_KEY)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deliveries = checkpoint(deduplicate_deliveries(batch_df))
        append_new_deliveries(warehouse, ON_TIME_DELIVERIES, deliveries)
        affected_cells = checkpoint(
            with_cell_key(deliveries.frame, rules).select(join_keys).distinct()
        )
        candidates_df = with_cell_key(
            warehouse.in_windows(ON_TIME_DELIVERIES, affected_cells.frame, rules), rules
        )
        affected_flows_df = with_packet_size(
            candidates_df.join(affected_cells.lookup, join_keys, "left_semi")
        )
        cells = checkpoint(aggregate_cells(affected_flows_df, rules))
        features = spool(
            with_cell_features(affected_flows_df, cells, rules).select(
                LIVE_FEATURES.columns
            )
        )
        warehouse.apply_changes(LIVE_FEATURES, removed=features, added=features.frame)

    on_time_df = filter_valid_flows(feed, rules).where(is_on_time(grace_seconds))
    return create_batch_writer(on_time_df, warehouse, "features", process_batch)


def _merge_batch_into_cells(
    warehouse: Warehouse,
    table: Table,
    flows_df: DataFrame,
    batch_no: int,
    rules: TrafficRules,
) -> list[Partition]:
    """Idempotently merge a batch into the stored cell totals and return the affected partitions."""
    partitions = warehouse.partitions_of(table, with_cell_key(flows_df, rules))
    existing_df = warehouse.current(table, partitions)
    if not is_batch_applied(existing_df, batch_no):
        batch_sums_df = sum_cells(with_cell_key(flows_df, rules))
        merged_df = merge_cell_sums(
            existing_df.select(batch_sums_df.columns).union(batch_sums_df)
        )
        warehouse.rewrite(
            table, partitions, add_batch_number(with_means(merged_df), batch_no)
        )
    return partitions

"""Incrementally refresh the warehouse tables with new and corrected flows from the feed.

Each step computes its changes from a table that is only updated afterwards, and each update is
atomic. An interrupted refresh can therefore be completed by rerunning it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.keys import KeySet
from flowsieve.operators.cells import finalise_cells, sum_cells, with_cell_key
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.features import build_processed_flows, with_updated_totals
from flowsieve.operators.feed import get_latest_versions, delivery_version
from flowsieve.operators.heavy_hitters import (
    flag_above,
    filter_heavy_cells,
    threshold_report,
)
from flowsieve.plans.reporting import Report, file_report
from flowsieve.runtime import Saved, checkpoint, run_concurrently
from flowsieve.schemas import CELL_KEY
from flowsieve.settings import DEFAULT_RULES, TrafficRules
from flowsieve.sources.tables import (
    ALERTS,
    DELIVERED_FLOWS,
    HEAVY_HITTERS,
    INGESTED_TRAFFIC,
    PLOT_SAMPLE,
    PROCESSED_TRAFFIC,
    RAW_TRAFFIC,
    RESULT_TABLES,
    WINDOW_AGGREGATES,
    Table,
)
from flowsieve.sources.warehouse import Revision, Warehouse


class ChangeSet(NamedTuple):
    """New flow versions and the existing table rows they supersede."""

    new: Saved
    old: Saved


def refresh(warehouse: Warehouse, feed: DataFrame) -> Report:
    """Apply a feed to the ingested flows and, if they have been built, to the feature tables."""
    warehouse.recover(INGESTED_TRAFFIC)
    warehouse.require(INGESTED_TRAFFIC)
    changes = find_newer_versions(warehouse, feed)
    if changes.new.rows:
        warehouse.mark_outdated([ALERTS, PLOT_SAMPLE])
        warehouse.recover(PROCESSED_TRAFFIC)
        if warehouse.is_ready(PROCESSED_TRAFFIC):
            refresh_features(warehouse, changes.new)
        else:
            warehouse.mark_outdated(RESULT_TABLES)
        merge_flows(warehouse, changes)
    return file_report(warehouse, "refresh", {"changed_flows": changes.new.rows})


def find_newer_versions(
    warehouse: Warehouse, feed: DataFrame, state_table: Table = DELIVERED_FLOWS
) -> ChangeSet:
    """Return each flow's latest delivery, unless `state_table` has the same or a newer version."""
    latest, existing = build_change_set(
        warehouse, state_table, checkpoint(get_latest_versions(feed))
    )
    if not existing.rows:
        return ChangeSet(latest, existing)
    known_versions = existing.lookup.select("row_id", delivery_version().alias("known"))
    is_newer = F.isnull("known") | (delivery_version() > F.col("known"))
    updates = checkpoint(
        latest.frame.join(known_versions, "row_id", "left")
        .where(is_newer)
        .drop("known")
    )
    return ChangeSet(
        updates,
        Saved(
            existing.frame.join(updates.lookup, "row_id", "left_semi"), existing.rows
        ),
    )


def build_change_set(warehouse: Warehouse, table: Table, updates: Saved) -> ChangeSet:
    """Pair `updates` with the matching rows in `table`, checkpointed so the lookup runs once."""
    if not warehouse.has(table):
        return ChangeSet(updates, Saved(warehouse.current(table), 0))
    return ChangeSet(updates, checkpoint(warehouse.with_ids(table, updates)))


def upsert_flows(warehouse: Warehouse, table: Table, changes: ChangeSet) -> None:
    """Upsert the new flow versions into `table`, replacing the old ones."""
    warehouse.apply_changes(table, removed=changes.old, added=changes.new.frame)


def upsert_ingested(warehouse: Warehouse, updates: Saved) -> ChangeSet:
    """Upsert `updates` into the ingested flows table, which no other update step reads."""
    changes = build_change_set(warehouse, INGESTED_TRAFFIC, updates)
    upsert_flows(warehouse, INGESTED_TRAFFIC, changes)
    return changes


def merge_flows(warehouse: Warehouse, feed_changes: ChangeSet) -> DataFrame:
    """Upsert the result of `find_newer_versions` into the ingested flows and record it as applied.

    Returns each changed `row_id` with its `merge_action`, 'inserted' or 'updated'.
    """
    changes = upsert_ingested(warehouse, feed_changes.new)
    upsert_flows(warehouse, DELIVERED_FLOWS, feed_changes)
    return (
        changes.new.frame.select("row_id")
        .join(changes.old.lookup, "row_id", "left")
        .selectExpr(
            "row_id", "if(flow_time IS NULL, 'inserted', 'updated') AS merge_action"
        )
    )


def refresh_cells(
    warehouse: Warehouse,
    changes: ChangeSet,
    cells_table: Table = WINDOW_AGGREGATES,
    flows_table: Table = RAW_TRAFFIC,
    rules: TrafficRules = DEFAULT_RULES,
) -> Saved:
    """Recompute the cells affected by the old or new rows in `changes` and return their keys.

    `flows_table` is the cells' source table, before the changes are applied. A maximum cannot be
    updated by subtraction, so affected cells are re-aggregated; the rest are copied unchanged.
    """
    columns = schemas.FLOWS.fieldNames()
    join_key = list(CELL_KEY)
    changed_flows = changes.old.frame.select(columns).union(
        changes.new.frame.select(columns)
    )
    affected_keys = checkpoint(
        with_cell_key(filter_valid_flows(changed_flows, rules), rules)
        .select(join_key)
        .distinct()
    )

    partitions = warehouse.partitions_of(cells_table, affected_keys.frame)
    recomputed = finalise_cells(
        sum_cells(
            _get_flows_in_cells(
                warehouse, flows_table, affected_keys, changes.new, rules
            )
        )
    )
    unchanged = warehouse.current(cells_table, partitions).join(
        affected_keys.lookup, join_key, "left_anti"
    )
    warehouse.rewrite(cells_table, partitions, unchanged.unionByName(recomputed))
    return affected_keys


def refresh_features(warehouse: Warehouse, updates: Saved) -> None:
    """Incrementally update the four transform tables to match a full rebuild with the same rules.

    `updates` shift the heavy-hitter threshold, which can change any cell's flag. Features are
    computed for the new versions, and updated for existing flows in recomputed or reflagged cells.
    """
    rules = warehouse.remembered(TrafficRules)
    join_key = list(CELL_KEY)
    changes = build_change_set(warehouse, RAW_TRAFFIC, updates)
    affected_keys = refresh_cells(warehouse, changes, rules=rules)
    cells = warehouse.read(WINDOW_AGGREGATES)
    flagged_cells = flag_above(
        cells, threshold_report(cells, rules.sigma).first().threshold
    )
    heavy_hitters = filter_heavy_cells(flagged_cells)
    flag_changes = (
        heavy_hitters.union(warehouse.current(HEAVY_HITTERS))
        .groupBy(join_key)
        .count()
        .where("count = 1")
    )

    stale_keys = checkpoint(
        affected_keys.frame.union(flag_changes.select(join_key)).distinct()
    )
    cell_totals = Saved(
        flagged_cells.join(stale_keys.lookup, join_key, "left_semi"), stale_keys.rows
    )
    window_flows = with_cell_key(
        warehouse.in_windows(RAW_TRAFFIC, stale_keys.frame, rules), rules
    )
    totals_update = Revision(
        window_flows.join(stale_keys.lookup, join_key, "left_semi"),
        lambda existing: with_updated_totals(existing, cell_totals, rules),
        cell_totals.is_small,
    )
    valid_flows = filter_valid_flows(updates.frame, rules).select(RAW_TRAFFIC.columns)
    # Also delete the new versions, since an interrupted refresh may have already written them.
    deletes = Saved(
        valid_flows.unionByName(changes.old.frame), updates.rows + changes.old.rows
    )
    inserts = build_processed_flows(valid_flows, cell_totals, rules)
    warehouse.apply_changes(PROCESSED_TRAFFIC, deletes, inserts, totals_update)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(HEAVY_HITTERS, heavy_hitters),
        lambda: warehouse.apply_changes(RAW_TRAFFIC, changes.old, valid_flows),
    )


def _get_flows_in_cells(
    warehouse: Warehouse,
    table: Table,
    cell_keys: Saved,
    updates: Saved,
    rules: TrafficRules,
) -> DataFrame:
    """Return the valid flows in the given cells, with `updates` replacing existing versions."""
    columns = schemas.FLOWS.fieldNames()
    existing = warehouse.in_windows(table, cell_keys.frame, rules).select(columns)
    unchanged = KeySet.of(updates, ["row_id"]).drop(existing)
    merged = with_cell_key(
        filter_valid_flows(unchanged.union(updates.frame.select(columns)), rules), rules
    )
    return merged.join(cell_keys.lookup, list(CELL_KEY), "left_semi")

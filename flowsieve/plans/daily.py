"""Daily incremental job: propagate one day's deliveries to the alerts and log the alert changes.

As in a refresh, each step computes its changes from a table that is only updated afterwards, and
the deliveries are committed last. Reruns are therefore idempotent, even after an interrupted run.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.functions.flows import is_alert
from flowsieve.functions.times import date_of
from flowsieve.keys import KeySet
from flowsieve.models.detector import Detector
from flowsieve.operators.cells import with_cell_key
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.features import with_packet_size
from flowsieve.plans.refresh import (
    find_newer_versions,
    refresh_features,
    upsert_flows,
    upsert_ingested,
)
from flowsieve.plans.reporting import Report, file_report
from flowsieve.runtime import (
    Saved,
    join_summary,
    broadcast_if_small,
    run_concurrently,
    spool,
)
from flowsieve.schemas import CELL_KEY, MEASURES
from flowsieve.settings import TrafficRules
from flowsieve.sources.tables import (
    ALERT_LOG,
    ALERTS,
    ALERTS_BY_PERIOD,
    DELIVERED_FLOWS,
    HEAVY_HITTERS,
    INGESTED_TRAFFIC,
    PLOT_SAMPLE,
    PROCESSED_TRAFFIC,
    RESULT_TABLES,
)
from flowsieve.sources.warehouse import Warehouse


def list_arrival_days(feed: DataFrame) -> list[date]:
    """Return the feed's distinct arrival dates, oldest first."""
    return sorted(
        day for (day,) in feed.select(date_of("arrived_at")).distinct().collect()
    )


def apply_daily_update(
    warehouse: Warehouse, detector: Detector, feed: DataFrame, run_date: date
) -> Report:
    """Apply deliveries that arrived on `run_date` to the ingested flows and the five result tables.

    `detector` must be the one that produced the existing alerts. Only delivered flows are scored,
    so it must not use cell aggregates as features. The result matches a full rebuild with the same
    detector.
    """
    if unsupported_features := set(detector.forest.features) - {
        *MEASURES,
        "packet_size",
    }:
        raise ConfigurationError(
            f"a detector on {sorted(unsupported_features)} needs 'refresh' and 'rescore'"
        )
    for table in (INGESTED_TRAFFIC, PROCESSED_TRAFFIC, ALERTS_BY_PERIOD):
        warehouse.recover(table)
        warehouse.require(table)
    feed_changes = find_newer_versions(
        warehouse, feed.where(date_of("arrived_at") == run_date)
    )
    if feed_changes.new.rows:
        rules = warehouse.remembered(TrafficRules)
        flows = with_packet_size(filter_valid_flows(feed_changes.new.frame, rules))
        warehouse.mark_outdated([PLOT_SAMPLE])
        new_alerts, *_ = run_concurrently(
            warehouse.spark,
            lambda: spool(detector.predict(flows).where(is_alert())),
            lambda: refresh_features(warehouse, feed_changes.new),
            lambda: upsert_ingested(warehouse, feed_changes.new),
            lambda: _partition_alerts_by_period(warehouse),
        )
        before, after = _find_affected_alerts(
            warehouse, feed_changes.new, new_alerts.frame, rules
        )
        _log_alert_changes(
            warehouse, _diff_alerts(before.frame, after.frame, detector), run_date
        )
        warehouse.apply_changes(ALERTS_BY_PERIOD, before, after.frame)
        upsert_flows(warehouse, DELIVERED_FLOWS, feed_changes)
    counts = run_concurrently(
        warehouse.spark, *(warehouse.read(table).count for table in RESULT_TABLES)
    )
    counts_by_table = {table.name: count for table, count in zip(RESULT_TABLES, counts)}
    report = {
        "run_date": run_date.isoformat(),
        "changed_flows": feed_changes.new.rows,
        "rows": counts_by_table,
    }
    return file_report(warehouse, "daily", report)


def _partition_alerts_by_period(warehouse: Warehouse) -> None:
    if not warehouse.periods(ALERTS_BY_PERIOD):
        warehouse.replace(ALERTS_BY_PERIOD, warehouse.read(ALERTS))


def _find_affected_alerts(
    warehouse: Warehouse, updates: Saved, new_alerts: DataFrame, rules: TrafficRules
) -> list[Saved]:
    """Return the before and after rows of alerts whose flow or heavy-hitter flag changed."""
    heavy_hitters = warehouse.read(HEAVY_HITTERS).select(
        *CELL_KEY, F.lit(1).alias("flag")
    )
    heavy_hitters = broadcast_if_small(heavy_hitters, heavy_hitters.count())

    def with_heavy_hitter_flag(alerts: DataFrame) -> DataFrame:
        return (
            with_cell_key(alerts, rules)
            .join(heavy_hitters, list(CELL_KEY), "left")
            .fillna({"flag": 0})
        )

    existing = warehouse.read(ALERTS_BY_PERIOD)
    updated_ids = KeySet.of(updates, ALERTS.key)
    stale_alerts = with_heavy_hitter_flag(updated_ids.drop(existing)).where(
        "flag != is_heavy_hitter"
    )
    before = spool(
        updated_ids.keep(existing).unionByName(stale_alerts, allowMissingColumns=True)
    )
    flag_changes = before.frame.where("flag IS NOT NULL")
    after = flag_changes.unionByName(
        with_heavy_hitter_flag(new_alerts), allowMissingColumns=True
    )
    return [
        before,
        spool(after.withColumn("is_heavy_hitter", F.col("flag"))[ALERTS.columns]),
    ]


def _diff_alerts(before: DataFrame, after: DataFrame, detector: Detector) -> DataFrame:
    """Return one change record per alert, with its new values, or its old values if withdrawn."""
    versions = before.select(*after.columns, F.lit(False).alias("is_after")).union(
        after.withColumn("is_after", F.lit(True))
    )
    return (
        join_summary(versions, detector.offsets, detector.forest.groups)
        .groupBy("row_id")
        .agg(
            F.when(F.min("is_after"), "raised")
            .when(F.max("is_after"), "updated")
            .otherwise("withdrawn")
            .alias("alert_change"),
            F.expr("max_by(anomaly_score + score_offset, is_after) AS raw_score"),
            F.expr("max_by(is_heavy_hitter, is_after) AS is_heavy_hitter"),
        )
    )


def _log_alert_changes(
    warehouse: Warehouse, changes: DataFrame, run_date: date
) -> None:
    """Add change records for alerts not yet logged for `run_date`.

    Entries from an interrupted run take precedence, as the alerts may already reflect its changes.
    """
    existing = warehouse.current(ALERT_LOG, [(run_date,)])
    new_entries = changes.join(existing, "row_id", "left_anti").withColumn(
        "run_date", F.lit(run_date)
    )
    warehouse.rewrite(ALERT_LOG, [(run_date,)], existing.unionByName(new_entries))

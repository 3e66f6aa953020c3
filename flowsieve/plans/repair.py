"""Reconcile exported flows against their source and repair any discrepancies."""

import logging

from pyspark.sql import DataFrame

from flowsieve.errors import VerificationError
from flowsieve.operators.reconciliation import (
    normalise_for_export,
    compare_hourly_counts,
    plan_repairs,
)
from flowsieve.runtime import checkpoint
from flowsieve.sources.tables import EXPORTED_FLOWS
from flowsieve.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare the hourly row counts of both tables. Mismatches log a warning instead of raising."""
    hourly_counts = checkpoint(compare_hourly_counts(source, target))
    mismatch_count = hourly_counts.frame.where("status != 'match'").count()
    if mismatch_count:
        logger.warning(
            "row counts differ in %d of %d hours", mismatch_count, hourly_counts.rows
        )
    return hourly_counts.frame


def repair(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Sync the export to exactly one row per `source` flow and return the repairs applied.

    Only partitions with discrepancies are rewritten. The result is then verified against `source`.
    """
    target = warehouse.current(EXPORTED_FLOWS)
    repairs = checkpoint(plan_repairs(source, target))
    if repairs.rows:
        repair_ids = repairs.lookup.select("row_id")
        deletes = (
            target.select("row_id", "flow_time")
            .distinct()
            .join(repair_ids, "row_id", "left_semi")
        )
        inserts = normalise_for_export(source).join(repair_ids, "row_id", "left_semi")
        warehouse.apply_changes(
            EXPORTED_FLOWS, removed=checkpoint(deletes), added=inserts
        )
        if not plan_repairs(source, warehouse.read(EXPORTED_FLOWS)).isEmpty():
            raise VerificationError(
                "the copy still differs from its source after the repair"
            )
    logger.info("repaired %d flows", repairs.rows)
    return repairs.frame

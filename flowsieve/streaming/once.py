"""Exactly-once processing helpers that handle duplicate deliveries and replayed micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.operators.feed import deduplicate_deliveries
from flowsieve.runtime import Saved, checkpoint, run_concurrently
from flowsieve.schemas import DELIVERY_METADATA, LONG, schema
from flowsieve.sources.tables import Table
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming.runner import BatchHandler

DELIVERY_KEY = ("delivery_id",)


def filter_new_deliveries(
    warehouse: Warehouse,
    table: Table,
    deliveries: Saved,
    seen_condition: Column | str = "true",
) -> DataFrame:
    """Return the `deliveries` that are not yet in `table`. The input must be deduplicated.

    A resent delivery has the same timestamps as the original, so the scan is pruned to the matching
    periods and to the row groups within the batch's ID range.
    """
    if not warehouse.has(table):
        return deliveries.frame
    existing_df = warehouse.current(
        table, warehouse.partitions_of(table, deliveries.frame)
    )
    ids_df = deliveries.lookup.select("delivery_id")
    min_id, max_id = deliveries.frame.selectExpr(
        "min(delivery_id)", "max(delivery_id)"
    ).first()
    existing_df = existing_df.where(F.col("delivery_id").between(min_id, max_id))
    seen_ids_df = (
        existing_df.where(seen_condition)
        .select("delivery_id")
        .join(ids_df, "delivery_id", "left_semi")
    )
    return deliveries.frame.join(seen_ids_df, "delivery_id", "left_anti")


def append_new_deliveries(
    warehouse: Warehouse, table: Table, deliveries: Saved
) -> None:
    """Append deliveries not yet in `table`. A replay after a partial write adds only missing rows."""
    warehouse.append(table, filter_new_deliveries(warehouse, table, deliveries))


def deduplicate_across_batches(
    warehouse: Warehouse, job_name: str, handler: Callable[[Saved, int], None]
) -> BatchHandler:
    """Wrap `handler` to drop deliveries seen in earlier batches, for jobs that store only totals.

    A ledger table records each delivery ID with its batch number, so a replayed batch yields the
    same deliveries again. `handler` can detect a replay with `is_batch_applied`.
    """
    ledger = Table(
        f"{job_name}_ledger",
        schema(DELIVERY_METADATA, batch_no=LONG),
        DELIVERY_KEY,
        "stream",
        "arrived_at",
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        new_deliveries = checkpoint(deduplicate_deliveries(batch_df))
        if warehouse.has(ledger):
            new_deliveries = checkpoint(
                filter_new_deliveries(
                    warehouse, ledger, new_deliveries, F.col("batch_no") < batch_no
                )
            )
        run_concurrently(
            warehouse.spark,
            lambda: handler(new_deliveries, batch_no),
            lambda: warehouse.append(
                ledger, add_batch_number(new_deliveries.frame, batch_no)
            ),
        )

    return process_batch


def add_batch_number(df: DataFrame, batch_no: int) -> DataFrame:
    """Add a `batch_no` column identifying the micro-batch that wrote each row."""
    return df.withColumn("batch_no", F.lit(batch_no).cast("long"))


def is_batch_applied(existing_df: DataFrame, batch_no: int) -> bool:
    """Return whether a batch was already applied. Updates are atomic, so one matching row suffices."""
    return not existing_df.where(F.col("batch_no") == batch_no).isEmpty()

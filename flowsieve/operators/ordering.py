"""Compute ranks and running totals without moving a large group into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.runtime import Saved, broadcast_if_small, checkpoint, task_count_for_rows

BLOCK = "block_no"

# Inputs with at most this many rows are not worth splitting into blocks.
MIN_BLOCK_ROWS = 50_000


def rank_top_n(
    rows: DataFrame, order: Sequence[Column | str], count: int, rank: str
) -> DataFrame:
    """Return the top `count` rows by `order`, numbered from 1 in a leading `rank` column."""
    top_rows = rows.orderBy(*order).limit(count)
    return top_rows.select(F.row_number().over(Window.orderBy(*order)).alias(rank), "*")


def split_into_ordered_blocks(
    rows: Saved, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Range-partition rows that are unique on `order` into blocks of similar size.

    Returns the rows with a `block_no` and the number of blocks. The blocks are checkpointed
    because Spark samples range boundaries, so they could change on recomputation.
    """
    num_blocks = task_count_for_rows(rows.frame.sparkSession, rows.rows, MIN_BLOCK_ROWS)
    if num_blocks == 1:
        return rows.frame.withColumn(BLOCK, F.lit(0)), 1
    partitioned = rows.frame.repartitionByRange(num_blocks, *order)
    return (
        checkpoint(partitioned.withColumn(BLOCK, F.spark_partition_id())).frame,
        num_blocks,
    )


def with_running_totals(
    rows: Saved,
    order: Sequence[str],
    totals: Mapping[str, str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add running totals up to and including the current row.

    `totals` maps each output column to the column it sums. Rows must be unique on `groups` and
    `order`. Sums are computed within each block, then offset by the totals of preceding blocks.
    """
    partitioned, num_blocks = split_into_ordered_blocks(rows, [*groups, *order])
    running_window = Window.partitionBy(*groups, BLOCK).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = partitioned.withColumns(
        {name: F.sum(source).over(running_window) for name, source in totals.items()}
    )
    if num_blocks == 1:
        return local_sums.drop(BLOCK)

    # Only one group can cross each block boundary, so there is at most one offset row per block.
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in totals)
    )
    block_offsets = (
        partitioned.groupBy(*groups, BLOCK)
        .agg(*(F.sum(source).alias(name) for name, source in totals.items()))
        .select(
            *groups,
            BLOCK,
            F.when(F.count("*").over(preceding_window) > 0, offset).alias("carry"),
        )
        .where("carry IS NOT NULL")
    )
    return (
        local_sums.join(
            broadcast_if_small(block_offsets, num_blocks), [*groups, BLOCK], "left"
        )
        .withColumns(
            {name: F.expr(f"{name} + coalesce(carry.{name}, 0)") for name in totals}
        )
        .select(*rows.frame.columns, *totals)
    )

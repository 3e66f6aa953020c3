"""Calibrate anomaly scores to probabilities with exact isotonic regression.

The fit pools adjacent scores whose anomaly rates violate monotonicity. Merge order does not affect
the result, so a window function first pools each run of non-decreasing rates, leaving at most one
pool per anomaly. Ranges of those pools are then processed in parallel and merged hierarchically,
a few ranges at a time. Rates within a range are strictly decreasing, so few pools remain.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_labelled, is_true_anomaly
from flowsieve.operators.ordering import BLOCK, split_into_ordered_blocks
from flowsieve.runtime import checkpoint

RANGES_PER_MERGE = 64

POOL_SCHEMA = pa.schema(
    {
        "anomaly_score": pa.float64(),
        "first_block": pa.int32(),
        "last_block": pa.int32(),
        "flow_count": pa.int64(),
        "anomaly_count": pa.int64(),
    }
)


def calibrate_scores(scored_flows: DataFrame) -> DataFrame:
    """Return counts and `anomaly_probability` for each distinct score of the labelled flows.

    The probabilities are the closest fit to the labels that is non-increasing in the score.
    """
    counts = (
        scored_flows.where(is_labelled())
        .groupBy("anomaly_score")
        .agg(
            F.count("*").alias("flow_count"),
            F.count_if(is_true_anomaly()).alias("anomaly_count"),
        )
    )
    scores, num_blocks = split_into_ordered_blocks(
        checkpoint(counts), ["anomaly_score"]
    )

    # Replicate each pool to every block it spans, keyed by the pool's minimum score.
    pool_rates = _pool_blocks(scores, num_blocks).selectExpr(
        f"explode(sequence(first_block, last_block)) AS {BLOCK}",
        "anomaly_score",
        "anomaly_count / flow_count AS rate",
    )
    latest_rate = F.min("rate").over(Window.partitionBy(BLOCK).orderBy("anomaly_score"))
    return (
        scores.unionByName(pool_rates, allowMissingColumns=True)
        .select(*counts.columns, latest_rate.alias("anomaly_probability"))
        .where("flow_count IS NOT NULL")
    )


def _pool_monotonic_runs(scores: DataFrame) -> DataFrame:
    block_window = Window.partitionBy(BLOCK).orderBy("anomaly_score")
    rate = F.col("anomaly_count") / F.col("flow_count")
    return (
        scores.withColumn("falls", rate < F.lag(rate).over(block_window))
        .withColumn("run_no", F.count_if("falls").over(block_window))
        .groupBy(BLOCK, "run_no")
        .agg(
            F.min("anomaly_score").alias("anomaly_score"),
            F.sum("flow_count").alias("flow_count"),
            F.sum("anomaly_count").alias("anomaly_count"),
        )
        .withColumns({"first_block": F.col(BLOCK), "last_block": F.col(BLOCK)})
        .select(POOL_SCHEMA.names)
    )


def _pool_blocks(scores: DataFrame, num_blocks: int) -> DataFrame:
    pools = _pool_monotonic_runs(scores)
    blocks_per_range = 1
    while True:
        ranges = pools.withColumn(
            "range_no", F.expr(f"first_block DIV {blocks_per_range}")
        )
        pools = ranges.groupBy("range_no").applyInArrow(
            _pool_adjacent_violators, pools.schema
        )
        if math.ceil(num_blocks / blocks_per_range) == 1:
            return pools
        blocks_per_range *= RANGES_PER_MERGE


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge all adjacent violators in each pass until the rates are strictly decreasing."""
    sorted_pools = pools.sort_by("anomaly_score")
    columns = [sorted_pools[name].to_numpy() for name in POOL_SCHEMA.names]
    reducers = (np.minimum, np.minimum, np.maximum, np.add, np.add)
    while True:
        *_, flow_counts, anomaly_counts = columns
        starts = np.flatnonzero(
            np.diff(anomaly_counts / flow_counts, prepend=np.inf) < 0
        )
        if len(starts) == len(flow_counts):
            return pa.table(columns, schema=POOL_SCHEMA)
        columns = [
            reducer.reduceat(values, starts)
            for reducer, values in zip(reducers, columns)
        ]

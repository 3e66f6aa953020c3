"""Sort-merge range join that matches each key to all of its prefixes.

The keys that share a prefix form an interval, and any two such intervals are nested or disjoint. A
single sweep over the sorted keys and interval endpoints therefore needs only a stack: an interval
is pushed at its start and popped at its end, and each key matches the current stack contents. Each
stack level is computed by one window expression.

The sweep is range-partitioned into blocks, each initialized with the stack state left by the
preceding blocks. Keys are salted so that a hot key is spread across several blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowsieve.llm.columns import range_index
from flowsieve.operators.ordering import with_running_totals
from flowsieve.runtime import Saved, checkpoint, task_count_for_rows

MIN_BLOCK_ROWS = 2_000
SAMPLES_PER_BLOCK = 32

# Sentinel bytes that never occur in UTF-8. The lower terminates a key, the higher an interval.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"


def join_matching_prefixes(points: Saved, prefixes: DataFrame) -> DataFrame:
    """Add a `stack` column of matching `prefixes` (prefix, value) to `points` (key, salt, ...).

    `stack` lists the values of all prefixes that the key starts with, shortest prefix first. Keys
    and prefixes are strings, prefixes are distinct, and `salt` is a long that varies between rows.
    """
    endpoints = _build_interval_events(prefixes)
    depths = range(1, (endpoints.frame.agg(F.max("depth")).first()[0] or 1) + 1)
    level_cols = [f"level_{depth}" for depth in depths]
    stack_updates = endpoints.frame.selectExpr(
        "at",
        *(
            f"if(depth = {depth}, move, NULL) AS {name}"
            for depth, name in zip(depths, level_cols)
        ),
    )
    sort_key = F.concat(
        F.encode("key", "utf-8"), F.lit(_END_OF_KEY), F.unhex(F.hex(F.xxhash64("salt")))
    )
    events = stack_updates.unionByName(
        points.frame.withColumn("at", sort_key), allowMissingColumns=True
    )
    boundaries = _sample_block_boundaries(events, points.rows + endpoints.rows)
    block = range_index(F.col("at"), boundaries)

    initial_stacks = _compute_initial_stacks(
        stack_updates.withColumn("block", block), level_cols, len(boundaries) + 1
    )
    window = (
        Window.partitionBy("block")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stack = F.array_compact(
        F.array(*(_last_non_null(name, window)["value"] for name in level_cols))
    )
    return (
        events.withColumn("block", block)
        .unionByName(initial_stacks, allowMissingColumns=True)
        .repartitionById(len(boundaries) + 1, "block")
        .select(*points.frame.columns, stack.alias("stack"))
        .where("key IS NOT NULL")
    )


def _last_non_null(col_name: str, rows: WindowSpec) -> Column:
    return F.last(col_name, ignorenulls=True).over(rows)


def _build_interval_events(prefixes: DataFrame) -> Saved:
    """Build each interval's start and end events, with the stack `depth` and its new value."""
    start = F.encode("prefix", "utf-8")
    endpoints = checkpoint(
        prefixes.withColumn("change", F.explode(F.lit([1, -1]))).select(
            F.when(F.col("change") == 1, start)
            .otherwise(F.concat(start, F.lit(_END_OF_INTERVAL)))
            .alias("at"),
            "change",
            F.expr("named_struct('value', if(change = 1, value, NULL)) AS move"),
        )
    )
    with_heights = with_running_totals(endpoints, ["at"], {"height": "change"})
    return checkpoint(
        with_heights.selectExpr("at", "height + if(change = 1, 0, 1) AS depth", "move")
    )


def _sample_block_boundaries(events: DataFrame, rows: int) -> list[bytes]:
    """Sample the events to choose block boundaries. These affect load balance, not the result."""
    num_blocks = task_count_for_rows(events.sparkSession, rows, MIN_BLOCK_ROWS)
    if num_blocks == 1:
        return []
    modulus = max(1, rows // (num_blocks * SAMPLES_PER_BLOCK))
    sampled = (
        events.where(F.pmod(F.xxhash64("at"), F.lit(modulus)) == 0)
        .select("at")
        .distinct()
    )
    sorted_keys = sorted(bytes(row.at) for row in sampled.collect())
    return sorted_keys[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]


def _compute_initial_stacks(
    stack_updates: DataFrame, level_cols: list[str], num_blocks: int
) -> DataFrame:
    """Return one row per block with the stack state at the start of that block."""
    block_ids = stack_updates.sparkSession.range(
        num_blocks, numPartitions=1
    ).selectExpr("int(id) AS block")
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        stack_updates.unionByName(block_ids, allowMissingColumns=True)
        .groupBy("block")
        .agg(
            *(
                F.expr(f"max_by({name}, nvl2({name}, at, NULL)) AS {name}")
                for name in level_cols
            )
        )
        .select(
            "block",
            *(
                _last_non_null(name, preceding_blocks).alias(name)
                for name in level_cols
            ),
        )
    )

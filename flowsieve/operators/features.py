"""Build the feature table by enriching each flow with its cell's aggregates."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.functions.flows import packet_size
from flowsieve.functions.times import epoch_hour
from flowsieve.operators.cells import aggregate_cells, with_cell_key
from flowsieve.operators.heavy_hitters import flag_cells
from flowsieve.operators.ordering import with_running_totals
from flowsieve.runtime import Saved, checkpoint, task_count_for_rows
from flowsieve.schemas import CELL_KEY
from flowsieve.settings import DEFAULT_RULES, TrafficRules

# Maps each cell column joined onto flows to its name in the feature table.
CELL_FEATURES = {
    "total_bytes_sent": "window_total_bytes",
    "connection_count": "window_conn_count",
    "avg_duration": "window_avg_duration",
    "anomaly_count_in_window": "window_anomaly_count",
    "is_heavy_hitter": "is_heavy_hitter",
}

# Approximate cap on the number of time spans (whole hours each) used to repartition flows by time.
MAX_SPANS = 200_000
MIN_TASK_FLOWS = 100_000


def with_packet_size(flows: DataFrame) -> DataFrame:
    """Add `packet_size`, the total bytes transferred in both directions."""
    return flows.withColumn("packet_size", packet_size())


def with_cell_features(
    flows: DataFrame, cells: Saved, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Add the cell key and features to each flow, filling features with 0 if no cell matches.

    A small cell table is broadcast to avoid shuffling flows. One join adds the totals and the flag.
    """
    return _join_cell_features(
        with_cell_key(flows, rules), cells.lookup, list(CELL_KEY)
    )


def build_flagged_cells(flows: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> Saved:
    """Aggregate valid `flows` into cells and flag heavy hitters, scanning the flows once."""
    cells = checkpoint(aggregate_cells(flows, rules))
    return Saved(flag_cells(cells.frame, rules.sigma), cells.rows)


def build_processed_flows(
    flows: DataFrame,
    flagged_cells: Saved | None = None,
    rules: TrafficRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the feature table from valid `flows`, reusing their `flagged_cells` if provided.

    If the cells are too large to broadcast, the flows are shuffled once, by time rather than by
    cell. Each partition then holds a contiguous time range and needs no further shuffle on write.
    """
    flagged_cells = flagged_cells or build_flagged_cells(flows, rules)
    keyed_flows = with_cell_key(with_packet_size(flows), rules)
    if flagged_cells.is_small:
        enriched = _join_cell_features(
            keyed_flows, flagged_cells.lookup, list(CELL_KEY)
        )
    else:
        enriched = _join_cell_features(
            *_repartition_by_time(keyed_flows, flagged_cells.frame), ["task", *CELL_KEY]
        )
    return enriched.select(schemas.PROCESSED_FLOWS.fieldNames())


def with_updated_totals(
    processed: DataFrame, flagged_cells: Saved, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Update feature rows with totals and flags from `flagged_cells`; keep unmatched rows as is."""
    totals = F.struct(
        *(F.col(source).alias(name) for source, name in CELL_FEATURES.items())
    )
    cell_totals = flagged_cells.lookup.select(*CELL_KEY, totals.alias("totals"))
    update_exprs = {
        name: F.expr(f"if(totals IS NULL, {name}, coalesce(totals.{name}, 0))")
        for name in CELL_FEATURES.values()
    }
    joined = with_cell_key(processed, rules).join(cell_totals, list(CELL_KEY), "left")
    return joined.withColumns(update_exprs).select(processed.columns)


def _join_cell_features(
    flows: DataFrame, cells: DataFrame, key: list[str]
) -> DataFrame:
    features = {
        source: name
        for source, name in CELL_FEATURES.items()
        if source in cells.columns
    }
    cell_features = cells.select(*key, *features).withColumnsRenamed(features)
    return flows.join(cell_features, key, "left").withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in features.values()}
    )


def _repartition_by_time(
    flows: DataFrame, cells: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition flows and cells by a time-ordered `task` id, balanced by flow count.

    Flow counts per span come from the cells. A span too large for one task is split by row id,
    which also spreads skewed cells, and its cells are replicated to each of its tasks.
    """
    hour = epoch_hour("window_start")
    hours, flow_count = (
        cells.agg(F.max(hour) - F.min(hour), F.sum("connection_count"))
        .fillna(1)
        .first()
    )
    span = {"span": epoch_hour("window_start", hours // MAX_SPANS + 1)}
    span_counts = (
        cells.withColumns(span)
        .groupBy("span")
        .agg(F.sum("connection_count").alias("flows"))
    )
    spans = F.broadcast(
        with_running_totals(
            checkpoint(span_counts), ["span"], {"flows_through": "flows"}
        )
    )
    num_tasks = task_count_for_rows(flows.sparkSession, flow_count, MIN_TASK_FLOWS)

    def build_task_sql(offset: str) -> str:
        return f"int((flows_through - flows + {offset}) DIV {math.ceil(flow_count / num_tasks)})"

    def repartition_by_task(df: DataFrame, task_sql: str) -> DataFrame:
        assigned = (
            df.withColumns(span)
            .join(spans, "span")
            .withColumn("task", F.expr(task_sql))
        )
        return assigned.repartitionById(num_tasks, "task")

    return (
        repartition_by_task(flows, build_task_sql("pmod(row_id, flows)")),
        repartition_by_task(
            cells,
            f"explode(sequence({build_task_sql('0')}, {build_task_sql('flows - 1')}))",
        ).hint("merge"),
    )

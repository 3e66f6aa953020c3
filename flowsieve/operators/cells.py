"""Traffic aggregates per cell, where a cell is one source bin in one time window.

Flows are partially aggregated before any shuffle, so even a skewed source with a third of all
traffic produces only one row per task and window. The aggregates are mergeable, which enables
sliding windows and incremental updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.functions.flows import is_true_anomaly, source_bin, window_start
from flowsieve.functions.times import date_of, floor_time
from flowsieve.schemas import CELL_KEY
from flowsieve.settings import DEFAULT_RULES, TrafficRules

# Maps each cell aggregate to its SQL expression and the function that merges partial results.
CELL_SUMS = {
    "total_bytes_sent": ("sum(bytes_sent)", "sum"),
    "total_bytes_received": ("sum(bytes_received)", "sum"),
    "connection_count": ("count(1)", "sum"),
    "total_duration": ("sum(duration)", "sum"),
    "total_packets_sent": ("sum(packets_sent)", "sum"),
    "max_bytes_sent": ("max(bytes_sent)", "max"),
    "anomaly_count_in_window": ("sum(is_anomaly)", "sum"),
}


def with_cell_key(flows: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Add each flow's `source_ip_bin` and `window_start`."""
    return flows.withColumns(
        {"source_ip_bin": source_bin(rules), "window_start": window_start(rules)}
    )


def sum_cells(keyed_flows: DataFrame) -> DataFrame:
    """Compute mergeable aggregates per cell from flows that already have the cell key."""
    agg_exprs = (F.expr(f"{sql} AS {name}") for name, (sql, _) in CELL_SUMS.items())
    return keyed_flows.groupBy(*CELL_KEY).agg(*agg_exprs)


def merge_cell_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per cell."""
    agg_exprs = (
        F.expr(f"{merge_fn}({name}) AS {name}")
        for name, (_, merge_fn) in CELL_SUMS.items()
    )
    return partial_sums.groupBy(*CELL_KEY).agg(*agg_exprs)


def with_means(cell_sums: DataFrame) -> DataFrame:
    """Add the mean duration and mean packets sent to the cell aggregates."""
    return cell_sums.selectExpr(
        "*",
        "total_duration / connection_count AS avg_duration",
        "total_packets_sent / connection_count AS avg_packets_sent",
    )


def finalise_cells(cell_sums: DataFrame) -> DataFrame:
    """Add the means and select the columns of the aggregate table's schema."""
    return with_means(cell_sums).select(schemas.CELLS.fieldNames())


def aggregate_cells(flows: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate already validated `flows` into one row of totals and means per non-empty cell."""
    return finalise_cells(sum_cells(with_cell_key(flows, rules)))


def aggregate_sliding_cells(
    flows: DataFrame, rules: TrafficRules = DEFAULT_RULES, slide_minutes: int = 1
) -> DataFrame:
    """Aggregate cells over sliding windows to capture bursts that cross a window boundary.

    Flows are pre-aggregated per slide interval, so only those sums are replicated across windows.
    """
    if slide_minutes < 1 or rules.window_minutes % slide_minutes:
        raise ValueError("the window must be a whole number of slides")
    keyed_flows = flows.withColumns(
        {
            "source_ip_bin": source_bin(rules),
            "window_start": floor_time("flow_time", slide_minutes * 60),
        }
    )
    window = F.window(
        "window_start", f"{rules.window_minutes} minutes", f"{slide_minutes} minutes"
    )
    partial_sums = sum_cells(keyed_flows).withColumn("window_start", window["start"])
    return finalise_cells(merge_cell_sums(partial_sums))


def cell_cardinality(cells: DataFrame) -> DataFrame:
    """Return one row with exact counts of cells, distinct source bins and distinct windows."""
    return cells.selectExpr(
        "count(1) AS aggregate_rows",
        "count(DISTINCT source_ip_bin) AS distinct_bins",
        "count(DISTINCT window_start) AS distinct_windows",
    )


def roll_up(flows: DataFrame, rules: TrafficRules = DEFAULT_RULES) -> DataFrame:
    """Roll up traffic per source bin by hour, day and week (from Monday), with exact source counts.

    Flows are scanned once and aggregated to one row per host and hour; the coarser grains and
    the distinct counts are derived from those rows.
    """
    hourly_by_host = flows.groupBy(
        "source_ip", floor_time("flow_time", 3600).alias("hour")
    ).agg(
        F.expr("count(1) AS connection_count"),
        F.expr("sum(bytes_sent) AS total_bytes_sent"),
        F.expr("sum(bytes_received) AS total_bytes_received"),
        F.expr("max(bytes_sent) AS max_bytes_sent"),
        F.expr("sum(duration) AS total_duration"),
        F.count_if(is_true_anomaly()).alias("anomaly_count"),
    )
    merge_exprs = [
        (F.max if name == "max_bytes_sent" else F.sum)(name).alias(name)
        for name in hourly_by_host.columns[2:]
    ]
    day = date_of("hour")
    period_starts = {
        "hour": F.col("hour"),
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
    }
    periods = (
        F.struct(
            F.lit(grain).alias("grain"),
            start.cast("timestamp_ntz").alias("period_start"),
        )
        for grain, start in period_starts.items()
    )
    return (
        hourly_by_host.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "source_ip")
        .agg(*merge_exprs)
        .groupBy("grain", "period_start", source_bin(rules).alias("source_ip_bin"))
        .agg(*merge_exprs, F.expr("count(1) AS distinct_sources"))
        .withColumn("total_duration", F.expr("total_duration / connection_count"))
        .withColumnRenamed("total_duration", "avg_duration")
    )

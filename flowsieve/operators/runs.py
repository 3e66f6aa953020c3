"""Merge nearby time spans into runs (gaps and islands): episodes, incidents and sessions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.times import date_of, floor_time, seconds

# Maps each column to the function that aggregates it over a run.
Aggregations = Mapping[str, Callable[[str], Column]]


def merge_spans(
    spans: DataFrame,
    partition_cols: Sequence[str],
    gap_seconds: int,
    aggregations: Aggregations,
) -> DataFrame:
    """Merge spans (`started_at`, `ended_at`) that overlap or are at most `gap_seconds` apart.

    One task handles all spans with the same `partition_cols` values, so groups should be small.
    """
    time_window = Window.partitionBy(*partition_cols).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.col("started_at") <= max_previous_end + seconds(gap_seconds)
    return (
        spans.withColumn("opens_run", F.when(continues_run, 0).otherwise(1))
        .withColumn("run_no", F.sum("opens_run").over(time_window))
        .groupBy(*partition_cols, "run_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
        .drop("run_no")
    )


def merge_runs(
    spans: DataFrame, key: str, gap_seconds: int, aggregations: Aggregations
) -> DataFrame:
    """Merge non-overlapping spans like `merge_spans`, scaling to a history of any length.

    Spans are first merged per key and day. Only a day's first and last runs can cross a day
    boundary, so the cross-day merge handles at most two rows per key and day.
    """
    dated_spans = spans.withColumn("day", date_of("started_at"))
    daily_runs = merge_spans(dated_spans, [key, "day"], gap_seconds, aggregations)
    day_window = Window.partitionBy(key, "day")
    start = F.col("started_at")
    is_interior = (start > F.min(start).over(day_window)) & (
        start < F.max(start).over(day_window)
    )
    rekeyed_runs = daily_runs.withColumn("day", F.when(is_interior, F.col("day")))
    return merge_spans(rekeyed_runs, [key, "day"], gap_seconds, aggregations).drop(
        "day"
    )


def sessionise_flows(
    flows: DataFrame, gap_seconds: int, aggregations: Aggregations
) -> DataFrame:
    """Group each source's flows into sessions, split by inactivity longer than `gap_seconds`.

    Flows in the same time bucket of `gap_seconds` always share a session, so they are
    pre-aggregated by bucket. This avoids sorting every flow of a high-volume host.
    """
    time_buckets = flows.groupBy(
        "source_ip", floor_time("flow_time", gap_seconds).alias("slot")
    ).agg(
        F.min("flow_time").alias("started_at"),
        F.max("flow_time").alias("ended_at"),
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
    )
    return merge_runs(time_buckets, "source_ip", gap_seconds, aggregations)

"""Streaming sessionization of the feed by source host, based on an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flowsieve.functions.flows import is_true_anomaly
from flowsieve.functions.times import seconds, time_literal
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.feed import GRACE_SECONDS, is_on_time
from flowsieve.operators.runs import sessionise_flows, merge_spans
from flowsieve.runtime import Saved, join_summary, checkpoint
from flowsieve.schemas import DOUBLE, LONG, TIME, schema
from flowsieve.settings import DEFAULT_RULES, TrafficRules
from flowsieve.sources.tables import Table
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming.once import (
    deduplicate_across_batches,
    is_batch_applied,
    add_batch_number,
)
from flowsieve.streaming.runner import create_batch_writer

_TOTALS_SCHEMA = schema(
    flow_count=LONG,
    total_bytes_sent=DOUBLE,
    total_bytes_received=DOUBLE,
    anomaly_count=LONG,
)
_TOTALS_AGGREGATIONS = dict.fromkeys(_TOTALS_SCHEMA.fieldNames(), F.sum)

# Sessions are partitioned by end hour, so a batch only updates the most recent partitions.
SOURCE_SESSIONS = Table(
    "source_sessions",
    schema(
        schema(source_ip=DOUBLE, started_at=TIME, ended_at=TIME),
        _TOTALS_SCHEMA,
        batch_no=LONG,
    ),
    ("source_ip", "started_at"),
    "stream sessions",
    time_column="ended_at",
    block_by="ended_at",
)


def track_sessions(
    feed: DataFrame,
    warehouse: Warehouse,
    rules: TrafficRules = DEFAULT_RULES,
    gap_seconds: int = 300,
    grace_seconds: int = GRACE_SECONDS,
) -> DataStreamWriter:
    """Maintain the sessions table from valid, on-time deliveries, including open sessions.

    Each batch's sessions are merged with stored sessions within `gap_seconds` of them, so an
    out-of-order flow can extend a session or merge two.
    """

    def write_sessions(new_deliveries: Saved, batch_no: int) -> None:
        new_sessions_df = _sessionize_flows(new_deliveries.frame, gap_seconds)
        if not warehouse.has(SOURCE_SESSIONS):
            warehouse.replace(
                SOURCE_SESSIONS, add_batch_number(new_sessions_df, batch_no)
            )
        elif new_deliveries.rows:
            _upsert_sessions(
                warehouse, checkpoint(new_sessions_df).frame, batch_no, gap_seconds
            )

    on_time_df = filter_valid_flows(feed, rules).where(is_on_time(grace_seconds))
    return create_batch_writer(
        on_time_df,
        warehouse,
        "sessions",
        deduplicate_across_batches(warehouse, "sessions", write_sessions),
    )


def _sessionize_flows(flows_df: DataFrame, gap_seconds: int) -> DataFrame:
    per_flow_metrics = {
        "flow_count": F.lit(1),
        "total_bytes_sent": F.col("bytes_sent"),
        "total_bytes_received": F.col("bytes_received"),
        "anomaly_count": is_true_anomaly().cast("int"),
    }
    return sessionise_flows(
        flows_df.withColumns(per_flow_metrics), gap_seconds, _TOTALS_AGGREGATIONS
    )


def _upsert_sessions(
    warehouse: Warehouse, new_sessions_df: DataFrame, batch_no: int, gap_seconds: int
) -> None:
    gap = seconds(gap_seconds)
    merge_bounds = checkpoint(
        new_sessions_df.groupBy("source_ip").agg(
            (F.min("started_at") - gap).alias("reach_from"),
            (F.max("ended_at") + gap).alias("reach_to"),
        )
    )
    ((lower_bound,),) = merge_bounds.frame.selectExpr(
        "string(min(reach_from))"
    ).collect()
    warehouse.recover(SOURCE_SESSIONS)
    recent_sessions_df = warehouse.read_between(
        SOURCE_SESSIONS, time_literal(lower_bound)
    )
    if is_batch_applied(recent_sessions_df, batch_no):
        return
    affected_sessions = checkpoint(
        join_summary(recent_sessions_df, merge_bounds, ["source_ip"])
        .where("ended_at >= reach_from AND started_at <= reach_to")
        .select(new_sessions_df.columns)
    )
    merged_df = merge_spans(
        affected_sessions.frame.union(new_sessions_df),
        ["source_ip"],
        gap_seconds,
        _TOTALS_AGGREGATIONS,
    )
    warehouse.apply_changes(
        SOURCE_SESSIONS,
        removed=affected_sessions,
        added=add_batch_number(merged_df, batch_no),
    )

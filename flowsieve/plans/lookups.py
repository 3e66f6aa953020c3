"""Look up flows by time, source or label without a full table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.times import time_literal
from flowsieve.sources.tables import INGESTED_TRAFFIC
from flowsieve.sources.warehouse import Warehouse


def read_flows_between(warehouse: Warehouse, start: str, end: str) -> DataFrame:
    """Read flows from `start` (inclusive) to `end` (exclusive), using partition pruning."""
    return warehouse.read_between(
        INGESTED_TRAFFIC, time_literal(start), time_literal(end)
    )


def read_flows_by_source(warehouse: Warehouse, source_ip: float) -> DataFrame:
    """Read flows from one source host, using Bloom filters and sort order to skip row groups."""
    return warehouse.read(INGESTED_TRAFFIC).where(F.col("source_ip") == source_ip)


def read_flows_by_label(warehouse: Warehouse, label: int) -> DataFrame:
    """Read flows with the given label, using partition pruning."""
    return warehouse.read(INGESTED_TRAFFIC).where(F.col("is_anomaly") == label)

"""Group hosts into connected components of the alert graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.graph.batches import CHUNK_ROWS
from flowsieve.graph.components import find_connected_components
from flowsieve.runtime import join_summary, checkpoint


def find_host_groups(alerts: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each host in an alert with its group's smallest host, host count and alert count."""
    host_pairs = checkpoint(
        alerts.groupBy(
            F.expr("greatest(source_ip, destination_ip) AS node"),
            F.expr("least(source_ip, destination_ip) AS smaller"),
        ).agg(F.count("*").alias("alerts"))
    )
    components = find_connected_components(
        host_pairs.where("smaller < node"), chunk_rows
    )

    members = (
        host_pairs.frame.selectExpr(
            "stack(2, node, alerts, smaller, 0L) AS (node, alerts)"
        )
        .groupBy("node")
        .agg(F.sum("alerts").alias("alerts"))
        .join(components.lookup, "node", "left")
        .selectExpr("node AS host_ip", "coalesce(smaller, node) AS group_ip", "alerts")
    )
    group_counts = members.groupBy("group_ip").agg(
        F.count("*").alias("group_hosts"), F.sum("alerts").alias("group_alerts")
    )
    return join_summary(members, checkpoint(group_counts), ["group_ip"]).select(
        "host_ip", "group_ip", "group_hosts", "group_alerts"
    )

"""Queries for alerting and for investigating the hosts involved."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.functions.flows import is_alert
from flowsieve.graph.exposure import trace_exposure
from flowsieve.graph.groups import find_host_groups
from flowsieve.graph.risk import rank_hosts
from flowsieve.models.detector import Detector
from flowsieve.models.neighbours import find_nearest_labelled_flows
from flowsieve.operators import alerts
from flowsieve.plans.detect import store_alerts
from flowsieve.queries.common import (
    read_forest,
    read_points,
    read_scored,
    read_valid_flows,
)
from flowsieve.sources.tables import ALERTS
from flowsieve.sources.warehouse import Warehouse


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predicted anomalies to the alerts table, most anomalous first."""
    warehouse = Warehouse.temporary(spark)
    store_alerts(warehouse, read_scored(spark, data_dir))
    return warehouse.read(ALERTS)


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most anomalous alerts and whether each is a true positive."""
    return alerts.worst_alerts(alerts.alert_rows(read_scored(spark, data_dir)))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each host's alerts into incidents, one per burst."""
    return alerts.group_incidents(alerts.alert_rows(read_scored(spark, data_dir)))


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its host's previous alert and traffic five minutes either side."""
    return alerts.alerts_in_context(read_scored(spark, data_dir))


def alert_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest historical labelled flows for each alert from the saved forest."""
    points = read_points(spark, data_dir, "bytes_sent", "bytes_received")
    _, predictions = Detector.calibrate(read_forest(spark, data_dir), points)
    return find_nearest_labelled_flows(
        predictions.where(is_alert()), read_scored(spark, data_dir)
    )


def alert_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of hosts linked by alerts, to show the extent of an attack."""
    return find_host_groups(alerts.alert_rows(read_scored(spark, data_dir)))


def anomaly_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts reachable from labelled anomaly sources, with their earliest exposure times."""
    return trace_exposure(read_valid_flows(spark, data_dir))


def host_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by propagating risk from alerting sources through the traffic graph."""
    return rank_hosts(read_scored(spark, data_dir))

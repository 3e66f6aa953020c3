"""Queries that train models and score flows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_alert
from flowsieve.functions.numbers import finite_or_zero
from flowsieve.functions.times import time_literal
from flowsieve.models import clusters, studies
from flowsieve.models.classifier import FlowClassifier
from flowsieve.models.detector import Detector
from flowsieve.models.forest import Forest
from flowsieve.operators.alerts import changed_verdicts
from flowsieve.operators.cells import aggregate_cells
from flowsieve.operators.features import build_processed_flows, with_packet_size
from flowsieve.queries.common import (
    read_forest,
    read_points,
    read_scored,
    read_valid_deliveries,
    read_valid_flows,
)
from flowsieve.runtime import scratch_path, spool, spread
from flowsieve.schemas import CELL_KEY, USABLE_FEATURES, VOLUME_MEASURES
from flowsieve.settings import DEFAULT_FOREST, ForestSettings
from flowsieve.sources.inputs import read_input
from flowsieve.sources.tables import FOREST_NODES
from flowsieve.sources.warehouse import Warehouse

# Flows on or after this date are held out as the test set.
HELD_OUT_FROM = "2024-01-06"

# Cell aggregates that do not leak the label.
CELL_MEASURES = (
    "total_bytes_sent",
    "total_bytes_received",
    "connection_count",
    "avg_duration",
    "avg_packets_sent",
    "max_bytes_sent",
)

_FEATURES = DEFAULT_FOREST.features
_PREDICTION_COLUMNS = ("anomaly_score", "prediction")


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on packet size and duration, and write it as one row per node."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(FOREST_NODES, Forest.grow(read_points(spark, data_dir)).nodes())
    return warehouse.read(FOREST_NODES)


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all flows, valid or not, with the saved forest, imputing missing features as 0."""
    flows = with_packet_size(read_input(spark, data_dir, "flows"))
    points = flows.select(
        "row_id", *(finite_or_zero(name).alias(name) for name in _FEATURES)
    )
    return read_forest(spark, data_dir).score(points)


def iforest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the saved forest's exact 5% cutoff on valid flows and return their predictions."""
    _, predictions = Detector.calibrate(
        read_forest(spark, data_dir), read_points(spark, data_dir)
    )
    return predictions.select(
        "row_id", "raw_score", "score_offset", *_PREDICTION_COLUMNS
    )


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each alert from the saved forest to its main feature: packet size or duration."""
    forest = read_forest(spark, data_dir)
    _, predictions = Detector.calibrate(forest, read_points(spark, data_dir))
    return studies.with_main_feature(forest, predictions.where(is_alert())).selectExpr(
        "row_id",
        "raw_score",
        "packet_size_bits AS size_bits",
        "duration_bits",
        "main_feature",
    )


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore historical flows with the saved forest and return those whose prediction changed."""
    history = with_packet_size(read_scored(spark, data_dir)).selectExpr(
        "row_id",
        *_FEATURES,
        "is_anomaly",
        "anomaly_score AS old_score",
        "prediction AS old_prediction",
    )
    _, predictions = Detector.calibrate(read_forest(spark, data_dir), history)
    return changed_verdicts(predictions)


def detect_anomalies_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies with a forest fitted on all 16 features that do not leak the label."""
    processed = build_processed_flows(read_valid_flows(spark, data_dir))
    points = spool(processed.select("row_id", "is_anomaly", *USABLE_FEATURES)).frame
    _, predictions = Detector.fit(points, ForestSettings(features=USABLE_FEATURES))
    return predictions.select("row_id", "is_anomaly", *_PREDICTION_COLUMNS)


def detect_on_new_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a detector on the input flows, then reload it and score the feed."""
    model_path = scratch_path(spark, "detector")
    detector, _ = Detector.fit(read_points(spark, data_dir))
    detector.save(model_path)
    deliveries = read_valid_deliveries(spark, data_dir, "row_id", *_FEATURES)
    return (
        Detector.load(spark, model_path)
        .predict(deliveries)
        .select(*deliveries.columns, *_PREDICTION_COLUMNS)
    )


def detect_per_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one forest per protocol and score each flow with the forest for its protocol."""
    _, predictions = Detector.fit(
        read_points(spark, data_dir, "protocol"), groups=["protocol"]
    )
    return predictions.select(
        "row_id", "protocol", "training_rows", *_PREDICTION_COLUMNS
    )


def detect_window_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous five-minute cells with a forest on all aggregates, not just bytes sent."""
    cells = aggregate_cells(read_valid_flows(spark, data_dir)).select(
        *CELL_KEY, *CELL_MEASURES
    )
    _, predictions = Detector.fit(
        spool(cells).frame, ForestSettings(CELL_MEASURES), key=CELL_KEY
    )
    return predictions.select(
        *CELL_KEY, "total_bytes_sent", "connection_count", *_PREDICTION_COLUMNS
    )


def rolling_daily_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day's flows with a detector fitted on the previous day."""
    predictions = studies.score_with_previous_day_model(
        read_points(spark, data_dir, "flow_time")
    )
    return predictions.select(
        "row_id", "flow_date", "training_rows", *_PREDICTION_COLUMNS
    )


def iforest_parameter_search(
    spark: SparkSession, data_dir: str, split_date: str = HELD_OUT_FROM
) -> DataFrame:
    """Grid search over tree count and sample size per tree, reporting ROC AUC on held-out days."""
    points = read_points(spark, data_dir, "flow_time", "is_anomaly")
    return studies.grid_search(*_train_test_split(points, split_date))


def supervised_flow_classifier(
    spark: SparkSession, data_dir: str, split_date: str = HELD_OUT_FROM
) -> DataFrame:
    """Train a classifier on flows before `split_date`; predict anomaly probability for the rest."""
    train_flows, test_flows = _train_test_split(
        read_valid_flows(spark, data_dir), split_date
    )
    predictions = FlowClassifier.fit(train_flows).predict(test_flows)
    return predictions.select(
        "row_id", "is_anomaly", "anomaly_probability", "predicted_label"
    )


def traffic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight clusters and return each flow's nearest cluster and distance to its centroid."""
    points = spool(
        spread(read_valid_flows(spark, data_dir).select("row_id", *VOLUME_MEASURES))
    )
    assignments = clusters.assign_nearest_centroid(
        points.frame, clusters.fit_centroids(points.frame)
    )
    return assignments.select("row_id", "cluster_no", "centre_distance")


def _train_test_split(flows: DataFrame, split_date: str) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("flow_time") < time_literal(split_date)
    return flows.where(is_train), flows.where(~is_train)

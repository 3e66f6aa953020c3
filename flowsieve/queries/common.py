"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.models.forest import Forest
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.features import with_packet_size
from flowsieve.operators.feed import deduplicate_deliveries
from flowsieve.settings import DEFAULT_FOREST
from flowsieve.sources.inputs import read_input


def read_valid_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input flows that pass validation."""
    return filter_valid_flows(read_input(spark, data_dir, "flows"))


def read_valid_deliveries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read valid, deduplicated feed deliveries, selecting `delivery_id` and the given columns."""
    feed = with_packet_size(
        filter_valid_flows(read_input(spark, data_dir, "flow_feed"))
    )
    return deduplicate_deliveries(feed.select("delivery_id", *columns))


def read_points(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read valid flows, selecting `row_id`, the model features and any extra columns."""
    flows = with_packet_size(read_valid_flows(spark, data_dir))
    return flows.select("row_id", *DEFAULT_FOREST.features, *extra_columns)


def read_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flows with precomputed anomaly scores and predictions."""
    return read_input(spark, data_dir, "scored_flows")


def read_forest(spark: SparkSession, data_dir: str) -> Forest:
    """Load the saved isolation forest."""
    return Forest.from_nodes(read_input(spark, data_dir, "stored_forest"))

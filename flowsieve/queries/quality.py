"""Data quality checks for source files and loaded flows."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import csv_lines, profiling
from flowsieve.operators.cleaning import audit_cleaning
from flowsieve.operators.features import build_processed_flows
from flowsieve.operators.feed import hourly_health
from flowsieve.queries.common import (
    read_points,
    read_valid_deliveries,
    read_valid_flows,
)
from flowsieve.settings import DEFAULT_FOREST
from flowsieve.sources.inputs import input_path, read_input, require_source
from flowsieve.sources.tables import QUARANTINED_LINES, RAW_TRAFFIC
from flowsieve.sources.warehouse import Warehouse


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing header columns and malformed lines for each source file."""
    return csv_lines.audit_files(read_input(spark, data_dir, "flow_csv_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed source lines with their location and failure reason."""
    warehouse = Warehouse.temporary(spark)
    lines = read_input(spark, data_dir, "flow_csv_lines")
    warehouse.replace(QUARANTINED_LINES, csv_lines.faulty_lines(lines))
    return warehouse.read(QUARANTINED_LINES)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and column count of the flows as stored in Parquet."""
    flows = spark.read.parquet(require_source(spark, input_path(data_dir, "flows")))
    return profiling.profile_table(flows)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly label distribution of the loaded flows."""
    return profiling.compute_label_distribution(read_input(spark, data_dir, "flows"))


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flows that have all required measures, excluding protocol outliers."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(RAW_TRAFFIC, read_valid_flows(spark, data_dir), clustered=None)
    return warehouse.read(RAW_TRAFFIC)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows rejected by each cleaning rule and the flows that remain."""
    return audit_cleaning(read_input(spark, data_dir, "flows"))


def duplicate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flows loaded under different IDs, which inflate the window totals."""
    return profiling.find_duplicates(read_input(spark, data_dir, "flows"))


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure before cleaning: missing values, range, mean, spread, exact median."""
    return profiling.profile_measures(read_input(spark, data_dir, "flows"))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed latency and counts of resent, invalid, early and late deliveries."""
    return hourly_health(read_input(spark, data_dir, "flow_feed"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the feed's model features, using the loaded flows as the baseline."""
    current = read_valid_deliveries(
        spark, data_dir, "flow_time", *DEFAULT_FOREST.features
    )
    return profiling.daily_drift(read_points(spark, data_dir), current)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each feature table column and the label."""
    return profiling.correlate_with_label(
        build_processed_flows(read_valid_flows(spark, data_dir))
    )

"""Queries that run the ingest, transform and detect stages, individually or end to end."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators.features import build_flagged_cells, build_processed_flows
from flowsieve.plans.detect import detect
from flowsieve.plans.ingest import CLOCK_PERIOD_HOURS, ingest
from flowsieve.plans.run import run_stages, summarise_run
from flowsieve.plans.transform import clean_and_aggregate, transform
from flowsieve.queries.common import read_valid_flows
from flowsieve.sources.inputs import input_path, read_input
from flowsieve.sources.tables import INGESTED_TRAFFIC, PROCESSED_TRAFFIC
from flowsieve.sources.warehouse import Warehouse


def ingest_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files into the typed flow table, adding row IDs and timestamps one second apart."""
    warehouse = Warehouse.temporary(spark, CLOCK_PERIOD_HOURS)
    ingest(warehouse, input_path(data_dir, "flow_csv_lines"))
    return warehouse.read(INGESTED_TRAFFIC)


def build_processed_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table: valid flows enriched with cell totals and a heavy-hitter flag."""
    warehouse = Warehouse.temporary(spark)
    transform(warehouse, read_input(spark, data_dir, "flows"))
    return warehouse.read(PROCESSED_TRAFFIC)


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the feature table, write alerts and return all scored flows."""
    warehouse = Warehouse.temporary(spark)
    flows = read_valid_flows(spark, data_dir)
    cells = build_flagged_cells(flows)
    clustered = not cells.is_small or warehouse.is_clustered(PROCESSED_TRAFFIC, flows)
    warehouse.replace(PROCESSED_TRAFFIC, build_processed_flows(flows, cells), clustered)
    return detect(warehouse).scored


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the CSV files and return the row count of each output table."""
    warehouse = Warehouse.temporary(spark, CLOCK_PERIOD_HOURS)
    run_stages(warehouse, input_path(data_dir, "flow_csv_lines"))
    return summarise_run(warehouse)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run mid-transform, resume from that stage and return the feature table."""
    warehouse = Warehouse.temporary(spark, CLOCK_PERIOD_HOURS)
    run_stages(warehouse, input_path(data_dir, "flow_csv_lines"), last="ingest")
    clean_and_aggregate(warehouse, warehouse.read(INGESTED_TRAFFIC))

    resumed_warehouse = Warehouse(spark, warehouse.root)
    run_stages(resumed_warehouse, first="transform", last="transform")
    return resumed_warehouse.read(PROCESSED_TRAFFIC)

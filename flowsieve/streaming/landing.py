"""Streaming ingestion jobs for CSV rows, validated deliveries and each flow's latest version."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flowsieve import schemas
from flowsieve.functions.flows import cleaning_outcome
from flowsieve.operators.csv_lines import parse_lines
from flowsieve.operators.feed import deduplicate_deliveries
from flowsieve.plans.refresh import find_newer_versions, upsert_flows
from flowsieve.runtime import checkpoint, run_concurrently
from flowsieve.schemas import LONG, TEXT, schema
from flowsieve.settings import DEFAULT_RULES, TrafficRules
from flowsieve.sources.csv_files import number_lines
from flowsieve.sources.tables import DELIVERED_FLOWS, LINE_KEY, Table
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming.once import (
    DELIVERY_KEY,
    append_new_deliveries,
    add_batch_number,
)
from flowsieve.streaming.runner import create_batch_writer

LANDED_ROWS = Table(
    "landed_rows",
    schema(schema(file_name=TEXT, line_no=LONG), schemas.CSV_VALUES, batch_no=LONG),
    LINE_KEY,
    "stream csv",
    folder_by=("batch_no",),
)
CLEAN_DELIVERIES = Table(
    "clean_deliveries", schemas.DELIVERIES, DELIVERY_KEY, "stream clean", "arrived_at"
)
QUARANTINED_DELIVERIES = Table(
    "quarantined_deliveries",
    schema(schemas.DELIVERIES, outcome=TEXT),
    DELIVERY_KEY,
    "stream clean",
    "arrived_at",
)
LATEST_FLOWS = replace(DELIVERED_FLOWS, name="latest_flows", built_by="stream upsert")


def load_csv_files(lines_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Parse each file from a `csv_stream` and write its typed rows exactly once."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        )
        parsed_df = add_batch_number(parse_lines(numbered_df), batch_no)
        warehouse.rewrite(LANDED_ROWS, [batch_no], parsed_df, clustered=True)

    return create_batch_writer(lines_df, warehouse, "csv", process_batch)


def validate_and_route_deliveries(
    feed: DataFrame, warehouse: Warehouse, rules: TrafficRules = DEFAULT_RULES
) -> DataStreamWriter:
    """Append each delivery exactly once to the clean table, or to quarantine with its reason."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deliveries_df = deduplicate_deliveries(batch_df)
        classified = checkpoint(
            deliveries_df.withColumn("outcome", cleaning_outcome(rules))
        )
        valid = classified.where("outcome = 'clean'")
        invalid = classified.where("outcome != 'clean'")
        run_concurrently(
            warehouse.spark,
            lambda: append_new_deliveries(warehouse, CLEAN_DELIVERIES, valid),
            lambda: append_new_deliveries(warehouse, QUARANTINED_DELIVERIES, invalid),
        )

    return create_batch_writer(feed, warehouse, "clean", process_batch)


def keep_latest_flows(feed: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest delivery for each flow, even when deliveries are read out of order."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_flows(
            warehouse,
            LATEST_FLOWS,
            find_newer_versions(warehouse, batch_df, LATEST_FLOWS),
        )

    return create_batch_writer(feed, warehouse, "upsert", process_batch)

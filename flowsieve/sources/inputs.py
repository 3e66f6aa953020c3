"""Readers for input tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flowsieve import files, schemas
from flowsieve.errors import MissingInputError

INPUT_SCHEMAS = {
    "flows": schemas.FLOWS,
    "flow_csv_lines": schemas.CSV_LINES,
    "flow_feed": schemas.DELIVERIES,
    "warehouse_flows": schemas.FLOWS,
    "gateway_flows": schemas.FLOWS,
    "scored_flows": schemas.SCORED_FLOWS,
    "stored_forest": schemas.FOREST_NODES,
}


def require_source(spark: SparkSession, path: str) -> str:
    """Return `path`, or raise a MissingInputError if nothing matches it."""
    if not files.glob_exists(spark, path):
        raise MissingInputError(f"source not found: {path}")
    return path


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet files with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(require_source(spark, path))


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_parquet(spark, input_path(data_dir, table), INPUT_SCHEMAS[table])

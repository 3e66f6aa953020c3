"""Small hand-made rows and tables. All values are made up for the tests."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve import schemas
from flowsieve.sources.inputs import INPUT_SCHEMAS, input_path

BASE_TIME = datetime(2024, 1, 1)
DAY = 86_400
HEADER = ",".join(schemas.CSV_COLUMNS)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `BASE_TIME`."""
    return BASE_TIME + timedelta(seconds=seconds)


def make_flow(row_id: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a valid, non-anomalous flow."""
    return {
        "row_id": row_id,
        "flow_time": at(seconds),
        "source_ip": 0.5,
        "destination_ip": -1.0,
        "source_port": 40_000.0,
        "destination_port": 443.0,
        "protocol": 1.0,
        "bytes_sent": 1.0,
        "bytes_received": 2.0,
        "packets_sent": 3.0,
        "packets_received": 4.0,
        "duration": 0.5,
        "is_anomaly": 0,
        **overrides,
    }


def make_delivery(delivery_id: int, flow: dict, delay: float = 0) -> dict:
    """Build a delivery of `flow` that arrives `delay` seconds after its `flow_time`."""
    arrived_at = flow["flow_time"] + timedelta(seconds=delay)
    return {"delivery_id": delivery_id, "arrived_at": arrived_at, **flow}


def scored(row_id: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a scored flow that is predicted normal."""
    score_defaults = {"is_heavy_hitter": 0, "anomaly_score": 0.1, "prediction": 1}
    return make_flow(row_id, seconds, **score_defaults | overrides)


def make_alert(row_id: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a scored flow that is predicted anomalous."""
    return scored(
        row_id, seconds, **{"anomaly_score": -0.1, "prediction": -1} | overrides
    )


def make_csv_line(**overrides: object) -> str:
    """Build a CSV data line in the standard column order."""
    flow = make_flow(0, **overrides)
    return ",".join(str(flow[column]) for column in schemas.CSV_COLUMNS.values())


def make_line_rows(file_name: str, *lines: str) -> list[dict]:
    """Build the line table rows for one file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.FLOWS
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            input_path(str(data_dir), name),
        )
    return str(data_dir)


def collect_column(df: DataFrame, column: str, order_by: str | None = None) -> list:
    """Collect one column's values, sorted by `order_by` or else by the column itself."""
    return [row[column] for row in df.orderBy(order_by or column).collect()]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]

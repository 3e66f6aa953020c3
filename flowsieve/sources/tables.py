"""Table definitions for the batch jobs: schemas, primary keys and partition layouts."""

from dataclasses import dataclass, replace

from pyspark.sql.types import BooleanType, StructType

from flowsieve import schemas
from flowsieve.schemas import CELL_KEY, DATE, DOUBLE, INT, LONG, TEXT, TIME, schema


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    Attributes:
        name: The table's directory name in the warehouse.
        schema: The schema exposed to readers.
        key: The primary key columns.
        built_by: The job to run when the table is missing.
        time_column: If set, the table is partitioned by period on this timestamp column.
        block_by: If set, each period is subpartitioned into blocks: by ranges of this ID column,
            or by hour if it is the time column. A block is the smallest unit an update rewrites.
        folder_by: Additional low-cardinality partition columns, nested below period and block.
        lookup_by: A column to sort files by and to write Bloom filters for.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    built_by: str
    time_column: str | None = None
    block_by: str | None = None
    folder_by: tuple[str, ...] = ()
    lookup_by: str | None = None

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return self.schema.fieldNames()


ROW_KEY = ("row_id",)
LINE_KEY = ("file_name", "line_no")

INGESTED_TRAFFIC = Table(
    "ingested_traffic",
    schemas.FLOWS,
    ROW_KEY,
    "ingest",
    time_column="flow_time",
    block_by="row_id",
    folder_by=("is_anomaly",),
    lookup_by="source_ip",
)
LOADED_FILES = Table(
    "loaded_files",
    schema(
        file_name=TEXT,
        run_no=INT,
        row_count=LONG,
        first_row_id=LONG,
        last_row_id=LONG,
        last_flow_time=TIME,
    ),
    ("file_name",),
    "ingest",
    folder_by=("run_no",),
)
FILE_AUDIT = Table(
    "file_audit",
    schema(
        file_name=TEXT,
        missing_columns=TEXT,
        standard_header=BooleanType(),
        blank_lines=LONG,
        data_lines=LONG,
        short_lines=LONG,
        long_lines=LONG,
        repeated_headers=LONG,
    ),
    ("file_name",),
    "audit",
)
QUARANTINED_LINES = Table(
    "quarantined_lines",
    schema(file_name=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT),
    LINE_KEY,
    "audit",
)

RAW_TRAFFIC = Table(
    "raw_traffic", schemas.FLOWS, ROW_KEY, "transform", "flow_time", "row_id"
)
WINDOW_AGGREGATES = Table(
    "ip_window_aggregates", schemas.CELLS, CELL_KEY, "transform", "window_start"
)
HEAVY_HITTERS = Table("heavy_hitters", schemas.HEAVY_CELLS, CELL_KEY, "transform")
PROCESSED_TRAFFIC = Table(
    "processed_traffic",
    schemas.PROCESSED_FLOWS,
    ROW_KEY,
    "transform",
    "flow_time",
    "row_id",
)

ALERTS = Table("alerts", schemas.ALERTS, ROW_KEY, "detect")
PLOT_SAMPLE = Table("plot_sample", schemas.PLOT_POINTS, ROW_KEY, "detect")
FOREST_NODES = Table(
    "forest_nodes", schemas.FOREST_NODES, ("tree_id", "node_no"), "detect"
)

DELIVERED_FLOWS = Table(
    "delivered_flows",
    schema(schemas.FLOWS, schemas.DELIVERY_METADATA),
    ROW_KEY,
    "refresh",
    "flow_time",
    "row_id",
)
EXPORTED_FLOWS = Table(
    "exported_flows", schemas.FLOWS, ROW_KEY, "repair", "flow_time", "row_id"
)
ARCHIVED_FLOWS = Table(
    "archived_flows",
    schema(schemas.FLOWS, archived_for=DATE),
    ROW_KEY,
    "archive",
    "flow_time",
)

# Partitioned layout of the alerts table, so the daily run rewrites only the blocks that change.
ALERTS_BY_PERIOD = replace(ALERTS, time_column="flow_time", block_by="row_id")
ALERT_LOG = Table(
    "alert_log",
    schema(
        run_date=DATE,
        row_id=LONG,
        alert_change=TEXT,
        raw_score=DOUBLE,
        is_heavy_hitter=INT,
    ),
    ("run_date", "row_id"),
    "daily",
    folder_by=("run_date",),
)

# Output tables of a full run, in publish order.
RESULT_TABLES = (
    RAW_TRAFFIC,
    WINDOW_AGGREGATES,
    HEAVY_HITTERS,
    PROCESSED_TRAFFIC,
    ALERTS,
)

"""Schemas and column groups for the input and output tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TEXT = StringType()
TIME = TimestampNTZType()

# Maps source CSV headers, in their standard order, to column names.
CSV_COLUMNS = {
    "SourceIP": "source_ip",
    "DestinationIP": "destination_ip",
    "SourcePort": "source_port",
    "DestinationPort": "destination_port",
    "Protocol": "protocol",
    "BytesSent": "bytes_sent",
    "BytesReceived": "bytes_received",
    "PacketsSent": "packets_sent",
    "PacketsReceived": "packets_received",
    "Duration": "duration",
    "IsAnomaly": "is_anomaly",
}
MEASURES = tuple(name for name in CSV_COLUMNS.values() if name != "is_anomaly")
REQUIRED_MEASURES = tuple(name for name in MEASURES if not name.endswith("_port"))
VOLUME_MEASURES = (
    "bytes_sent",
    "bytes_received",
    "packets_sent",
    "packets_received",
    "duration",
)

# A cell is the aggregated traffic of one source bin in one time window.
CELL_KEY = ("source_ip_bin", "window_start")

# All numeric feature table columns that are safe to train on. window_anomaly_count is derived
# from the label, so it is excluded to prevent target leakage.
USABLE_FEATURES = (
    *MEASURES,
    "packet_size",
    "source_ip_bin",
    "window_total_bytes",
    "window_conn_count",
    "window_avg_duration",
    "is_heavy_hitter",
)

# These columns are nearly unique. Disabling dictionary encoding cuts write cost by a third.
_HIGH_CARDINALITY_COLUMNS = (
    "row_id",
    "delivery_id",
    *VOLUME_MEASURES,
    "packet_size",
    "raw_score",
    "threshold",
    "line_text",
)
PARQUET_OPTIONS = {
    "compression": "zstd",
    **{
        f"parquet.enable.dictionary#{name}": "false"
        for name in _HIGH_CARDINALITY_COLUMNS
    },
}


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns`."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CSV_VALUES = schema(**dict.fromkeys(MEASURES, DOUBLE), is_anomaly=INT)
CSV_LINES = schema(file_name=TEXT, line_no=LONG, line_text=TEXT)
FLOWS = schema(schema(row_id=LONG, flow_time=TIME), CSV_VALUES)
DELIVERY_METADATA = schema(delivery_id=LONG, arrived_at=TIME)
DELIVERIES = schema(DELIVERY_METADATA, FLOWS)

CELLS = schema(
    source_ip_bin=DOUBLE,
    window_start=TIME,
    total_bytes_sent=DOUBLE,
    total_bytes_received=DOUBLE,
    connection_count=LONG,
    avg_duration=DOUBLE,
    avg_packets_sent=DOUBLE,
    max_bytes_sent=DOUBLE,
    anomaly_count_in_window=LONG,
)
HEAVY_CELLS = schema(
    source_ip_bin=DOUBLE,
    window_start=TIME,
    total_bytes_sent=DOUBLE,
    total_bytes_received=DOUBLE,
    connection_count=LONG,
    avg_duration=DOUBLE,
    anomaly_count_in_window=LONG,
    is_heavy_hitter=INT,
)
WINDOW_FEATURES = schema(
    window_total_bytes=DOUBLE,
    window_conn_count=LONG,
    window_avg_duration=DOUBLE,
    window_anomaly_count=LONG,
)
PROCESSED_FLOWS = schema(
    FLOWS,
    schema(packet_size=DOUBLE, source_ip_bin=DOUBLE),
    WINDOW_FEATURES,
    is_heavy_hitter=INT,
)

SCORED_FLOWS = schema(
    row_id=LONG,
    flow_time=TIME,
    source_ip=DOUBLE,
    destination_ip=DOUBLE,
    protocol=DOUBLE,
    bytes_sent=DOUBLE,
    bytes_received=DOUBLE,
    duration=DOUBLE,
    is_anomaly=INT,
    is_heavy_hitter=INT,
    anomaly_score=DOUBLE,
    prediction=INT,
)
ALERTS = schema(
    row_id=LONG,
    flow_time=TIME,
    source_ip=DOUBLE,
    destination_ip=DOUBLE,
    packet_size=DOUBLE,
    duration=DOUBLE,
    bytes_sent=DOUBLE,
    bytes_received=DOUBLE,
    protocol=DOUBLE,
    is_anomaly=INT,
    is_heavy_hitter=INT,
    anomaly_score=DOUBLE,
    prediction=INT,
)
PLOT_POINTS = schema(
    row_id=LONG,
    packet_size=DOUBLE,
    duration=DOUBLE,
    anomaly_score=DOUBLE,
    prediction=INT,
)
FOREST_NODES = schema(
    tree_id=LONG, node_no=LONG, feature=TEXT, threshold=DOUBLE, n_samples=LONG
)

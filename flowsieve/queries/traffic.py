"""Traffic aggregation by source bin and time window, and heavy-hitter detection."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import behaviour, cells, sketches
from flowsieve.operators import heavy_hitters as heavy
from flowsieve.operators.cleaning import filter_valid_flows
from flowsieve.operators.features import (
    CELL_FEATURES,
    build_flagged_cells,
    with_cell_features,
)
from flowsieve.operators.feed import get_latest_versions
from flowsieve.queries.common import (
    read_points,
    read_valid_deliveries,
    read_valid_flows,
)
from flowsieve.runtime import checkpoint
from flowsieve.schemas import CELL_KEY
from flowsieve.sources.inputs import read_input
from flowsieve.sources.tables import HEAVY_HITTERS, WINDOW_AGGREGATES
from flowsieve.sources.warehouse import Warehouse


def window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write traffic totals per source bin and five-minute window."""
    warehouse = Warehouse.temporary(spark)
    warehouse.replace(WINDOW_AGGREGATES, _build_cells(spark, data_dir))
    return warehouse.read(WINDOW_AGGREGATES)


def window_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cells, source bins and windows in the valid flows."""
    return cells.cell_cardinality(_build_cells(spark, data_dir))


def sliding_window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per source bin over five-minute windows with a one-minute slide."""
    return cells.aggregate_sliding_cells(read_valid_flows(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each source bin's traffic by hour, day and week."""
    return cells.roll_up(read_valid_flows(spark, data_dir))


def heavy_hitter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heavy-hitter threshold, its statistics and the fraction of cells above it."""
    return heavy.threshold_report(_build_cell_totals(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells whose bytes sent exceed the mean plus two standard deviations."""
    warehouse = Warehouse.temporary(spark)
    flagged = build_flagged_cells(read_valid_flows(spark, data_dir))
    warehouse.replace(HEAVY_HITTERS, heavy.filter_heavy_cells(flagged.frame))
    return warehouse.read(HEAVY_HITTERS)


def top_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cells by bytes sent, with their heavy-hitter flags."""
    return heavy.top_cells(heavy.flag_cells(_build_cell_totals(spark, data_dir)))


def heavy_hitter_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source bin's consecutive heavy-hitter windows into episodes."""
    flagged = heavy.flag_cells(_build_cell_totals(spark, data_dir))
    return heavy.heavy_episodes(flagged.where("is_heavy_hitter = 1"))


def heavy_hitter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three hosts by bytes sent in each heavy-hitter cell."""
    return heavy.top_sources(read_valid_flows(spark, data_dir))


def baseline_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cell with its source bin's trailing 24-hour baseline."""
    return heavy.flag_against_baseline(_build_cells(spark, data_dir))


def clipped_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters by sigma clipping, reapplying the rule to the unflagged cells."""
    return heavy.clip_heavy_cells(_build_cell_totals(spark, data_dir))


def robust_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters using a median-based threshold that is robust to extreme outliers."""
    return heavy.robust_heavy_cells(_build_cell_totals(spark, data_dir))


def sigma_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heavy-hitter rule's detections across several sigma values."""
    return heavy.sweep_sigma(read_valid_flows(spark, data_dir))


def join_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid deliveries to the loaded flows' cell features, using zeros when unmatched."""
    deliveries = read_valid_deliveries(
        spark, data_dir, "row_id", "flow_time", "source_ip"
    )
    enriched = with_cell_features(
        deliveries, build_flagged_cells(read_valid_flows(spark, data_dir))
    )
    return enriched.select("delivery_id", "row_id", *CELL_KEY, *CELL_FEATURES.values())


def scan_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 20 (host, window) pairs by distinct destination port count."""
    return behaviour.find_port_scanners(read_valid_flows(spark, data_dir))


def flood_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily top 20 (destination, window) pairs by distinct source count."""
    return behaviour.find_flood_targets(read_valid_flows(spark, data_dir))


def beaconing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure connection periodicity for each gateway host pair to detect beaconing."""
    return behaviour.detect_beaconing(
        filter_valid_flows(read_input(spark, data_dir, "gateway_flows"))
    )


def new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed sources that contact a destination for the first time, and flag the outliers."""
    feed = filter_valid_flows(
        get_latest_versions(read_input(spark, data_dir, "flow_feed"))
    )
    return behaviour.detect_new_contacts(read_valid_flows(spark, data_dir), feed)


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source, destination and pair counts per bin, daily and overall."""
    return sketches.estimate_distinct_hosts(read_valid_flows(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of the model features for each protocol."""
    return sketches.estimate_feature_quantiles(read_points(spark, data_dir, "protocol"))


def approx_frequent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hosts that originate at least 0.5% of all flows, with approximate counts."""
    return sketches.estimate_frequent_sources(read_valid_flows(spark, data_dir))


def _build_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.aggregate_cells(read_valid_flows(spark, data_dir))


def _build_cell_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the cell totals so computing and applying the threshold scans the flows once."""
    totals = _build_cells(spark, data_dir).select(
        *CELL_KEY, "total_bytes_sent", "connection_count"
    )
    return checkpoint(totals).frame

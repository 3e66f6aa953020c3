"""Tests that the daily run matches a rebuild and logs each change once, even if interrupted."""

from datetime import date

import pytest

from flowsieve import runtime, schemas
from flowsieve.errors import ConfigurationError
from flowsieve.models.detector import Detector
from flowsieve.models.forest import Forest
from flowsieve.plans.daily import apply_daily_update
from flowsieve.queries.maintenance import daily_update_run
from flowsieve.runtime import checkpoint
from flowsieve.sources import tables
from tests.builders import (
    DAY,
    make_delivery,
    make_flow,
    frame,
    collect_tuples,
    write_tables,
)
from tests.costs import measure_job

LONG_DURATION = {"duration": 9.0}
JAN_2 = date(2024, 1, 2)

# Long-duration flows trigger alerts. Outlier flow 1 keeps flow 2's cell below the heavy-hitter threshold.
BASELINE_FLOWS = [make_flow(10 + n, 3000 + 300 * n) for n in range(20)]
UNCHANGED_FLOWS = [
    make_flow(2, 300, bytes_sent=100.0, **LONG_DURATION),
    make_flow(5, 900, **LONG_DURATION),
    *BASELINE_FLOWS,
]
INITIAL_FLOWS = [
    make_flow(1, bytes_sent=1e6, **LONG_DURATION),
    make_flow(3, 600, **LONG_DURATION),
    *UNCHANGED_FLOWS,
]
DELIVERED_FLOWS = [
    make_flow(1, protocol=9.0),
    make_flow(3, 600, **LONG_DURATION),
    make_flow(4, 1200, **LONG_DURATION),
]


@pytest.fixture(scope="module")
def detector(spark):
    nodes = [
        (0, 1, "duration", 5.0, 100),
        (0, 2, None, None, 99),
        (0, 3, None, None, 1),
    ]
    forest = Forest.from_nodes(spark.createDataFrame(nodes, schemas.FOREST_NODES))
    return Detector(
        forest, checkpoint(spark.range(1).selectExpr("-0.7D AS score_offset"))
    )


def test_does_not_shuffle_stored_flows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 100)
    flows = [
        make_flow(n, n // 10, **LONG_DURATION if n % 100 == 0 else {})
        for n in range(12_000)
    ]
    nodes = [
        (0, 1, "duration", 5.0, 100),
        (0, 2, None, None, 99),
        (0, 3, None, None, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        flows=flows,
        flow_feed=[make_delivery(n, flows[n], DAY) for n in range(0, len(flows), 80)],
        stored_forest=[dict(zip(schemas.FOREST_NODES.names, node)) for node in nodes],
    )
    change_logs = []
    metrics = measure_job(
        spark, lambda: change_logs.append(daily_update_run(spark, data_dir))
    )

    assert metrics.shuffled_rows < len(flows) / 2
    expected_changes = [(n, "updated") for n in range(0, len(flows), 400)]
    assert collect_tuples(change_logs[0], "row_id", "alert_change") == expected_changes


def test_rejects_detector_using_cell_aggregate_features(spark, warehouse, detector):
    forest = Forest(detector.forest.trees, 3, ("window_conn_count", "duration"))
    feed_df = frame(spark, [], schemas.DELIVERIES)
    with pytest.raises(ConfigurationError, match="window_conn_count"):
        apply_daily_update(
            warehouse, Detector(forest, detector.offsets), feed_df, JAN_2
        )

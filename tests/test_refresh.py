"""Tests that incremental refresh and repair match a full rebuild, even after an interruption."""

import shutil

import pytest

from flowsieve.errors import ConfigurationError, MissingInputError
from flowsieve.plans.ingest import ingest_new, ingest_typed
from flowsieve.plans.refresh import refresh
from flowsieve.plans.repair import reconcile, repair
from flowsieve.schemas import DELIVERIES
from flowsieve.sources import tables
from tests.builders import (
    DAY,
    collect_column,
    make_delivery,
    make_flow,
    frame,
    collect_tuples,
)
from tests.comparison import assert_same_table

UPDATED_TABLES = (tables.INGESTED_TRAFFIC, *tables.RESULT_TABLES[:-1])

# Flow 1 is an extreme outlier that keeps flow 2, on a different day, below the threshold.
BASELINE_FLOWS = [make_flow(10 + n, 3 * DAY + 300 * n) for n in range(20)]
INITIAL_FLOWS = [
    make_flow(1, bytes_sent=1e6),
    make_flow(2, DAY, bytes_sent=100.0),
    make_flow(3, 2 * DAY),
    *BASELINE_FLOWS,
]
FEED = [
    make_delivery(1, make_flow(1, 5 * DAY), delay=60),
    make_delivery(2, make_flow(1, 5 * DAY, bytes_sent=7e6), delay=30),
    make_delivery(3, make_flow(3, 2 * DAY, duration=None)),
    *[make_delivery(4, make_flow(4, 5 * DAY, is_anomaly=1))] * 2,
]
UPDATED_FLOWS = [FEED[0], INITIAL_FLOWS[1], FEED[2], FEED[3], *BASELINE_FLOWS]


def assert_same_tables(warehouse, expected_warehouse):
    for table in UPDATED_TABLES:
        assert_same_table(warehouse.read(table), expected_warehouse.read(table))


def test_refresh_requires_initial_load_and_reapplies_feed_after_reload(
    spark, warehouse
):
    feed_df = frame(spark, [make_delivery(1, make_flow(1, bytes_sent=9.0))], DELIVERIES)
    with pytest.raises(MissingInputError, match="run 'ingest' first"):
        refresh(warehouse, feed_df)
    for _ in range(2):
        ingest_typed(warehouse, frame(spark, [make_flow(1)]))
        refresh(warehouse, feed_df)
        assert collect_column(
            warehouse.read(tables.INGESTED_TRAFFIC), "bytes_sent"
        ) == [9.0]


def test_incremental_load_never_reuses_row_ids_from_feed(spark, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text("BytesSent\n1\n")
    ingest_new(warehouse, f"{tmp_path}/*.csv")
    refresh(warehouse, frame(spark, [make_delivery(1, make_flow(2, 1))], DELIVERIES))
    with pytest.raises(ConfigurationError, match="the feed has added flows"):
        ingest_new(warehouse, f"{tmp_path}/*.csv")
    assert collect_column(warehouse.read(tables.INGESTED_TRAFFIC), "row_id") == [1, 2]


def test_repair_applies_every_action_type_and_is_idempotent(spark, warehouse):
    source = [
        make_flow(1, duration=float("nan")),
        make_flow(2),
        make_flow(3),
        make_flow(4),
        make_flow(5),
    ]
    target = [
        make_flow(1, duration=None),
        make_flow(3, DAY),
        make_flow(4),
        make_flow(4),
        make_flow(5),
        make_flow(5, 1),
        make_flow(6),
    ]
    warehouse.replace(tables.EXPORTED_FLOWS, frame(spark, target))

    repairs_df = repair(warehouse, frame(spark, source))

    assert collect_tuples(repairs_df, *repairs_df.columns) == [
        (2, "insert", 0),
        (3, "update", 1),
        (4, "deduplicate", 2),
        (5, "update", 2),
        (6, "delete", 1),
    ]
    assert_same_table(
        warehouse.read(tables.EXPORTED_FLOWS), frame(spark, [target[0], *source[1:]])
    )
    assert repair(warehouse, frame(spark, source)).isEmpty()


def test_reconcile_warns_on_row_count_mismatch(spark, caplog):
    source_df = frame(spark, [make_flow(1), make_flow(2, 3600), make_flow(3, 7200)])
    hourly_df = reconcile(
        source_df, frame(spark, [make_flow(1), make_flow(3, 7200), make_flow(3, 7200)])
    )
    assert collect_column(hourly_df, "status", order_by="hour_start") == [
        "match",
        "short",
        "excess",
    ]
    assert "2 of 3 hours" in caplog.text

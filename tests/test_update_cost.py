"""Test that update cost depends only on the affected blocks, not on the daily partition size."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from flowsieve.plans.ingest import ingest_typed
from flowsieve.plans.refresh import refresh
from flowsieve.runtime import checkpoint
from flowsieve.schemas import DELIVERIES
from flowsieve.sources import warehouse as warehouse_module
from flowsieve.sources.tables import PROCESSED_TRAFFIC, RAW_TRAFFIC
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming import cells, landing, sessions
from flowsieve.streaming.runner import run_available_now, feed_stream
from tests.builders import (
    to_arrow_table,
    collect_column,
    make_delivery,
    make_flow,
    frame,
)

IDS_PER_BLOCK = 500
WINDOWS = 240

# Twenty hours of flows in a single source bin, each with a distinct source IP.
FLOWS = [
    make_flow(n, 12 * n, source_ip=0.5 + n / 1e6) for n in range(12 * IDS_PER_BLOCK)
]
CORRECTION = make_delivery(10**6, FLOWS[3210] | {"duration": 9.0}, delay=60)


@pytest.fixture
def in_blocks(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), block_ids=IDS_PER_BLOCK)


def count_stored_rows(warehouse):
    """Count all rows ever written, including those in staged and superseded files."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(warehouse.root).rglob("*.parquet")
    )


def test_flow_lookup_reads_only_matching_block(spark, in_blocks):
    in_blocks.replace(RAW_TRAFFIC, frame(spark, FLOWS))
    matched_df = in_blocks.with_ids(RAW_TRAFFIC, checkpoint(frame(spark, [CORRECTION])))
    assert len(in_blocks.read(RAW_TRAFFIC).inputFiles()) == 12
    assert len(matched_df.inputFiles()) == 1
    assert collect_column(matched_df, "row_id") == [3210]


@pytest.mark.parametrize(
    ("job", "most_rows"),
    [
        (landing.keep_latest_flows, IDS_PER_BLOCK),
        (cells.aggregate_latest_versions, IDS_PER_BLOCK + WINDOWS),
        (cells.attach_live_features, IDS_PER_BLOCK + 2),
        (sessions.track_sessions, 3600 // 12 + 1),
    ],
)
def test_streaming_update_writes_single_block_once(
    spark, in_blocks, tmp_path, job, most_rows
):
    row_counts = []
    for batch_index, batch in enumerate(
        [[make_delivery(row["row_id"], row) for row in FLOWS], [CORRECTION]]
    ):
        pq.write_table(
            to_arrow_table(batch, DELIVERIES), tmp_path / f"{batch_index}.parquet"
        )
        run_available_now(job(feed_stream(spark, f"{tmp_path}/*.parquet"), in_blocks))
        row_counts.append(count_stored_rows(in_blocks))
    assert 0 < row_counts[1] - row_counts[0] <= most_rows


def test_repeated_updates_keep_file_count_bounded(spark, in_blocks, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDER_FILES", 2)
    empty_df = checkpoint(frame(spark, []))
    for row in FLOWS[:5]:
        in_blocks.apply_changes(RAW_TRAFFIC, empty_df, frame(spark, [row]))
        assert len(in_blocks.read(RAW_TRAFFIC).inputFiles()) <= 3
    assert collect_column(in_blocks.read(RAW_TRAFFIC), "row_id") == [0, 1, 2, 3, 4]

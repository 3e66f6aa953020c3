"""Test that streaming jobs match their reference SQL across micro-batches, crashes and restarts."""

from collections.abc import Callable
from pathlib import Path
from random import Random
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flowsieve import schemas
from flowsieve.models.detector import Detector
from flowsieve.operators.cells import aggregate_cells
from flowsieve.queries.common import read_forest, read_points
from flowsieve.queries.statements import load_statement
from flowsieve.settings import ForestSettings
from flowsieve.sources.inputs import input_path
from flowsieve.sources.tables import Table
from flowsieve.sources.warehouse import Warehouse
from flowsieve.streaming import cells, landing, scoring, sessions
from flowsieve.streaming.runner import csv_stream, run_available_now, feed_stream
from tests.builders import (
    DAY,
    to_arrow_table,
    at,
    collect_column,
    make_delivery,
    make_flow,
    frame,
    collect_tuples,
)
from tests.comparison import assert_same_table, run_sql
from tests.faults import stop_at_write


class LandingDirectory:
    """A source directory for delivery files, read as one micro-batch per file."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def land(self, *rows):
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            to_arrow_table(rows, schemas.DELIVERIES),
            self.folder / f"{file_index}.parquet",
        )

    @property
    def stream(self):
        return feed_stream(self.spark, str(self.folder), files_per_batch=1)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingDirectory(spark, tmp_path / "inbox")


def run_with_crash(inbox, data_dir, job, stop_at):
    """Process the feed in three batches, crashing after a write in the second and then restarting."""
    feed = pq.read_table(input_path(data_dir, "flow_feed")).to_pylist()
    inbox.land(*feed[0::3])
    run_available_now(job(inbox.stream))
    inbox.land(*feed[1::3])
    with (
        stop_at_write(stop_at, after=True),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        run_available_now(job(inbox.stream))
    inbox.land(*feed[2::3])
    run_available_now(job(inbox.stream))


def assert_table_matches_sql(warehouse, table, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert_same_table(warehouse.read(table).select(expected.schema.names), expected)


class StreamingCase(NamedTuple):
    job: Callable
    table: Table
    stop_at: str


CASES = {
    "stream_upsert_flows": StreamingCase(
        landing.keep_latest_flows, landing.LATEST_FLOWS, "warehouse/latest_flows"
    ),
    "stream_corrected_aggregates": StreamingCase(
        cells.aggregate_latest_versions,
        cells.CORRECTED_CELLS,
        "_pending/corrected_flows",
    ),
    "stream_window_features": StreamingCase(
        cells.attach_live_features, cells.LIVE_FEATURES, "warehouse/on_time_deliveries"
    ),
    "stream_source_sessions": StreamingCase(
        sessions.track_sessions, sessions.SOURCE_SESSIONS, "warehouse/source_sessions"
    ),
}


def test_routes_each_delivery_exactly_once(inbox, warehouse, awkward_dir):
    def job(feed):
        return landing.validate_and_route_deliveries(feed, warehouse)

    run_with_crash(inbox, awkward_dir, job, "warehouse/clean_deliveries")
    from_clause = f"FROM flow_feed JOIN ({load_statement('stream_clean_feed')}) USING (delivery_id)"
    clean_sql = f"SELECT DISTINCT flow_feed.* {from_clause} WHERE outcome = 'clean'"
    quarantined_sql = (
        f"SELECT DISTINCT flow_feed.*, outcome {from_clause} WHERE outcome != 'clean'"
    )
    assert_table_matches_sql(
        warehouse, landing.CLEAN_DELIVERIES, clean_sql, awkward_dir
    )
    assert_table_matches_sql(
        warehouse, landing.QUARANTINED_DELIVERIES, quarantined_sql, awkward_dir
    )


def test_raises_each_alert_exactly_once(spark, inbox, warehouse, awkward_dir):
    forest = read_forest(spark, awkward_dir)
    detector, _ = Detector.calibrate(forest, read_points(spark, awkward_dir))

    def job(feed):
        return scoring.raise_alerts(feed, warehouse, detector)

    run_with_crash(inbox, awkward_dir, job, "warehouse/live_alerts")
    assert_table_matches_sql(
        warehouse,
        scoring.LIVE_ALERTS,
        load_statement("stream_score_alerts"),
        awkward_dir,
    )


def test_removes_heavy_cell_when_total_drops_below_threshold(spark, inbox, warehouse):
    history_df = aggregate_cells(frame(spark, [make_flow(1)]))
    for row_id, (bytes_sent, expected_totals) in enumerate([(5.0, [5.0]), (-4.5, [])]):
        inbox.land(make_delivery(row_id, make_flow(row_id, bytes_sent=bytes_sent)))
        run_available_now(cells.flag_live_cells(inbox.stream, warehouse, history_df))
        assert (
            collect_column(warehouse.read(cells.LIVE_HEAVY_CELLS), "total_bytes_sent")
            == expected_totals
        )


def test_out_of_order_flow_merges_two_sessions(inbox, warehouse):
    for event_times in ([DAY - 400, DAY + 200, DAY + 501], [DAY - 100]):
        inbox.land(
            *(
                make_delivery(seconds, make_flow(seconds, seconds))
                for seconds in event_times
            )
        )
        run_available_now(sessions.track_sessions(inbox.stream, warehouse))
    sessions_df = warehouse.read(sessions.SOURCE_SESSIONS)
    assert collect_tuples(sessions_df, "started_at", "ended_at", "flow_count") == [
        (at(DAY - 400), at(DAY + 200), 3),
        (at(DAY + 501), at(DAY + 501), 1),
    ]


@pytest.mark.parametrize("stop_at", ["_pending/landed_rows", "warehouse/landed_rows"])
def test_loads_new_csv_files_exactly_once(spark, warehouse, tmp_path, stop_at):
    folder = tmp_path / "landing"
    folder.mkdir()

    def run_stream():
        run_available_now(
            landing.load_csv_files(csv_stream(spark, str(folder)), warehouse)
        )

    (folder / "b.csv").write_text("BytesSent,Duration\n1,2\n\n3,4\n")
    run_stream()
    (folder / "a.csv").write_text("Duration,BytesSent\n5,6\n")
    with stop_at_write(stop_at, after=True), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    run_stream()

    landed_df = warehouse.read(landing.LANDED_ROWS)
    assert collect_tuples(
        landed_df, "file_name", "line_no", "bytes_sent", "duration"
    ) == [
        ("a.csv", 2, 6, 5),
        ("b.csv", 2, 1, 2),
        ("b.csv", 4, 3, 4),
    ]


def test_distinguishes_same_file_name_in_different_directories(
    spark, warehouse, tmp_path
):
    for bytes_sent, day in enumerate(("d1", "d2")):
        (tmp_path / day).mkdir()
        (tmp_path / day / "flows.csv").write_text(f"BytesSent\n{bytes_sent}\n")
        run_available_now(
            landing.load_csv_files(
                csv_stream(spark, f"{tmp_path}/d*/flows.csv"), warehouse
            )
        )
    assert collect_tuples(
        warehouse.read(landing.LANDED_ROWS), "file_name", "line_no", "bytes_sent"
    ) == [
        ("d1/flows.csv", 2, 0),
        ("d2/flows.csv", 2, 1),
    ]


def test_adaptive_detector_retrains_after_low_traffic_day_and_crash(
    spark, inbox, warehouse
):
    history_df = frame(spark, [make_flow(n, duration=float(n)) for n in range(400)])
    days = [1] * 3 + [2] * 300 + [3]
    inbox.land(
        *(
            make_delivery(n, make_flow(n, day * DAY, duration=float(n)))
            for n, day in enumerate(days)
        )
    )

    def run_stream():
        settings = ForestSettings(trees=4)
        run_available_now(
            scoring.score_adaptively(
                inbox.stream, warehouse, history_df, settings=settings, renewed_trees=1
            )
        )

    with stop_at_write("from=473424/offsets"), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()

    scores_df = warehouse.read(scoring.ADAPTIVE_SCORES)
    assert collect_column(scores_df, "generation", order_by="delivery_id") == [
        day - 1 for day in days
    ]
    latest_detector = Detector.load(
        spark, f"{warehouse.root}/adaptive_detectors/from=473424"
    )
    root_nodes_df = latest_detector.forest.nodes().where("node_no = 1")
    assert collect_tuples(root_nodes_df, "tree_id", "n_samples") == [
        (2, 400),
        (3, 400),
        (4, 3),
        (5, 300),
    ]


def test_adaptive_detector_tracks_drift_regardless_of_batching(spark, tmp_path):
    rng = Random(9)

    def generate_flows(first_id, day, mean):
        return [
            make_flow(first_id + n, day * DAY + n)
            | {"bytes_sent": rng.gauss(mean), "duration": rng.gauss()}
            for n in range(200)
        ]

    history_df = frame(spark, generate_flows(0, 0, mean=0))
    drifted_flows = [
        row for day in (1, 2, 3) for row in generate_flows(1000 * day, day, mean=6)
    ]
    feed = [make_delivery(row["row_id"], row) for row in drifted_flows]
    settings = ForestSettings(trees=20, max_samples=64)

    def score_batches(name, *batches):
        inbox = LandingDirectory(spark, tmp_path / name)
        warehouse = Warehouse(spark, f"{tmp_path}/{name}-out")
        for batch in batches:
            inbox.land(*batch)
            run_available_now(
                scoring.score_adaptively(
                    inbox.stream,
                    warehouse,
                    history_df,
                    settings=settings,
                    renewed_trees=10,
                )
            )
        return warehouse.read(scoring.ADAPTIVE_SCORES)

    single_batch_df = score_batches("at-once", feed)
    scores_pdf = single_batch_df.toPandas()
    alert_rates = (
        (scores_pdf["prediction"] == -1).groupby(scores_pdf["generation"]).mean()
    )
    assert len(scores_pdf) == len(feed)
    assert alert_rates[0] > 0.5
    assert alert_rates[2] < 0.15
    assert_same_table(
        score_batches("restarted", feed[:300], feed[100:]), single_batch_df
    )

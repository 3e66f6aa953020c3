"""Tests that archiving expired days never loses or duplicates rows, or changes other days."""

from datetime import date

import pytest

from flowsieve.errors import VerificationError
from flowsieve.plans.archive import archive_flows
from flowsieve.sources.tables import ARCHIVED_FLOWS, INGESTED_TRAFFIC
from flowsieve.sources.warehouse import Warehouse
from tests.builders import DAY, collect_column, make_flow, frame, collect_tuples
from tests.faults import Stopped, stop_at_write

JAN_3 = date(2024, 1, 3)
FLOWS = [
    make_flow(9),
    make_flow(2**40, is_anomaly=1),
    make_flow(2, 2 * DAY - 0.25),
    make_flow(1, 2 * DAY),
]


@pytest.fixture
def live(spark, warehouse):
    warehouse.replace(INGESTED_TRAFFIC, frame(spark, FLOWS))
    return warehouse


@pytest.fixture
def cold(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "cold"))


def collect_row_ids(live, cold):
    dfs = live.read(INGESTED_TRAFFIC), cold.read(ARCHIVED_FLOWS)
    return [collect_column(df, "row_id") for df in dfs]


def test_archives_expired_days_and_late_arriving_flows(spark, live, cold):
    last_day_files = live.read(
        INGESTED_TRAFFIC, live.periods(INGESTED_TRAFFIC)[-1:]
    ).inputFiles()
    assert archive_flows(live, cold, JAN_3) == {"rows_moved": 3, "rows_kept": 1}
    assert archive_flows(live, cold, JAN_3) == {"rows_moved": 0, "rows_kept": 1}
    live.append(
        INGESTED_TRAFFIC, frame(spark, [make_flow(5), make_flow(9, duration=7.0)])
    )
    archive_flows(live, cold, date(2024, 1, 2))

    assert live.read(INGESTED_TRAFFIC).inputFiles() == last_day_files
    assert len(cold.read(ARCHIVED_FLOWS).inputFiles()) == 2
    assert collect_tuples(
        cold.read(ARCHIVED_FLOWS), "row_id", "duration", "archived_for"
    ) == [
        (2, 0.5, JAN_3),
        (5, 0.5, date(2024, 1, 2)),
        (9, 7.0, date(2024, 1, 2)),
        (2**40, 0.5, JAN_3),
    ]


def test_flow_corrected_to_another_day_is_not_duplicated(spark, live, cold):
    archive_flows(live, cold, JAN_3)
    live.append(INGESTED_TRAFFIC, frame(spark, [make_flow(2, duration=7.0)]))
    archive_flows(live, cold, JAN_3)
    assert collect_row_ids(live, cold) == [[1], [2, 9, 2**40]]
    assert collect_column(
        cold.read(ARCHIVED_FLOWS).where("row_id = 2"), "duration"
    ) == [7.0]


def test_splits_partition_spanning_cutoff_date(spark, tmp_path, cold):
    yearly_warehouse = Warehouse(spark, str(tmp_path / "yearly"), period_hours=365 * 24)
    yearly_warehouse.replace(INGESTED_TRAFFIC, frame(spark, FLOWS))
    archive_flows(yearly_warehouse, cold, JAN_3)
    assert collect_row_ids(yearly_warehouse, cold) == [[1], [2, 9, 2**40]]


@pytest.mark.parametrize(
    "stop_at", ["cold/archived_flows", "_superseded/ingested_traffic"]
)
def test_retry_completes_interrupted_run(live, cold, stop_at):
    with stop_at_write(stop_at, after=True), pytest.raises(Stopped):
        archive_flows(live, cold, JAN_3)
    archive_flows(live, cold, JAN_3)
    assert collect_row_ids(live, cold) == [[1], [2, 9, 2**40]]


def test_keeps_live_rows_when_archive_verification_fails(live, cold, monkeypatch):
    def lossy_rewrite(table, _, df):
        cold.replace(table, df.where("row_id != 9"))

    monkeypatch.setattr(cold, "rewrite", lossy_rewrite)
    with pytest.raises(VerificationError):
        archive_flows(live, cold, JAN_3)
    assert live.read(INGESTED_TRAFFIC).count() == len(FLOWS)

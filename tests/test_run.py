"""CLI tests for the full pipeline and its individual stages."""

import json
import shutil
from pathlib import Path

import pytest

from flowsieve.cli import STREAM_JOBS, main
from flowsieve.errors import MissingInputError, StageError
from flowsieve.plans.run import run_stages
from flowsieve.queries.catalog import QUERIES
from flowsieve.sources import tables
from flowsieve.sources.inputs import input_path
from flowsieve.sources.warehouse import Warehouse
from tests.builders import (
    DAY,
    HEADER,
    collect_column,
    make_csv_line,
    make_delivery,
    make_flow,
    write_tables,
)
from tests.comparison import assert_same_table
from tests.faults import Stopped, stop_at_write


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write a CSV with 40 normal flows in 20 source bins, one outlier transfer and two invalid flows."""
    lines = [
        make_csv_line(source_ip=n % 20, bytes_sent=n / 8, duration=n % 7)
        for n in range(40)
    ]
    lines += [
        make_csv_line(bytes_sent=1e6, is_anomaly=1),
        make_csv_line(duration=""),
        make_csv_line(protocol=4),
    ]
    path = tmp_path_factory.mktemp("source") / "flows.csv"
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


@pytest.fixture(scope="module")
def finished(spark, source, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("finished")))
    run_stages(warehouse, source)
    return warehouse


@pytest.fixture
def command(warehouse, capsys):
    def run_cli(*args):
        assert main([*args, "--warehouse", warehouse.root]) == 0
        return json.loads(capsys.readouterr().out)

    return run_cli


def assert_same_results(warehouse, expected_warehouse):
    for table in tables.RESULT_TABLES:
        assert_same_table(warehouse.read(table), expected_warehouse.read(table))


def test_run_reports_each_stage_and_overwrites_previous_run(
    command, warehouse, source, finished
):
    command(
        "run",
        "--source",
        source,
        "--contamination",
        "0.3",
        "--sigma",
        "0",
        "--trees",
        "3",
    )
    report = command("run", "--source", source)

    assert report["summary"] == {
        "rows_ingested": 43,
        "rows_removed": 2,
        "aggregate_rows": 21,
        "heavy_hitter_rows": 1,
        "processed_rows": 41,
        "alert_rows": 2,
    }
    assert report["transform"]["cleaning"]["protocol_outliers"] == 1
    assert report["transform"]["top_cells"][0]["total_bytes_sent"] == 1e6
    assert report["detect"]["confusion"]["recall_score"] == 1
    assert report["detect"]["top_alerts"][0]["row_id"] == 41
    assert report["detect"]["rows"] == {"alerts": 2, "plot_sample": 41}
    assert_same_results(warehouse, finished)


def test_individual_stages_match_full_run(command, warehouse, source, finished):
    assert command("ingest", "--source", source)["row_count"] == 43
    assert command("transform")["rows"]["processed_traffic"] == 41
    assert command("detect")["predictions"]["anomalous_count"] == 2
    assert warehouse.read(tables.INGESTED_TRAFFIC).count() == 43
    assert_same_results(warehouse, finished)

    command("transform")
    assert command("rescore")["rows"]["alerts"] == 2
    assert_same_results(warehouse, finished)


def test_rejects_feature_with_label_leakage(finished, caplog):
    assert (
        main(
            [
                "detect",
                "--features",
                "window_anomaly_count",
                "--warehouse",
                finished.root,
            ]
        )
        == 1
    )
    assert "cannot learn from" in caplog.text


@pytest.mark.parametrize(
    ("words", "message"),
    [
        (["transform"], "run 'ingest' first"),
        (["detect"], "run 'transform' first"),
        (
            ["run", "--source", "/no/such.csv"],
            "stage 'ingest' failed: source not found",
        ),
        (["rescore"], "run 'detect' first"),
        (["run"], "needs a source"),
        (["publish"], "no database is named"),
    ],
)
def test_job_with_missing_prerequisite_logs_reason_and_fails(
    warehouse, caplog, words, message
):
    assert main([*words, "--warehouse", warehouse.root]) == 1
    assert message in caplog.text


def test_interrupted_run_invalidates_stale_results_and_resumes_without_source(
    command, warehouse, source, finished
):
    command("run", "--source", source, "--sigma", "0", "--trees", "3")
    with stop_at_write("processed_traffic"), pytest.raises(StageError) as exc_info:
        run_stages(warehouse, source)
    assert exc_info.value.stage == "transform"
    assert isinstance(exc_info.value.__cause__, Stopped)
    for table in (tables.PROCESSED_TRAFFIC, tables.ALERTS):
        with pytest.raises(MissingInputError):
            warehouse.read(table)

    assert "ingest" not in command("run", "--start-at", "transform")
    assert_same_results(warehouse, finished)


def test_load_preserves_existing_flow_timestamps(command, tmp_path):
    data_dir = write_tables(tmp_path, flows=[make_flow(7, 90)])
    report = command("load", "--flows", input_path(data_dir, "flows"))
    assert (report["row_count"], report["first_flow_time"]) == (
        1,
        "2024-01-01 00:01:30",
    )


def test_maintenance_commands_work_on_a_loaded_warehouse(
    command, warehouse, source, tmp_path
):
    feed = [make_delivery(1, make_flow(100, 50))]
    data_dir = write_tables(
        tmp_path, flow_feed=feed, warehouse_flows=[make_flow(100, 50)] * 2
    )

    assert command("audit", "--source", source) == {"files": 1, "faulty_lines": 0}
    command("ingest", "--source", source, "--new-files")
    command("transform")
    assert command("refresh", "--feed", input_path(data_dir, "flow_feed")) == {
        "changed_flows": 1
    }
    assert command("export", "--folder", data_dir, "--tables", "raw_traffic") == {
        "raw_traffic": 42
    }
    repairs = command("repair", "--copy", input_path(data_dir, "warehouse_flows"))
    action_counts = {row["repair_action"]: row["count"] for row in repairs}
    assert action_counts == {"insert": 43, "deduplicate": 1}


def test_applies_daily_feed_and_archives_previous_day(
    command, warehouse, finished, tmp_path
):
    shutil.copytree(finished.root, warehouse.root)
    feed = [make_delivery(1, make_flow(100, DAY, bytes_sent=2e6))]
    data_dir = write_tables(tmp_path, flow_feed=feed)

    (report,) = command("daily", "--feed", input_path(data_dir, "flow_feed"))
    assert report["rows"]["alerts"] == finished.read(tables.ALERTS).count() + 1
    raised_alerts_df = warehouse.read(tables.ALERT_LOG).where("alert_change = 'raised'")
    assert collect_column(raised_alerts_df, "row_id") == [100]
    assert command("archive", "--before", "2024-01-02") == {
        "rows_moved": 43,
        "rows_kept": 1,
    }


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_every_streaming_job_starts_from_cli(finished, source, tmp_path, job):
    data_dir = write_tables(tmp_path, flow_feed=[make_delivery(1, make_flow(100))])
    landing_path = source if job == "csv" else input_path(data_dir, "flow_feed")
    assert (
        main(["stream", job, "--source", landing_path, "--warehouse", finished.root])
        == 0
    )


def test_docs_list_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


def test_query_writes_result_to_output_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, flows=[make_flow(1), make_flow(2)])
    assert (
        main(
            [
                "query",
                "table_profile",
                "--data",
                data_dir,
                "--output",
                f"{data_dir}/answer",
            ]
        )
        == 0
    )
    assert collect_column(spark.read.parquet(f"{data_dir}/answer"), "row_count") == [2]

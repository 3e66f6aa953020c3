"""Tests for CSV file ingestion: row IDs, timestamps, headers, incremental loads and retries."""

import gzip

import pytest

from flowsieve import runtime, schemas
from flowsieve.errors import MissingInputError, VerificationError
from flowsieve.operators.csv_lines import (
    allot_row_ids,
    audit_files,
    describe_chunks,
    faulty_lines,
    assign_row_ids,
)
from flowsieve.plans.ingest import audit, ingest, ingest_new
from flowsieve.settings import LoadClock
from flowsieve.sources.csv_files import lines_to_load, read_lines
from flowsieve.sources.tables import INGESTED_TRAFFIC, LOADED_FILES, QUARANTINED_LINES
from flowsieve.sources.warehouse import Warehouse
from tests.builders import (
    HEADER,
    at,
    collect_column,
    make_csv_line,
    frame,
    make_line_rows,
    collect_tuples,
)
from tests.comparison import get_physical_plan
from tests.faults import Stopped, stop_at_write


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return source_dir


def write_csv(path, sizes):
    path.write_text(
        "\n".join([HEADER, *(make_csv_line(bytes_sent=size) for size in sizes)]) + "\n"
    )


def collect_bytes_sent_by_id(warehouse):
    return collect_tuples(warehouse.read(INGESTED_TRAFFIC), "row_id", "bytes_sent")


def test_missing_source_raises_with_path_and_preserves_previous_load(warehouse, source):
    write_csv(source / "a.csv", [1])
    ingest(warehouse, str(source))
    with pytest.raises(MissingInputError, match="nowhere.csv"):
        ingest(warehouse, str(source / "nowhere.csv"))
    assert collect_bytes_sent_by_id(warehouse) == [(1, 1)]


def test_ingest_assigns_ids_and_timestamps_and_returns_report(warehouse, source):
    lines = [
        make_csv_line(),
        "",
        make_csv_line(is_anomaly="1.0"),
        "  ",
        make_csv_line(bytes_sent="", is_anomaly=2),
    ]
    (source / "a.csv").write_text("\n".join([HEADER, *lines]))

    report = ingest(warehouse, str(source / "a.csv"))

    flows_df = warehouse.read(INGESTED_TRAFFIC)
    assert flows_df.schema == schemas.FLOWS
    assert collect_tuples(
        flows_df, "row_id", "flow_time", "bytes_sent", "is_anomaly"
    ) == [
        (1, at(0), 1.0, 0),
        (2, at(1), 1.0, 1),
        (3, at(2), None, None),
    ]
    assert (report["row_count"], report["column_count"]) == (3, 13)
    assert report["last_flow_time"] == "2024-01-01 00:00:02"
    assert [label_stats["flow_count"] for label_stats in report["labels"]] == [1, 1, 1]


def test_row_ids_follow_file_order_across_splits_and_chunks(spark, source, tmp_path):
    write_csv(source / "b.csv", range(700, 40_000))
    write_csv(source / "B.csv", range(1, 700))
    write_csv(source / "c.csv", range(40_000, 40_010))
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    small_split_session.conf.set("spark.sql.files.openCostInBytes", 1)
    warehouse = Warehouse(small_split_session, str(tmp_path / "warehouse"))

    ingest(warehouse, str(source))

    assert collect_bytes_sent_by_id(warehouse) == [
        (number, number) for number in range(1, 40_010)
    ]


def test_each_file_is_parsed_with_its_own_header_and_encoding(warehouse, source):
    (source / "a.csv").write_bytes(
        '\ufeffDuration,"BytesSent", Note \r\n5,6,x\r\n'.encode()
    )
    (source / "b.csv.gz").write_bytes(gzip.compress(b"BytesSent,Duration\n7,8,9\n10\n"))
    ingest(warehouse, str(source))
    actual = collect_tuples(
        warehouse.read(INGESTED_TRAFFIC), "row_id", "bytes_sent", "duration", "protocol"
    )
    assert actual == [(1, 6, 5, None), (2, 7, 8, None), (3, 10, None, None)]


def test_skips_blank_lines_before_header(spark, warehouse, source):
    (source / "a.csv").write_text("\n  \nBytesSent\n\n5\n")
    ingest(warehouse, str(source))
    assert collect_bytes_sent_by_id(warehouse) == [(1, 5)]
    assert collect_column(read_lines(spark, str(source)), "line_no") == [3, 4, 5]


@pytest.mark.parametrize("load", [ingest, ingest_new])
def test_loads_files_with_same_name_from_different_directories(
    spark, warehouse, source, load
):
    for day, sizes in {"d1": [1, 2], "d2": [3, 4, 5]}.items():
        (source / day).mkdir()
        write_csv(source / day / "flows.csv", sizes)
        load(warehouse, f"{source}/*/flows.csv")
    file_names = ["d1/flows.csv", "d2/flows.csv"]
    assert collect_bytes_sent_by_id(warehouse) == [
        (number, number) for number in range(1, 6)
    ]
    assert collect_column(warehouse.read(LOADED_FILES), "file_name") == file_names
    assert (
        collect_column(read_lines(spark, str(source)).where("line_no = 1"), "file_name")
        == file_names
    )

    ingest_new(warehouse, f"{source}/d2")
    assert len(collect_bytes_sent_by_id(warehouse)) == 5


def test_broadcast_chunk_metadata_does_not_grow_with_header_size(spark):
    lines_df = frame(
        spark,
        make_line_rows("a.csv", "BytesSent," + "x" * 50_000, "1,2"),
        schemas.CSV_LINES,
    )
    assert describe_chunks(lines_df).frame.toArrow().nbytes < 1000


def test_row_ids_are_unchanged_when_splits_exceed_broadcast_threshold(
    warehouse, source, monkeypatch
):
    write_csv(source / "a.csv", range(1, 20_000))
    write_csv(source / "b.csv", range(20_000, 50_000))
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    ingest(warehouse, str(source))
    assert collect_bytes_sent_by_id(warehouse) == [
        (number, number) for number in range(1, 50_000)
    ]


def test_row_id_assignment_and_parsing_do_not_shuffle(spark, source):
    write_csv(source / "a.csv", [1])
    with lines_to_load(spark, str(source)) as lines_df:
        plan = get_physical_plan(
            assign_row_ids(lines_df, allot_row_ids(describe_chunks(lines_df)))
        )
    assert ") Exchange" not in plan


def test_ingest_fails_if_file_changes_during_load(warehouse, source, monkeypatch):
    def modify_file_and_allot_row_ids(*args):
        (source / "a.csv").write_text("BytesSent\n1\n2\n")
        return allot_row_ids(*args)

    (source / "a.csv").write_text("BytesSent\n123\n")
    monkeypatch.setattr(
        "flowsieve.operators.csv_lines.allot_row_ids", modify_file_and_allot_row_ids
    )
    with pytest.raises(VerificationError, match="changed during the load"):
        ingest(warehouse, str(source))
    assert not warehouse.is_ready(INGESTED_TRAFFIC)


def test_full_load_overwrites_previous_load(warehouse, source):
    for sizes in ([1, 2, 3], [4]):
        write_csv(source / "a.csv", sizes)
        ingest(warehouse, str(source))
    assert collect_bytes_sent_by_id(warehouse) == [(1, 4)]


def test_incremental_load_continues_row_ids_and_skips_loaded_files(warehouse, source):
    (source / "m.csv.gz").write_bytes(gzip.compress(b"BytesSent\n1\n2\n"))
    ingest_new(warehouse, str(source))
    (source / "m.csv.gz").write_bytes(b"made up: this is no gzip file any more")
    write_csv(source / "a [new]+100%.csv", [3])
    write_csv(source / "header_only.csv", [])
    (source / "no_lines.csv").touch()

    ingest_new(warehouse, str(source))
    ingest_new(warehouse, str(source))

    assert collect_bytes_sent_by_id(warehouse) == [(1, 1), (2, 2), (3, 3)]
    assert collect_tuples(warehouse.read(LOADED_FILES), *LOADED_FILES.columns) == [
        ("a [new]+100%.csv", 2, 1, 3, 3, at(2)),
        ("header_only.csv", 2, 0, None, None, None),
        ("m.csv.gz", 1, 2, 1, 2, at(1)),
    ]


def test_incremental_load_reuses_initial_load_clock(warehouse, source):
    write_csv(source / "a.csv", [1])
    ingest(warehouse, str(source), LoadClock(step_seconds=60))
    write_csv(source / "b.csv", [2])
    ingest_new(warehouse, str(source))
    assert collect_column(warehouse.read(INGESTED_TRAFFIC), "flow_time") == [
        at(0),
        at(60),
    ]


@pytest.mark.parametrize("stop_at", ["_pending/loaded_files", "warehouse/loaded_files"])
def test_retry_of_interrupted_incremental_load_creates_no_duplicates(
    warehouse, source, stop_at
):
    write_csv(source / "a.csv", [1])
    ingest_new(warehouse, str(source))
    write_csv(source / "c.csv", [2, 3])
    with stop_at_write(stop_at), pytest.raises(Stopped):
        ingest_new(warehouse, str(source))
    write_csv(source / "b.csv", [4])

    ingest_new(warehouse, str(source))

    flows_df = warehouse.read(INGESTED_TRAFFIC)
    assert (
        collect_column(flows_df, "row_id")
        == collect_column(flows_df, "bytes_sent")
        == [1, 2, 3, 4]
    )


@pytest.mark.parametrize(
    "stop_at", ["warehouse/ingested_traffic", "warehouse/loaded_files"]
)
def test_interrupted_initial_load_is_retried_in_full(warehouse, source, stop_at):
    write_csv(source / "a.csv", [1, 2])
    with stop_at_write(stop_at), pytest.raises(Stopped):
        ingest_new(warehouse, str(source))
    ingest_new(warehouse, str(source))
    assert collect_bytes_sent_by_id(warehouse) == [(1, 1), (2, 2)]


# Synthetic malformed lines.
MALFORMED_CSV_LINES = make_line_rows(
    "messy.csv",
    *[
        "Duration,SourceIP",
        "1,2",
        "",
        "Duration,SourceIP",
        "1",
        "1,2,3",
        "NA,1e999",
        ",n/a",
    ],
)


def test_audit_counts_lines_by_category(spark):
    lines_df = frame(
        spark,
        MALFORMED_CSV_LINES + make_line_rows("tidy.csv", HEADER),
        schemas.CSV_LINES,
    )
    malformed_audit, valid_audit = audit_files(lines_df).orderBy("file_name").collect()
    assert tuple(valid_audit) == ("tidy.csv", "", True, 0, 0, 0, 0, 0)
    assert malformed_audit.missing_columns.split(",") == [
        name for name in schemas.CSV_COLUMNS if name not in ("Duration", "SourceIP")
    ]
    assert malformed_audit[2:] == (False, 1, 6, 1, 1, 1)


def test_malformed_line_gets_first_matching_reason(spark):
    assert collect_tuples(
        faulty_lines(frame(spark, MALFORMED_CSV_LINES, schemas.CSV_LINES)),
        "line_no",
        "reason",
    ) == [
        (4, "repeated_header"),
        (5, "too_few_fields"),
        (6, "too_many_fields"),
        (7, "bad_number"),
    ]


def test_quarantine_preserves_full_text_and_line_number(warehouse, source):
    malformed_line = "made-up error text " * 5000
    (source / "a.csv").write_text(
        "\n".join([HEADER, "", make_csv_line(), malformed_line])
    )
    assert audit(warehouse, str(source)) == {"files": 1, "faulty_lines": 1}
    assert collect_tuples(
        warehouse.read(QUARANTINED_LINES), "line_no", "line_text"
    ) == [(4, malformed_line)]

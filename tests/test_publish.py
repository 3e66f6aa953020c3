"""Tests for publishing to an embedded database and exporting CSV files."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from flowsieve import schemas
from flowsieve.errors import PublishError
from flowsieve.sources.csv_files import read_export, write_export
from flowsieve.sources.database import SETTINGS_PREFIX, Database, cast_to_export_types
from flowsieve.sources.tables import ALERTS, RAW_TRAFFIC
from tests.builders import collect_column, make_flow, frame, collect_tuples
from tests.comparison import assert_same_table
from tests.faults import inject_permanent_failure

RAW_TABLE_NAMES = [RAW_TRAFFIC.name]
FLOWS = [
    make_flow(2**40, 0.25, bytes_sent=0.1 + 0.2, source_port=None, is_anomaly=None),
    make_flow(2, flow_time=datetime(2024, 3, 10, 2, 30), duration=-1e-300),
]


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.replace(RAW_TRAFFIC, frame(spark, FLOWS))
    warehouse.replace(ALERTS, frame(spark, [], ALERTS.schema))
    return warehouse


def inject_duplicate_writes(monkeypatch):
    """Patch Database.replace to duplicate every row, simulating tasks retried after committing."""
    original_replace = Database.replace

    def replace_with_duplicates(database, table, df):
        result = original_replace(database, table, df)
        database.execute(f"INSERT INTO {table} SELECT * FROM {table}")
        return result

    monkeypatch.setattr(Database, "replace", replace_with_duplicates)


def test_replace_widens_types_and_preserves_column_name_case(spark, database):
    df = spark.range(1).selectExpr(
        "int(id) AS RowId", "float(0.5) AS `mean.Size`", "true AS ok"
    )
    database.replace("mixed", df)
    assert database.read("mixed", "RowId").dtypes == [
        ("RowId", "bigint"),
        ("mean.Size", "double"),
        ("ok", "string"),
    ]


def test_database_options_are_read_from_session_config(spark, database):
    session = spark.newSession()
    session.conf.set(f"{SETTINGS_PREFIX}url", database.options["url"])
    session.conf.set(f"{SETTINGS_PREFIX}batchsize", "7")
    assert Database.named_or_embedded(session).options == {
        **database.options,
        "batchsize": "7",
    }


def test_has_returns_false_for_missing_table_and_raises_on_other_errors(database):
    assert not database.has("absent")
    with pytest.raises(PublishError, match="cannot read table"):
        database.has("no valid name")


def test_export_types_map_to_wide_postgresql_types(spark):
    jvm = spark._jvm
    dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
        "jdbc:postgresql:flows"
    )
    jdbc_utils = getattr(
        jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
    )
    df = frame(spark, FLOWS).selectExpr(
        "is_anomaly", "flow_time", "duration", "'a' AS note"
    )
    assert [
        jdbc_utils.getJdbcType(field.dataType(), dialect).databaseTypeDefinition()
        for field in cast_to_export_types(df)._jdf.schema().fields()
    ] == ["BIGINT", "TIMESTAMP", "FLOAT8", "TEXT"]


def test_export_writes_headers_empty_nulls_and_full_precision_numbers(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the export")
    write_export(frame(spark, [make_flow(7)] * 5), str(tmp_path), "flows")
    row = {**FLOWS[0], "destination_port": math.nan}

    assert write_export(frame(spark, [row]), str(tmp_path), "flows") == 1

    files = [
        part.read_text().splitlines() for part in Path(tmp_path, "flows").glob("*.csv")
    ]
    assert {lines[0] for lines in files} == {",".join(schemas.FLOWS.fieldNames())}
    assert [line for lines in files for line in lines[1:]] == [
        "1099511627776,2024-01-01 00:00:00,0.5,-1.0,,,1.0,0.30000000000000004,2.0,3.0,4.0,0.5,"
    ]
    assert (tmp_path / "notes.txt").exists()


def test_strings_round_trip_through_export(spark, tmp_path):
    notes = [(1, 'a "b", c'), (2, " padded "), (3, None)]
    df = spark.createDataFrame(notes, "id long, note string")
    write_export(df, str(tmp_path), "notes")
    assert_same_table(read_export(spark, str(tmp_path), "notes", df.schema), df)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    write_export(frame(spark, [make_flow(7)]), str(tmp_path), "flows")
    with pytest.raises(Exception, match="made up"):
        write_export(
            inject_permanent_failure(frame(spark, FLOWS)), str(tmp_path), "flows"
        )
    assert collect_column(
        read_export(spark, str(tmp_path), "flows", schemas.FLOWS), "row_id"
    ) == [7]
    assert [path.name for path in tmp_path.iterdir()] == ["flows"]

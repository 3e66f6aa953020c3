"""Helpers for comparing query results against reference SQL run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowsieve.sources.inputs import INPUT_SCHEMAS, input_path

# Double columns that identify a row. Their values are exact, so they are safe to use as sort keys.
EXACT_DOUBLE_COLUMNS = {
    "source_ip",
    "source_ip_bin",
    "destination_ip",
    "host_ip",
    "protocol",
    "sigma",
    "size_from",
    "duration_from",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(input_path(data_dir, table))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE TABLE {table} AS FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including each scan's filters and columns."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null() == expected[name].is_null(), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual[name] == expected[name], name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema,
        key=lambda f: f.type == pa.float64() and f.name not in EXACT_DOUBLE_COLUMNS,
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])

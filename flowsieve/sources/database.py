"""JDBC source and sink for SQL databases. The JDBC driver jar must be on Spark's classpath."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegralType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from flowsieve.errors import ConfigurationError, PublishError
from flowsieve.functions.numbers import finite_or_null
from flowsieve.runtime import is_local_mode

# Spark config prefix for the connection: `<prefix>url`, plus any other Spark JDBC data source
# option, such as `<prefix>user`.
SETTINGS_PREFIX = "spark.flowsieve.jdbc."

# `numPartitions` caps the number of concurrent connections, regardless of cluster size.
DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "8"}

LOAD_ATTEMPTS = 3

# SQLSTATE codes for a missing table or schema: ODBC and MySQL, PostgreSQL, Derby, Db2, SQL Server.
TABLE_NOT_FOUND_SQLSTATES = {
    "42S02",
    "42P01",
    "3F000",
    "42X05",
    "42Y07",
    "42704",
    "S0002",
}


def cast_to_export_types(df: DataFrame, finite_only: bool = False) -> DataFrame:
    """Cast integers to long, floats to double and the rest to string, except timestamps and binary."""

    def cast_field(field: StructField) -> Column:
        column = df[f"`{field.name}`"]
        if isinstance(field.dataType, IntegralType):
            return column.cast("long")
        if isinstance(field.dataType, FloatType | DoubleType):
            return (finite_or_null(column) if finite_only else column).cast("double")
        if isinstance(field.dataType, TimestampNTZType | TimestampType | BinaryType):
            return column
        return column.cast("string")

    return df.select(*(cast_field(field).alias(field.name) for field in df.schema))


class Database:
    """Client for the database at a JDBC URL. `options` are Spark JDBC data source options."""

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ) -> None:
        self.spark = spark
        self.options = {**DEFAULT_OPTIONS, **(options or {}), "url": url}
        if url.startswith("jdbc:postgresql:"):
            self.options.setdefault("reWriteBatchedInserts", "true")
        # Derby does not support NaN or infinity, so those values are written as null.
        self.finite_only = url.startswith("jdbc:derby:")

    @classmethod
    def from_session(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """Create a client from the `spark.flowsieve.jdbc.*` config, optionally overriding `url`."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = url or options.get("url")
        if not url:
            raise ConfigurationError(f"no database is named; set {SETTINGS_PREFIX}url")
        return cls(spark, url, options)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty embedded Derby database, for trying out the jobs without a server."""
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
            )
        derby_dir = _embedded_folder()
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{derby_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{derby_dir}/{uuid.uuid4().hex};create=true")

    @classmethod
    def named_or_embedded(cls, spark: SparkSession) -> "Database":
        """Return the database configured in the session, falling back to an embedded one."""
        configured_url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
        return cls.from_session(spark) if configured_url else cls.embedded(spark)

    def check_connection(self) -> None:
        """Raise a PublishError if the database cannot be reached."""
        with self._connection():
            pass

    def has(self, table: str) -> bool:
        """Return whether a table exists. Other failures, such as permission errors, are raised."""
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT * FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() in TABLE_NOT_FOUND_SQLSTATES:
                    return False
                reason = error.java_exception.getMessage()
                raise PublishError(f"cannot read table '{table}': {reason}") from error
            return True

    def count(self, table: str) -> int:
        """Return a table's row count, computed in the database."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {table}"
            )
            result.next()
            return result.getLong(1)

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database. Intended for small results such as aggregates."""
        return self._reader().option("query", statement).load()

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric `partition_column`."""
        bounds_query = f'SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}'
        ((min_value, max_value),) = self.query(bounds_query).collect()
        return self._reader().load(
            dbtable=table,
            partitionColumn=partition_column,
            lowerBound=int(min_value or 0),
            upperBound=int(max_value or 0) + int(self.options["numPartitions"]),
        )

    def replace(self, table: str, df: DataFrame) -> int:
        """Drop and recreate a table, load `df` in parallel, and return the row count of `df`.

        If an executor is lost just after a task commits, the retried task writes duplicate rows.
        The whole load is therefore retried on a row count mismatch, up to `LOAD_ATTEMPTS` attempts.
        """
        expected_count = df.count()
        writer = (
            cast_to_export_types(df, self.finite_only)
            .write.format("jdbc")
            .options(**self.options)
        )
        for _ in range(LOAD_ATTEMPTS):
            writer.save(mode="overwrite", dbtable=table)
            if self.count(table) == expected_count:
                break
        return expected_count

    def append(self, table: str, df: DataFrame) -> int:
        """Atomically append `df` to an existing table and return the number of rows written.

        Tasks commit independently and may be retried, so a direct write could leave partial or
        duplicate data in the target. Instead, the rows are loaded into a staging table, validated
        by row count, and copied to the target with a single INSERT.
        """
        self.check_appendable(table, df)
        staging_table = f"{table}_load_{uuid.uuid4().hex[:8]}"
        column_list = ", ".join(f'"{name}"' for name in df.columns)
        try:
            row_count = self.replace(staging_table, df)
            if self.count(staging_table) != row_count:
                raise PublishError(
                    f"the load for '{table}' was not whole; nothing was appended"
                )
            self.execute(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            )
        finally:
            if self.has(staging_table):
                self.execute(f"DROP TABLE {staging_table}")
        return row_count

    def check_appendable(self, table: str, df: DataFrame) -> None:
        """Raise a PublishError unless the table exists and has exactly the columns of `df`.

        Each target column must match the source type or its export type, because a database may
        silently truncate values when converting to any other type.
        """
        if not self.has(table):
            raise PublishError(
                f"cannot append: table '{table}' does not exist in the database"
            )
        target_types = dict(self._reader().load(dbtable=table).dtypes)
        if sorted(target_types) != sorted(df.columns):
            raise PublishError(
                f"cannot append: '{table}' has {list(target_types)}, not {df.columns}"
            )
        for (name, source_type), (_, export_type) in zip(
            df.dtypes, cast_to_export_types(df).dtypes
        ):
            if target_types[name].removesuffix("_ntz") not in (
                source_type.removesuffix("_ntz"),
                export_type,
            ):
                raise PublishError(
                    f"cannot append: '{name}' is {target_types[name]} in '{table}', not {export_type}"
                )

    def execute(self, statement: str) -> None:
        """Execute a SQL statement in its own transaction."""
        with self._connection() as connection:
            connection.createStatement().execute(statement)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self.options, preferTimestampNTZ="true"
        )

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a connection from Spark's JDBC connection factory, using this client's options."""
        jvm = self.spark._jvm
        options_class = getattr(
            jvm, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )
        dialect = getattr(jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.options["url"]
        )
        try:
            options = options_class(
                jvm.PythonUtils.toScalaMap({**self.options, "dbtable": "-"})
            )
            connection = dialect.createConnectionFactory(options).apply(-1)
        except Py4JJavaError as error:
            reason = error.java_exception.getMessage()
            raise PublishError(f"cannot connect to the database: {reason}") from error
        try:
            yield connection
        finally:
            connection.close()


@cache
def _embedded_folder() -> str:
    derby_dir = tempfile.mkdtemp(prefix="flowsieve-derby-")
    atexit.register(shutil.rmtree, derby_dir, ignore_errors=True)
    return derby_dir

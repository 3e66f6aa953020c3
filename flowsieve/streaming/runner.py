"""File stream sources and helpers for running foreachBatch jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from flowsieve import schemas
from flowsieve.runtime import short_lived_spools
from flowsieve.sources.csv_files import is_line_table, source_folder, with_file_metadata
from flowsieve.sources.inputs import require_source
from flowsieve.sources.warehouse import Warehouse

# Receives a micro-batch and its batch number. After a failure it is retried with the same arguments.
BatchHandler = Callable[[DataFrame, int], None]

# Spark tracks seen files up to maxFileAge, relative to the newest file, and ignores older ones. This
# default ignores none; a long-running job can lower it to bound the memory used for tracking.
MAX_FILE_AGE_DAYS = 36_500


def feed_stream(
    spark: SparkSession,
    source: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = MAX_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream deliveries from the Parquet files that land at `source`."""
    reader = _reader(spark, files_per_batch, max_file_age_days).schema(
        schemas.DELIVERIES
    )
    return reader.parquet(_to_literal_glob(spark, source))


def csv_stream(
    spark: SparkSession,
    source: str,
    files_per_batch: int | None = None,
    max_file_age_days: int = MAX_FILE_AGE_DAYS,
) -> DataFrame:
    """Stream raw lines from the CSV files that land at `source`.

    If `source` is a `.parquet` line table, all lines of a CSV file must arrive in the same batch.
    """
    reader = _reader(spark, files_per_batch, max_file_age_days)
    if is_line_table(source):
        return reader.schema(schemas.CSV_LINES).parquet(_to_literal_glob(spark, source))
    lines_df = reader.text(_to_literal_glob(spark, source), recursiveFileLookup=True)
    return with_file_metadata(lines_df, source_folder(spark, source))


def create_batch_writer(
    stream_df: DataFrame, warehouse: Warehouse, job_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Create a writer that runs `handler` per micro-batch and checkpoints in the warehouse."""

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with short_lived_spools(warehouse.spark):
            handler(batch_df, batch_no)

    checkpoint_dir = f"{warehouse.root}/_streams/{job_name}"
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_dir
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _reader(
    spark: SparkSession, files_per_batch: int | None, max_file_age_days: int
) -> DataStreamReader:
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.options(maxFileAge=f"{max_file_age_days}d", **rate_limit)


def _to_literal_glob(spark: SparkSession, source: str) -> str:
    """Convert `source` to a glob matching only itself, so a stream can also read a single file."""
    parent, separator, name = require_source(spark, source).rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"

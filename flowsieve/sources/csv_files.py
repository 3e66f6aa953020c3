"""Read CSV files as numbered lines and export DataFrames to CSV."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve import files, schemas
from flowsieve.errors import ConfigurationError
from flowsieve.functions.csv_fields import is_blank
from flowsieve.runtime import checkpoint, observe_row_count, spool, spread
from flowsieve.sources.inputs import read_parquet, require_source

logger = logging.getLogger(__name__)

# CSV dialect that bulk loaders expect: a header row, doubled quotes and empty fields for nulls.
EXPORT_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# If this is unset, split boundaries for small inputs depend on the cores currently available.
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

_GLOB_CHARACTER = r"[\[\]{}*?\\]"


def is_line_table(source: str) -> bool:
    """Return whether `source` is a Parquet table of CSV lines rather than raw CSV files."""
    return source.rstrip("/").endswith(".parquet")


def source_folder(spark: SparkSession, source: str) -> str:
    """Return the deepest directory containing all of `source`, with a trailing slash.

    File names are relative to it, so identically named files in dated directories do not collide.
    """
    path = files.qualify_path(spark, require_source(spark, source))
    prefix, *_ = re.split(
        _GLOB_CHARACTER, f"{path}/" if files.is_directory(spark, path) else path
    )
    return prefix[: prefix.rindex("/") + 1]


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read `source` as (file_name, line_no, line_text) rows.

    `source` is a CSV file, a directory or glob of CSV files, or a `.parquet` table that already has
    this schema.
    """
    if is_line_table(source):
        return read_parquet(spark, source, schemas.CSV_LINES)
    base_dir = source_folder(spark, source)
    return number_lines(
        with_file_metadata(spark.read.text(source, recursiveFileLookup=True), base_dir)
    )


@contextmanager
def lines_to_load(
    spark: SparkSession,
    source: str,
    skip_files: DataFrame | None = None,
    base_dir: str = "",
) -> Iterator[DataFrame]:
    """Yield lines for ingestion, which needs their order but not exact line numbers.

    Unlike `read_lines`, this neither copies nor shuffles CSV data: each split is a chunk whose lines
    get increasing IDs during the scan. Every scan must see the same splits, so the minimum partition
    count is pinned within the context. Files whose `file_name` is in `skip_files` are not opened.
    If `base_dir` is given, file names are relative to it, and files outside it use their full path.
    """
    if is_line_table(source):
        lines = read_lines(spark, source)
        yield (
            lines
            if skip_files is None
            else lines.join(skip_files, "file_name", "left_anti")
        )
        return

    source_dir = source_folder(spark, source)
    base_dir = base_dir or source_dir
    paths = (
        [source]
        if skip_files is None
        else _list_remaining_files(spark, source, base_dir, skip_files)
    )
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    min_partitions = spark.conf.get(_MIN_PARTITIONS_SETTING, None)
    spark.conf.set(
        _MIN_PARTITIONS_SETTING, min_partitions or spark.sparkContext.defaultParallelism
    )
    try:
        yield with_file_metadata(text_df.where(~is_blank("value")), base_dir).select(
            "file_name",
            F.col("split_start").alias("chunk_no"),
            F.monotonically_increasing_id().alias("line_no"),
            "line_text",
        )
    finally:
        if not min_partitions:
            spark.conf.unset(_MIN_PARTITIONS_SETTING)


def _list_remaining_files(
    spark: SparkSession, source: str, base_dir: str, skip_files: DataFrame
) -> list[str]:
    """List the source files not in `skip_files` without opening them.

    Collecting the paths is safe because Spark builds such a list to plan every scan.
    """
    remaining_files = (
        spark.read.load(source, format="binaryFile", recursiveFileLookup=True)
        .select("path", _file_name(base_dir))
        .join(skip_files, "file_name", "left_anti")
        .select(F.regexp_replace("path", _GLOB_CHARACTER, r"\\$0"))
    )
    return [path for (path,) in remaining_files.collect()]


def _file_name(base_dir: str) -> Column:
    """Return the decoded file path relative to `base_dir`.

    Spark reports URI-encoded paths, so a plus sign must not be decoded as a space.
    """
    encoded = F.replace("_metadata.file_path", F.lit(":///"), F.lit(":/"))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    path = F.when(encoded.contains("%"), decoded).otherwise(encoded)
    return F.substring_index(path, base_dir, -1).alias("file_name")


def with_file_metadata(text_df: DataFrame, base_dir: str) -> DataFrame:
    """Return each line of a batch or streaming text source with its file name and split offset."""
    return text_df.select(
        _file_name(base_dir),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Number each file's lines from 1 and drop blank lines before the header.

    Tasks read splits sequentially, so a line's position within its split is known at scan time.
    Each split's offset comes from a running sum of per-split line counts. The scan is materialized
    because a second scan could use different split boundaries.
    """
    split_key = ["file_name", "split_start"]
    line_metadata = {
        "position": F.monotonically_increasing_id(),
        "filled": ~is_blank("line_text"),
    }
    indexed_df = spool(text_df.withColumns(line_metadata)).frame

    file_window = Window.partitionBy("file_name")
    preceding_lines = F.sum("lines").over(file_window.orderBy("split_start")) - F.col(
        "lines"
    )
    header_no = F.min(F.expr("first_filled + shift")).over(file_window)
    split_offsets = (
        indexed_df.groupBy(split_key)
        .agg(
            F.expr("count(1) AS lines"),
            F.expr("min(position) AS first_position"),
            F.expr("min(position) FILTER (WHERE filled) AS first_filled"),
        )
        .withColumn("shift", preceding_lines - F.col("first_position") + 1)
        .select(*split_key, "shift", header_no.alias("header_no"))
    )
    return (
        indexed_df.join(checkpoint(split_offsets).lookup, split_key)
        .where("position + shift >= header_no")
        .selectExpr("file_name", "position + shift AS line_no", "line_text")
    )


def write_export(df: DataFrame, export_dir: str, name: str) -> int:
    """Write `df` as CSV files to `<export_dir>/<name>`, replacing any previous export.

    The previous export stays in place until the new one is complete, then moves to `_superseded`.
    Raises `ConfigurationError` if the target contains anything other than an export. NaN and null
    are both written as empty fields. Returns the number of rows written.
    """
    spark = df.sparkSession
    target = f"{export_dir}/{name}"
    if files.glob_exists(spark, f"{target}/*") and not _is_export(spark, target):
        raise ConfigurationError(f"{target} is in use, and is no earlier export")
    double_cols = [
        field.name for field in df.schema if field.dataType == schemas.DOUBLE
    ]
    export_df = spread(df).withColumns(
        {col: F.nanvl(col, F.lit(None)) for col in double_cols}
    )
    observed_df, get_row_count = observe_row_count(export_df)
    with files.temporary_folder(spark, export_dir) as staging:
        observed_df.write.options(**EXPORT_FORMAT).csv(
            f"{staging}/{name}",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        files.move_to_superseded(spark, export_dir, name)
        files.move(spark, f"{staging}/{name}", target)
    logger.info("exported %d rows to %s", get_row_count(), target)
    return get_row_count()


def _is_export(spark: SparkSession, directory: str) -> bool:
    visible_paths = files.matching(spark, f"{directory}/[^._]*")
    return bool(visible_paths) and all(path.endswith(".csv") for path in visible_paths)


def read_export(
    spark: SparkSession, export_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV export, failing on any row that does not match `schema`."""
    reader = spark.read.options(**EXPORT_FORMAT)
    return reader.csv(
        f"{export_dir}/{name}", schema, enforceSchema=False, mode="FAILFAST"
    )

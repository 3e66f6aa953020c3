"""Parse numbered CSV lines into typed flows and validate those lines.

Input rows are (file_name, line_no, line_text). A file's first line is its header, which determines
the field-to-column mapping. File sizes are heavily skewed, so no step groups the lines of a whole
file: the unit of work is a chunk of consecutive line numbers.

If the input already has a `chunk_no` column, line numbers must be contiguous within each chunk and
no line may be blank.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.csv_fields import (
    parse_numeric_field,
    parse_numeric_fields,
    field_text,
    is_blank,
    is_null_marker,
    is_plain_numeric_line,
    split_fields,
)
from flowsieve.functions.numbers import finite_or_null, is_finite
from flowsieve.functions.times import synthetic_timestamp
from flowsieve.operators.ordering import with_running_totals
from flowsieve.runtime import (
    Saved,
    checkpoint,
    observe_row_count,
    spread,
    task_count_for_rows,
)
from flowsieve.schemas import CSV_COLUMNS, MEASURES
from flowsieve.settings import DEFAULT_CLOCK, LoadClock

CHUNK_LINES = 16_384
CHUNK_KEY = ["file_name", "chunk_no"]


class IdAllocation(NamedTuple):
    """Chunks with their `last_row_id`, together covering `rows` ids after `after_row_id`."""

    chunks: Saved
    after_row_id: int
    rows: int


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a typed row: file name, line number, ten measures and label."""
    data_lines = _filter_data_lines(spread(lines), describe_chunks(lines))
    return _parse_fields(data_lines, "file_name", "line_no")


def describe_chunks(lines: DataFrame) -> Saved:
    """Return one metadata row per chunk, with its data line count and its file's header layout."""
    header = F.min_by("first_line", "chunk_no").over(Window.partitionBy("file_name"))
    has_header = F.expr("first_line.line_no = header.line_no") & ~is_blank(
        "header.line_text"
    )
    field_indices = ", ".join(
        f"int(array_position(names, '{name}')) - 1" for name in CSV_COLUMNS
    )
    return _materialise_chunks(
        _with_chunk_no(lines)
        .groupBy(CHUNK_KEY)
        .agg(
            F.expr("min(struct(line_no, line_text)) AS first_line"),
            F.expr("max(line_no) AS last_line_no"),
            F.count_if(~is_blank("line_text")).alias("filled_lines"),
        )
        .withColumn("header", header)
        .withColumn("names", F.transform(split_fields("header.line_text"), field_text))
        .select(
            *CHUNK_KEY,
            "last_line_no",
            (F.col("filled_lines") - has_header.cast("long")).alias("data_lines"),
            F.expr("header.line_no AS header_no"),
            F.expr("xxhash64(header.line_text) AS header_hash"),
            F.expr("size(names) AS header_width"),
            F.expr(f"array({field_indices}) AS places"),
        )
    )


def allot_row_ids(chunks: Saved, after_row_id: int = 0) -> IdAllocation:
    """Allocate a contiguous id range to each chunk, ordered by file name and chunk number."""
    running_totals = with_running_totals(
        chunks, CHUNK_KEY, {"last_row_id": "data_lines"}
    )
    offset_totals = running_totals.withColumn(
        "last_row_id", F.col("last_row_id") + after_row_id
    )
    observed, get_row_count = observe_row_count(offset_totals, "sum(data_lines)")
    return IdAllocation(_materialise_chunks(observed), after_row_id, get_row_count())


def assign_row_ids(
    lines: DataFrame, allocation: IdAllocation, clock: LoadClock = DEFAULT_CLOCK
) -> DataFrame:
    """Parse data lines into flows with gapless ids in file and line order and synthetic timestamps.

    Each output partition covers only a few time ranges. Lines that already have a `chunk_no` are
    not shuffled if the chunk metadata is small; otherwise lines are repartitioned once by id range
    and numbered within each chunk.
    """
    data_lines = _filter_data_lines(lines, allocation.chunks)
    if "chunk_no" in lines.columns and allocation.chunks.is_small:
        offset_from_end = F.expr("last_line_no - line_no")
    else:
        data_lines = _repartition_by_id_range(data_lines, allocation)
        desc_window = Window.partitionBy("task", "last_row_id").orderBy(
            F.desc("line_no")
        )
        offset_from_end = F.row_number().over(desc_window) - 1
    numbered = data_lines.withColumn("row_id", F.col("last_row_id") - offset_from_end)
    timestamped = numbered.withColumn("flow_time", synthetic_timestamp("row_id", clock))
    return _parse_fields(timestamped, "row_id", "flow_time")


def file_id_ranges(
    allocation: IdAllocation, clock: LoadClock = DEFAULT_CLOCK
) -> DataFrame:
    """Return each file's row count, first and last row id, and last flow time.

    The ids and time are null for files with no data rows.
    """
    return (
        allocation.chunks.frame.groupBy("file_name")
        .agg(
            F.expr("sum(data_lines) AS row_count"),
            F.expr("max(last_row_id) FILTER (WHERE data_lines > 0) AS last_row_id"),
        )
        .withColumn("first_row_id", F.expr("last_row_id - row_count + 1"))
        .withColumn("last_flow_time", synthetic_timestamp("last_row_id", clock))
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing header columns and malformed line counts."""
    field_count = F.size(split_fields("line_text"))
    line_type = (
        F.when(F.expr("line_no = header_no"), "header")
        .when(is_blank("line_text"), "blank")
        .when(F.expr("xxhash64(line_text) = header_hash"), "repeat")
        .otherwise("plain")
    )
    expected_cols = F.lit(list(CSV_COLUMNS))
    missing_cols = F.filter(expected_cols, lambda _, index: F.col("places")[index] < 0)
    in_order = F.col("places") == F.lit(list(range(len(CSV_COLUMNS))))
    return (
        _with_chunk_no(spread(lines))
        .join(describe_chunks(lines).lookup, CHUNK_KEY)
        .withColumns(
            {"kind": line_type, "surplus": field_count - F.col("header_width")}
        )
        .groupBy("file_name", "places", "header_width")
        .agg(
            F.expr("count_if(kind = 'blank') AS blank_lines"),
            F.expr("count_if(kind IN ('plain', 'repeat')) AS data_lines"),
            F.expr("count_if(kind = 'plain' AND surplus < 0) AS short_lines"),
            F.expr("count_if(kind = 'plain' AND surplus > 0) AS long_lines"),
            F.expr("count_if(kind = 'repeat') AS repeated_headers"),
        )
        .select(
            "file_name",
            F.array_join(missing_cols, ",").alias("missing_columns"),
            (in_order & (F.col("header_width") == len(CSV_COLUMNS))).alias(
                "standard_header"
            ),
            "blank_lines",
            "data_lines",
            "short_lines",
            "long_lines",
            "repeated_headers",
        )
    )


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed data lines, each with its raw text and first matching failure reason."""

    def is_invalid_number(field: Column) -> Column:
        return ~is_finite(parse_numeric_field(field)).eqNullSafe(
            True
        ) & ~is_null_marker(field)

    reason = (
        F.when(F.expr("xxhash64(line_text) = header_hash"), "repeated_header")
        .when(F.expr("size(fields) < header_width"), "too_few_fields")
        .when(F.expr("size(fields) > header_width"), "too_many_fields")
        .when(
            ~is_plain_numeric_line("line_text") & F.exists("fields", is_invalid_number),
            "bad_number",
        )
    )
    # Explode instead of filtering: predicate pushdown would re-evaluate the split in every branch.
    non_null_reason = F.explode(F.array_compact(F.array(reason)))
    return (
        _filter_data_lines(spread(lines), describe_chunks(lines))
        .withColumn("fields", split_fields("line_text"))
        .select("file_name", "line_no", non_null_reason.alias("reason"), "line_text")
    )


def _materialise_chunks(chunks: DataFrame) -> Saved:
    """Checkpoint chunk metadata, counting one row per 100 bytes to bound the broadcast size."""
    observed, get_weighted_count = observe_row_count(
        chunks, "sum(2 + octet_length(file_name) DIV 100)"
    )
    return Saved(checkpoint(observed).frame, get_weighted_count())


def _with_chunk_no(lines: DataFrame) -> DataFrame:
    if "chunk_no" in lines.columns:
        return lines
    return lines.withColumn("chunk_no", F.expr(f"line_no DIV {CHUNK_LINES}"))


def _filter_data_lines(lines: DataFrame, chunks: Saved) -> DataFrame:
    joined = _with_chunk_no(lines).join(chunks.lookup, CHUNK_KEY)
    return joined.where(F.expr("line_no != header_no") & ~is_blank("line_text"))


def _repartition_by_id_range(
    data_lines: DataFrame, allocation: IdAllocation
) -> DataFrame:
    """Repartition lines into equal-width id ranges, keeping each chunk in one partition."""
    num_partitions = task_count_for_rows(
        data_lines.sparkSession, allocation.rows, CHUNK_LINES
    )
    partition_expr = f"int((last_row_id - {allocation.after_row_id}) DIV {allocation.rows // num_partitions + 1})"
    return data_lines.withColumn("task", F.expr(partition_expr)).repartitionById(
        num_partitions, "task"
    )


def _parse_fields(data_lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the fields of data lines into columns. Missing or non-numeric values become null."""
    field_exprs = (
        f"get(numbers, get(places, {index})) AS {name}"
        for index, name in enumerate(CSV_COLUMNS.values())
    )
    label = F.expr("CASE is_anomaly WHEN 0 THEN 0 WHEN 1 THEN 1 END AS is_anomaly")
    return (
        data_lines.withColumn("numbers", parse_numeric_fields("line_text"))
        .selectExpr(*passthrough_cols, *field_exprs)
        .select(
            *passthrough_cols,
            *(finite_or_null(name).alias(name) for name in MEASURES),
            label,
        )
    )

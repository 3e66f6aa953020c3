"""Stage 1: full or incremental load of CSV files into the typed flow table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError, VerificationError
from flowsieve.functions.times import synthetic_timestamp
from flowsieve.operators import csv_lines
from flowsieve.operators.profiling import compute_label_distribution, profile_table
from flowsieve.plans.reporting import Report, as_records, file_report
from flowsieve.runtime import broadcast_if_small, checkpoint, run_concurrently
from flowsieve.settings import DEFAULT_CLOCK, LoadClock, LoadSource
from flowsieve.sources.csv_files import lines_to_load, read_lines, source_folder
from flowsieve.sources.tables import (
    DELIVERED_FLOWS,
    FILE_AUDIT,
    INGESTED_TRAFFIC,
    LOADED_FILES,
    PLOT_SAMPLE,
    QUARANTINED_LINES,
    RESULT_TABLES,
)
from flowsieve.sources.warehouse import Warehouse

# At one row per second, a day has only 86,400 rows, so warehouses loaded from CSV files
# store one year of synthetic timestamps (31 million rows) per partition.
CLOCK_PERIOD_HOURS = 365 * 24

_DERIVED_TABLES = (*RESULT_TABLES, PLOT_SAMPLE)


def ingest(
    warehouse: Warehouse, source: str, clock: LoadClock = DEFAULT_CLOCK
) -> Report:
    """Load all files in `source`, overwriting the previous load. Invalid rows are not dropped."""
    with lines_to_load(warehouse.spark, source) as lines:
        _reset_derived_state(warehouse)
        warehouse.remember(clock)
        warehouse.remember(LoadSource(source_folder(warehouse.spark, source)))
        allocation = csv_lines.allot_row_ids(csv_lines.describe_chunks(lines))
        warehouse.replace(
            LOADED_FILES, _build_file_manifest(allocation, 1, clock), clustered=True
        )
        flows = csv_lines.assign_row_ids(lines, allocation, clock)
        _verify_load(
            warehouse,
            warehouse.replace(INGESTED_TRAFFIC, flows, clustered=True),
            allocation,
        )
    return _write_ingest_report(warehouse)


def ingest_typed(warehouse: Warehouse, flows: DataFrame) -> Report:
    """Overwrite the previous load with flows that already have IDs and timestamps."""
    _reset_derived_state(warehouse)
    warehouse.replace(INGESTED_TRAFFIC, flows)
    return _write_ingest_report(warehouse)


def ingest_new(
    warehouse: Warehouse, source: str, clock: LoadClock = DEFAULT_CLOCK
) -> Report:
    """Incrementally load new files from `source`, continuing the ID and timestamp sequences.

    A file counts as loaded once it is in the manifest, which is written last. Uncommitted rows from
    an interrupted run are deleted first, so each file is loaded exactly once. Falls back to a full
    load if none has completed; `clock` is only used in that case. Files are identified by their
    path relative to the initial load's directory, regardless of how `source` is specified later.
    """
    warehouse.recover(INGESTED_TRAFFIC)
    if not warehouse.is_ready(INGESTED_TRAFFIC):
        return ingest(warehouse, source, clock)

    warehouse.recover(LOADED_FILES)
    manifest = warehouse.read(LOADED_FILES)
    ((file_count, last_run_no, last_row_id),) = manifest.selectExpr(
        "count(1)", "coalesce(max(run_no), 0)", "coalesce(max(last_row_id), 0)"
    ).collect()
    clock = warehouse.remembered(LoadClock)
    _delete_uncommitted_rows(warehouse, last_row_id, clock)

    loaded_files = broadcast_if_small(manifest.select("file_name"), file_count)
    base_dir = warehouse.remembered(LoadSource).folder
    with lines_to_load(warehouse.spark, source, loaded_files, base_dir) as lines:
        chunks = csv_lines.describe_chunks(lines)
        if chunks.rows:
            warehouse.mark_outdated(_DERIVED_TABLES)
            allocation = csv_lines.allot_row_ids(chunks, last_row_id)
            flows = csv_lines.assign_row_ids(lines, allocation, clock)
            _verify_load(
                warehouse,
                warehouse.append(INGESTED_TRAFFIC, flows, clustered=True),
                allocation,
            )
            run_no = last_run_no + 1
            warehouse.rewrite(
                LOADED_FILES, [run_no], _build_file_manifest(allocation, run_no, clock)
            )
    return _write_ingest_report(warehouse)


def audit(warehouse: Warehouse, source: str) -> Report:
    """Validate `source` without loading it: audit each file and quarantine malformed lines."""
    lines = read_lines(warehouse.spark, source)
    file_count, malformed_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(FILE_AUDIT, csv_lines.audit_files(lines)),
        lambda: warehouse.replace(QUARANTINED_LINES, csv_lines.faulty_lines(lines)),
    )
    return file_report(
        warehouse, "audit", {"files": file_count, "faulty_lines": malformed_count}
    )


def _reset_derived_state(warehouse: Warehouse) -> None:
    """Invalidate the previous load and its derived tables, and clear its applied corrections."""
    warehouse.mark_outdated([INGESTED_TRAFFIC, LOADED_FILES, *_DERIVED_TABLES])
    warehouse.clear(DELIVERED_FLOWS)


def _verify_load(
    warehouse: Warehouse, rows_written: int, allocation: csv_lines.IdAllocation
) -> None:
    """Invalidate the load and raise if the row count changed since the ID allocation scan."""
    if rows_written != allocation.rows:
        warehouse.mark_outdated([INGESTED_TRAFFIC])
        raise VerificationError(
            f"the source changed during the load: {allocation.rows} rows became {rows_written}"
        )


def _build_file_manifest(
    allocation: csv_lines.IdAllocation, run_no: int, clock: LoadClock
) -> DataFrame:
    return csv_lines.file_id_ranges(allocation, clock).withColumn(
        "run_no", F.lit(run_no)
    )


def _delete_uncommitted_rows(
    warehouse: Warehouse, last_row_id: int, clock: LoadClock
) -> None:
    is_after_last_id = F.col("row_id") > last_row_id
    if not warehouse.current(DELIVERED_FLOWS).where(is_after_last_id).isEmpty():
        raise ConfigurationError(
            f"the feed has added flows with the ids after {last_row_id}"
        )
    candidates = warehouse.read_between(
        INGESTED_TRAFFIC, synthetic_timestamp(F.lit(last_row_id + 1), clock)
    )
    uncommitted = checkpoint(candidates.where(is_after_last_id))
    if uncommitted.rows:
        warehouse.apply_changes(
            INGESTED_TRAFFIC, uncommitted, uncommitted.frame.limit(0)
        )


def _write_ingest_report(warehouse: Warehouse) -> Report:
    flows = warehouse.read(INGESTED_TRAFFIC)
    (profile,), labels = run_concurrently(
        warehouse.spark,
        lambda: as_records(profile_table(flows)),
        lambda: as_records(compute_label_distribution(flows)),
    )
    labels.sort(key=lambda record: str(record["is_anomaly"]))
    return file_report(warehouse, "ingest", {**profile, "labels": labels})

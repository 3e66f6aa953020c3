"""A directory of plain Parquet tables used to share data between jobs.

Any Parquet reader can open the tables. Each table supports one writer at a time. Partitions are
time periods or, for tables that grow with traffic volume, ID blocks within a period. Updates read
and write only the affected partitions and are safe to retry after a failure at any point.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve import files
from flowsieve.errors import ConfigurationError, MissingInputError
from flowsieve.functions.times import epoch_hour, seconds
from flowsieve.keys import KeySet
from flowsieve.runtime import Saved, observe_row_count, scratch_path
from flowsieve.schemas import LONG, PARQUET_OPTIONS, schema
from flowsieve.settings import Settings, TrafficRules
from flowsieve.sources.tables import Table

# Layout columns stored with the data, both in hours since the Unix epoch. PERIOD is a partition
# column. HOUR enables row group skipping, as Spark does not push down TIMESTAMP_NTZ filters.
PERIOD, HOUR = "period", "epoch_hour"
BLOCK = "block"

DEFAULT_PERIOD_HOURS = 24

# About 50 MB of flows.
DEFAULT_BLOCK_IDS = 1_000_000

# Block numbers wrap around so that sparse IDs cannot create one partition per row.
MAX_BLOCKS = 16_384

# Data is clustered if a shuffle-free write creates at most this many files per task or partition.
MAX_FILES_PER_PARTITION = 3

# Updates add a file to each partition that gains rows, and compact above this average file count.
MAX_FOLDER_FILES = 8

# Maximum number of scans an update uses to read its partitions.
MAX_SCANS = 64

# Partition column values, in directory order. A prefix selects all of its subpartitions.
Partition = int | tuple[int | date, ...]
_WHOLE_TABLE: Partition = ()

_PENDING = "_pending"


class Revision(NamedTuple):
    """An update to existing rows that leaves their keys and timestamps unchanged.

    `rows` holds those keys and timestamps. `apply` receives every row of the affected partitions
    and returns all of them, updated or not. `in_place` indicates that `apply` does not shuffle.
    """

    rows: DataFrame
    apply: Callable[[DataFrame], DataFrame]
    in_place: bool


class Warehouse:
    """Reads and writes the tables under a root directory.

    `period_hours` is the length of a period and `block_ids` is the number of IDs per block. Both
    are fixed on the first write; opening an existing warehouse uses the stored values.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period_hours: int = DEFAULT_PERIOD_HOURS,
        block_ids: int = DEFAULT_BLOCK_IDS,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._layout_path = f"{self.root}/_layout.json"
        layout = json.loads(files.read_text(spark, self._layout_path) or "{}")
        self._layout_stored = bool(layout)
        self.period_hours = layout.get("period_hours", period_hours)
        self.block_ids = layout.get("block_ids", block_ids)

    @classmethod
    def temporary(
        cls, spark: SparkSession, period_hours: int = DEFAULT_PERIOD_HOURS
    ) -> Self:
        """Create an empty warehouse on shared storage, scoped to the application's lifetime."""
        return cls(spark, scratch_path(spark, "warehouse"), period_hours)

    def remember(self, settings: Settings) -> None:
        """Save the settings used to build the tables, for the jobs that update them later."""
        settings_json = json.dumps(asdict(settings))
        files.write_text(self.spark, self._settings_path(type(settings)), settings_json)

    def remembered(self, kind: type[Settings]) -> Settings:
        """Load the last saved settings of type `kind`, falling back to the defaults."""
        return kind(
            **json.loads(files.read_text(self.spark, self._settings_path(kind)) or "{}")
        )

    def require_whole_windows(self, rules: TrafficRules) -> None:
        """Validate that no window spans two periods, so a cell can be rebuilt from one period."""
        if self.period_hours * 60 % rules.window_minutes:
            raise ConfigurationError(
                f"windows of {rules.window_minutes} minutes do not fit evenly "
                f"into periods of {self.period_hours} hours"
            )

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.root}/{table.name}"

    def has(self, table: Table) -> bool:
        """Return whether the table has a `_SUCCESS` marker from a completed write."""
        return files.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def is_ready(self, table: Table) -> bool:
        """Return whether the table is fully written, is not outdated and has no pending update."""
        return self.has(table) and not self._pending(table)

    def require(self, table: Table) -> None:
        """Raise a MissingInputError naming the job to run if the table is not ready."""
        if not self.is_ready(table):
            raise MissingInputError(
                f"table '{table.name}' in {self.root} is missing or unfinished; "
                f"run '{table.built_by}' first"
            )

    def read(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read a table, or only the given partitions. The table must be ready."""
        return self._scan(table, partitions).select(table.columns)

    def read_between(
        self, table: Table, start: Column, end: Column | None = None
    ) -> DataFrame:
        """Read the rows in the time range [`start`, `end`), pruning files outside it."""
        time_col = F.col(table.time_column)
        df = self._scan(table).where(
            (F.col(PERIOD) >= self.period_of(start))
            & (F.col(HOUR) >= epoch_hour(start))
            & (time_col >= start)
        )
        if end is not None:
            end_hour = epoch_hour(end)
            df = df.where(
                (F.col(PERIOD) <= end_hour)
                & (F.col(HOUR) <= end_hour)
                & (time_col < end)
            )
        return df.select(table.columns)

    def current(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read a table on behalf of the job that updates it.

        Unlike `read`, this first recovers any interrupted update and treats a missing table as empty.
        """
        self.recover(table)
        return (
            self.read(table, partitions)
            if self.has(table)
            else self._empty(table.schema)
        )

    def with_ids(self, table: Table, ids: Saved) -> DataFrame:
        """Return the `current` rows that match `ids`, reading only the blocks for those IDs."""
        self.recover(table)
        if not self.has(table):
            return self._empty(table.schema)
        blocks = self._distinct([self._block_of(table)], ids.frame)
        block_glob = f"{BLOCK}={{{','.join(str(block) for (block,) in blocks)}}}"
        paths = files.matching(
            self.spark, f"{self.path(table)}/{PERIOD}=*/{block_glob}"
        )
        df = self.read(table, [_parse_partition_values(path, 2) for path in paths])
        return KeySet.of(ids, [table.block_by]).keep(df)

    def in_windows(
        self, table: Table, cells_df: DataFrame, rules: TrafficRules
    ) -> DataFrame:
        """Return a superset of the `current` rows in the time windows of `cells_df`.

        Reads only the periods containing those windows. Filters by the hour range that the windows
        span in each period, which skips earlier and later row groups.
        """
        self.require_whole_windows(rules)
        self.recover(table)
        if not self.has(table):
            return self._empty(table.schema)
        start = F.col("window_start")
        hours = epoch_hour(start), epoch_hour(
            start + seconds(rules.window_minutes * 60 - 1)
        )
        hour_ranges = (
            cells_df.groupBy(self.period_of(start))
            .agg(F.min(hours[0]), F.max(hours[1]))
            .collect()
        )
        predicate = " OR ".join(
            f"{HOUR} >= {low} AND {HOUR} <= {high}" for _, low, high in hour_ranges
        )
        df = self._scan(table, [period for period, _, _ in hour_ranges]).where(
            predicate or "false"
        )
        return df.select(table.columns)

    def period_of(self, time: Column | str) -> Column:
        """Return the period partition value for a timestamp."""
        return epoch_hour(time, self.period_hours)

    def periods(self, table: Table) -> list[int]:
        """List a table's periods from its partition directory names."""
        paths = files.matching(self.spark, f"{self.path(table)}/{PERIOD}=*")
        return sorted(
            period for path in paths for period in _parse_partition_values(path, 1)
        )

    def periods_of(self, table: Table, rows: DataFrame) -> list[int]:
        """Return the periods of `table` that `rows` belong to."""
        return [
            period
            for (period,) in self._distinct([self.period_of(table.time_column)], rows)
        ]

    def partitions_of(self, table: Table, *dfs: DataFrame) -> list[Partition]:
        """Return the partitions of `table` that the rows of `dfs` belong to."""
        return self._distinct(self._partition_columns(table), *dfs)

    def is_clustered(self, table: Table, rows: DataFrame) -> bool:
        """Return whether each task's `rows` span few partitions. Reads only timestamps and IDs."""
        partition = F.struct(*self._partition_columns(table)).alias("partition")
        output_files_df = rows.select(
            F.spark_partition_id().alias("task"), partition
        ).distinct()
        max_files = MAX_FILES_PER_PARTITION * (
            F.max("task") + 1 + F.approx_count_distinct("partition")
        )
        return not output_files_df.agg(F.count("*") > max_files).first()[0]

    def replace(
        self, table: Table, rows: DataFrame, clustered: bool | None = False
    ) -> int:
        """Overwrite the table's data and schema with `rows` and return the number of rows written.

        Set `clustered` to skip the shuffle when each task's rows already span few partitions, or
        pass None to detect this. Existing data is retained until the write completes, so `rows`
        may be derived from it and a failed write causes no data loss.
        """
        clustered = self.is_clustered(table, rows) if clustered is None else clustered
        observed_df, get_row_count = observe_row_count(
            self._arrange(table, rows, clustered)
        )
        self.recover(table)
        if files.exists(self.spark, self.path(table)):
            self._swap_in(table, [_WHOLE_TABLE], observed_df)
        else:
            self._write(table, observed_df, self.path(table))
        if self._pending(table):
            self._set_pending(table, None)
        return get_row_count()

    def clear(self, table: Table) -> None:
        """Truncate the table if it exists."""
        if self.has(table):
            self.replace(table, self._empty(table.schema))

    def append(self, table: Table, rows: DataFrame, clustered: bool = False) -> int:
        """Append `rows`, creating the table if needed, and return the number of rows written."""
        self.recover(table)
        if not self.has(table):
            return self.replace(table, rows, clustered)
        observed_df, get_row_count = observe_row_count(
            self._arrange(table, rows, clustered)
        )
        self._write(table, observed_df, self.path(table), "append")
        return get_row_count()

    def rewrite(
        self,
        table: Table,
        partitions: Sequence[Partition],
        rows: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Overwrite `partitions` with `rows`, which may be derived from the table itself.

        The rows are written once, to a staging directory, and a manifest is saved before the table
        is modified. After a failure, either the table is unchanged or `recover` finishes the update.
        """
        self.recover(table)
        if not self.has(table):
            self.replace(table, rows, clustered)
        elif partitions:
            self._swap_in(table, partitions, self._arrange(table, rows, clustered))

    def apply_changes(
        self,
        table: Table,
        removed: Saved,
        added: DataFrame,
        update: Revision | None = None,
    ) -> None:
        """Delete the keys in `removed`, apply any `update` and insert `added` in a single commit.

        `removed` must include each row's stored timestamp to locate its partition. Where possible,
        retained rows are written by the task that reads them, so only inserted rows are shuffled.
        """
        self.recover(table)
        if not self.has(table):
            self.replace(table, added)
            return
        update_dfs = [update.rows] if update else []
        partitions = self.partitions_of(table, removed.frame, added, *update_dfs)
        if not partitions:
            return
        existing_df = self._read_in_parts(table, partitions)
        delete_keys = KeySet.of(removed, table.key)
        retained_df = delete_keys.drop(existing_df)
        skip_shuffle = delete_keys.is_small and not _is_fragmented(existing_df)
        if update:
            retained_df = update.apply(retained_df)
            skip_shuffle = skip_shuffle and update.in_place
        if skip_shuffle:
            output_df = self._arrange(table, added, beside=retained_df)
        else:
            output_df = self._arrange(
                table, retained_df.unionByName(added.select(table.columns))
            )
        self._swap_in(table, partitions, output_df)

    def recover(self, table: Table) -> None:
        """Complete any pending update by moving its staged directories into the table.

        Replaced directories are backed up under `_superseded` so the update can be rolled back.
        """
        manifest = self._pending(table)
        for partition_dir, has_rows in manifest.get("has_rows", {}).items():
            staged_path = f"{self._staging(table)}/{partition_dir}"
            target_path = f"{self.path(table)}/{partition_dir}"
            if has_rows and not files.exists(self.spark, staged_path):
                continue
            if files.exists(self.spark, target_path):
                backup_path = f"{self.root}/{files.SUPERSEDED_DIR}/{table.name}/{manifest['update']}/{partition_dir}"
                files.move(self.spark, target_path, backup_path)
            if has_rows:
                files.move(self.spark, staged_path, target_path)
        if "has_rows" in manifest:
            self._set_pending(table, None)

    def mark_outdated(self, tables: Iterable[Table]) -> None:
        """Invalidate `tables` so that reads fail until they are overwritten."""
        for table in tables:
            self.recover(table)
            if self.is_ready(table):
                self._set_pending(table, {"outdated": True})

    def _swap_in(
        self, table: Table, partitions: Sequence[Partition], output_df: DataFrame
    ) -> None:
        with files.staging_folder(
            self.spark, self.root, f"{_PENDING}/{table.name}"
        ) as staging_dir:
            self._write(table, output_df, staging_dir)
            partition_dirs = (
                self._folder_of(table, partition) for partition in partitions
            )
            has_rows = {
                name: files.exists(self.spark, f"{staging_dir}/{name}")
                for name in partition_dirs
            }
            self._set_pending(table, {"update": uuid.uuid4().hex, "has_rows": has_rows})
            self.recover(table)

    def _block_of(self, table: Table) -> Column:
        if table.block_by == table.time_column:
            return epoch_hour(table.time_column)
        return F.expr(f"pmod({table.block_by} DIV {self.block_ids}, {MAX_BLOCKS})")

    def _layout_columns(self, table: Table) -> dict[str, Column]:
        time_col = table.time_column
        columns = (
            {HOUR: epoch_hour(time_col), PERIOD: self.period_of(time_col)}
            if time_col
            else {}
        )
        return columns | ({BLOCK: self._block_of(table)} if table.block_by else {})

    def _partition_columns(self, table: Table) -> list[Column]:
        return [
            column
            for name, column in self._layout_columns(table).items()
            if name != HOUR
        ]

    def _folder_of(self, table: Table, partition: Partition) -> str:
        values = [partition] if isinstance(partition, int) else partition
        return "/".join(
            f"{name}={value}" for name, value in zip(self._folders(table), values)
        )

    def _scan(
        self, table: Table, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        self.require(table)
        root = self.path(table)
        stored_schema = self._stored_schema(table)
        reader = self.spark.read.schema(stored_schema)
        if partitions is None:
            return reader.parquet(root)
        partition_paths = (
            f"{root}/{self._folder_of(table, partition)}" for partition in partitions
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        return (
            reader.option("basePath", root).parquet(*existing_paths)
            if existing_paths
            else self._empty(stored_schema)
        )

    def _read_in_parts(
        self, table: Table, partitions: Sequence[Partition]
    ) -> DataFrame:
        """Read partitions in chunks, with one scan per chunk.

        Spark splits each scan across all cores, so each task gets about one partition to sort.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        chunk_size = max(parallelism, math.ceil(len(partitions) / MAX_SCANS))
        chunks = (
            partitions[i : i + chunk_size]
            for i in range(0, len(partitions), chunk_size)
        )
        return reduce(DataFrame.union, (self.read(table, chunk) for chunk in chunks))

    def _arrange(
        self,
        table: Table,
        rows: DataFrame,
        clustered: bool = False,
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Add the layout columns and rebalance by partition, splitting large partitions.

        `beside` holds additional rows that are already clustered and are unioned without a shuffle.
        """
        layout = self._layout_columns(table)
        rows = rows.select(table.columns).withColumns(layout)
        if self._folders(table) and not clustered:
            rows = rows.hint("rebalance", *self._folders(table))
        if beside is not None:
            rows = rows.union(beside.select(table.columns).withColumns(layout))
        if not table.lookup_by:
            return rows
        return rows.sortWithinPartitions(*self._folders(table), table.lookup_by)

    def _write(
        self, table: Table, rows: DataFrame, path: str, mode: str = "error"
    ) -> None:
        if not self._layout_stored:
            self._layout_stored = True
            layout = json.dumps(
                {"period_hours": self.period_hours, "block_ids": self.block_ids}
            )
            files.write_text(self.spark, self._layout_path, layout)
        options = {
            **PARQUET_OPTIONS,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        if table.lookup_by:
            options[f"parquet.bloom.filter.enabled#{table.lookup_by}"] = "true"
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
        rows.write.options(**options).parquet(path, mode, self._folders(table))

    def _settings_path(self, kind: type) -> str:
        return f"{self.root}/_settings/{kind.__name__}.json"

    def _staging(self, table: Table) -> str:
        return f"{self.root}/{_PENDING}/{table.name}"

    def _pending(self, table: Table) -> dict:
        return json.loads(
            files.read_text(self.spark, f"{self._staging(table)}.json") or "{}"
        )

    def _set_pending(self, table: Table, manifest: dict | None) -> None:
        files.write_text(
            self.spark, f"{self._staging(table)}.json", json.dumps(manifest or {})
        )

    def _empty(self, columns: StructType) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in columns
        ]
        return self.spark.range(0).selectExpr(*null_exprs).limit(0)

    def _stored_schema(self, table: Table) -> StructType:
        layout = [HOUR] * bool(table.time_column) + self._folders(table)
        return schema(
            table.schema, **{name: LONG for name in layout if name not in table.columns}
        )

    @staticmethod
    def _folders(table: Table) -> list[str]:
        layout = {PERIOD: table.time_column, BLOCK: table.block_by}
        return [
            *(name for name, source_col in layout.items() if source_col),
            *table.folder_by,
        ]

    @staticmethod
    def _distinct(columns: Sequence[Column], *dfs: DataFrame) -> list[tuple[int, ...]]:
        values_df = reduce(DataFrame.union, (df.select(*columns) for df in dfs))
        return sorted(map(tuple, values_df.distinct().collect()))


def _is_fragmented(df: DataFrame) -> bool:
    paths = df.inputFiles()
    return len(paths) > MAX_FOLDER_FILES * len(
        {path.rpartition("/")[0] for path in paths}
    )


def _parse_partition_values(folder: str, depth: int) -> tuple[int, ...]:
    """Parse the last `depth` partition values from a path such as `table/period=7/block=2`."""
    return tuple(
        int(segment.partition("=")[2]) for segment in folder.split("/")[-depth:]
    )

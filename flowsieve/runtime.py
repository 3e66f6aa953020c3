"""Cluster-safe helpers for materialization, broadcast joins and parallelism.

Reused intermediate results are written to the shared directory set in `spark.checkpoint.dir`, so
losing an executor only requires retrying its running tasks.
"""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, NamedTuple
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowsieve import files
from flowsieve.errors import ConfigurationError
from flowsieve.schemas import PARQUET_OPTIONS

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Lookup tables here have at most a dozen numeric columns, so this is about 100 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000

# Approximate size of a Parquet row group, the smallest input split a task can read.
SPLIT_BYTES = 128 * 1024 * 1024

# Minimum input size that justifies the overhead of a separate task.
MIN_REPARTITION_BYTES = 1024 * 1024

# Planned upper limit on the number of rows a single task sorts or holds.
MAX_TASK_ROWS = 2_000_000

_application_folders: dict[tuple[str, str | None], str] = {}
_spool_folder: ContextVar[str | None] = ContextVar("spool_folder", default=None)


class Saved(NamedTuple):
    """A DataFrame materialized to shared storage, with an upper bound on its row count."""

    frame: DataFrame
    rows: int

    @property
    def is_small(self) -> bool:
        """Whether the result is small enough to broadcast, avoiding a shuffle of the other side."""
        return self.rows <= MAX_BROADCAST_ROWS

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small enough, otherwise sort-merge."""
        return broadcast_if_small(self.frame, self.rows)

    def where(self, condition: Column | str) -> "Saved":
        """Filter the result, keeping the same upper bound on its row count."""
        return Saved(self.frame.where(condition), self.rows)


def build_session(name: str = "flowsieve", **settings: str) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.checkpoint.compress": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single micro-batch generates more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(name).config(map=defaults | settings).getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    key = (sc.applicationId, configured_dir)
    if key not in _application_folders:
        active_dir = sc.getCheckpointDir()
        if not (configured_dir or active_dir or is_local_mode(spark)):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        shared_dir = configured_dir or active_dir or f"file:{tempfile.gettempdir()}"
        app_dir = files.create_temp_dir(spark, shared_dir)
        if not active_dir or urlparse(shared_dir).path not in active_dir:
            sc.setCheckpointDir(f"{app_dir}/checkpoints")
        _application_folders[key] = app_dir
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path on shared storage, scoped to the application's lifetime."""
    return f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def observe_row_count(
    df: DataFrame, count: str = "count(1)"
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed `df` and a callable that gets its row count after an action has run."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr(f"{count} AS total"))
    return observed_df, lambda: observation.get["total"] or 0


def checkpoint(df: DataFrame) -> Saved:
    """Materialize `df` and truncate its lineage. Use for summaries that are reread in full."""
    _application_folder(df.sparkSession)
    observed_df, get_row_count = observe_row_count(df)
    return Saved(observed_df.checkpoint(), get_row_count())


def spool(df: DataFrame) -> Saved:
    """Materialize `df` as Parquet. Use for large results, since later scans can be pruned."""
    spark = df.sparkSession
    path = f"{_spool_folder.get() or _application_folder(spark)}/spool-{uuid.uuid4().hex[:12]}"
    observed_df, get_row_count = observe_row_count(df)
    observed_df.write.options(**PARQUET_OPTIONS).parquet(path)
    return Saved(spark.read.schema(df.schema).parquet(path), get_row_count())


@contextmanager
def short_lived_spools(spark: SparkSession) -> Iterator[None]:
    """Delete this context's spool files on exit to bound storage use in long-running jobs."""
    with files.temporary_folder(spark, _application_folder(spark)) as spool_dir:
        token = _spool_folder.set(spool_dir)
        try:
            yield
        finally:
            _spool_folder.reset(token)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to `df` if its row count, `rows`, is within the broadcast limit.

    Larger tables use a sort-merge join, where adaptive query execution (AQE) handles skewed keys.
    """
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df.hint("merge")


def join_summary(df: DataFrame, summary: Saved, groups: Sequence[str]) -> DataFrame:
    """Inner-join `df` to `summary` on the `groups` columns, dropping unmatched rows.

    If `groups` is empty, the summary has at most one row and is added via a scalar subquery.
    """
    if groups:
        return df.join(summary.lookup, list(groups))
    summary_struct = summary.frame.select(F.struct("*")).scalar()
    enriched_df = df.withColumn("_summary", summary_struct).select(
        *df.columns, "_summary.*"
    )
    return enriched_df if summary.rows else enriched_df.limit(0)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose partitions AQE must not coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, rows: int, min_task_rows: int) -> int:
    """Return a task count for `rows` rows that uses all cores, subject to per-task row limits."""
    parallelism = min(math.ceil(rows / min_task_rows), task_count(spark))
    return max(parallelism, math.ceil(rows / MAX_TASK_ROWS), 1)


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to parallelize expensive per-row work.

    Large and very small inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(cores, size_bytes // MIN_REPARTITION_BYTES)
    if (
        num_tasks < 2
        or size_bytes >= cores * SPLIT_BYTES
        or 2 * len(df.inputFiles()) > num_tasks
    ):
        return df
    return df.repartition(num_tasks, *(f"`{name}`" for name in df.columns))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(job)) for job in jobs]
        return [future.result() for future in futures]

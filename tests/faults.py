"""Fault injection that simulates node loss by aborting a job at a given write or failing tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flowsieve import files


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_write(path_suffix: str, after: bool = False) -> Iterator[None]:
    """Raise Stopped before (or after) a write or move into a directory ending in `path_suffix`."""
    original_write = DataFrameWriter.parquet
    original_move = files.move

    def run_with_fault(operation: Callable[[], None], should_fail: bool) -> None:
        if after or not should_fail:
            operation()
        if should_fail:
            raise Stopped(path_suffix)

    def patched_write(
        writer: DataFrameWriter, path: str, *args: object, **kwargs: object
    ) -> None:
        run_with_fault(
            lambda: original_write(writer, path, *args, **kwargs),
            path.endswith(path_suffix),
        )

    def patched_move(spark: SparkSession, source: str, target: str) -> None:
        run_with_fault(
            lambda: original_move(spark, source, target), f"{path_suffix}/" in target
        )

    with (
        mock.patch.object(DataFrameWriter, "parquet", patched_write),
        mock.patch.object(files, "move", patched_move),
    ):
        yield


def inject_transient_failure(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task reading it fails at the end of its first attempt."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


def inject_permanent_failure(df: DataFrame) -> DataFrame:
    """Wrap `df` so that each task reading it fails on every attempt."""

    def fail_every_attempt(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raise ConnectionError("made up for the test")

    return df.mapInArrow(fail_every_attempt, df.schema)

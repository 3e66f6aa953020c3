"""Helpers for small metadata files and temporary directories on any file system Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Replaced files are retained in a directory with this name. No job deletes another run's files.
SUPERSEDED_DIR = "_superseded"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches at least one file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target path must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def move_to_superseded(spark: SparkSession, folder: str, *names: str) -> None:
    """Move any of `names` found in `folder`, in order, to a new directory in `SUPERSEDED_DIR`."""
    backup_dir = f"{folder}/{SUPERSEDED_DIR}/{uuid.uuid4().hex}"
    for name in names:
        if exists(spark, f"{folder}/{name}"):
            move(spark, f"{folder}/{name}", f"{backup_dir}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning '' if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directory if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in `parent` that is deleted when the application exits."""
    folder = _create_unique_dir(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory in `parent` that is deleted when the context exits."""
    folder = _create_unique_dir(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def staging_folder(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield an unused staging path with a fixed name, for output that is committed by renaming.

    Leftover files are deleted on success. On failure they are kept so a later run can reuse them.
    """
    move_to_superseded(spark, parent, name)
    yield f"{parent}/{name}"
    fs, hadoop_path = _get_fs_and_path(spark, f"{parent}/{name}")
    fs.delete(hadoop_path, True)


def _create_unique_dir(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/flowsieve-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder

"""Helpers for converting between Arrow batches and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def as_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow list column with `width` values per row to a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), width)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `lengths`."""
    offsets = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - offsets, lengths)


def find_run_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(keys)])) if len(keys) else []


def rechunk_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rechunk batches sorted by `key` so that no group is split across tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        runs = find_run_bounds(batch[key].to_numpy())
        if len(runs) > 1:
            last_start, _ = runs[-1]
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_start)])
            buffered = [batch.slice(last_start)]
        elif runs and buffered and buffered[0][key][0] != batch[key][0]:
            yield pa.Table.from_batches(buffered)
            buffered = [batch]
        elif runs:
            buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)

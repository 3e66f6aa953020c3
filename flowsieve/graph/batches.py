"""Read a task's rows in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

# Maximum number of edges that a task holds in memory at once.
CHUNK_ROWS = 1_000_000


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables of `chunk_rows` rows; the last may be shorter."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        while buffered_rows >= chunk_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, chunk_rows)
            buffer = table.slice(chunk_rows).to_batches()
            buffered_rows = buffered_rows - chunk_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)

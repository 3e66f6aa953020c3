"""Independent uniform row sampling for every tree of a forest, in a single pass.

Each tree samples each row with the same small probability, so the index of the first tree to
sample a row is geometrically distributed. One hash in the JVM therefore filters out the rows that
no tree samples, and only the remaining rows are rehashed for each later tree. Sampled rows are
packed into binary payloads and sent once to each bundle of trees.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from flowsieve.schemas import LONG, schema

# The five primes of the XXH64 hash.
_XXHASH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def sampling_probability(max_samples: int) -> Column:
    """Return the per-tree sampling rate, padded so that P(too few rows) is below 1e-20."""
    target_rows = max_samples + 10 * math.isqrt(max_samples) + 120
    return F.expr(f"least(try_divide({target_rows}, count(1)), 1) AS chance")


def draw_packed_samples(
    points: DataFrame, group_cols: Sequence[str], num_trees: int, bundle_size: int
) -> DataFrame:
    """Sample `points` and pack them into one binary `parcel` per batch, group and `bundle`.

    `points` must have the group columns, `draw`, `chance` and `point`.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["group_key"].to_numpy()
            for key in np.unique(keys):
                rows = batch.filter(keys == key)
                payloads = pa.array(_pack_samples(rows, num_trees, bundle_size))
                group = {
                    name: pa.repeat(rows[name][0], len(payloads)) for name in group_cols
                }
                yield pa.record_batch(
                    group | {"bundle": range(len(payloads)), "parcel": payloads}
                )

    uniform = f"shiftrightunsigned(hash, 11) / {2**53}D"
    first_tree = F.expr(f"coalesce(floor(log1p(-{uniform}) / log1p(-chance)), 0)")
    return (
        points.withColumns(
            {"hash": F.xxhash64("draw"), "group_key": group_key(group_cols)}
        )
        .withColumn("first_tree", first_tree)
        .where(F.col("first_tree") < num_trees)
        .mapInArrow(
            pack_batches,
            schema(points.select(*group_cols).schema, bundle=LONG, parcel=BinaryType()),
        )
    )


def group_key(group_cols: Sequence[str]) -> Column:
    """Hash the group columns into a single key that identifies each group within a batch."""
    return F.xxhash64(F.lit(0), *group_cols)


def unpack_samples(
    payloads: pa.ChunkedArray,
    num_features: int,
    max_samples: int,
    rngs: Sequence[np.random.Generator],
) -> Iterator[np.ndarray]:
    """Yield up to `max_samples` points for each tree in a bundle, shaped (features, samples)."""
    records = np.frombuffer(
        b"".join(payload.as_buffer() for payload in payloads),
        _record_dtype(num_features),
    )
    for bit, rng in enumerate(rngs):
        sample = records.compress(records["drawn_by"] & 1 << bit != 0)
        drop_indices = rng.choice(len(sample), max(0, len(sample) - max_samples), False)
        yield sample["point"][
            np.delete(np.argsort(sample["draw"]), drop_indices)
        ].T.copy()


def _record_dtype(num_features: int) -> np.dtype:
    """Return the dtype of a packed row. `drawn_by` is a bitmask over the trees in the bundle."""
    return np.dtype(
        [("draw", np.int64), ("drawn_by", np.int64), ("point", float, (num_features,))]
    )


def extend_xxhash64(hashes: np.ndarray, value: int) -> np.ndarray:
    """Mix one more integer into unsigned hashes, matching Spark's `xxhash64`."""
    prime1, prime2, prime3, _, prime5 = _XXHASH64_PRIMES
    mixed = (hashes + prime5 + 4) ^ (value * prime1 % 2**64)
    mixed = (mixed << 23 | mixed >> 41) * prime2 + prime3
    mixed = (mixed ^ mixed >> 33) * prime2
    mixed = (mixed ^ mixed >> 29) * prime3
    return mixed ^ mixed >> 32


def _pack_samples(
    batch: pa.RecordBatch, num_trees: int, bundle_size: int
) -> Iterator[bytes]:
    hashes = batch["hash"].to_numpy().view(np.uint64)
    first_tree = batch["first_tree"].to_numpy()
    features = [column.to_numpy() for column in batch["point"].flatten()]
    hash_threshold = int(batch["chance"][0].as_py() * 2**64) - 1
    records = np.zeros(len(hashes), _record_dtype(len(features)))
    records["draw"], records["point"] = batch["draw"].to_numpy(), np.column_stack(
        features
    )
    for bundle_start in range(0, num_trees, bundle_size):
        tree_mask = np.zeros(len(hashes), np.int64)
        for tree in range(bundle_start, min(bundle_start + bundle_size, num_trees)):
            is_resampled = (tree > first_tree) & (
                extend_xxhash64(hashes, tree) <= hash_threshold
            )
            tree_mask |= (is_resampled | (tree == first_tree)).astype(
                np.int64
            ) << tree - bundle_start
        records["drawn_by"] = tree_mask
        yield records.compress(tree_mask > 0).tobytes()

"""Split a corpus into shards of near-equal byte size using histogram sort.

Documents are ordered by text hash and then id hash, which randomizes the corpus order while keeping
duplicate texts adjacent. Splitters are found as in Kalé and Krishnan, "A Comparison Based Parallel
Sorting Algorithm" (1993): count the exact bytes between evenly spaced probes, then refine only the
ranges containing a splitter that is still out of tolerance. The text is then shuffled once.
Everything is implemented with DataFrame expressions.

Each shard consists of several partitions, each with its own splitters and task, so task size does
not grow with the corpus. The counts collected to the driver grow only with the partition count.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.errors import ConfigurationError
from flowsieve.functions.numbers import seeded_hash
from flowsieve.llm.columns import array_literal, range_index
from flowsieve.llm.frames import pack_rows, materialize_and_release_shuffle, unpack_rows
from flowsieve.runtime import task_count

TEXT_BITS = 38
ID_BITS = 24

# Each histogram pass uses at least this many probes, and at least four per splitter.
MIN_PROBES = 4096

# Splitters within a shard only balance tasks, so they may be off by this fraction of a partition.
PARTITION_TOLERANCE = 0.25


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings. A document's size is the UTF-8 length of its text plus `record_bytes`.

    Each shard boundary is within `tolerance` (a fraction of the shard size) of its ideal offset, or
    as close as possible without splitting a document. Each task sorts at most about `part_bytes`.
    """

    shards: int
    tolerance: float = 0.001
    record_bytes: int = 16
    part_bytes: int = 256 * 1024 * 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shards, self.part_bytes) < 1:
            raise ConfigurationError("shards and part_bytes must be at least 1")
        if min(self.tolerance, self.record_bytes) < 0:
            raise ConfigurationError("tolerance and record_bytes must not be negative")


class _KeyRange(NamedTuple):
    """Key bounds, row count and byte size of the documents between two adjacent probes."""

    lowest: int
    highest: int
    rows: int
    size: int


def shard_documents(documents: DataFrame, config: ShardingConfig) -> DataFrame:
    """Assign each row of `documents` (doc_id, text, ...) a `shard` and a consecutive `slot` in it.

    Both are 0-based and replace existing columns of the same name; all other columns are preserved.
    Null text counts as zero bytes. Duplicate texts are split across shards only when a boundary
    cannot otherwise meet the tolerance, and rows that also share an id (including null) are never
    split. With fewer documents than shards, some shards are empty. The result is independent of
    input order and partitioning.
    """
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + config.record_bytes
    )
    keys = materialize_and_release_shuffle(
        documents.select(_sort_key(config.seed).alias("key"), size.alias("size"))
    ).frame
    splitters, row_offsets = _find_splitters(keys, config)
    num_partitions = len(row_offsets)
    partitions_per_shard = num_partitions // config.shards
    slot_offsets = [
        row_offsets[i] - row_offsets[i - i % partitions_per_shard]
        for i in range(num_partitions)
    ]

    partitioned = (
        pack_rows(documents, key=_sort_key(config.seed), id=F.col("doc_id"))
        .withColumn("part", range_index(F.col("key"), splitters))
        .withColumn("shard", F.expr(f"int(part DIV {partitions_per_shard})"))
        .repartitionById(num_partitions, "part")
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("key", "id")
    )
    slot = F.get(array_literal(slot_offsets), F.col("part")) + row_number - 1
    numbered = partitioned.withColumn("slot", slot)
    return unpack_rows(numbered, "shard", "slot")


def write_shards(documents: DataFrame, config: ShardingConfig, path: str) -> DataFrame:
    """Write each shard to `shard=N` under the new directory `path` and return the written data.

    Reading a shard's Parquet files in filename order yields its rows in `slot` order.
    """
    sharded = shard_documents(documents, config)
    sharded.write.partitionBy("shard").parquet(path, compression="zstd")
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _sort_key(seed: int) -> Column:
    text_hash = F.shiftrightunsigned(seeded_hash(seed, "text"), 64 - TEXT_BITS)
    id_hash = F.shiftrightunsigned(seeded_hash(seed + 1, "doc_id"), 64 - ID_BITS)
    return F.shiftleft(text_hash, ID_BITS) + id_hash


def _find_splitters(
    keys: DataFrame, config: ShardingConfig
) -> tuple[list[int], list[int]]:
    """Return the lowest key of each partition but the first, and each partition's exact row offset."""
    full_range = _KeyRange(*keys.agg(*_key_range_aggregates()).fillna(0).first())
    min_partitions = max(
        full_range.size / config.part_bytes, task_count(keys.sparkSession)
    )
    partitions_per_shard = math.ceil(min_partitions / config.shards)
    num_partitions = partitions_per_shard * config.shards

    # Find the shard boundaries first so that they do not depend on the partition count.
    shard_targets = [
        full_range.size * shard / config.shards for shard in range(1, config.shards)
    ]
    tolerance_bytes = config.tolerance * full_range.size / config.shards
    key_ranges, shard_boundaries = _refine_key_ranges(
        keys, [full_range], shard_targets, tolerance_bytes
    )
    partition_targets = [
        full_range.size * partition / num_partitions
        for partition in range(1, num_partitions)
    ]
    _, partition_boundaries = _refine_key_ranges(
        keys,
        key_ranges,
        partition_targets,
        PARTITION_TOLERANCE * full_range.size / num_partitions,
    )

    starts = [(0, 0), *shard_boundaries]
    ends = [*shard_boundaries, (full_range.highest + 1, full_range.rows)]
    boundaries = [
        (
            min(
                max(boundary, starts[partition // partitions_per_shard]),
                ends[partition // partitions_per_shard],
            )
            if partition % partitions_per_shard
            else starts[partition // partitions_per_shard]
        )
        for partition, boundary in enumerate(partition_boundaries, 1)
    ]
    return [key for key, _ in boundaries], [
        0,
        *(row_offset for _, row_offset in boundaries),
    ]


def _refine_key_ranges(
    keys: DataFrame,
    key_ranges: list[_KeyRange],
    targets: list[float],
    tolerance_bytes: float,
) -> tuple[list[_KeyRange], list[tuple[int, int]]]:
    """Split key ranges until each target offset has a boundary within tolerance, where possible.

    Returns the refined ranges and, for each target, the key and row offset of the nearest boundary.
    """
    while True:
        byte_offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
        boundary_indices, ranges_to_split = [], set()
        for target in targets:
            index = min(bisect_right(byte_offsets, target), len(key_ranges)) - 1
            boundary_indices.append(
                index
                if target - byte_offsets[index] <= byte_offsets[index + 1] - target
                else index + 1
            )
            is_splittable = key_ranges[index].lowest < key_ranges[index].highest
            if (
                is_splittable
                and abs(byte_offsets[boundary_indices[-1]] - target) > tolerance_bytes
            ):
                ranges_to_split.add(key_ranges[index])
        if not ranges_to_split:
            break
        subranges = _count_between_probes(
            keys, sorted(ranges_to_split), max(MIN_PROBES, 4 * len(targets))
        )
        key_ranges = sorted({*key_ranges, *subranges} - ranges_to_split)
    boundary_keys = [
        *(key_range.lowest for key_range in key_ranges),
        key_ranges[-1].highest + 1,
    ]
    row_offsets = [0, *accumulate(key_range.rows for key_range in key_ranges)]
    return key_ranges, [(boundary_keys[i], row_offsets[i]) for i in boundary_indices]


def _count_between_probes(
    keys: DataFrame, key_ranges: list[_KeyRange], num_probes: int
) -> list[_KeyRange]:
    """Split each key range at evenly spaced probes and aggregate the subranges in a single pass."""
    probes_per_range = max(4, math.ceil(num_probes / len(key_ranges)))
    min_keys, max_keys, _, _ = zip(*key_ranges)
    with_bounds = keys.withColumn(
        "stretch", range_index(F.col("key"), min_keys) - 1
    ).withColumns(
        {
            "low": F.get(array_literal(min_keys), "stretch"),
            "high": F.get(array_literal(max_keys), "stretch"),
        }
    )
    histogram = (
        with_bounds.where("key <= high")
        .groupBy(
            "stretch",
            F.expr(f"(key - low) DIV ((high - low) DIV {probes_per_range} + 1)"),
        )
        .agg(*_key_range_aggregates())
    )
    return [_KeyRange(*row) for row in histogram.select(*_KeyRange._fields).collect()]


def _key_range_aggregates() -> list[Column]:
    aggregates = (F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, _KeyRange._fields)
    ]

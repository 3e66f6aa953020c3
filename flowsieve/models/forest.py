"""A distributed isolation forest, optionally fitted per group of rows.

Each tree samples from all rows, and only sampled rows are shuffled. Scoring is a map over the rows
with the trees broadcast; only the feature columns are sent to Python. Forests that are too large
to broadcast are instead replicated and cogrouped with shards of their rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.numbers import finite_or_zero, seeded_hash
from flowsieve.models.plane import PathLengthGrid
from flowsieve.models.samples import (
    sampling_probability,
    draw_packed_samples,
    group_key,
    unpack_samples,
)
from flowsieve.models.tree import (
    LEAF,
    Tree,
    TreeTraverser,
    expected_depth,
    gather,
    grow_tree,
)
from flowsieve.runtime import (
    join_summary,
    checkpoint,
    observe_row_count,
    spread,
    task_count,
)
from flowsieve.schemas import DOUBLE, schema
from flowsieve.settings import DEFAULT_FOREST, ForestSettings

# When trees outnumber cores, each task fits a bundle of up to this many. A row sampled by several
# trees in a bundle is then shuffled only once. Bundling does not change the fitted trees.
MAX_BUNDLE_TREES = 25

# About 100 MB. With default settings, a two-feature forest has roughly 500,000 nodes.
MAX_BROADCAST_NODES = 4_000_000

# The lookup tables of a two-feature forest use 150 bytes per node in every task.
MAX_PLANE_NODES = 1_500_000

# When trees are shuffled, a task scores at most about MAX_SHARD_ROWS rows of one group, all held in
# worker memory. Smaller groups are still split across idle cores, down to MIN_SHARD_ROWS.
MAX_SHARD_ROWS = 500_000
MIN_SHARD_ROWS = 300_000

TREE_COLUMNS = {
    "node_no": (pa.int64(), "bigint"),
    "feature": (pa.int16(), "smallint"),
    "threshold": (pa.float64(), "double"),
    "n_samples": (pa.int64(), "bigint"),
}

# Maps a feature matrix (one row per point) to numeric output columns.
BatchFunction = Callable[[np.ndarray], Sequence[np.ndarray]]


class _ForestMetric(NamedTuple):
    """A metric's output columns and a factory for the batch function that computes them.

    `prepare` takes the trees, the number of features and the number of nodes that the task holds.
    """

    columns: tuple[str, ...]
    prepare: Callable[[list[TreeTraverser], int, int], BatchFunction]

    @property
    def result_type(self) -> StructType:
        return schema(**dict.fromkeys(self.columns, DOUBLE))


@dataclass(frozen=True)
class Forest:
    """Isolation trees, one per row of `trees`, with at most `node_count` nodes packed in arrays.

    Null, NaN and infinite feature values are treated as 0 in both training and scoring.
    """

    trees: DataFrame
    node_count: int
    features: tuple[str, ...]
    groups: tuple[str, ...] = ()

    @classmethod
    def grow(
        cls,
        rows: DataFrame,
        settings: ForestSettings = DEFAULT_FOREST,
        key: Sequence[str] = ("row_id",),
        groups: Sequence[str] = (),
        first_tree_id: int = 0,
    ) -> "Forest":
        """Fit a forest for each group of `rows`, training every tree on its own uniform sample.

        All randomness derives from the seed, the tree id and the rows' unique `key`, so the result
        is deterministic regardless of row order, partitioning or task retries.
        """
        tree_ids = range(first_tree_id, first_tree_id + settings.trees)
        sampling_rates = checkpoint(
            rows.groupBy(*groups).agg(sampling_probability(settings.max_samples))
        )
        cores = rows.sparkSession.sparkContext.defaultParallelism
        bundle_size = max(
            1,
            min(
                MAX_BUNDLE_TREES,
                math.ceil(settings.trees * sampling_rates.rows / cores),
            ),
        )

        def fit_bundle(packed_samples: pa.Table) -> pa.Table:
            start = packed_samples["bundle"][0].as_py() * bundle_size
            return _fit_tree_bundle(
                packed_samples, tree_ids[start : start + bundle_size], settings, groups
            )

        ddl_fields = [
            *(f"{name} {dtype}" for name, dtype in rows.select(*groups).dtypes),
            "tree_id bigint",
            *(f"{name} array<{dtype}>" for name, (_, dtype) in TREE_COLUMNS.items()),
        ]
        points = rows.select(
            *groups,
            seeded_hash(settings.seed, F.lit(first_tree_id), *key).alias("draw"),
            _feature_struct(settings.features).alias("point"),
        )
        samples = draw_packed_samples(
            join_summary(points, sampling_rates, groups),
            groups,
            settings.trees,
            bundle_size,
        )
        num_bundles = math.ceil(settings.trees / bundle_size) * sampling_rates.rows
        grouped_samples = _partition_round_robin(samples, groups, "bundle", num_bundles)
        trees = grouped_samples.applyInArrow(fit_bundle, ", ".join(ddl_fields))
        return cls.from_trees(trees, settings.features, groups)

    @classmethod
    def from_trees(
        cls, trees: DataFrame, features: Sequence[str], groups: Sequence[str] = ()
    ) -> "Forest":
        """Build a forest by checkpointing packed trees and recording their total node count."""
        observed_df, get_node_count = observe_row_count(trees, "sum(size(node_no))")
        return cls(
            checkpoint(observed_df).frame,
            get_node_count(),
            tuple(features),
            tuple(groups),
        )

    @classmethod
    def from_nodes(
        cls,
        nodes: DataFrame,
        features: Sequence[str] = DEFAULT_FOREST.features,
        groups: Sequence[str] = (),
    ) -> "Forest":
        """Build a forest from a table with one row per node, dropping trees without a root.

        A node is a leaf if it lacks a threshold or its feature is not among `features`.
        """
        feature_idx = F.array_position(F.lit(list(features)), F.col("feature")) - 1
        feature = F.coalesce(F.when(F.isnotnull("threshold"), feature_idx), F.lit(LEAF))
        node = F.struct(
            "node_no",
            feature.cast("smallint").alias("feature"),
            F.expr("coalesce(threshold, 0D) AS threshold"),
            "n_samples",
        )
        trees = (
            nodes.where("node_no >= 1")
            .groupBy(*groups, "tree_id")
            .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
            .where("nodes[0].node_no = 1")
            .selectExpr(
                *groups,
                "tree_id",
                *(f"nodes.{name} AS {name}" for name in TREE_COLUMNS),
            )
        )
        return cls.from_trees(trees, features, groups)

    def where(self, condition: Column | str) -> "Forest":
        """Return a forest filtered by a condition on `tree_id` or the group columns."""
        return replace(self, trees=self.trees.where(condition))

    def nodes(self) -> DataFrame:
        """Explode the trees into one row per node; leaves have a null feature and threshold."""
        is_split = F.col("feature") != LEAF
        exploded_nodes = F.inline(F.arrays_zip(*TREE_COLUMNS))
        return self.trees.select(*self.groups, "tree_id", exploded_nodes).withColumns(
            {
                "feature": F.get(
                    F.lit(list(self.features)), F.col("feature").cast("int")
                ),
                "threshold": F.when(is_split, F.col("threshold")),
            }
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `mean_path` and `raw_score`, which lies in [-1, 0) and is lower for anomalies."""
        if (
            not _can_use_path_grid(len(self.features), self.node_count)
            and self._broadcast
        ):
            rows = spread(rows)
        normalised_path = (
            "coalesce(try_divide(measured.mean_path, measured.ordinary_path), 1D)"
        )
        return self._measure(
            rows, _ForestMetric(("mean_path", "ordinary_path"), _make_path_length_fn)
        ).selectExpr(
            *rows.columns,
            "measured.mean_path",
            f"-pow(2D, -{normalised_path}) AS raw_score",
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add `<feature>_bits`: the contribution of each feature's splits to isolating the row."""
        metric = _ForestMetric(
            tuple(f"{name}_bits" for name in self.features), _make_isolation_bits_fn
        )
        return self._measure(rows, metric).select(*rows.columns, "measured.*")

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """The broadcast trees, or None if the forest exceeds `MAX_BROADCAST_NODES`.

        The broadcast includes a dictionary in which each worker caches evaluators across tasks.
        """
        if self.node_count > MAX_BROADCAST_NODES:
            return None
        trees = self.trees.withColumn("group_key", group_key(self.groups)).toArrow()
        return self.trees.sparkSession.sparkContext.broadcast((trees, {}))

    def _measure(self, rows: DataFrame, metric: _ForestMetric) -> DataFrame:
        """Add `metric` as the struct `measured`, with null fields if a row's group has no trees."""
        broadcast = self._broadcast
        num_features = len(self.features)
        node_count = self.node_count
        if broadcast is None:
            return self._measure_by_shard(rows, metric)

        def evaluate_group(key: int, points: pa.Array) -> pa.Array:
            trees, cache = broadcast.value
            if (key, metric.columns) not in cache:
                group_trees = _get_group_trees(trees, key)
                cache[key, metric.columns] = _build_evaluator(
                    metric, group_trees, num_features, node_count
                )
            return cache[key, metric.columns](points)

        @F.arrow_udf(metric.result_type)
        def evaluate_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for keys, points in batches:
                yield _evaluate_by_group(evaluate_group, keys.to_numpy(), points)

        # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
        metric_udf = evaluate_batches.asNondeterministic()
        return rows.withColumn(
            "measured",
            metric_udf(group_key(self.groups), _feature_struct(self.features)),
        )

    def _measure_by_shard(self, rows: DataFrame, metric: _ForestMetric) -> DataFrame:
        """Compute `metric` by sharding each group's rows and replicating its trees per shard."""
        groups = self.groups
        num_tasks = task_count(rows.sparkSession)
        shard_count_sql = f"""int(greatest(
            ceil(count(1) / {MAX_SHARD_ROWS}), least(ceil(count(1) / {MIN_SHARD_ROWS}), {num_tasks}), 1
        )) AS shards"""
        observed_df, get_total_shards = observe_row_count(
            rows.groupBy(*groups).agg(F.expr(shard_count_sql)), "sum(shards)"
        )
        shard_counts = checkpoint(observed_df)
        sharded_rows = join_summary(rows, shard_counts, groups).withColumns(
            {
                "shard": F.pmod(F.hash(*rows.columns), "shards"),
                "point": _feature_struct(self.features),
            }
        )
        replicated_trees = join_summary(self.trees, shard_counts, groups).withColumn(
            "shard", F.expr("explode(sequence(0, shards - 1))")
        )
        input_columns = rows.columns
        num_features = len(self.features)
        arrow_type = pa.struct(dict.fromkeys(metric.columns, pa.float64()))

        def evaluate_shard(shard: pa.Table, trees: pa.Table) -> pa.Table:
            node_count = sum(len(tree) for tree in trees["node_no"])
            results = map(
                _build_evaluator(metric, trees, num_features, node_count),
                shard["point"].chunks,
            )
            metric_values = pa.chunked_array(list(results), arrow_type)
            return shard.select(input_columns).append_column("measured", metric_values)

        return (
            _partition_round_robin(
                sharded_rows.drop("shards"), groups, "shard", get_total_shards()
            )
            .cogroup(
                _partition_round_robin(
                    replicated_trees, groups, "shard", get_total_shards()
                )
            )
            .applyInArrow(
                evaluate_shard, schema(rows.schema, measured=metric.result_type)
            )
        )


def _feature_struct(features: Sequence[str]) -> Column:
    return F.struct(*(finite_or_zero(name).alias(name) for name in features))


def _get_group_trees(trees: pa.Table, key: int) -> pa.Table:
    """Return one group's trees as zero-copy slices; a filter would copy the data."""
    indices = np.flatnonzero(trees["group_key"].to_numpy() == key)
    return pa.concat_tables([trees.slice(0, 0), *(trees.slice(i, 1) for i in indices)])


def _evaluate_by_group(
    evaluate_group: Callable[[int, pa.Array], pa.Array],
    keys: np.ndarray,
    points: pa.Array,
) -> pa.Array:
    """Evaluate a batch of points group by group and return the results in input order."""
    if keys.min() == keys.max():
        return evaluate_group(keys[0], points)
    results = [
        evaluate_group(key, points.filter(keys == key)) for key in np.unique(keys)
    ]
    return pa.concat_arrays(results).take(np.argsort(np.argsort(keys, kind="stable")))


def _partition_round_robin(
    rows: DataFrame, groups: Sequence[str], bucket_col: str, num_buckets: int
) -> GroupedData:
    """Group by `groups` and `bucket_col`, assigning buckets to partitions round-robin.

    Buckets are few and expensive, so hash partitioning would overload some tasks and idle others.
    `num_buckets` is the total across all groups.
    """
    num_tasks = max(
        1,
        min(2 * num_buckets if groups else num_buckets, task_count(rows.sparkSession)),
    )
    first_task = F.pmod(F.hash(*groups), num_tasks) if groups else F.lit(0)
    assigned_df = rows.withColumn(
        "task", F.pmod(first_task + F.col(bucket_col), num_tasks).cast("int")
    )
    return assigned_df.repartitionById(num_tasks, "task").groupBy(
        "task", *groups, bucket_col
    )


def _fit_tree_bundle(
    packed_samples: pa.Table,
    tree_ids: range,
    settings: ForestSettings,
    groups: Sequence[str],
) -> pa.Table:
    rngs = [np.random.default_rng([settings.seed, tree_id]) for tree_id in tree_ids]
    samples = unpack_samples(
        packed_samples["parcel"], len(settings.features), settings.max_samples, rngs
    )
    trees = list(map(grow_tree, samples, rngs))

    offsets = np.cumsum([0, *(len(tree.node_no) for tree in trees)], dtype=np.int32)
    tree_columns = {
        name: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(arrays), dtype))
        for (name, (dtype, _)), arrays in zip(TREE_COLUMNS.items(), zip(*trees))
    }
    group_columns = {
        name: pa.repeat(packed_samples[name][0], len(trees)) for name in groups
    }
    return pa.table(
        {**group_columns, "tree_id": pa.array(tree_ids, pa.int64()), **tree_columns}
    )


def _build_evaluator(
    metric: _ForestMetric, trees: pa.Table, num_features: int, node_count: int
) -> Callable[[pa.Array], pa.Array]:
    """Build an evaluator for `metric`. Trees are sorted by id for a deterministic sum order."""
    traversers = [
        TreeTraverser(
            Tree(*(trees[name][row].values.to_numpy() for name in TREE_COLUMNS))
        )
        for row in np.argsort(trees["tree_id"].to_numpy()).tolist()
    ]

    def make_null_columns(batch: np.ndarray) -> list[pa.Array]:
        return [pa.nulls(len(batch), pa.float64())] * len(metric.columns)

    compute = (
        metric.prepare(traversers, num_features, node_count)
        if traversers
        else make_null_columns
    )

    def evaluate_points(points: pa.StructArray) -> pa.StructArray:
        batch = np.column_stack([column.to_numpy() for column in points.flatten()])
        return pa.StructArray.from_arrays(list(compute(batch)), metric.columns)

    return evaluate_points


def _can_use_path_grid(num_features: int, node_count: int) -> bool:
    return num_features == 2 and node_count <= MAX_PLANE_NODES


def _make_path_length_fn(
    traversers: list[TreeTraverser], num_features: int, node_count: int
) -> BatchFunction:
    """Build a function that returns each point's mean path length and the expected path length."""

    def traverse_trees(batch: np.ndarray) -> np.ndarray:
        return sum(
            gather(t.path_length, t.last_nodes(batch)) for t in traversers
        ) / len(traversers)

    mean_paths = (
        PathLengthGrid(traversers).mean_paths
        if _can_use_path_grid(num_features, node_count)
        else traverse_trees
    )
    expected_length = expected_depth(max(t.tree.n_samples[0] for t in traversers))
    return lambda batch: (mean_paths(batch), np.full(len(batch), expected_length))


def _make_isolation_bits_fn(
    traversers: list[TreeTraverser], num_features: int, _: int
) -> BatchFunction:
    tables = [t.isolation_bits(num_features) for t in traversers]

    def compute_mean_bits(batch: np.ndarray) -> np.ndarray:
        tree_bits = (
            bits.take(t.last_nodes(batch), axis=0)
            for t, bits in zip(traversers, tables)
        )
        return sum(tree_bits).T / len(traversers)

    return compute_mean_bits

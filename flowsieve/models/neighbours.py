"""An exact k-nearest-neighbour join between two sets of flows that avoids a cross join.

A sample of the reference points partitions the space into regions of similar size. It also bounds
the search radius: a query's true neighbours are no further than its neighbours in the sample. Each
query is routed only to the few regions in that radius. The sample affects cost, never the result.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_labelled
from flowsieve.graph.batches import CHUNK_ROWS, rechunk_batches
from flowsieve.models.kd_tree import BoundingBoxes, KdTree, find_nearest_neighbours
from flowsieve.operators.sampling import exact_sample
from flowsieve.runtime import (
    Saved,
    join_summary,
    checkpoint,
    spool,
    task_count,
    task_count_for_rows,
)
from flowsieve.schemas import DOUBLE, LONG, schema

SIMILARITY_MEASURES = ("bytes_sent", "bytes_received", "duration")

MIN_REGION_POINTS = 20_000
MAX_REGIONS = 8_192
SAMPLES_PER_REGION = 64

# A region's reference or query points are split into shards when they exceed this count.
MAX_SHARD_POINTS = 1_000_000


def find_nearest_labelled_flows(
    alerts: DataFrame,
    history: DataFrame,
    count: int = 5,
    features: Sequence[str] = SIMILARITY_MEASURES,
) -> DataFrame:
    """Return each alert's `count` nearest labelled flows in `history` by Euclidean distance.

    Ties are broken by lowest `row_id`. The `features` must be finite. Alerts with equal features
    share one search, and among flows with equal features only the first `count` are candidates.
    """
    features, point_window = list(features), Window.partitionBy(*features)
    references = spool(
        history.where(is_labelled())
        .withColumn("copy_no", F.row_number().over(point_window.orderBy("row_id")))
        .where(F.col("copy_no") <= count)
        .selectExpr(
            *features, "row_id AS precedent_row_id", "is_anomaly AS precedent_label"
        )
    )
    reference_df, query_df = _assign_regions(
        references, alerts.select(features).distinct(), count
    )

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("precedent_row_id")
        query_idx = np.zeros(0, int)
        neighbour_idx = np.zeros(0, int)
        distances = np.zeros(0)
        if queries.num_rows:
            matrices = _to_point_matrix(shard, features), _to_point_matrix(
                queries, features
            )
            query_idx, neighbour_idx, distances = find_nearest_neighbours(
                *matrices, count, queries["radius"].to_numpy()
            )
        neighbours = shard.select(["precedent_row_id", "precedent_label"]).take(
            neighbour_idx
        )
        arrays = [
            *queries.select(features).take(query_idx).columns,
            *neighbours.columns,
            distances,
        ]
        return pa.table(arrays, result_schema.names)

    result_schema = schema(references.frame.schema, distance=DOUBLE)
    rank = F.row_number().over(point_window.orderBy("distance", "precedent_row_id"))
    query_shards, reference_shards = _group_by_shard(query_df, reference_df)
    top_k = spool(
        query_shards.cogroup(reference_shards)
        .applyInArrow(search_shard, result_schema)
        .withColumn("precedent_rank", rank)
        .where(F.col("precedent_rank") <= count)
    )
    return join_summary(alerts.select("row_id", *features), top_k, features).select(
        "row_id", "precedent_rank", "precedent_row_id", "precedent_label", "distance"
    )


def _to_point_matrix(
    rows: pa.Table | pa.RecordBatch, features: list[str]
) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in features])


def _assign_regions(
    references: Saved, queries: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each reference point to a `region` and each query to all regions in its `radius`."""
    spark = queries.sparkSession
    features = queries.columns
    num_regions = min(
        MAX_REGIONS, task_count_for_rows(spark, references.rows, MIN_REGION_POINTS)
    )
    sample_size = num_regions * SAMPLES_PER_REGION + count
    sample_df = exact_sample(
        references.frame, sample_size, 0, ["precedent_row_id"], references.rows
    )
    sample = _to_point_matrix(sample_df.toArrow(), features)
    tree = KdTree.grow(sample, num_regions)

    def add_region(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "region", pa.array(tree.leaves_of(_to_point_matrix(batch, features)))
            )

    reference_df = spool(
        references.frame.mapInArrow(
            add_region, schema(references.frame.schema, region=LONG)
        )
    ).frame
    corners = (
        F.struct(*(agg(name).alias(name) for name in features))
        for agg in (F.min, F.max)
    )
    extents = reference_df.groupBy("region").agg(F.array(*corners).alias("corners"))
    boxes = BoundingBoxes(
        tree, _to_point_matrix(extents.select(F.inline("corners")).toArrow(), features)
    )

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, CHUNK_ROWS):
            points = _to_point_matrix(chunk, features)
            radii = np.full(chunk.num_rows, np.inf)
            if len(sample) >= count:
                radii = find_nearest_neighbours(sample, points, count, radii)[-1][
                    count - 1 :: count
                ]
            query_idx, region_ids = boxes.within(points, radii)
            routed = chunk.take(query_idx).append_column(
                "radius", pa.array(radii[query_idx])
            )
            yield from routed.append_column("region", pa.array(region_ids)).to_batches()

    routed_schema = schema(queries.schema.toNullable(), radius=DOUBLE, region=LONG)
    return reference_df, spool(queries.mapInArrow(route_queries, routed_schema)).frame


def _group_by_shard(
    query_df: DataFrame, reference_df: DataFrame
) -> tuple[GroupedData, GroupedData]:
    """Group both sides so a cogroup covers every (query, reference) shard pair in a region."""
    tagged_df = query_df.selectExpr("region", "true AS asks").union(
        reference_df.selectExpr("region", "false")
    )
    shard_counts = checkpoint(
        tagged_df.groupBy("region")
        .agg(
            F.expr(f"ceil(count_if(asks) / {MAX_SHARD_POINTS}) AS asked_shards"),
            F.expr(f"ceil(count_if(NOT asks) / {MAX_SHARD_POINTS}) AS known_shards"),
        )
        .where("asked_shards > 0 AND known_shards > 0")
    )
    shard_key = ["region", "asked_shard", "known_shard"]

    def shard_and_replicate(rows: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated_df = join_summary(rows, shard_counts, ["region"]).select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), f"{side}_shards").alias(f"{side}_shard"),
            F.expr(
                f"explode(sequence(0L, {other_side}_shards - 1)) AS {other_side}_shard"
            ),
        )
        return replicated_df.repartition(
            task_count(rows.sparkSession), *shard_key
        ).groupBy(shard_key)

    return shard_and_replicate(query_df, "asked", "known"), shard_and_replicate(
        reference_df, "known", "asked"
    )

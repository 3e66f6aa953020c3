"""Approximate aggregations using mergeable sketches: one scan, minimal shuffle, known error."""

import math
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import source_bin
from flowsieve.functions.times import date_of, explode_report_periods
from flowsieve.operators.quantiles import merge_task_count, approx_quantiles
from flowsieve.runtime import join_summary, checkpoint
from flowsieve.settings import DEFAULT_FOREST, DEFAULT_RULES, TrafficRules

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# This many counters keep the error in each host's count below 0.04% of all flows.
TRACKED_SOURCES = 10_000

REPORTED_QUANTILES = MappingProxyType(
    {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
)


def estimate_distinct_hosts(
    flows: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Estimate distinct source, destination and pair counts per source bin, by day and overall.

    The overall estimate merges the daily sketches, so each flow is sketched only once.
    """
    columns_by_metric = {
        "approx_sources": ["source_ip"],
        "approx_destinations": ["destination_ip"],
        "approx_pairs": ["source_ip", "destination_ip"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), HLL_REGISTER_BITS).alias(name)
        for name, columns in columns_by_metric.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in columns_by_metric
    )
    return (
        flows.groupBy(
            source_bin(rules).alias("source_ip_bin"), date_of("flow_time").alias("day")
        )
        .agg(F.count("*").alias("flow_count"), *sketches)
        .withColumn("period_name", explode_report_periods("day"))
        .groupBy("source_ip_bin", "period_name")
        .agg(F.sum("flow_count").alias("flow_count"), *estimates)
    )


def estimate_feature_quantiles(
    flows: DataFrame,
    features: Sequence[str] = DEFAULT_FOREST.features,
    quantiles: Mapping[str, float] = REPORTED_QUANTILES,
) -> DataFrame:
    """Estimate quantiles per protocol and feature. Every estimate is an observed value."""
    values = flows.unpivot("protocol", list(features), "feature", "value")
    return approx_quantiles(
        values, list(quantiles.values()), ["protocol", "feature"]
    ).selectExpr(
        "protocol",
        "feature",
        "value_count AS flow_count",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(quantiles)),
    )


def estimate_score_cutoffs(
    scored: DataFrame, contamination: float = DEFAULT_FOREST.contamination
) -> DataFrame:
    """Estimate the score cutoff by day and overall, with exact flow counts below and at it."""
    scores = scored.select(
        explode_report_periods("flow_time").alias("period_name"), "anomaly_score"
    )
    values = scores.withColumnRenamed("anomaly_score", "value")
    cutoffs = approx_quantiles(values, [contamination], ["period_name"]).selectExpr(
        "period_name", "quantiles[0] AS cutoff"
    )
    return (
        join_summary(scores, checkpoint(cutoffs), ["period_name"])
        .groupBy("period_name")
        .agg(
            F.expr("count(1) AS flow_count"),
            F.expr("max(cutoff) AS cutoff"),
            F.expr("count_if(anomaly_score < cutoff) AS rows_below"),
            F.expr("count_if(anomaly_score = cutoff) AS rows_at"),
        )
    )


def estimate_frequent_sources(flows: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the source hosts with at least `min_share` of all flows, with approximate counts.

    The threshold is lowered by the sketch's error bound to avoid false negatives, so hosts less
    than 20% below `min_share` may also be returned.
    """
    error_share = min_share / 10
    max_items_tracked = max(TRACKED_SOURCES, math.ceil(4 / error_share))
    top_k = math.ceil(1 / (min_share - 2 * error_share))
    return (
        flows.withColumn("merger", F.spark_partition_id() % merge_task_count(flows))
        .groupBy("merger")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(source_ip + 0D, {max_items_tracked}) AS sketch"
            ),
            F.expr("count(1) AS flows"),
        )
        # Group by a constant: on empty input, a global aggregate fails with no sketch to combine.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(flows) AS total_flows"),
        )
        .selectExpr(f"approx_top_k_estimate(sketch, {top_k}) AS busiest", "total_flows")
        .selectExpr("inline(busiest) AS (source_ip, approx_flows)", "total_flows")
        .where(
            F.col("approx_flows") >= F.col("total_flows") * (min_share - error_share)
        )
    )

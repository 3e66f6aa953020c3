"""Reconcile the flow table with an export that may have missing, duplicate or stale rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.numbers import finite_or_null
from flowsieve.functions.times import floor_time
from flowsieve.schemas import MEASURES


def normalise_for_export(flows: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null to match the export format."""
    return flows.withColumns({name: finite_or_null(name) for name in MEASURES})


def compare_hourly_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target row counts for each hour present in either table.

    The target's status is 'match', 'short' or 'excess'. Fewer distinct ids than rows suggests a
    duplicate load.
    """
    hour = floor_time("flow_time", 3600).alias("hour_start")
    source_counts = source.groupBy(hour).agg(F.count("*").alias("source_rows"))
    target_counts = target.groupBy(hour).agg(
        F.count("*").alias("target_rows"),
        F.count_distinct("row_id").alias("target_ids"),
    )
    difference = F.expr("target_rows - source_rows")
    status = (
        F.when(difference < 0, "short")
        .when(difference > 0, "excess")
        .otherwise("match")
    )
    return (
        source_counts.join(target_counts, "hour_start", "full")
        .fillna(0)
        .withColumns({"row_difference": difference, "status": status})
    )


def plan_repairs(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the action needed to repair the target for each `row_id` where the tables differ.

    Rows are compared by a 64-bit fingerprint, so only that and the id are shuffled. All target
    rows for an id match the source if both their min and max fingerprints do.
    """
    content_cols = [F.col(name) for name in source.columns if name != "row_id"]
    # xxhash64 skips nulls, so include a null indicator for each column.
    fingerprint = F.xxhash64(*content_cols, *map(F.isnull, content_cols))
    source_hashes = normalise_for_export(source).select(
        "row_id", fingerprint.alias("wanted")
    )
    target_hashes = normalise_for_export(target).select(
        "row_id", fingerprint.alias("found")
    )
    action_sql = """CASE
        WHEN count(found) = 0 THEN 'insert'
        WHEN max(wanted) IS NULL THEN 'delete'
        WHEN min(found) != max(wanted) OR max(found) != max(wanted) THEN 'update'
        WHEN count(found) > 1 THEN 'deduplicate'
    END AS repair_action"""
    return (
        source_hashes.unionByName(target_hashes, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.expr(action_sql), F.count("found").alias("target_rows"))
        .where("repair_action IS NOT NULL")
    )

"""Handle duplicate, late and corrected deliveries in the collector feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_valid
from flowsieve.functions.times import floor_time, seconds, seconds_between
from flowsieve.settings import DEFAULT_RULES, TrafficRules

# A delivery is late if it arrives more than this many seconds after its flow started.
GRACE_SECONDS = 600


def delivery_version() -> Column:
    """Return the sort key for a flow's deliveries; a greater value is a later version."""
    return F.struct("arrived_at", "delivery_id")


def is_on_time(grace_seconds: int = GRACE_SECONDS) -> Column:
    """Return whether a delivery arrived within the grace period or before its flow time."""
    return F.col("arrived_at") <= F.col("flow_time") + seconds(grace_seconds)


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Drop resent deliveries. They are exact duplicates, so they can be dropped map-side."""
    return feed.distinct()


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per flow. Each task shuffles only its own latest row per flow."""
    latest_first = Window.partitionBy("row_id").orderBy(
        F.desc("arrived_at"), F.desc("delivery_id")
    )
    return (
        feed.withColumn("age", F.row_number().over(latest_first))
        .where("age = 1")
        .drop("age")
    )


def hourly_health(
    feed: DataFrame,
    rules: TrafficRules = DEFAULT_RULES,
    grace_seconds: int = GRACE_SECONDS,
) -> DataFrame:
    """Count resent, invalid, early and late deliveries per arrival hour.

    Use this to spot collector stalls and clock drift, and to see what a grace period would exclude.
    """
    return (
        feed.groupBy(
            "delivery_id",
            floor_time("arrived_at", 3600).alias("hour_start"),
            seconds_between("flow_time", "arrived_at").alias("delay"),
            is_valid(rules).alias("valid"),
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("hour_start")
        .agg(
            F.expr("count(1) AS deliveries"),
            F.expr("sum(copies - 1) AS resends"),
            F.expr("count(1) - count_if(valid) AS invalid_deliveries"),
            F.expr("count_if(delay < 0) AS early_deliveries"),
            F.expr(f"count_if(delay > {grace_seconds:d}) AS late_deliveries"),
            F.expr("avg(delay) AS mean_delay_seconds"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )

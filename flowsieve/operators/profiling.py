"""Profile flow tables: size, labels, measures, duplicates, drift and correlation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_labelled
from flowsieve.functions.numbers import finite_or_null, is_finite, percentage
from flowsieve.functions.times import date_of
from flowsieve.operators.quantiles import exact_quantiles
from flowsieve.runtime import join_summary, checkpoint
from flowsieve.schemas import MEASURES, USABLE_FEATURES
from flowsieve.settings import DEFAULT_FOREST


def profile_table(flows: DataFrame) -> DataFrame:
    """Return one row with the table's row count, time range and column count."""
    return flows.selectExpr(
        "count(1) AS row_count",
        "min(flow_time) AS first_flow_time",
        "max(flow_time) AS last_flow_time",
        f"{len(flows.columns)} AS column_count",
    )


def compute_label_distribution(flows: DataFrame) -> DataFrame:
    """Return the count and percentage of flows per label, including unknown labels."""
    counts = flows.groupBy("is_anomaly").agg(F.count("*").alias("flow_count"))
    total = counts.agg(F.sum("flow_count")).scalar()
    return counts.withColumn("percentage", percentage("flow_count", total))


def profile_measures(flows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return null and non-finite counts per measure, with summary statistics of finite values."""
    values = flows.unpivot([], list(measures), "measure_name", "value")
    summaries = (
        values.withColumn("finite", finite_or_null("value"))
        .groupBy("measure_name")
        .agg(
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count(value) - count(finite) AS non_finite_count"),
            F.expr("count(finite) AS finite_count"),
            F.expr("min(finite) AS min_value"),
            F.expr("max(finite) AS max_value"),
            F.expr("avg(finite) AS mean_value"),
            F.expr("stddev_pop(finite) AS stddev_value"),
        )
    )
    medians = exact_quantiles(
        values.where(is_finite("value")), "value", [0.5], ["measure_name"]
    )
    return (
        _create_names_df(flows.sparkSession, measures, "measure_name")
        .join(summaries, "measure_name", "left")
        .join(medians, "measure_name", "left")
        .selectExpr(*summaries.columns, "quantiles[0] AS median_value")
        .fillna(0, ["null_count", "non_finite_count", "finite_count"])
    )


def correlate_with_label(
    processed: DataFrame, features: Sequence[str] = USABLE_FEATURES
) -> DataFrame:
    """Compute each feature's per-class means and Pearson correlation with the label."""
    summaries = (
        processed.where(is_labelled())
        .withColumns(
            {name: finite_or_null(F.col(name).cast("double")) for name in features}
        )
        .unpivot("is_anomaly", list(features), "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr("count(value) AS row_count"),
            F.expr("avg(value) FILTER (WHERE is_anomaly = 0) AS mean_normal"),
            F.expr("avg(value) FILTER (WHERE is_anomaly = 1) AS mean_anomalous"),
            F.expr("count(value) FILTER (WHERE is_anomaly = 1) AS positives"),
            F.expr("if(min(value) < max(value), stddev_pop(value), NULL) AS deviation"),
        )
    )
    feature_names = _create_names_df(processed.sparkSession, features, "feature")
    # With a 0/1 label the Pearson coefficient follows from the class means (point-biserial form).
    return feature_names.join(summaries, "feature", "left").selectExpr(
        "feature",
        "coalesce(row_count, 0) AS row_count",
        "mean_normal",
        "mean_anomalous",
        """try_divide(
            (mean_anomalous - mean_normal) * sqrt(double(positives) * (row_count - positives)),
            deviation * row_count
        ) AS correlation""",
    )


def find_duplicates(flows: DataFrame) -> DataFrame:
    """Find flows that match an earlier one on all columns but `row_id`, with the original's id.

    Fingerprints are counted first, so only likely duplicates are shuffled as full rows.
    These candidates are then compared by value to rule out hash collisions.
    """
    content_cols = [name for name in flows.columns if name != "row_id"]
    hashed = flows.withColumn("fingerprint", F.xxhash64(*content_cols))
    duplicate_hashes = (
        hashed.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidates = checkpoint(
        hashed.join(
            checkpoint(duplicate_hashes).lookup, "fingerprint", "left_semi"
        ).select("row_id", F.struct(*content_cols).alias("content"))
    ).frame
    originals = candidates.groupBy("content").agg(
        F.expr("min(row_id) AS original_row_id"), F.expr("count(1) AS copy_count")
    )
    return (
        join_summary(candidates, checkpoint(originals), ["content"])
        .where("row_id > original_row_id")
        .select("row_id", "original_row_id", "copy_count")
    )


def daily_drift(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str] = DEFAULT_FOREST.features,
    num_buckets: int = 10,
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature for each day in `current`.

    Bucket edges are exact quantiles of `baseline`. Each bucket count is smoothed by adding 0.5, so
    an empty bucket does not make the index infinite.
    """

    def unpivot_features(flows: DataFrame, flow_date: Column) -> DataFrame:
        wide = flows.select(flow_date.alias("flow_date"), *features)
        return wide.unpivot("flow_date", list(features), "feature", "value")

    def compute_proportions() -> Column:
        total = F.count("*") + num_buckets / 2
        counts = (
            F.expr(f"count_if(bucket = {bucket})") for bucket in range(num_buckets)
        )
        return F.array(*((count + 0.5) / total for count in counts))

    baseline_values = unpivot_features(baseline, F.lit(None).cast("date"))
    probabilities = [step / num_buckets for step in range(1, num_buckets)]
    edges = checkpoint(
        exact_quantiles(
            baseline_values, "value", probabilities, ["feature"], interpolate=False
        )
    )
    bucket_sql = " + ".join(
        f"int(quantiles[{edge}] < value)" for edge in range(len(probabilities))
    )
    expected = F.max(F.when(F.isnull("flow_date"), F.col("shares")))
    return (
        join_summary(
            baseline_values.union(unpivot_features(current, date_of("flow_time"))),
            edges,
            ["feature"],
        )
        .withColumn("bucket", F.expr(bucket_sql))
        .groupBy("feature", "flow_date")
        .agg(F.count("*").alias("flow_count"), compute_proportions().alias("shares"))
        .withColumn("expected", expected.over(Window.partitionBy("feature")))
        .where("flow_date IS NOT NULL")
        .selectExpr(
            "feature",
            "flow_date",
            "flow_count",
            """aggregate(
                zip_with(shares, expected, (p, q) -> (p - q) * ln(p / q)), 0D, (a, b) -> a + b
            ) AS stability_index""",
        )
    )


def _create_names_df(
    spark: SparkSession, names: Sequence[str], column: str
) -> DataFrame:
    """Create one row per name, so that reports include columns that have no values."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(names))).alias(column)
    )

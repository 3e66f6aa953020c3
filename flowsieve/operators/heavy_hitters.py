"""Detect heavy hitters: cells whose bytes sent exceed the mean plus sigma standard deviations.

Most functions scan the cells twice, once for the threshold and once for the comparison, so pass a
stored or checkpointed table. The threshold enters the plan as a scalar subquery.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve import schemas
from flowsieve.functions.flows import source_bin, window_start
from flowsieve.functions.metrics import detection_counts, detection_scores, label_counts
from flowsieve.functions.numbers import percentage
from flowsieve.functions.times import epoch_hour, seconds
from flowsieve.operators.cells import with_cell_key
from flowsieve.operators.ordering import rank_top_n
from flowsieve.operators.quantiles import exact_quantiles
from flowsieve.operators.runs import merge_runs
from flowsieve.runtime import join_summary, checkpoint, task_count
from flowsieve.schemas import CELL_KEY
from flowsieve.settings import DEFAULT_RULES, TrafficRules

SWEPT_SIGMAS = (1.0, 1.5, 2.0, 2.5, 3.0, 4.0)

# A bin's history is split into time buckets of this many lookbacks, each handled by one task.
LOOKBACKS_PER_TIME_BUCKET = 8

# The median absolute deviation of normally distributed values, in standard deviations.
NORMAL_MAD = 0.6745

# The mean absolute deviation of normally distributed values, in standard deviations.
NORMAL_MEAN_DEVIATION = 0.7979

MIN_RELATIVE_DEVIATION = 0.001


def total_statistics(cells: DataFrame) -> DataFrame:
    """Return one row with the mean, population standard deviation, min and max of cell totals."""
    return cells.selectExpr(
        "avg(total_bytes_sent) AS mean_bytes",
        "stddev_pop(total_bytes_sent) AS stddev_bytes",
        "min(total_bytes_sent) AS least_bytes",
        "max(total_bytes_sent) AS most_bytes",
    )


def threshold_at(sigma: Column | float) -> Column:
    """Build the threshold expression from the columns of `total_statistics`.

    When all totals are equal, that total is used as the threshold. Floating-point error could
    otherwise put the mean slightly below it and flag every cell.
    """
    threshold = F.col("mean_bytes") + F.col("stddev_bytes") * sigma
    return F.when(F.expr("least_bytes < most_bytes"), threshold).otherwise(
        F.col("most_bytes")
    )


def heavy_threshold(cells: DataFrame, sigma: float = DEFAULT_RULES.sigma) -> DataFrame:
    """Return one row with the `threshold`, which is null if `cells` is empty."""
    return total_statistics(cells).select(threshold_at(sigma).alias("threshold"))


def flag_above(cells: DataFrame, threshold: Column | float | None) -> DataFrame:
    """Add `is_heavy_hitter`: 1 for a total strictly above `threshold`, else 0."""
    is_heavy = F.col("total_bytes_sent") > F.lit(threshold).cast("double")
    return cells.withColumn("is_heavy_hitter", F.when(is_heavy, 1).otherwise(0))


def flag_cells(cells: DataFrame, sigma: float = DEFAULT_RULES.sigma) -> DataFrame:
    """Add `is_heavy_hitter` using a threshold computed from `cells`."""
    return flag_above(cells, heavy_threshold(cells, sigma).scalar())


def filter_heavy_cells(flagged_cells: DataFrame) -> DataFrame:
    """Return the cells flagged as heavy hitters, projected to the heavy-hitter table schema."""
    return flagged_cells.where("is_heavy_hitter = 1").select(
        schemas.HEAVY_CELLS.fieldNames()
    )


def threshold_report(cells: DataFrame, sigma: float = DEFAULT_RULES.sigma) -> DataFrame:
    """Return one row with the threshold, its statistics and the percentage of cells above it."""
    statistics = total_statistics(cells).select(
        F.struct("mean_bytes", "stddev_bytes", threshold_at(sigma).alias("threshold"))
    )
    return (
        cells.withColumn("overall", statistics.scalar())
        .selectExpr(
            "count(1) AS cell_count",
            "max(overall.mean_bytes) AS mean_bytes",
            "max(overall.stddev_bytes) AS stddev_bytes",
            "max(overall.threshold) AS threshold",
            "count_if(total_bytes_sent > overall.threshold) AS heavy_count",
        )
        .withColumn("heavy_percentage", percentage("heavy_count", "cell_count"))
    )


def top_cells(flagged_cells: DataFrame, count: int = 5) -> DataFrame:
    """Rank the top cells by bytes sent, breaking ties by lower bin, then earlier window."""
    projected = flagged_cells.select(
        *CELL_KEY, "total_bytes_sent", "connection_count", "is_heavy_hitter"
    )
    return rank_top_n(
        projected, [F.desc("total_bytes_sent"), *CELL_KEY], count, "top_rank"
    )


def heavy_episodes(
    heavy_cells: DataFrame, rules: TrafficRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each bin's consecutive heavy windows to distinguish sustained transfers from spikes."""
    windows = heavy_cells.select(
        "source_ip_bin",
        F.col("window_start").alias("started_at"),
        (F.col("window_start") + seconds(rules.window_minutes * 60)).alias("ended_at"),
        F.lit(1).alias("window_count"),
        "connection_count",
        "total_bytes_sent",
        F.col("total_bytes_sent").alias("peak_bytes_sent"),
    )
    aggregations = {
        "window_count": F.sum,
        "connection_count": F.sum,
        "total_bytes_sent": F.sum,
        "peak_bytes_sent": F.max,
    }
    return merge_runs(windows, "source_ip_bin", 0, aggregations).withColumnsRenamed(
        {"started_at": "episode_start", "ended_at": "episode_end"}
    )


def top_sources(
    flows: DataFrame, rules: TrafficRules = DEFAULT_RULES, count: int = 3
) -> DataFrame:
    """Return the top hosts by bytes sent in each heavy cell, since one bin covers many hosts.

    The rank limit is applied before the shuffle too, so a cell with millions of hosts is cheap.
    """
    hosts = checkpoint(
        flows.groupBy("source_ip", window_start(rules).alias("window_start"))
        .agg(
            F.expr("sum(bytes_sent) AS source_bytes"),
            F.expr("count(1) AS source_flows"),
        )
        .withColumn("source_ip_bin", source_bin(rules))
    ).frame
    cells = hosts.groupBy(*CELL_KEY).agg(
        F.expr("sum(source_bytes) AS total_bytes_sent"),
        F.expr("count(1) AS cell_sources"),
    )
    heavy_cells = checkpoint(
        flag_cells(cells, rules.sigma).where("is_heavy_hitter = 1")
    )
    # A shuffle join would move all of a cell's hosts to one partition before the limit applies.
    candidates = (
        hosts.join(heavy_cells.lookup, list(CELL_KEY), "left_semi")
        if heavy_cells.is_small
        else hosts
    )
    rank_window = Window.partitionBy(*CELL_KEY).orderBy(
        F.desc("source_bytes"), "source_ip"
    )
    ranked = candidates.withColumn("source_rank", F.row_number().over(rank_window))
    return join_summary(
        ranked.where(F.col("source_rank") <= count), heavy_cells, CELL_KEY
    ).selectExpr(
        *CELL_KEY,
        "source_rank",
        "source_ip",
        "source_bytes",
        "source_flows",
        "total_bytes_sent AS cell_bytes",
        "cell_sources",
    )


def flag_against_baseline(
    cells: DataFrame,
    sigma: float = DEFAULT_RULES.sigma,
    lookback_hours: int = 24,
    min_cells: int = 3,
) -> DataFrame:
    """Flag each cell against its bin's rolling baseline instead of a global threshold.

    Cells near the end of a time bucket are replicated into the next one as baseline input only.
    """
    lookback_seconds = lookback_hours * 3600
    bucket_hours = lookback_hours * LOOKBACKS_PER_TIME_BUCKET
    cell_bucket = epoch_hour("window_start", bucket_hours)
    overlap_bucket = epoch_hour(
        F.col("window_start") + seconds(lookback_seconds), bucket_hours
    )
    baseline_window = f"""OVER (
        PARTITION BY task, source_ip_bin, stretch ORDER BY window_start
        RANGE BETWEEN INTERVAL {lookback_seconds:d} SECONDS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )"""
    threshold = F.when(F.col("baseline_cells") >= min_cells, threshold_at(sigma))
    return (
        cells.select(*CELL_KEY, "total_bytes_sent", cell_bucket.alias("own_stretch"))
        .withColumn(
            "stretch",
            F.explode(F.array_distinct(F.array("own_stretch", overlap_bucket))),
        )
        .withColumn("task", F.hash("source_ip_bin", "stretch"))
        .repartition(task_count(cells.sparkSession), "task")
        .selectExpr(
            "*",
            f"count(1) {baseline_window} AS baseline_cells",
            f"avg(total_bytes_sent) {baseline_window} AS mean_bytes",
            f"stddev_pop(total_bytes_sent) {baseline_window} AS stddev_bytes",
            f"min(total_bytes_sent) {baseline_window} AS least_bytes",
            f"max(total_bytes_sent) {baseline_window} AS most_bytes",
        )
        .where("stretch = own_stretch")
        .withColumn("baseline_threshold", threshold)
        .selectExpr(
            *CELL_KEY,
            "total_bytes_sent",
            "baseline_cells",
            "baseline_threshold",
            "coalesce(total_bytes_sent > baseline_threshold, false) AS above_baseline",
        )
    )


def sweep_sigma(
    flows: DataFrame,
    rules: TrafficRules = DEFAULT_RULES,
    sigmas: Sequence[float] = SWEPT_SIGMAS,
) -> DataFrame:
    """Return the heavy cell count and detection metrics against the labels for each sigma."""
    cells = checkpoint(
        with_cell_key(flows, rules)
        .groupBy(*CELL_KEY)
        .agg(F.expr("sum(bytes_sent) AS total_bytes_sent"), *label_counts())
    ).frame
    thresholds = (
        total_statistics(cells).select(F.array(*map(threshold_at, sigmas))).scalar()
    )

    def build_metrics(index: int, sigma: float) -> Column:
        is_heavy = F.expr(f"total_bytes_sent > thresholds[{index}]")
        return F.struct(
            F.lit(float(sigma)).alias("sigma"),
            F.count_if(is_heavy).alias("heavy_cells"),
            *detection_counts(is_heavy),
        )

    metrics = F.array(
        *(build_metrics(index, sigma) for index, sigma in enumerate(sigmas))
    )
    return (
        cells.withColumn("thresholds", thresholds)
        .agg(metrics.alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumns(detection_scores())
    )


def clip_heavy_cells(cells: DataFrame, sigma: float = DEFAULT_RULES.sigma) -> DataFrame:
    """Find heavy cells by iterative sigma clipping, stopping when no new cells are flagged.

    This stops extreme outliers from masking smaller ones. The remaining cells are those at or below
    the last threshold, so each pass is one filtered aggregate that needs only that threshold.
    """
    totals = cells.select("total_bytes_sent").persist()
    stat_cols = [threshold_at(sigma).alias("threshold"), F.col("most_bytes")]
    thresholds, threshold = [], math.inf
    try:
        while True:
            remaining = totals.where(F.col("total_bytes_sent") <= threshold)
            ((threshold, max_bytes),) = (
                total_statistics(remaining).select(stat_cols).collect()
            )
            if threshold is None or not max_bytes > threshold:
                break
            thresholds.append(threshold)
    finally:
        totals.unpersist()

    thresholds_desc = F.lit(thresholds).cast("array<double>")
    unflagged_rounds = F.size(
        F.filter(thresholds_desc, lambda limit: limit >= F.col("total_bytes_sent"))
    )
    return (
        cells.where(F.col("total_bytes_sent") > min(thresholds, default=math.inf))
        .select(*CELL_KEY, "total_bytes_sent", (unflagged_rounds + 1).alias("round_no"))
        .withColumn("threshold", F.try_element_at(thresholds_desc, "round_no"))
    )


def robust_heavy_cells(cells: DataFrame, sigma: float = 3.5) -> DataFrame:
    """Return the cells above a `threshold` that is robust to outliers.

    Uses the modified z-score of Iglewicz and Hoaglin (1993), which replaces the mean with the
    median and the standard deviation with the median absolute deviation (MAD). If over half of the
    totals are equal, the MAD is 0 and the mean absolute deviation is used instead. The deviation is
    floored at 0.1% of the median, so near-constant totals are not flagged.
    """

    def compute_median(column: Column) -> float:
        row = exact_quantiles(
            cells.select(column.alias("value")), "value", [0.5]
        ).first()
        return row.quantiles[0] if row else 0.0

    total = F.col("total_bytes_sent")
    median = compute_median(total)
    abs_deviation = F.abs(total - median)
    deviation = compute_median(abs_deviation) / NORMAL_MAD
    if deviation == 0:
        deviation = (
            cells.agg(F.avg(abs_deviation)).first()[0] or 0.0
        ) / NORMAL_MEAN_DEVIATION
    threshold = median + sigma * max(deviation, MIN_RELATIVE_DEVIATION * abs(median))
    return cells.withColumn("threshold", F.lit(threshold)).where(total > threshold)

"""Detection of low-volume attacks that the heavy-hitter rule misses.

These show up in connection patterns instead: port scans, floods, beaconing and new contacts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.flows import window_start
from flowsieve.functions.numbers import finite_or_null
from flowsieve.functions.times import date_of, floor_time, seconds_between
from flowsieve.runtime import checkpoint, task_count_for_rows
from flowsieve.settings import DEFAULT_RULES, TrafficRules

HOST_PAIR_KEY = ("source_ip", "destination_ip")

# Intervals are counted in log-scale bins, each 5% wider than the last; a period spans eight bins.
INTERVAL_BIN_RATIO = 1.05
PERIOD_BINS = 8

# Eight bins hold up to 15% of the intervals in random traffic; daily seasonality adds a little.
RANDOM_SHARE = 0.2

# Minimum number of rows that justifies a separate sort task.
MIN_SORTED_ROWS = 200_000


def find_port_scanners(
    flows: DataFrame, rules: TrafficRules = DEFAULT_RULES, top_n: int = 20
) -> DataFrame:
    """Return each day's top (source, window) pairs, ranked by distinct ports, then destinations.

    Distinct counts use two sorts, with a partition count that scales with the input, so no task
    has to keep a hash table of all its ports and destinations.
    """
    num_partitions = task_count_for_rows(
        flows.sparkSession, 2 * flows.count(), MIN_SORTED_ROWS
    )
    group_cols = ("task", "source_ip", "window_start")

    def dense_rank_by(col_name: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(col_name))
        return (
            F.when(F.isnotnull(col_name), F.dense_rank().over(window))
            .otherwise(0)
            .cast("long")
        )

    port = finite_or_null("destination_port").alias("port")
    counts = (
        flows.select(
            "source_ip",
            window_start(rules).alias("window_start"),
            port,
            "destination_ip",
        )
        .withColumn("task", F.pmod(F.hash("source_ip", "window_start"), num_partitions))
        .repartitionById(num_partitions, "task")
        .withColumns(
            {
                "port_no": dense_rank_by("port"),
                "destination_no": dense_rank_by("destination_ip"),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.max("port_no").alias("distinct_ports"),
            F.max("destination_no").alias("distinct_destinations"),
            F.count("*").alias("flow_count"),
        )
        .drop("task")
    )
    return _top_n_per_day(
        counts, "source_ip", ("distinct_ports", "distinct_destinations"), top_n
    )


def find_flood_targets(
    flows: DataFrame, rules: TrafficRules = DEFAULT_RULES, top_n: int = 20
) -> DataFrame:
    """Return each day's top (destination, window) pairs, ranked by distinct sources, then flows."""
    counts = flows.groupBy(
        "destination_ip", window_start(rules).alias("window_start")
    ).agg(
        F.count_distinct("source_ip").alias("distinct_sources"),
        F.count("*").alias("flow_count"),
    )
    return _top_n_per_day(
        counts, "destination_ip", ("distinct_sources", "flow_count"), top_n
    )


def detect_beaconing(
    flows: DataFrame,
    min_contacts: int = 5,
    min_period_seconds: float = 5.0,
    min_regular_share: float = 0.4,
    min_evidence: float = 12.0,
) -> DataFrame:
    """Measure the periodicity of each host pair's contacts to detect malware beaconing.

    Flows with the same timestamp count as one contact. The modal range is the range of about +/-20%
    that contains the most intervals between contacts: `regular_share` is the fraction it contains
    and `period_seconds` their mean. Missed beacons, retries, outages and period changes only lower
    that share. `evidence` is the log-likelihood ratio of the share against that of random traffic,
    so it is low for pairs with few contacts. `is_beacon` marks pairs that meet the evidence, share
    and period thresholds; shorter periods are treated as bursts.
    """
    histogram = (
        _compute_contact_intervals(flows)
        .groupBy(
            *HOST_PAIR_KEY, F.floor(F.log(INTERVAL_BIN_RATIO, "pause")).alias("bin")
        )
        .agg(F.count("*").alias("pauses"), F.sum("pause").alias("seconds"))
    )
    pair_window = Window.partitionBy(*HOST_PAIR_KEY)
    range_window = pair_window.orderBy("bin").rangeBetween(0, PERIOD_BINS - 1)
    rank_window = pair_window.orderBy(F.desc("regular"), F.desc("bin"))
    share = F.col("regular_share")
    complement = 1 - F.col("regular_share")
    kl_divergence = share * F.log(share / RANDOM_SHARE)
    kl_divergence += F.zeroifnull(complement * F.log(complement / (1 - RANDOM_SHARE)))
    evidence = F.when(share > RANDOM_SHARE, F.col("pauses") * kl_divergence).otherwise(
        0.0
    )
    is_beacon = (
        (F.col("evidence") >= min_evidence)
        & (share >= min_regular_share)
        & (F.col("period_seconds") >= min_period_seconds)
    )
    return (
        histogram.select(
            *HOST_PAIR_KEY,
            "bin",
            F.sum("pauses").over(pair_window).alias("pauses"),
            F.sum("pauses").over(range_window).alias("regular"),
            F.sum("seconds").over(range_window).alias("seconds"),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(f"place = 1 AND pauses + 1 >= {min_contacts:d}")
        .withColumn("regular_share", F.expr("regular / pauses"))
        .select(
            *HOST_PAIR_KEY,
            F.expr("pauses + 1 AS contacts"),
            F.expr("seconds / regular AS period_seconds"),
            share,
            evidence.alias("evidence"),
        )
        .withColumn("is_beacon", is_beacon)
    )


def detect_new_contacts(
    history: DataFrame, current: DataFrame, min_z_score: float = 5.0
) -> DataFrame:
    """Find sources in `current` that contact destinations they never contacted in `history`.

    Nearly every source has a few `new_destinations`, and those with many `known_destinations` have
    more. `expected_new` therefore allocates the total of new contacts in proportion to each
    source's known destinations plus one. `surprise` is the z-score of the observed count against
    that expectation, using the square-root transform for Poisson counts. `is_unusual` marks
    sources at or above `min_z_score`.
    """
    known_pairs = history.select(*HOST_PAIR_KEY, F.lit(True).alias("is_known"))
    current_pairs = current.select(
        *HOST_PAIR_KEY, F.lit(False).alias("is_known"), "flow_time"
    )
    source_stats = checkpoint(
        known_pairs.unionByName(current_pairs, allowMissingColumns=True)
        .groupBy(*HOST_PAIR_KEY)
        .agg(F.expr("max(is_known) AS is_known"), F.expr("min(flow_time) AS first_at"))
        .groupBy("source_ip")
        .agg(
            F.expr("count_if(NOT is_known) AS new_destinations"),
            F.expr("count_if(is_known) AS known_destinations"),
            F.expr("min(first_at) FILTER (WHERE NOT is_known) AS first_new_at"),
        )
    ).frame
    new_per_known = source_stats.selectExpr(
        "sum(new_destinations) / sum(known_destinations + 1)"
    )
    return (
        source_stats.where("new_destinations > 0")
        .withColumn(
            "expected_new", (F.col("known_destinations") + 1) * new_per_known.scalar()
        )
        .withColumn(
            "surprise", F.expr("2 * (sqrt(new_destinations) - sqrt(expected_new))")
        )
        .withColumn("is_unusual", F.col("surprise") >= min_z_score)
    )


def _compute_contact_intervals(flows: DataFrame) -> DataFrame:
    """Compute the seconds between consecutive contacts of each host pair.

    An interval falls within a minute, between minutes of one day or between days. Each level uses
    a lag over a small window partition, which avoids sorting a pair's entire history.
    """
    spans = flows.select(
        *HOST_PAIR_KEY,
        F.col("flow_time").alias("first_at"),
        date_of("flow_time").alias("day"),
        floor_time("flow_time", 60).alias("minute"),
    )
    spans = checkpoint(spans.distinct()).frame.withColumn("last_at", F.col("first_at"))
    interval_dfs = []
    for group_cols in (
        [*HOST_PAIR_KEY, "day", "minute"],
        [*HOST_PAIR_KEY, "day"],
        list(HOST_PAIR_KEY),
    ):
        prev_end = F.lag("last_at").over(
            Window.partitionBy(group_cols).orderBy("first_at")
        )
        interval_dfs.append(
            spans.select(
                *HOST_PAIR_KEY, seconds_between(prev_end, "first_at").alias("pause")
            )
        )
        spans = spans.groupBy(group_cols).agg(
            F.expr("min(first_at) AS first_at"), F.expr("max(last_at) AS last_at")
        )
    return reduce(DataFrame.union, interval_dfs).where("pause IS NOT NULL")


def _top_n_per_day(
    df: DataFrame, host_col: str, order_cols: tuple[str, ...], top_n: int
) -> DataFrame:
    """Return the `top_n` rows per day. Each task shuffles only its local top rows for a day."""
    window = Window.partitionBy("flow_date").orderBy(
        *map(F.desc, order_cols), host_col, "window_start"
    )
    return (
        df.withColumn("flow_date", date_of("window_start"))
        .select("flow_date", F.row_number().over(window).alias("day_rank"), *df.columns)
        .where(F.col("day_rank") <= top_n)
    )

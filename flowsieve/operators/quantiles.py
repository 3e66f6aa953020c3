"""Compute exact quantiles in two scans, without sorting or collecting the full dataset.

`F.percentile` holds every distinct value of a group in one task. Here a sketch first brackets each
quantile. The second scan counts rows per distinct value inside the brackets and per gap between
them, which leaves less than 0.1% of the rows to sort for each quantile.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.operators.ordering import with_running_totals
from flowsieve.runtime import join_summary, checkpoint, task_count

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY; brackets allow three times that.
# For groups of up to SMALL_GROUP_ROWS the margin is only a few rows, so all values are kept.
SKETCH_ACCURACY = 10_000
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
SMALL_GROUP_ROWS = 2 * SKETCH_ACCURACY

# Fan-in of the first sketch merge: one merge task per this many parallel tasks.
TASKS_PER_MERGER = 256


def merge_task_count(rows: DataFrame) -> int:
    """Return the number of tasks used to merge the partial sketches of `rows`."""
    return math.ceil(task_count(rows.sparkSession) / TASKS_PER_MERGER)


def approx_quantiles(
    values: DataFrame, probabilities: Sequence[float], groups: Sequence[str] = ()
) -> DataFrame:
    """Return each group's `value_count` and approximate `quantiles` of `value`.

    Estimates are always observed values. On a large cluster, sketches are merged in two stages so
    no task merges them all. Each merge task reduces its input to values at evenly spaced ranks, and
    the estimates are computed from those. Each stage gets half of the error budget.
    """
    count = F.count("value").alias("value_count")
    num_merge_tasks = merge_task_count(values)
    if num_merge_tasks == 1:
        estimates = F.percentile_approx("value", list(probabilities), SKETCH_ACCURACY)
        return values.groupBy(*groups).agg(count, estimates.alias("quantiles"))

    steps = 2 * SKETCH_ACCURACY
    probability_grid = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    weight = F.expr("sum(if(pos = 0, 0, value_count))")
    group_window = Window.partitionBy(*groups)
    quantile_exprs = (
        F.expr(f"min(value) FILTER (WHERE through >= {q}D * total)")
        for q in probabilities
    )
    return (
        values.withColumn("merger", F.spark_partition_id() % num_merge_tasks)
        .groupBy(*groups, "merger")
        .agg(
            count, F.percentile_approx("value", probability_grid, steps).alias("points")
        )
        .select(*groups, "value_count", F.posexplode("points").alias("pos", "value"))
        .withColumn("through", weight.over(group_window.orderBy("value")))
        .withColumn("total", weight.over(group_window))
        .groupBy(*groups)
        .agg(
            F.expr(f"max(total) DIV {steps} AS value_count"),
            F.array(*quantile_exprs).alias("quantiles"),
        )
    )


def exact_quantiles(
    rows: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    groups: Sequence[str] = (),
    interpolate: bool = True,
) -> DataFrame:
    """Return the `value_count` and an array of exact `quantiles` for each group that has values.

    `value_col` must be finite, `groups` non-null and `probabilities` in ascending order. For a
    probability q over n values, the result is linearly interpolated at 0-based position
    q * (n - 1). Without `interpolate` it is the value at 1-based rank ceil(q * n).
    """
    if (
        list(probabilities) != sorted(probabilities)
        or not 0 <= probabilities[0] <= probabilities[-1] <= 1
    ):
        raise ValueError("shares must ascend from 0 to 1")

    values = rows.select(*groups, F.col(value_col).cast("double").alias("value"))
    brackets = checkpoint(_compute_brackets(values, probabilities, groups))
    point_counts = (
        join_summary(values, brackets, groups)
        .withColumn("point", _bracket_point(len(probabilities)))
        .where("point IS NOT NULL")
        .groupBy(*groups, "point")
        .agg(
            F.expr("max(value_count) AS value_count"),
            F.expr("count(1) AS weight"),
            F.expr("count_if(value = point) AS rows_at"),
        )
    )
    ranked = with_running_totals(
        checkpoint(point_counts), ["point"], {"rows_through": "weight"}, groups
    )
    quantile_fn = _interpolated_quantile if interpolate else _nearest_rank_quantile
    quantiles = F.array(
        *(quantile_fn(Fraction(q).limit_denominator(10**6)) for q in probabilities)
    )
    return (
        ranked.groupBy(*groups)
        .agg(F.expr("max(value_count) AS value_count"), quantiles.alias("quantiles"))
        .where("value_count > 0")
    )


def _compute_brackets(
    values: DataFrame, probabilities: Sequence[float], groups: Sequence[str]
) -> DataFrame:
    """Return each group's value count and the `low_i` and `high_i` bounds of each quantile."""
    bound_probabilities = [
        min(max(q + offset, 0.0), 1.0)
        for q in probabilities
        for offset in (-BRACKET_MARGIN, BRACKET_MARGIN)
    ]
    estimates = approx_quantiles(values, bound_probabilities, groups)
    bounds = F.when(F.col("value_count") > SMALL_GROUP_ROWS, F.col("quantiles"))
    return estimates.withColumn(
        "ends", bounds.otherwise(F.lit([-math.inf, math.inf] * len(probabilities)))
    ).selectExpr(
        *groups,
        "value_count",
        *(f"ends[{2 * index}] AS low_{index}" for index in range(len(probabilities))),
        *(
            f"ends[{2 * index + 1}] AS high_{index}"
            for index in range(len(probabilities))
        ),
    )


def _bracket_point(num_brackets: int) -> Column:
    """Return the value if inside a bracket, else the next lower bound, or null if there is none."""
    cases = (
        f"WHEN value <= high_{i} THEN greatest(value, low_{i})"
        for i in range(num_brackets)
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def _value_at_rank(rank: str) -> Column:
    """Build an aggregate for the value at a 1-based rank, verified as exact by the row counts."""
    return F.expr(f"""
        CASE WHEN count(1) > 0 THEN coalesce(
            max(point) FILTER (WHERE {rank} BETWEEN rows_through - rows_at + 1 AND rows_through),
            raise_error('a quantile lies outside its bracket')
        ) END
    """)


def _nearest_rank_quantile(share: Fraction) -> Column:
    numerator, denominator = share.as_integer_ratio()
    return _value_at_rank(
        f"greatest((value_count * {numerator} + {denominator - 1}) DIV {denominator}, 1)"
    )


def _interpolated_quantile(share: Fraction) -> Column:
    """Interpolate between ranks computed in integers, as 0.07 * 100 exceeds 7 in floating point."""
    numerator, denominator = share.as_integer_ratio()
    lower = _value_at_rank(f"(value_count - 1) * {numerator} DIV {denominator} + 1")
    upper = _value_at_rank(
        f"((value_count - 1) * {numerator} + {denominator - 1}) DIV {denominator} + 1"
    )
    weight = F.expr(
        f"(max(value_count) - 1) * {numerator} % {denominator} / {denominator}"
    )
    return lower + (upper - lower) * weight

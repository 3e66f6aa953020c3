"""Isolation forest workflows: daily retraining, feature attribution and hyperparameter search."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_labelled
from flowsieve.functions.times import date_of
from flowsieve.models.detector import Detector
from flowsieve.models.forest import Forest
from flowsieve.operators.evaluation import compute_ranking_metrics
from flowsieve.runtime import join_summary, checkpoint, run_concurrently, spool
from flowsieve.settings import DEFAULT_FOREST, ForestSettings

SEARCHED_TREE_COUNTS = (25, 100)
SEARCHED_MAX_SAMPLES = (256, 4096, 50_000)


def score_with_previous_day_model(
    flows: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Classify each day's flows with a detector fitted on the previous calendar day.

    All days are fitted in one job. A second job scores each flow twice: with its own day's forest,
    to set the threshold, and with the previous day's forest. A day gets no predictions if the
    previous day has no flows.
    """
    group_cols = ["training_date"]
    dated = flows.select(
        "row_id", date_of("flow_time").alias("flow_date"), *settings.features
    )
    exploded = dated.withColumn(
        "training_date", F.expr("explode(array(flow_date, flow_date - 1))")
    )
    day_pairs = exploded.groupBy(group_cols).agg(
        F.expr("min(flow_date) < max(flow_date) AS has_both")
    )
    exploded = join_summary(
        exploded, checkpoint(day_pairs.where("has_both").drop("has_both")), group_cols
    )

    is_training = F.expr("flow_date = training_date")
    forest = Forest.grow(exploded.where(is_training), settings, groups=group_cols)
    scored = spool(forest.score(exploded).drop("mean_path", *settings.features)).frame
    detector = Detector.from_scores(
        forest, scored.where(is_training), settings.contamination
    )
    return detector.judge(scored.where(~is_training))


def with_main_feature(forest: Forest, df: DataFrame) -> DataFrame:
    """Add per-feature isolation bits and the top `main_feature`; ties go to the earlier feature."""
    bits = F.array(*(f"{name}_bits" for name in forest.features))
    max_position = F.array_position(bits, F.array_max(bits)).cast("int")
    return forest.explain(df).withColumn(
        "main_feature", F.element_at(F.lit(list(forest.features)), max_position)
    )


def grid_search(
    train_df: DataFrame,
    test_df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    tree_counts: Sequence[int] = SEARCHED_TREE_COUNTS,
    sample_sizes: Sequence[int] = SEARCHED_MAX_SAMPLES,
) -> DataFrame:
    """Compute ROC AUC on the labelled flows in `test_df` for each tree count and sample size.

    A tree does not depend on the size of its forest, so smaller forests reuse the first trees of
    the largest one. `is_best` marks the highest AUC, with ties going to the cheapest forest.
    """
    spark = train_df.sparkSession
    train, test = run_concurrently(
        spark,
        lambda: spool(train_df.select("row_id", *settings.features)),
        lambda: spool(
            test_df.where(is_labelled()).select("is_anomaly", *settings.features)
        ),
    )

    def fit_and_score(max_samples: int) -> list[DataFrame]:
        largest_settings = replace(
            settings, trees=max(tree_counts), max_samples=max_samples
        )
        forest = Forest.grow(train.frame, largest_settings)
        return [
            forest.where(F.col("tree_id") < num_trees)
            .score(test.frame)
            .selectExpr(
                f"{num_trees:d} AS tree_count",
                f"{max_samples:d} AS max_samples",
                "raw_score AS anomaly_score",
                "is_anomaly",
            )
            for num_trees in tree_counts
        ]

    results = run_concurrently(
        spark, *(partial(fit_and_score, size) for size in sample_sizes)
    )
    scored = reduce(DataFrame.union, (df for dfs in results for df in dfs))
    param_cols = ["tree_count", "max_samples"]
    metrics = compute_ranking_metrics(
        scored.where("anomaly_score IS NOT NULL"), param_cols
    )

    param_grid = ", ".join(map(str, product(tree_counts, sample_sizes)))
    rank = F.row_number().over(Window.orderBy(F.desc("roc_auc"), *param_cols))
    return (
        spark.sql(f"VALUES {param_grid} AS tried(tree_count, max_samples)")
        .join(metrics, param_cols, "left")
        .select(
            *param_cols,
            F.lit(train.rows).cast("long").alias("training_rows"),
            F.lit(test.rows).cast("long").alias("test_rows"),
            "roc_auc",
            ((rank == 1) & F.isnotnull("roc_auc")).alias("is_best"),
        )
    )

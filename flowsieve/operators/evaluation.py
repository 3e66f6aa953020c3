"""Evaluate predictions and scores against labels. Unlabelled flows belong to neither class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.flows import (
    is_alert,
    is_labelled,
    is_true_anomaly,
    is_true_normal,
)
from flowsieve.functions.metrics import detection_counts, detection_scores, label_counts
from flowsieve.functions.numbers import percentage, ratio
from flowsieve.functions.times import explode_report_periods, seconds_between
from flowsieve.operators.ordering import with_running_totals
from flowsieve.operators.quantiles import exact_quantiles
from flowsieve.operators.runs import sessionise_flows
from flowsieve.runtime import join_summary, checkpoint

SWEPT_CONTAMINATION_PCT = (1, 2, 3, 5, 10, 20)


def summarise_predictions(scored: DataFrame) -> DataFrame:
    """Return one row with the counts of flows predicted normal and anomalous."""
    alert_count = F.count_if(is_alert())
    return scored.agg(
        (F.count("*") - alert_count).alias("normal_count"),
        alert_count.alias("anomalous_count"),
        percentage(alert_count, F.count("*")).alias("anomalous_percentage"),
    )


def compute_confusion_metrics(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix, precision, recall and F1 (anomaly = positive)."""
    alert = is_alert()
    positive = is_true_anomaly()
    negative = is_true_normal()
    return scored.agg(
        F.count_if(negative & ~alert).alias("tn"),
        F.count_if(negative & alert).alias("fp"),
        F.count_if(positive & ~alert).alias("fn"),
        F.count_if(positive & alert).alias("tp"),
        F.count_if(~positive & ~negative).alias("unlabelled_count"),
    ).withColumns(detection_scores())


def report_by_class(confusion_matrix: DataFrame) -> DataFrame:
    """Build a classification report from the output of `compute_confusion_metrics`.

    The five rows cover both classes, accuracy, and the macro and weighted averages.
    """
    normal = detection_scores("tn", "fn", "fp")
    anomaly = detection_scores("tp", "fp", "fn")
    normal_count = F.expr("tn + fp")
    anomaly_count = F.expr("tp + fn")
    total = F.expr("tn+fp+fn+tp")
    accuracy = dict.fromkeys(normal, ratio(F.expr("tn + tp"), total))
    macro_avg = {name: (normal[name] + anomaly[name]) / 2 for name in normal}
    weighted_avg = {
        name: ratio(normal[name] * normal_count + anomaly[name] * anomaly_count, total)
        for name in normal
    }

    def build_row(title: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        return F.struct(
            F.lit(title).alias("report_line"), *metric_cols, support.alias("support")
        )

    report_rows = F.array(
        build_row("Normal", normal, normal_count),
        build_row("Anomaly", anomaly, anomaly_count),
        build_row("accuracy", accuracy, total),
        build_row("macro avg", macro_avg, total),
        build_row("weighted avg", weighted_avg, total),
    )
    return confusion_matrix.select(F.inline(report_rows))


def compare_detectors(scored: DataFrame) -> DataFrame:
    """Compute per-protocol metrics for the forest, the heavy-hitter flag, and their AND and OR."""
    prediction_counts = scored.groupBy(
        "protocol",
        is_alert().alias("by_forest"),
        F.expr("is_heavy_hitter = 1 AS by_volume"),
    ).agg(*label_counts())
    unpivot_expr = """stack(4,
        'forest', by_forest,
        'heavy_hitter', by_volume,
        'both', by_forest AND by_volume,
        'either', by_forest OR by_volume
    ) AS (detector, flagged)"""
    return (
        prediction_counts.selectExpr("*", unpivot_expr)
        .groupBy("detector", "protocol")
        .agg(*detection_counts(F.col("flagged")))
        .withColumns(detection_scores())
    )


def sweep_contamination(
    scored: DataFrame, percentages: Sequence[int] = SWEPT_CONTAMINATION_PCT
) -> DataFrame:
    """Compute each contamination level's exact score cut-off and metrics for the flows below it."""
    levels = sorted(percentages)
    cutoffs = checkpoint(
        exact_quantiles(scored, "anomaly_score", [pct / 100 for pct in levels])
    )
    # Cut-offs are ascending, so the number at or below a score determines which ones flag it.
    bucket_expr = " + ".join(
        f"int(anomaly_score >= quantiles[{i}])" for i in range(len(levels))
    )
    buckets = (
        join_summary(scored, cutoffs, ())
        .groupBy(F.expr(bucket_expr).alias("band"))
        .agg(*label_counts())
    )
    return (
        join_summary(buckets, cutoffs, ())
        .select("*", F.posexplode("quantiles").alias("level", "cutoff"))
        .groupBy(F.lit(levels)[F.col("level")].alias("contamination_pct"), "cutoff")
        .agg(*detection_counts(F.expr("band <= level")))
        .withColumns(detection_scores())
    )


def best_cutoff(scored: DataFrame) -> DataFrame:
    """Return one row with the inclusive cut-off that maximises F1 over all distinct scores.

    `contamination` is the fraction of flows flagged. Ties go to the cut-off with the fewest alerts.
    """
    score_counts = checkpoint(scored.groupBy("anomaly_score").agg(*label_counts()))
    overall = score_counts.frame.selectExpr(
        "struct(sum(flows) AS flows, sum(positives) AS positives)"
    )
    cumulative_cols = {"flagged_flows": "flows", "tp": "positives", "fp": "negatives"}
    return (
        with_running_totals(score_counts, ["anomaly_score"], cumulative_cols)
        .withColumn("overall", overall.scalar())
        .selectExpr(
            "anomaly_score AS highest_flagged_score",
            "flagged_flows / overall.flows AS contamination",
            *cumulative_cols,
            "overall.positives - tp AS fn",
        )
        .withColumns(detection_scores())
        .orderBy(F.desc("f1_score"), "highest_flagged_score")
        .limit(1)
    )


def detection_delays(scored: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Compute the time to first alert for each attack (a host's session of labelled anomalies).

    One alert is enough to detect an attack, so this is more informative than per-flow recall.
    Missed attacks have a null `first_alert_at` and `delay_seconds`.
    """
    anomalies = scored.where(is_true_anomaly()).withColumns(
        {
            "anomalous_flows": F.lit(1),
            "alerted_flows": is_alert().cast("int"),
            "first_alert_at": F.when(is_alert(), F.col("flow_time")),
        }
    )
    aggregations = {
        "anomalous_flows": F.sum,
        "alerted_flows": F.sum,
        "first_alert_at": F.min,
    }
    return sessionise_flows(anomalies, gap_seconds, aggregations).withColumn(
        "delay_seconds", seconds_between("started_at", "first_alert_at")
    )


def compute_ranking_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and average precision of `anomaly_score` for each group.

    Both are derived from cumulative label counts over distinct scores, avoiding a pairwise join.
    """
    score_counts = (
        scored.where(is_labelled())
        .groupBy(*group_cols, "anomaly_score")
        .agg(*label_counts())
    )
    cumulative_cols = {"positives_so_far": "positives", "flows_so_far": "flows"}
    return (
        with_running_totals(
            checkpoint(score_counts), ["anomaly_score"], cumulative_cols, group_cols
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr(
                "sum(negatives * (positives_so_far - positives / 2)) AS pairs_in_order"
            ),
            F.expr("sum(positives * (positives_so_far / flows_so_far)) AS precisions"),
        )
        .selectExpr(
            *group_cols,
            "positives",
            "negatives",
            "try_divide(pairs_in_order, double(positives) * negatives) AS roc_auc",
            "try_divide(precisions, positives) AS average_precision",
        )
    )


def daily_rank_quality(scored: DataFrame) -> DataFrame:
    """Compute ranking metrics per day and for 'all', which has a row even if nothing is labelled."""
    scored_by_period = scored.withColumn(
        "period_name", explode_report_periods("flow_time")
    )
    metrics = compute_ranking_metrics(scored_by_period, ["period_name"])
    default_row = scored.sparkSession.sql(
        "SELECT 'all' AS period_name, 0 AS positives, 0 AS negatives"
    )
    return (
        metrics.unionByName(default_row, allowMissingColumns=True)
        .groupBy("period_name")
        .agg(*(F.max(name).alias(name) for name in metrics.columns[1:]))
    )

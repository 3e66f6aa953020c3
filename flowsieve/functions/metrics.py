"""Counts and metrics for evaluating a detector's predictions against labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsieve.functions.flows import is_true_anomaly, is_true_normal
from flowsieve.functions.numbers import as_column, ratio


def label_counts() -> list[Column]:
    """Return aggregates that count `flows`, `positives` (label 1) and `negatives` (label 0)."""
    return [
        F.count("*").alias("flows"),
        F.count_if(is_true_anomaly()).alias("positives"),
        F.count_if(is_true_normal()).alias("negatives"),
    ]


def sum_if(condition: Column, count_col: str) -> Column:
    """Sum a count column over the rows that match `condition`, returning 0 if none do."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))


def detection_counts(is_flagged: Column) -> list[Column]:
    """Aggregate `label_counts` into flagged, TP, FP and FN counts. Flags apply to whole groups."""
    return [
        sum_if(is_flagged, "flows").alias("flagged_flows"),
        sum_if(is_flagged, "positives").alias("tp"),
        sum_if(is_flagged, "negatives").alias("fp"),
        sum_if(~is_flagged, "positives").alias("fn"),
    ]


def detection_scores(
    tp: Column | str = "tp", fp: Column | str = "fp", fn: Column | str = "fn"
) -> dict[str, Column]:
    """Return precision, recall and F1 keyed by column name; each is 0 if its denominator is 0."""
    tp, fp, fn = map(as_column, (tp, fp, fn))
    return {
        "precision_score": ratio(tp, tp + fp),
        "recall_score": ratio(tp, tp + fn),
        "f1_score": ratio(2 * tp, 2 * tp + fp + fn),
    }

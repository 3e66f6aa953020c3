"""Queries that evaluate a detector's scores and predictions and prepare data for plotting."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.models.calibration import calibrate_scores
from flowsieve.operators import evaluation, plotting, sketches
from flowsieve.queries.common import read_scored


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flows predicted as normal and as anomalous."""
    return evaluation.summarise_predictions(read_scored(spark, data_dir))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 from predictions and labels."""
    return evaluation.compute_confusion_metrics(read_scored(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus averages and overall accuracy."""
    return evaluation.report_by_class(
        evaluation.compute_confusion_metrics(read_scored(spark, data_dir))
    )


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cutoff, alert count and quality metrics at several contamination rates."""
    return evaluation.sweep_contamination(read_scored(spark, data_dir))


def best_score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cutoff that maximises F1 over all scores, and its equivalent contamination rate."""
    return evaluation.best_cutoff(read_scored(spark, data_dir))


def attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each burst of labelled anomalies raised an alert, and the detection delay."""
    return evaluation.detection_delays(read_scored(spark, data_dir))


def approx_score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5% score cutoff by day and overall, with the resulting alert counts."""
    return sketches.estimate_score_cutoffs(read_scored(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of the scores, by day and overall."""
    return evaluation.daily_rank_quality(read_scored(spark, data_dir))


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest, the heavy-hitter flag and their combinations for each protocol."""
    return evaluation.compare_detectors(read_scored(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each score to a calibrated anomaly probability."""
    return calibrate_scores(read_scored(spark, data_dir))


def score_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 20,000 scored flows for plotting."""
    return plotting.plot_sample(read_scored(spark, data_dir))


def sample_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare normal and anomalous flow counts between the plot sample and the full table."""
    scored = read_scored(spark, data_dir)
    return plotting.class_counts(scored, plotting.plot_sample(scored))


def score_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all scored flows into a grid of packet size and duration bins."""
    return plotting.grid_summary(read_scored(spark, data_dir))

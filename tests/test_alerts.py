"""Tests for alerts and their evaluation metrics, using hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from flowsieve.models import calibration
from flowsieve.operators import evaluation, ordering
from flowsieve.queries.common import read_scored
from flowsieve.queries.statements import load_statement
from flowsieve.schemas import SCORED_FLOWS
from flowsieve.sources.tables import ALERTS
from tests.builders import make_alert, at, collect_column, frame, scored, collect_tuples
from tests.comparison import assert_same_table, run_sql


def make_scored_flows_df(spark, *rows):
    return frame(spark, rows, SCORED_FLOWS)


def test_metrics_exclude_unlabelled_flows(spark):
    scored_df = make_scored_flows_df(
        spark,
        *(scored(n) for n in range(4)),
        *(make_alert(n) for n in range(4, 6)),
        scored(6, is_anomaly=1),
        *(make_alert(n, is_anomaly=1) for n in range(7, 10)),
        make_alert(10, is_anomaly=None),
    )
    metrics_df = evaluation.compute_confusion_metrics(scored_df)
    assert metrics_df.first() == pytest.approx((4, 2, 1, 3, 1, 3 / 5, 3 / 4, 2 / 3))
    report = {
        row[0]: row[1:] for row in evaluation.report_by_class(metrics_df).collect()
    }
    assert report["Normal"] == pytest.approx((4 / 5, 4 / 6, 8 / 11, 6))
    assert report["accuracy"] == pytest.approx((0.7, 0.7, 0.7, 10))
    assert report["macro avg"][0] == pytest.approx(0.7)
    assert report["weighted avg"][0] == pytest.approx(0.72)


def test_single_class_gives_full_confusion_matrix_and_null_auc(spark):
    scored_df = make_scored_flows_df(spark, scored(1), scored(2))
    assert evaluation.compute_confusion_metrics(scored_df).first() == (
        2,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
    )
    assert collect_column(evaluation.daily_rank_quality(scored_df), "roc_auc") == [
        None,
        None,
    ]


def test_best_cutoff_flags_tied_scores_together(spark):
    labelled_scores = [(-3.0, 1), (-2.0, None), (-1.0, 1), (-1.0, 0), (0.0, 0)]
    rows = (
        scored(1, anomaly_score=score, is_anomaly=label)
        for score, label in labelled_scores
    )
    (best,) = evaluation.best_cutoff(make_scored_flows_df(spark, *rows)).collect()
    assert tuple(best) == pytest.approx((-1.0, 0.8, 4, 2, 1, 0, 2 / 3, 1.0, 0.8))


def test_detection_delay_is_time_to_first_alert_or_null(spark):
    detected = [
        scored(1, 0, is_anomaly=1),
        make_alert(2, 10),
        make_alert(3, 300, is_anomaly=1),
    ]
    missed = [scored(4, 601, is_anomaly=1)]
    attacks_df = evaluation.detection_delays(
        make_scored_flows_df(spark, *detected, *missed)
    )
    actual = collect_tuples(
        attacks_df, "started_at", "anomalous_flows", "alerted_flows", "delay_seconds"
    )
    assert actual == [(at(0), 2, 1, 300.0), (at(601), 1, 0, None)]


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("ranking_quality", evaluation.daily_rank_quality),
        ("best_score_cutoff", evaluation.best_cutoff),
        ("score_calibration", calibration.calibrate_scores),
    ],
)
def test_results_match_sql_when_scores_span_many_blocks(
    spark, sample_dir, monkeypatch, name, operator
):
    monkeypatch.setattr(ordering, "MIN_BLOCK_ROWS", 10)
    monkeypatch.setattr(calibration, "RANGES_PER_MERGE", 3)
    expected = run_sql(load_statement(name), sample_dir)
    assert_same_table(operator(read_scored(spark, sample_dir)), expected)

"""Tests for classification metrics, ROC AUC and ROC curves."""

import math

import pytest

from creditloom.operators.metrics import (
    METRICS,
    ScoreRanking,
    confusion_metrics,
    estimate_roc_auc,
)
from creditloom.plans import evaluation


def test_metrics_use_positive_class_and_strict_threshold(table, either_size):
    rows = [
        (0, 0.1),
        (0, 0.2),
        (0, 0.4),
        (1, 0.4),
        (0, 0.5),
        (1, 0.5),
        (0, 0.7),
        (1, 0.8),
    ]
    scored_df = table(
        "label int, score double", [*rows, (None, 0.9), (1, math.nan), (2, 0.9)]
    )
    metrics = (
        ScoreRanking(scored_df, "score", "label").metrics().select(*METRICS).first()
    )
    assert metrics == pytest.approx((0.625, 0.5, 1 / 3, 0.4, 11 / 15))


def test_zero_denominator_returns_zero(table):
    metrics = confusion_metrics(
        table("label int, score double", [(0, 0.1)]), "score", "label"
    ).first()
    assert metrics == (0, 0, 1, 0, 1, 0, 0, 0)


def test_roc_curve_drops_only_collinear_points(table, either_size):
    scored_df = table(
        "label int, score double", [(int(score > 5), score / 10) for score in range(10)]
    )
    curve_df = (
        ScoreRanking(scored_df, "score", "label")
        .roc_curve()
        .orderBy("point_no")
        .drop("tpr", "fpr")
    )
    assert curve_df.collect() == [
        (0, math.inf, 0, 0),
        (1, 0.9, 1, 0),
        (2, 0.6, 4, 0),
        (3, 0.0, 4, 6),
    ]


@pytest.mark.parametrize(
    "score",
    [
        "0.5 + signal * 1e-9",
        "int(signal * 3) / 5",
        "IF(rand(3) < 0.6, 0.5, signal / 2)",
    ],
)
def test_approx_roc_auc_is_accurate_for_near_equal_and_tied_scores(spark, score):
    df = spark.range(200_000, numPartitions=9).selectExpr(
        "int(rand(1) < 0.1) AS label", "rand(2) AS noise"
    )
    scored_df = df.selectExpr("label", "noise + label / 3 AS signal").selectExpr(
        "label", f"{score} AS score"
    )
    exact = ScoreRanking(scored_df, "score", "label").metrics().first()
    estimate = estimate_roc_auc(scored_df, "score", "label").first()
    assert estimate == (
        exact.positives,
        exact.negatives,
        pytest.approx(exact.roc_auc, abs=0.002),
    )


def test_approx_roc_auc_matches_exact_on_edge_case_runs(spark, odd_dir):
    exact = sorted(evaluation.roc_auc_leaderboard(spark, odd_dir).collect())
    estimates = sorted(evaluation.approx_roc_auc(spark, odd_dir).collect())
    assert estimates == [
        (*run[:3], pytest.approx(run.roc_auc, abs=0.002)) for run in exact
    ]

"""Tests for training on tables too large for MLlib's tree models, using small tables on the same code path."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from creditloom.operators import metrics

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data labelled from low-cardinality features, so every learner has the same candidate splits."""
    feature_exprs = (
        "floor(rand(1) * 13) AS a",
        "floor(rand(20) * 9) AS b",
        "floor(rand(300) * 4) AS c",
    )
    df = spark.range(5_000, numPartitions=2).selectExpr(
        "id AS transaction_id", *feature_exprs
    )
    labelled_df = df.withColumn(
        "is_high_risk", expr("int(a - b + c + 30 * rand(4000) > 20)")
    )
    return labelled_df.withColumn(
        "a", expr("IF(transaction_id % 20 = 0, NULL, a)")
    ).checkpoint()


def max_abs_diff(df, left_col, right_col):
    return df.select(F.max(F.abs(left_col - right_col))).first()[0]


@pytest.mark.parametrize("kept", ["true", "label = 1", "false"])
def test_exact_metrics_match_score_ranking(spark, monkeypatch, kept):
    monkeypatch.setattr(metrics, "ROWS_PER_SCORE_RANGE", 400)
    tied_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE round(rand(2), 1) END AS tied"
    df = spark.range(2_000).selectExpr(
        "nullif(int(id % 4), 3) AS label", "rand(1) + id % 4 / 9 AS spread", tied_expr
    )
    df = df.checkpoint().filter(kept)
    results = metrics.compute_exact_metrics(df, [df.spread, df.tied], "label", 2_000)
    for score_col, actual in zip(("spread", "tied"), results, strict=True):
        expected = (
            metrics.ScoreRanking(df, score_col, "label")
            .metrics()
            .select(*metrics.METRICS)
            .first()
            .asDict()
        )
        assert actual == pytest.approx(expected, abs=1e-12)

"""Tests for model training, hyperparameter tuning, model selection and the model registry."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from creditloom.models.risk_model import RiskModel
from creditloom.models.scorecard import Scorecard
from creditloom.models.scoring import add_scores
from creditloom.operators.scaling import ScalingParams
from creditloom.plans import evidence, evidence_sql, features, features_sql
from creditloom.plans.features_sql import TRAINING_FEATURES
from tests.helpers import logistic_objective, newton_logistic, run_sql

FEATURES = list(TRAINING_FEATURES)
SCALINGS = [ScalingParams("a", 0.5, 0.4, 2.0), ScalingParams("b", 0.0, 0.0, 1.0)]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data whose label depends on features a and b, with nulls in a."""
    df = spark.range(1_500, numPartitions=2).selectExpr(
        "id AS transaction_id", "rand(1) AS a", "rand(20) AS b"
    )
    labelled_df = df.withColumn("is_high_risk", expr("int(a - b + rand(300) > 0.7)"))
    return labelled_df.withColumn(
        "a", expr("IF(transaction_id % 20 = 0, NULL, a)")
    ).checkpoint()


@pytest.fixture(scope="module")
def matrix(sample_dir):
    return run_sql(features_sql.TRAINING_MATRIX, sample_dir).to_pandas()


def max_abs_diff(df, left_col, right_col):
    return df.select(F.max(F.abs(left_col - right_col))).first()[0]


def test_probability_at_threshold_is_low_risk(table):
    model = RiskModel(
        "logistic_regression", [ScalingParams("x", 0.0, 0.0, 1.0)], weights=[1.0]
    )
    scored_df = add_scores(table("x double", [(None,), (1e9,), (-1e9,)]), model)
    assert scored_df.drop("x").collect() == [(0.5, 0), (1, 1), (0, 0)]


def test_scorecard_minimises_logistic_loss_on_selected_features(
    spark, sample_dir, tmp_path
):
    terms = (
        evidence.train_woe_logistic(spark, sample_dir, tmp_path)
        .toPandas()
        .set_index("term")
    )
    iv_ranking = run_sql(evidence_sql.INFORMATION_VALUES, sample_dir).to_pandas()
    selected_features = list(iv_ranking.feature[iv_ranking.selected])
    assert set(terms.index) == {*selected_features, "intercept"}
    labelled_df = features.attach_labels(spark, sample_dir).dropna(
        subset="is_high_risk"
    )
    scored = (
        Scorecard.load(spark, str(tmp_path / "scorecard")).score(labelled_df).toPandas()
    )
    x = scored[selected_features].to_numpy()
    y = scored.is_high_risk.to_numpy()
    weights = terms.weight[selected_features].to_numpy()
    intercept = terms.weight["intercept"]
    assert logistic_objective(x, y, weights, intercept) <= 1.001 * logistic_objective(
        x, y, *newton_logistic(x, y)
    )
    np.testing.assert_allclose(
        scored.risk_probability, 1 / (1 + np.exp(-(x @ weights + intercept)))
    )


def test_scorecard_without_predictive_features_predicts_event_rate(table):
    df = table("x int, is_high_risk int", [(1, 1), (1, 0), (1, 0), (1, 0)])
    assert Scorecard.fit(df, ["x"]).score(df).first().risk_probability == pytest.approx(
        0.25
    )

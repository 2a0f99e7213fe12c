"""Weight of Evidence (WoE) and Information Value jobs, fitted on the payments of customers with a reviewed label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.columns import (
    AMOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    CLASSES,
    DELIVERY_ID,
    LABEL,
    TRANSACTION_ID,
)
from creditloom.models.scorecard import Scorecard
from creditloom.operators.features import attach_labels, numeric_features
from creditloom.operators.woe import MIN_INFORMATION_VALUE, WoeEncoder
from creditloom.plans.features import training_matrix
from creditloom.plans.inputs import feature_rows
from creditloom.sources.tables import local_table, read_table
from creditloom.workspace import output_folder


def woe_monotonic_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the monotonic bins and WoE of each numeric feature, and save the fitted encoder to ``evidence``."""
    training_df = training_matrix(spark, data_dir)
    encoder = WoeEncoder(LABEL, numeric_features(training_df)).fit(training_df, CLASSES)
    encoder.save(f"{output_folder(spark, 'woe_bins', output_dir)}/evidence")
    return encoder.bin_table()


def woe_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event rate, WoE and Information Value contribution of each value of the categorical columns."""
    return _fit_on_payment_columns(spark, data_dir, CATEGORY_COLUMNS).category_table()


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each feature value in the training matrix with the WoE of its bin."""
    training_df = training_matrix(spark, data_dir)
    features = numeric_features(training_df)
    return (
        WoeEncoder(LABEL, features)
        .fit_transform(training_df, CLASSES)
        .select(TRANSACTION_ID, *features)
    )


def woe_encode_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """WoE-encode the feed's amount and categorical columns with an encoder fitted on the labelled history."""
    features = AMOUNT_COLUMNS + CATEGORY_COLUMNS
    encoder = _fit_on_payment_columns(spark, data_dir, features)
    return encoder.transform(
        read_table(spark, data_dir, "payment_feed").select(DELIVERY_ID, *features)
    )


def information_value(
    spark: SparkSession, data_dir: str, threshold: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Rank numeric and categorical features by Information Value, flagging those at or above ``threshold``."""
    features_df, features = _candidates(spark, data_dir)
    scores = WoeEncoder(LABEL, features).fit(features_df, CLASSES).strengths()
    ranking = [
        (*score, rank, score.information_value >= threshold)
        for rank, score in enumerate(scores, start=1)
    ]
    schema = "feature string, kind string, bins bigint, information_value double, place int, selected boolean"
    return local_table(spark, ranking, schema)


def train_woe_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MIN_INFORMATION_VALUE,
) -> DataFrame:
    """Fit a scorecard on the selected features, save it to ``scorecard``, and return the reloaded model's terms."""
    path = f"{output_folder(spark, 'scorecard', output_dir)}/scorecard"
    Scorecard.fit(*_candidates(spark, data_dir), min_information_value=threshold).save(
        path
    )
    scorecard = Scorecard.load(spark, path)
    iv_by_feature = {
        score.feature: score.information_value
        for score in scorecard.encoder.strengths()
    }
    terms = [
        (feature, iv_by_feature[feature], weight)
        for feature, weight in scorecard.weights.items()
    ]
    terms.append(("intercept", None, scorecard.intercept))
    return local_table(
        spark, terms, "term string, information_value double, weight double"
    )


def _fit_on_payment_columns(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> WoeEncoder:
    payments_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("payments", "risk_labels")
    )
    return WoeEncoder(LABEL, features).fit(
        attach_labels(payments_df, labels_df), CLASSES
    )


def _candidates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    features_df = feature_rows(spark, data_dir, with_labels=True)
    return features_df, [*numeric_features(features_df), *CATEGORY_COLUMNS]

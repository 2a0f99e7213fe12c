"""Imputation, scaling and one-hot encoding jobs, fitted on the payment history and applied to it or to the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.columns import (
    AMOUNT_COLUMNS,
    CUSTOMER_ID,
    DELIVERY_ID,
    ENCODED_CATEGORIES,
    TRANSACTION_ID,
)
from creditloom.functions.numbers import as_double
from creditloom.operators.features import (
    add_calendar_features,
    aggregate_customers,
    feature_distribution,
)
from creditloom.operators.joins import lookup_join
from creditloom.operators.preprocessing import (
    MAX_FRAME_COLUMNS,
    Preprocessor,
    Vocabulary,
)
from creditloom.operators.scaling import (
    fill_missing,
    compute_medians,
    compute_modes,
    fit_scaling_params,
    standardise,
)
from creditloom.plans.inputs import feature_rows
from creditloom.sources.tables import read_table
from creditloom.workspace import checkpoint, run_concurrently, output_folder


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing amounts in the feed with historical medians, and flag each imputed value."""
    history, feed = _read_history_and_feed(spark, data_dir)
    missing_flags = {
        f"{name}_filled": as_double(name).isNull() for name in AMOUNT_COLUMNS
    }
    imputed = fill_missing(
        feed.withColumns(missing_flags), compute_medians(history, AMOUNT_COLUMNS)
    )
    return imputed.select(DELIVERY_ID, *AMOUNT_COLUMNS, *missing_flags)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the feed with historical modes."""
    history, feed = _read_history_and_feed(spark, data_dir)
    return fill_missing(feed, compute_modes(history, ENCODED_CATEGORIES)).select(
        DELIVERY_ID, *ENCODED_CATEGORIES
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise amounts in the feed using historical means and standard deviations."""
    history, feed = _read_history_and_feed(spark, data_dir)
    scaled = standardise(feed, fit_scaling_params(history, AMOUNT_COLUMNS))
    return scaled.select(
        DELIVERY_ID, *(col(name).alias(f"z_{name}") for name in AMOUNT_COLUMNS)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's one-hot indices in the historical vocabulary, omitting missing and unseen values."""
    history, feed = _read_history_and_feed(spark, data_dir)
    vocabulary = Vocabulary.learn(history, ENCODED_CATEGORIES)
    return vocabulary.add_slots(feed).select(
        DELIVERY_ID,
        vocabulary.hot_positions().alias("hot_positions"),
        lit(vocabulary.size).alias("width"),
    )


def preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on the payment history, save it to ``preprocessor``, and return its reloaded state."""
    return _fit_and_save(read_table(spark, data_dir, "payments"), output_dir).state()


def preprocess_new_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    saved_preprocessor: str | None = None,
) -> DataFrame:
    """Build model features for each delivery from its timestamp and its customer's historical aggregates.

    Applies the preprocessor at ``saved_preprocessor``, or fits and saves a new one if no path is given.
    """
    history, feed = _read_history_and_feed(spark, data_dir)
    if saved_preprocessor is None:
        preprocessor = _fit_and_save(history, output_dir)
    else:
        preprocessor = Preprocessor.load(spark, saved_preprocessor)
    features = lookup_join(
        add_calendar_features(feed), aggregate_customers(history), [CUSTOMER_ID]
    )
    return preprocessor.transform(features).select(
        DELIVERY_ID, *preprocessor.numeric, *preprocessor.slots
    )


def encoded_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the feature table as a matrix of standardised numeric features and one-hot category indices.

    Writes the rows as sparse vectors to ``matrix``, and the feature name of each index to ``preprocessor/positions``.
    """
    output_path = output_folder(spark, "encoded_feature_matrix", output_dir)
    preprocessor, features = _fit_and_build_features(spark, data_dir)
    columns = (TRANSACTION_ID, *preprocessor.numeric, *preprocessor.slots)
    encoded = checkpoint(preprocessor.transform(features).select(*columns))
    writes = (
        lambda: preprocessor.write_matrix(
            encoded, [TRANSACTION_ID], f"{output_path}/matrix"
        ),
        lambda: preprocessor.save(f"{output_path}/preprocessor"),
    )
    run_concurrently(spark, writes)
    return encoded.withColumn("width", lit(preprocessor.width))


def encoded_feature_frame(
    spark: SparkSession, data_dir: str, max_columns: int = MAX_FRAME_COLUMNS
) -> DataFrame:
    """Return the encoded matrix as a wide DataFrame with a named one-hot column per category, up to ``max_columns``."""
    preprocessor, features = _fit_and_build_features(spark, data_dir)
    return preprocessor.to_frame(features, [TRANSACTION_ID], max_columns)


def _read_history_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "payments"), read_table(
        spark, data_dir, "payment_feed"
    )


def _fit(payments: DataFrame) -> Preprocessor:
    return Preprocessor.fit(payments, distribution_of=feature_distribution)


def _fit_and_build_features(
    spark: SparkSession, data_dir: str
) -> tuple[Preprocessor, DataFrame]:
    steps = (
        lambda: _fit(read_table(spark, data_dir, "payments")),
        lambda: feature_rows(spark, data_dir),
    )
    return tuple(run_concurrently(spark, steps))


def _fit_and_save(payments: DataFrame, output_dir: str | None) -> Preprocessor:
    path = f"{output_folder(payments.sparkSession, 'preprocessor', output_dir)}/preprocessor"
    _fit(payments).save(path)
    return Preprocessor.load(payments.sparkSession, path)

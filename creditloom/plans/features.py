"""Jobs that build the feature table, label it, prepare it for training and update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from creditloom.columns import (
    CALENDAR_FEATURES,
    CUSTOMER_ID,
    ID_COLUMNS,
    LABEL,
    START_TIME,
    TRANSACTION_ID,
)
from creditloom.operators import features, splitting
from creditloom.operators.incremental import CustomerAggregateStore, FeatureStore
from creditloom.plans.inputs import feature_rows, read_payments
from creditloom.sources.csv import save_csv
from creditloom.sources.replay import DEFAULT_BATCHES, replay_as_batches
from creditloom.sources.tables import read_table
from creditloom.workspace import checkpoint, output_folder


def datetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's start timestamp with its UTC hour, day of month, month and year."""
    with_calendar_df = features.add_calendar_features(
        read_table(spark, data_dir, "payments")
    )
    return with_calendar_df.select(TRANSACTION_ID, START_TIME, *CALENDAR_FEATURES)


def customer_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean, count and standard deviation of each customer's payments."""
    return features.aggregate_customers(read_table(spark, data_dir, "payments"))


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv: str | None = None,
) -> DataFrame:
    """Add calendar features and customer aggregates to each payment, and save the result as CSV to ``features``.

    Reads the payments from the CSV file or directory ``csv``, if provided.
    """
    job_dir = output_folder(spark, "feature_table", output_dir)
    return save_csv(
        features.build_feature_table(read_payments(spark, data_dir, csv)),
        f"{job_dir}/features",
    )


def attach_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each customer's reviewed label to the feature table, and save the result as CSV to ``labelled``."""
    job_dir = output_folder(spark, "attach_labels", output_dir)
    return save_csv(
        feature_rows(spark, data_dir, with_labels=True), f"{job_dir}/labelled"
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric features and label of each payment whose customer has a reviewed label."""
    return features.build_training_matrix(
        feature_rows(spark, data_dir, with_labels=True)
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each label's count and proportion at customer and payment grain, and whether the target is binary."""
    payment_counts_df = (
        read_table(spark, data_dir, "payments").groupBy(CUSTOMER_ID).count()
    )
    labels_df = read_table(spark, data_dir, "risk_labels").filter(isnotnull(LABEL))
    grain_window = Window.partitionBy("grain")
    return (
        labels_df.join(payment_counts_df, CUSTOMER_ID, "left")
        .groupBy(LABEL)
        .agg(count("*").alias("customer"), F.sum("count").alias("payment"))
        .unpivot(LABEL, ["customer", "payment"], "grain", "row_count")
        .filter("row_count IS NOT NULL")
        .select(
            "grain",
            LABEL,
            "row_count",
            (col("row_count") / F.sum("row_count").over(grain_window)).alias("share"),
            count("*").over(grain_window).cast("int").alias("distinct_labels"),
        )
        .withColumn("is_binary", col("distinct_labels") == 2)
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = 0.2,
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Split the labelled payments into stratified train and test sets, and assign the training rows to folds."""
    labelled_df = checkpoint(_read_labelled_ids(spark, data_dir).drop(CUSTOMER_ID))
    return splitting.stratified_split(
        labelled_df, test_fraction=test_fraction, folds=folds, seed=seed
    ).drop("draw")


def customer_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = 0.2,
    folds: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Split the labelled payments into train and test sets, grouped by customer.

    Aggregate features identify a customer, so a payment-level split leaks test labels. Grouping prevents this.
    """
    return splitting.grouped_split(
        _read_labelled_ids(spark, data_dir),
        CUSTOMER_ID,
        LABEL,
        test_fraction,
        folds,
        seed,
    )


def customer_aggregates_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Store customer aggregates from the history, merge the feed in batches, and return the stored table.

    Rerunning with the same ``output_dir`` merges only unprocessed data, including new files in the feed.
    """
    job_dir = output_folder(spark, "customer_aggregates", output_dir)
    store = CustomerAggregateStore(spark, f"{job_dir}/store")
    return _merge_feed(spark, data_dir, store, job_dir, batches)


def feature_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the history's feature table, upsert new and corrected payments in batches, and return the stored table.

    Rerunning with the same ``output_dir`` merges only unprocessed data, including new files in the feed.
    """
    job_dir = output_folder(spark, "feature_store", output_dir)
    store = FeatureStore(spark, f"{job_dir}/store")
    return _merge_feed(spark, data_dir, store, job_dir, batches)


def _merge_feed(
    spark: SparkSession,
    data_dir: str,
    store: CustomerAggregateStore | FeatureStore,
    folder: str,
    batches: int,
) -> DataFrame:
    store.load_history(read_table(spark, data_dir, "payments"))
    for batch_name, batch_df in replay_as_batches(
        spark, data_dir, "payment_feed", folder, batches, store.is_merged
    ):
        store.merge(batch_name, batch_df)
    return store.read()


def _read_labelled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ids_df = read_table(spark, data_dir, "payments").select(*ID_COLUMNS)
    return features.labelled_rows(
        features.attach_labels(ids_df, read_table(spark, data_dir, "risk_labels"))
    )

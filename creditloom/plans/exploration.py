"""Exploratory analysis of payments: missing values, moments, outliers, categories, distributions and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, posexplode

from creditloom.columns import (
    AGGREGATE_FEATURES,
    AMOUNT_COLUMNS,
    CALENDAR_FEATURES,
    CATEGORY_COLUMNS,
    ENGINEERED_FEATURES,
    EXPLORED_CATEGORIES,
    LABEL,
    START_TIME,
    TRANSACTION_ID,
)
from creditloom.functions.numbers import as_double, signed_log
from creditloom.functions.times import to_instant, utc_month_start
from creditloom.operators.categories import (
    category_diversity,
    category_shares,
    commonest_categories,
)
from creditloom.operators.correlation import correlation_matrix
from creditloom.operators.density import histograms, kernel_densities
from creditloom.operators.distribution import QUARTILES, Distribution
from creditloom.operators.features import (
    add_calendar_features,
    feature_distribution,
    numeric_features,
)
from creditloom.operators.profiling import overview, preview, profile
from creditloom.operators.sketches import (
    estimate_distinct_counts,
    estimate_outliers,
    estimate_quantiles,
)
from creditloom.operators.stability import compute_psi
from creditloom.plans.features import training_matrix
from creditloom.plans.inputs import read_payments
from creditloom.sources.tables import read_table

_OUTLIER_COLUMNS = (
    "column_name",
    "row_count",
    "lower_bound",
    "upper_bound",
    "outlier_count",
    "outlier_pct",
)


def profile_report(
    spark: SparkSession, data_dir: str, csv: str | None = None
) -> DataFrame:
    """Profile the raw payments: missing values, moments, outliers, category diversity and correlation.

    Reads the payments from the CSV file or directory ``csv``, if provided.
    """
    return profile(
        read_payments(spark, data_dir, csv), AMOUNT_COLUMNS, EXPLORED_CATEGORIES
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's drift from the history (PSI) for the amount, hour-of-day and categorical columns."""
    history, feed = (
        add_calendar_features(read_table(spark, data_dir, name))
        for name in ("payments", "payment_feed")
    )
    return compute_psi(
        history, feed, [*AMOUNT_COLUMNS, "transaction_hour"], CATEGORY_COLUMNS
    )


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing values of each column in the payment history and the feed."""
    history, feed = (
        overview(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("payments", "payment_feed")
    )
    return history.union(feed)


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` payments, ordered by transaction ID."""
    return preview(read_table(spark, data_dir, "payments"), TRANSACTION_ID, rows)


def feature_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column of the feature table."""
    payments_df = read_table(spark, data_dir, "payments")
    summary_df = feature_distribution(
        payments_df, AMOUNT_COLUMNS + ENGINEERED_FEATURES
    ).summary()
    return summary_df.withColumnRenamed("column_name", "feature").drop("row_count")


def outlier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact interquartile range (IQR) bounds and outlier counts for the amount columns."""
    return (
        Distribution.of(read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS)
        .outliers()
        .select(*_OUTLIER_COLUMNS)
    )


def outliers_by_category(
    spark: SparkSession, data_dir: str, category: str = "product_category"
) -> DataFrame:
    """Compute IQR bounds and outlier counts for the amount columns, grouped by ``category``."""
    distribution = Distribution.of(
        read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS, by=[category]
    )
    return distribution.outliers().select(category, *_OUTLIER_COLUMNS)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the amount columns: quartiles, whiskers and outlier (flier) counts."""
    stats_df = Distribution.of(
        read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS
    ).outliers()
    return stats_df.select(
        "column_name",
        "whisker_low",
        *QUARTILES,
        "whisker_high",
        "fliers_low",
        "fliers_high",
    )


def categorical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diversity metrics for channel, product, provider and pricing strategy over the full history."""
    return category_diversity(
        read_table(spark, data_dir, "payments"), EXPLORED_CATEGORIES
    )


def monthly_category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diversity metrics for channel, product, provider and pricing strategy per UTC month."""
    payments_df = read_table(spark, data_dir, "payments")
    with_month_df = payments_df.withColumn(
        "month_start", utc_month_start(to_instant(payments_df, START_TIME))
    )
    return category_diversity(with_month_df, EXPLORED_CATEGORIES, by=["month_start"])


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and relative frequency of each value of the categorical columns."""
    return category_shares(read_table(spark, data_dir, "payments"), CATEGORY_COLUMNS)


def top_categories(spark: SparkSession, data_dir: str, places: int = 4) -> DataFrame:
    """Return the most frequent channels, products, providers and pricing strategies."""
    return commonest_categories(
        read_table(spark, data_dir, "payments"), EXPLORED_CATEGORIES, places
    )


def signed_log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a signed log transform to the amount columns to compress their long tails."""
    log_columns = (
        signed_log(as_double(name)).alias(f"{name}_log") for name in AMOUNT_COLUMNS
    )
    return read_table(spark, data_dir, "payments").select(TRANSACTION_ID, *log_columns)


def amount_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of the raw and signed-log amounts."""
    return histograms(read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS, bins)


def amount_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Compute kernel density estimates of the raw and signed-log amounts using every value."""
    return kernel_densities(
        read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS, points
    ).drop("bandwidth")


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of all training features and the label."""
    training_df = training_matrix(spark, data_dir)
    return correlation_matrix(
        training_df, [*numeric_features(training_df), LABEL], "pearson"
    )


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation of the amounts and hour of day, which is robust to outliers."""
    payments_df = add_calendar_features(read_table(spark, data_dir, "payments"))
    return correlation_matrix(
        payments_df, [*AMOUNT_COLUMNS, "transaction_hour"], "spearman"
    )


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall tau-b correlation between amount and transaction value."""
    return correlation_matrix(
        read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS, "kendall"
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every fifth percentile of each numeric column of the feature table, without shuffling the payments.

    Payment-level features use quantile sketches. Customer aggregates use weighted quantiles at customer grain,
    because sketching them would require joining them to every payment first.
    """
    payments_df = read_table(spark, data_dir, "payments")
    percentiles = range(5, 100, 5)
    probabilities = {f"p{percentile}": percentile / 100 for percentile in percentiles}
    approx_quantiles_df = estimate_quantiles(
        add_calendar_features(payments_df),
        AMOUNT_COLUMNS + CALENDAR_FEATURES,
        list(probabilities.values()),
    )
    weighted_quantiles_df = feature_distribution(
        payments_df, AGGREGATE_FEATURES
    ).quantiles(**probabilities)
    return (
        approx_quantiles_df.select("column_name", "present_count", "estimates")
        .union(
            weighted_quantiles_df.select(
                "column_name", "present_count", array(*probabilities)
            )
        )
        .select("*", posexplode(lit(list(percentiles))).alias("index", "percent"))
        .selectExpr(
            "column_name AS feature",
            "percent",
            "present_count",
            "estimates[index] AS estimate",
        )
    )


def approx_outlier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the amount columns using IQR bounds from approximate quartiles."""
    return estimate_outliers(read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each payment column, to distinguish IDs from categories and size encodings."""
    return estimate_distinct_counts(read_table(spark, data_dir, "payments"))


def approx_amount_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Approximate the kernel densities of the amounts from binned values, accurately enough for plotting."""
    densities_df = kernel_densities(
        read_table(spark, data_dir, "payments"), AMOUNT_COLUMNS, points, exact=False
    )
    return densities_df.withColumnRenamed("density", "density_estimate")

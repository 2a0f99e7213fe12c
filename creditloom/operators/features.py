"""Calendar features, customer aggregates and the feature tables built from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, expr, isnotnull, month, year

from creditloom.columns import (
    AGGREGATE_FEATURES,
    AMOUNT,
    CALENDAR_FEATURES,
    CLASSES,
    CUSTOMER_ID,
    ID_COLUMNS,
    LABEL,
    START_TIME,
    TRANSACTION_ID,
    column,
    numeric_columns,
    require_columns,
)
from creditloom.functions.numbers import as_double, number_sql
from creditloom.functions.times import to_instant, utc_date, utc_hour
from creditloom.operators.distribution import Distribution, count_values
from creditloom.operators.joins import lookup_join
from creditloom.sources.tables import PAYMENT_TYPES

FEATURE_TABLE_TYPES = {
    **PAYMENT_TYPES,
    START_TIME: "timestamp",
    **dict.fromkeys(CALENDAR_FEATURES, "int"),
    **dict.fromkeys(AGGREGATE_FEATURES, "double"),
    "transaction_count": "bigint",
}
LABELLED_TABLE_TYPES = {**FEATURE_TABLE_TYPES, LABEL: "int"}


def add_calendar_features(
    df: DataFrame, time_col: str = START_TIME, second_format: str | None = None
) -> DataFrame:
    """Parse ``time_col`` as a timestamp and add its UTC hour, day of month, month and year.

    Strings that match neither ISO 8601 nor the fallback ``second_format`` produce nulls.
    """
    require_columns(df, [time_col])
    date = utc_date(column(time_col))
    return df.withColumn(time_col, to_instant(df, time_col, second_format)).withColumns(
        {
            "transaction_hour": utc_hour(column(time_col)),
            "transaction_day": dayofmonth(date),
            "transaction_month": month(date),
            "transaction_year": year(date),
        }
    )


def aggregate_features() -> list[Column]:
    """Return aggregate expressions for the four customer features, for a batch or streaming ``groupBy`` on payments.

    Missing amounts are ignored. The standard deviation is exactly 0 unless there are at least two distinct amounts.
    """
    amount = number_sql(AMOUNT)
    return [
        expr(f"coalesce(sum({amount}), 0) AS total_transaction_amount"),
        expr(f"avg({amount}) AS avg_transaction_amount"),
        expr(f"count({TRANSACTION_ID}) AS transaction_count"),
        expr(
            f"IF(min({amount}) < max({amount}), stddev_samp({amount}), 0) AS std_transaction_amount"
        ),
    ]


def aggregate_customers(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the four customer features and any ``extra_aggs`` per non-null customer ID in a batch or stream."""
    require_columns(payments, [TRANSACTION_ID, CUSTOMER_ID, AMOUNT])
    return (
        payments.filter(isnotnull(CUSTOMER_ID))
        .groupBy(CUSTOMER_ID)
        .agg(*aggregate_features(), *extra_aggs)
    )


def add_customer_features(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join the output of :func:`aggregate_customers` onto ``df``. Unmatched rows get nulls."""
    return lookup_join(df, customers, [CUSTOMER_ID], row_count="transaction_count")


def payment_features(payments: DataFrame) -> DataFrame:
    """Compute the payment-level part of the feature table: add calendar features and replace NaN amounts with null."""
    require_columns(payments, [AMOUNT])
    return add_calendar_features(payments.withColumn(AMOUNT, as_double(AMOUNT)))


def customer_table(payments: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Combine customer aggregates with optional labels, so both can be added to payments in a single join."""
    customers = aggregate_customers(payments)
    return (
        customers
        if labels is None
        else customers.join(labels.select(CUSTOMER_ID, LABEL), CUSTOMER_ID, "left")
    )


def build_feature_table(
    payments: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Enrich each payment with calendar features, customer aggregates and, if provided, the customer's label."""
    return add_customer_features(
        payment_features(payments), customer_table(payments, labels)
    )


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join only the label column on customer ID. Unlabelled customers get null."""
    return lookup_join(df, labels.select(CUSTOMER_ID, LABEL), [CUSTOMER_ID])


def labelled_rows(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid training label (0 or 1)."""
    return df.filter(col(LABEL).isin(*CLASSES))


def numeric_features(df: DataFrame) -> list[str]:
    """Return the model input columns: all numeric columns except the IDs and the label."""
    return numeric_columns(df, exclude=[*ID_COLUMNS, LABEL])


def build_training_matrix(labelled_df: DataFrame) -> DataFrame:
    """Select the transaction ID, numeric features (as doubles) and label of labelled rows. Missing values stay null."""
    features = (as_double(name).alias(name) for name in numeric_features(labelled_df))
    return labelled_rows(labelled_df).select(TRANSACTION_ID, *features, LABEL)


def feature_distribution(payments: DataFrame, features: Sequence[str]) -> Distribution:
    """Compute the distribution of ``features`` without building the feature table.

    Customer aggregates repeat on every payment, so they are counted once per customer and weighted by payment count.
    """
    customer_cols = [name for name in features if name in AGGREGATE_FEATURES]
    payment_cols = [name for name in features if name not in AGGREGATE_FEATURES]
    counts = []
    if customer_cols:
        customers = payments.groupBy(CUSTOMER_ID).agg(
            *aggregate_features(), count("*").alias("payments")
        )
        masked = customers.selectExpr(
            "payments",
            *(f"nvl2({CUSTOMER_ID}, {c}, NULL) AS {c}" for c in customer_cols),
        )
        counts.append(count_values(masked, customer_cols, weight=F.sum("payments")))
    if payment_cols:
        counts.append(count_values(payment_features(payments), payment_cols))
    return Distribution(reduce(DataFrame.union, counts), features)

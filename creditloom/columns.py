"""Column names shared by all jobs, and helpers for selecting and validating columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

TRANSACTION_ID = "transaction_id"
CUSTOMER_ID = "customer_id"
DELIVERY_ID = "delivery_id"
AMOUNT = "amount"
START_TIME = "transaction_start_time"
LABEL = "is_high_risk"
CLASSES = (0, 1)

ID_COLUMNS = (TRANSACTION_ID, CUSTOMER_ID)
AMOUNT_COLUMNS = (AMOUNT, "txn_value")

CATEGORY_COLUMNS = (
    "currency_code",
    "country_code",
    "product_category",
    "channel_id",
    "provider_id",
    "pricing_strategy",
)
# Categorical columns used in exploratory reports, and those one-hot encoded for models.
EXPLORED_CATEGORIES = (
    "channel_id",
    "product_category",
    "provider_id",
    "pricing_strategy",
)
ENCODED_CATEGORIES = (
    "currency_code",
    "country_code",
    "product_category",
    "channel_id",
    "pricing_strategy",
)

AGGREGATE_FEATURES = (
    "total_transaction_amount",
    "avg_transaction_amount",
    "transaction_count",
    "std_transaction_amount",
)
CALENDAR_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
ENGINEERED_FEATURES = AGGREGATE_FEATURES + CALENDAR_FEATURES


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def require_columns(
    df: DataFrame, names: Iterable[str], table_label: str = "The table"
) -> None:
    """Raise a ValueError listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_label} lacks the column(s) {', '.join(missing)}; it has {', '.join(df.columns)}."
        )


def is_numeric(df: DataFrame, name: str) -> bool:
    """Return whether the column has a numeric type."""
    return isinstance(df.schema[name].dataType, NumericType)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names of ``df`` in schema order, omitting those in ``exclude``."""
    excluded = set(exclude)
    return [
        name for name in df.columns if name not in excluded and is_numeric(df, name)
    ]

"""Recency, frequency and monetary value (RFM) of customers."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from creditloom.columns import (
    AMOUNT,
    CUSTOMER_ID,
    START_TIME,
    TRANSACTION_ID,
    require_columns,
)
from creditloom.functions.numbers import as_double
from creditloom.functions.times import MICROS_PER_DAY, to_instant, whole_days_between
from creditloom.workspace import checkpoint_with_metrics

RFM_COLUMNS = ("recency", "frequency", "monetary")

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def customer_activity(payments_df: DataFrame) -> DataFrame:
    """Aggregate batch or streaming payments into ``last_time``, ``frequency`` and ``monetary`` per customer.

    Payments with a null customer ID are kept as their own group, because they can also determine the default snapshot.
    """
    require_columns(payments_df, [TRANSACTION_ID, CUSTOMER_ID, AMOUNT, START_TIME])
    return payments_df.groupBy(CUSTOMER_ID).agg(
        F.max(to_instant(payments_df, START_TIME)).alias("last_time"),
        count(TRANSACTION_ID).alias("frequency"),
        coalesce(F.sum(as_double(AMOUNT)), lit(0.0)).alias("monetary"),
    )


def combine_activity(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two :func:`customer_activity` aggregates into one row per customer."""
    return (
        left_df.unionByName(right_df)
        .groupBy(CUSTOMER_ID)
        .agg(
            *map(
                expr,
                (
                    "max(last_time) AS last_time",
                    "sum(frequency) AS frequency",
                    "sum(monetary) AS monetary",
                ),
            )
        )
    )


def add_recency_column(
    activity_df: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Add ``recency``, in whole 24-hour periods, and ``snapshot``, dropping rows with a null customer ID.

    The snapshot defaults to 24 hours after the latest payment overall. It may be an ISO string; naive times are UTC.
    """
    if snapshot is None:
        activity_df, metrics = checkpoint_with_metrics(
            activity_df, latest=F.max(unix_micros("last_time"))
        )
        snapshot_micros = (
            None if metrics["latest"] is None else metrics["latest"] + MICROS_PER_DAY
        )
    else:
        snapshot = (
            datetime.fromisoformat(snapshot) if isinstance(snapshot, str) else snapshot
        )
        snapshot_micros = (
            snapshot.replace(tzinfo=snapshot.tzinfo or UTC) - _EPOCH
        ) // timedelta(microseconds=1)
    snapshot_ts = timestamp_micros(lit(snapshot_micros).cast("bigint"))
    return activity_df.filter(isnotnull(CUSTOMER_ID)).select(
        CUSTOMER_ID,
        "last_time",
        whole_days_between(col("last_time"), snapshot_ts).alias("recency"),
        "frequency",
        "monetary",
        snapshot_ts.alias("snapshot"),
    )


def compute_rfm(
    payments_df: DataFrame, snapshot: datetime | str | None = None
) -> DataFrame:
    """Compute RFM for each non-null customer ID.

    Recency is null if the customer has no parseable timestamp, and negative if their last payment is after the snapshot.
    """
    return add_recency_column(customer_activity(payments_df), snapshot).drop(
        "last_time"
    )
